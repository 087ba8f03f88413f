"""End-to-end job tests covering outputs, rejected input, idempotency and failure recovery."""

import pytest

from tests.compare import (
    assert_frame_equal,
    read_all_parquet_files,
    run_sql,
    collect_sorted_tuples,
)
from tests.rows import at, body, make_dataframe, landed, record, response, run
from veilmart.functions.sql import EXAMPLE_SETTINGS
from veilmart.load.persons import append_new, upsert
from veilmart.models.views import MART_VIEWS
from veilmart.plans import queries, sql
from veilmart.plans.accumulate import accumulate
from veilmart.plans.ingest import ingest, run_persons
from veilmart.plans.rebuild import rebuild
from veilmart.plans.refresh import refresh
from veilmart.plans.resume import ResumableLoad
from veilmart.sources.dataset import read_table

AS_OF = EXAMPLE_SETTINGS.as_of


def make_single_page_runs(spark, records_by_run):
    """Build the fetch_runs and api_responses DataFrames with one response page per run."""
    responses = [
        response(run_id, 0, body(*records))
        for run_id, records in records_by_run.items()
    ]
    return make_dataframe(
        spark, "fetch_runs", map(run, records_by_run)
    ), make_dataframe(spark, "api_responses", responses)


def test_ingest_inserts_each_run_atomically(spark, workspace):
    ingest(workspace, *make_single_page_runs(spark, {1: [record(1)]}), AS_OF)
    records_by_run = {
        1: [record(2), record(1)],
        2: [record(1, country="Peru"), record(1, country="Chad")],
        3: [record(1), record("one", birthday="1990-13-01")],
        4: [record(1), record(2**31)],
        5: [],
    }
    statuses_df = ingest(
        workspace, *make_single_page_runs(spark, records_by_run), AS_OF, narrow_ids=True
    )
    assert collect_sorted_tuples(statuses_df, "run_id", "status", "reason") == [
        (1, "load_failed", "id_already_stored"),
        (2, "loaded", None),
        (3, "load_failed", "bad_birthday, null_id"),
        (4, "load_failed", "id_too_large"),
        (5, "no_data", None),
    ]
    stored_rows = collect_sorted_tuples(
        run_persons(workspace).read(), "run_id", "id", "country"
    )
    assert stored_rows == [(1, 1, "Germany"), (2, 1, "Peru")]


def test_refresh_is_idempotent_and_reports_only_passing_runs(spark, workspace):
    records_by_run = {
        1: [record(1), record(2, email="orla@post.example")],
        2: [record(1, email=None)],
        3: [record(1, birthday="2020-01-01", email=None)],
    }
    for _ in range(2):
        outcomes_df = refresh(
            workspace, *make_single_page_runs(spark, records_by_run), EXAMPLE_SETTINGS
        )
        assert collect_sorted_tuples(
            outcomes_df, "run_id", "status", "total_records", "gmail_germany"
        ) == [
            (1, "reported", 2, 50.0),
            (2, "tests_failed", None, None),
            (3, "reported", 0, 0.0),
        ]
    dashboards = dict(
        collect_sorted_tuples(
            workspace.table("run_reports").read(), "run_id", "dashboards"
        )
    )
    assert {run_id: "Top countries" in text for run_id, text in dashboards.items()} == {
        1: True,
        3: False,
    }
    failed_tests_df = workspace.table("run_tests").read().filter("NOT passed")
    assert collect_sorted_tuples(
        failed_tests_df, "run_id", "column_name", "failures"
    ) == [(2, "email_provider", 1)]
    assert collect_sorted_tuples(spark.table("persons_location")) == [
        (1, "Germany", 1, 1)
    ]
    assert all(spark.catalog.tableExists(view) for view in ("stg_persons", *MART_VIEWS))
    assert (
        read_all_parquet_files(spark, workspace.root, "lastname string")
        .dropna()
        .count()
        == 4
    )


def test_runs_load_in_order_and_rejected_runs_do_not_block_later_runs(
    spark, workspace, small_keys_are_hot
):
    ids_by_run = {
        6: [1, 2, 2],
        5: [2, 3],
        4: [3, 4],
        3: [4, 5],
        2: [5, None],
        1: [5, 6],
    }
    _, responses_df = make_single_page_runs(
        spark, {run_id: map(record, ids) for run_id, ids in ids_by_run.items()}
    )
    runs_df = make_dataframe(
        spark,
        "fetch_runs",
        [run(run_id) | {"started_at": at(-run_id)} for run_id in ids_by_run],
    )
    assert collect_sorted_tuples(
        accumulate(workspace, runs_df, responses_df, AS_OF).drop("reason")
    ) == [
        (1, "loaded", 2, 2, 6),
        (2, "load_failed", 2, 0, 4),
        (3, "key_conflict", 2, 0, 4),
        (4, "loaded", 2, 2, 4),
        (5, "key_conflict", 2, 0, 2),
        (6, "loaded", 3, 2, 2),
    ]
    ordered_rows = [(run_id, id) for run_id, ids in ids_by_run.items() for id in ids]
    landing_df = spark.read.parquet(workspace.path("raw_persons"))
    expected = [(seq, *row) for seq, row in enumerate(ordered_rows, 1)]
    assert collect_sorted_tuples(landing_df, "seq", "load_id", "id") == expected
    assert collect_sorted_tuples(append_new(workspace, landing_df, AS_OF)) == []
    assert (
        collect_sorted_tuples(upsert(workspace, landing_df, AS_OF), "action")
        == [("unchanged",)] * 6
    )


@pytest.mark.parametrize("table", ["run_log", "persons"])
def test_accumulate_rerun_recovers_from_interruption(
    spark, workspace, stop_before_publishing, table
):
    records_by_run = {1: [record(1)], 2: [record(2), record(1)], 3: [record(2)]}
    accumulate(workspace, *make_single_page_runs(spark, {1: records_by_run[1]}), AS_OF)
    stop_before_publishing(table)
    with pytest.raises(InterruptedError):
        accumulate(workspace, *make_single_page_runs(spark, records_by_run), AS_OF)
    run_log_df = accumulate(
        workspace, *make_single_page_runs(spark, records_by_run), AS_OF
    )
    outcomes = collect_sorted_tuples(run_log_df, "run_id", "status", "persons_after")
    assert outcomes == [(1, "loaded", 1), (2, "key_conflict", 1), (3, "loaded", 2)]
    assert collect_sorted_tuples(workspace.table("raw_persons").read(), "seq") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted_tuples(workspace.table("persons").read(), "id") == [
        (1,),
        (2,),
    ]


def test_rebuild_keeps_last_good_report_when_data_tests_fail(spark, workspace):
    passing_records = [landed(1, 1), landed(2, None), landed(2, None)]
    for records, published in (
        (passing_records, True),
        ([*passing_records, landed(3, 3, country=None)], False),
    ):
        summary_df = rebuild(
            workspace, make_dataframe(spark, "raw_persons", records), EXAMPLE_SETTINGS
        )
        assert collect_sorted_tuples(summary_df, "quarantined", "published") == [
            (1, published)
        ]
        assert collect_sorted_tuples(
            workspace.table("report").read(), "total_records"
        ) == [(1,)]
    assert collect_sorted_tuples(workspace.table("persons").read(), "id") == [
        (1,),
        (3,),
    ]


@pytest.mark.parametrize("table", ["loaded_persons", "finished_loads"])
def test_load_resumed_after_failed_write_matches_uninterrupted_load(
    spark, workspace, awkward_dir, stop_before_publishing, table
):
    records_df = read_table(spark, awkward_dir, "raw_persons")
    ResumableLoad(workspace, AS_OF).run(records_df, groups=8, stop_after=1)
    stop_before_publishing(table)
    with pytest.raises(InterruptedError):
        ResumableLoad(workspace, AS_OF).run(records_df, groups=4)
    result_df = queries.resume_load(spark, awkward_dir, workspace=workspace)
    assert_frame_equal(result_df, run_sql(awkward_dir, sql.RESUME_LOAD))

    restarted_load = ResumableLoad(workspace, AS_OF)
    files_before = restarted_load.persons.files()
    assert restarted_load.run(records_df) == 0
    assert restarted_load.persons.files() == files_before


def test_late_arriving_load_is_processed_without_changing_finished_loads(
    spark, workspace
):
    load = ResumableLoad(workspace, AS_OF)
    load.run(make_dataframe(spark, "raw_persons", [landed(1, 1, load_id=5)]))
    later_records = [
        landed(2, 1, load_id=4),
        landed(3, 3, load_id=5),
        landed(4, 4, load_id=6),
    ]
    load.run(make_dataframe(spark, "raw_persons", later_records))
    assert collect_sorted_tuples(load.persons.read(), "id", "load_id") == [
        (1, 5),
        (4, 6),
    ]
    assert collect_sorted_tuples(load.finished.read()) == [(4,), (5,), (6,)]
