"""Tests that streaming output is unaffected by batch boundaries, duplicate input and restarts."""

import re
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.compare import (
    assert_frame_equal,
    read_distinct_records,
    read_input_rows,
    run_sql,
    get_reference_sql,
    collect_sorted_tuples,
)
from tests.rows import append_table_file, landed, person, write_dataset
from veilmart.catalog import discover_queries
from veilmart.functions.sql import EXAMPLE_SETTINGS
from veilmart.load.sql import MASK_RECORDS
from veilmart.sources.dataset import stream_table
from veilmart.sources.sql import RESPONSES
from veilmart.streaming import monitors, pages, persons, queries


@pytest.fixture
def in_instalments(spark, workspace, tmp_path, stop_before_publishing):
    """Run a stream over three out-of-order batches, injecting a write failure in the second."""

    def run(name, source, fail_on_table, halfway=False):
        tables = generate_edge_case_tables()
        query = discover_queries()[name]
        rows = tables.pop(source)
        data_dir = write_dataset(tmp_path / "dataset", **tables)
        append_table_file(data_dir, source, rows[0::3])
        query(spark, data_dir, workspace=workspace)
        append_table_file(data_dir, source, rows[1::3])
        stop_before_publishing(fail_on_table, halfway)
        with pytest.raises(StreamingQueryException, match="the job was stopped"):
            query(spark, data_dir, workspace=workspace)
        append_table_file(data_dir, source, rows[2::3])
        return query(spark, data_dir, workspace=workspace), data_dir

    return run


@pytest.mark.parametrize(
    ("name", "source", "stop_at"),
    [
        ("stream_run_progress", "api_responses", "run_progress"),
        ("stream_mask_records", "raw_persons", "masked_records"),
        ("stream_upsert_persons", "raw_persons", "live_persons"),
        ("stream_quality_windows", "raw_persons", "counted_records"),
        ("stream_quality_windows", "raw_persons", "batch_counts"),
        ("stream_quality_windows", "raw_persons", "daily_quality"),
        ("stream_top_countries", "persons", "country_ranking"),
    ],
)
def test_restarted_stream_matches_reference_sql(in_instalments, name, source, stop_at):
    result, data_dir = in_instalments(name, source, stop_at)
    assert_frame_equal(result, run_sql(data_dir, get_reference_sql(name)))


def test_output_is_plain_parquet_after_recovery_from_partial_commit(
    spark, in_instalments, workspace
):
    name = "stream_mask_records"
    _, data_dir = in_instalments(name, "raw_persons", "masked_records", halfway=True)
    result = spark.read.parquet(workspace.path("masked_records"))
    assert_frame_equal(result, run_sql(data_dir, get_reference_sql(name)))


def test_backlog_is_processed_in_micro_batches(spark, workspace, tmp_path):
    data_dir = write_dataset(tmp_path / "dataset")
    records = generate_edge_case_tables()["raw_persons"]
    for part in range(4):
        append_table_file(data_dir, "raw_persons", records[part::4])
    backlog = stream_table(spark, data_dir, "raw_persons", bytes_per_batch=1)
    stream = monitors.watch_quality(workspace, backlog)
    stream.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in stream.recentProgress) == 4
    expected = run_sql(data_dir, get_reference_sql("stream_quality_windows"))
    assert_frame_equal(monitors.daily_quality(workspace).read(), expected)


def test_each_response_is_landed_or_dead_lettered_exactly_once(
    in_instalments, workspace
):
    result, data_dir = in_instalments(
        "stream_land_pages", "api_responses", "unusable_responses"
    )
    assert_frame_equal(
        result, run_sql(data_dir, get_reference_sql("stream_land_pages"))
    )
    unusable_sql = (
        f"WITH {RESPONSES} SELECT run_id, page_no, body FROM answers WHERE NOT usable"
    )
    dead_letters = (
        pages.unusable_responses(workspace).read().select("run_id", "page_no", "body")
    )
    assert_frame_equal(dead_letters, run_sql(data_dir, unusable_sql))


def is_loadable(row):
    if row["id"] is None or row["birthday"] is None:
        return row["id"] is not None
    try:
        date.fromisoformat(row["birthday"])
    except ValueError:
        return False
    return bool(re.fullmatch(r"\d{4}-\d\d-\d\d", row["birthday"], re.ASCII))


def assert_new_ids_loaded(result, data_dir, workspace):
    records = read_distinct_records(data_dir)
    existing_ids = {row["id"] for row in read_input_rows(data_dir, "persons")}
    eligible_seqs = {
        seq
        for seq, row in records.items()
        if is_loadable(row) and row["id"] not in existing_ids
    }
    loaded = result.toArrow().to_pylist()
    assert sorted(row["id"] for row in loaded) == sorted(
        {records[seq]["id"] for seq in eligible_seqs}
    )
    masked = run_sql(data_dir, MASK_RECORDS).select(result.columns).to_pylist()
    masked = {row["seq"]: row for row in masked if row["seq"] in eligible_seqs}
    assert loaded == [masked[row["seq"]] for row in loaded]
    quarantined = collect_sorted_tuples(persons.set_aside(workspace).read(), "seq")
    assert [seq for (seq,) in quarantined] == sorted(records.keys() - eligible_seqs)


def test_dedupe_load_inserts_one_record_per_new_id(spark, data_dir, workspace):
    result = queries.stream_dedupe_load(spark, data_dir, workspace=workspace)
    assert_new_ids_loaded(result, data_dir, workspace)


def test_new_ids_are_loaded_exactly_once_after_restart(
    in_instalments, workspace, small_keys_are_hot
):
    assert_new_ids_loaded(
        *in_instalments("stream_dedupe_load", "raw_persons", "new_persons"), workspace
    )


def test_dedupe_load_does_not_update_existing_ids(spark, workspace, tmp_path):
    data_dir = write_dataset(tmp_path / "dataset")
    for record in (landed(9, 1), landed(1, 1, country="Peru")):
        append_table_file(data_dir, "raw_persons", [record])
        loaded = queries.stream_dedupe_load(spark, data_dir, workspace=workspace)
        assert collect_sorted_tuples(loaded, "id", "seq", "country") == [
            (1, 9, "Germany")
        ]


def test_running_stream_publishes_ranking_after_each_batch(spark, workspace, tmp_path):
    data_dir = write_dataset(tmp_path / "dataset", persons=[person(0, country="Chad")])
    input_stream = stream_table(spark, data_dir, "persons")
    ranking = monitors.country_ranking(workspace)
    stream = monitors.rank_countries(
        workspace, input_stream, EXAMPLE_SETTINGS, every="1 second"
    )
    try:
        stream.processAllAvailable()
        assert collect_sorted_tuples(ranking.read(), "country", "rank") == [("Chad", 1)]
        new_persons = [
            person(id, country=country)
            for id, country in enumerate("aabbbcccc", start=1)
        ]
        append_table_file(data_dir, "persons", new_persons)
        stream.processAllAvailable()
        assert collect_sorted_tuples(ranking.read(), "country", "rank") == [
            ("a", 3),
            ("b", 2),
            ("c", 1),
        ]
    finally:
        stream.stop()
