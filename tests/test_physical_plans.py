"""Tests for physical plan properties that matter at scale but do not show up on small data."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, input_file_name, when

from tests.compare import collect_sorted_tuples
from tests.rows import START, landed, person, write_dataset
from veilmart.catalog import discover_queries
from veilmart.load.layout import publish_by_country, read_country
from veilmart.load.persons import landing_table, live_persons, persons_table
from veilmart.operators import joins
from veilmart.privacy.erasure import erase
from veilmart.sources.dataset import read_table, table_location
from veilmart.sources.responses import (
    FULL_RECORD_SCHEMA,
    explode_records,
    parse_usable_data,
)
from veilmart.storage import materialize
from veilmart.storage.changes import filter_by_keys, put

SINGLE_SCAN_QUERIES = [
    "age_rule_impact",
    "approx_uniqueness",
    "email_usage_by_demographics",
    "gmail_headline_figures",
    "k_anonymous_release",
    "month_end_usage",
    "monthly_distribution_drift",
    "persons_email_usage",
    "persons_location",
    "pii_masking_audit",
    "quality_by_load",
    "quality_profile_measured",
    "quality_summary",
    "raw_column_profile",
    "run_data_tests",
    "spelling_variants",
    "staging_funnel",
    "top_countries",
    "top_providers_per_country",
]


@pytest.fixture
def final_plan(spark, capsys):
    """Yield a function that executes a DataFrame and returns its final physical plan."""

    def get_final_plan(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield get_final_plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture
def written_plans(final_plan, monkeypatch, capsys):
    """Return a function that reads the initial plans of all Parquet writes captured so far."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return lambda: capsys.readouterr().out


def find_broadcast_tables(plans):
    return set(
        re.findall(
            r"BroadcastExchange.*?Location: [^]]*/(\w+)[^]/]*]", plans, re.DOTALL
        )
    )


def write_large_persons_dataset(spark, folder, **tables):
    """Write a dataset with person IDs 1 to 1,200,000 that takes only a few MB on disk."""
    source_dir = write_dataset(folder / "given", **tables)
    dataset_dir = str(folder / "dataset")
    for name in tables:
        read_table(spark, source_dir, name).write.parquet(
            table_location(dataset_dir, name)
        )
    spark.range(1, 1_200_001).write.parquet(table_location(dataset_dir, "persons"))
    return dataset_dir


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_query_scans_input_once_without_cross_joins_or_python_udfs(
    spark, awkward_dir, nothing_is_small, final_plan, name
):
    plan = final_plan(discover_queries()[name](spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow", plan
    )


def test_prefix_max_levels_do_not_rescan_input(spark, awkward_dir, final_plan):
    plan = final_plan(discover_queries()["landing_delays"](spark, awkward_dir))
    assert plan.count("raw_persons.parquet") == 1


def test_masking_prunes_name_phone_and_street_and_does_not_shuffle(
    spark, awkward_dir, final_plan
):
    plan = final_plan(discover_queries()["mask_records"](spark, awkward_dir))
    assert "address:struct<country:string,zipcode:string>" in plan
    assert not re.search("firstname|lastname|phone|street|Exchange", plan)


def test_email_usage_mart_pushes_down_country_and_age_filters(
    spark, awkward_dir, final_plan
):
    plan = final_plan(discover_queries()["persons_email_usage"](spark, awkward_dir))
    assert "EqualTo(country,Germany)" in plan
    assert "GreaterThanOrEqual(age,18)" in plan


def test_column_profile_does_not_shuffle_structs_or_field_names(
    spark, awkward_dir, final_plan
):
    plan = final_plan(discover_queries()["raw_column_profile"](spark, awkward_dir))
    _, below_last_shuffle = plan.split("Exchange", 1)
    assert not re.search(r"hashpartitioning\([^)]*\baddress#", plan)
    assert "address.zipcode" not in below_last_shuffle


def test_id_collision_audit_shuffles_once_without_hot_keys(
    spark, awkward_dir, nothing_is_small, final_plan
):
    plan = final_plan(discover_queries()["id_collision_audit"](spark, awkward_dir))
    assert plan.count("Exchange") == 1


def test_dedupe_by_id_uses_partial_aggregation_before_shuffle(
    spark, awkward_dir, final_plan
):
    plan = final_plan(discover_queries()["dedupe_by_id"](spark, awkward_dir))
    _, before_shuffle = plan.split("Exchange")
    assert "partial_min_by" in before_shuffle


@pytest.mark.parametrize("name", ["persons_location", "top_countries", "build_models"])
def test_provider_filter_is_pushed_down(spark, awkward_dir, final_plan, name):
    plan = final_plan(discover_queries()[name](spark, awkward_dir))
    assert "EqualTo(email_provider,gmail.example)" in plan


@pytest.mark.parametrize("name", ["persons_age_groups", "build_models"])
def test_senior_age_filter_is_pushed_down(spark, awkward_dir, final_plan, name):
    assert "GreaterThanOrEqual(age,61)" in final_plan(
        discover_queries()[name](spark, awkward_dir)
    )


def test_merged_table_read_avoids_shuffle_and_pushes_down_key_ranges(
    spark, workspace, awkward_dir, final_plan
):
    table = live_persons(workspace, copy_of=table_location(awkward_dir, "persons"))
    batch_df = materialize(table.read().where("id IN (1, 500, 501)"), "delivery")
    put(table, batch_df)
    assert "Exchange" not in final_plan(table.read())
    lookup_plan = final_plan(filter_by_keys(table.read(), batch_df, ["id"]))
    assert (
        "LessThanOrEqual(id,1)" in lookup_plan
        and "GreaterThanOrEqual(id,500)" in lookup_plan
    )


@pytest.mark.parametrize(
    "name", ["land_raw_persons", "record_schema_drift", "stream_land_pages"]
)
def test_response_bodies_are_read_once_and_never_shuffled(
    spark, awkward_dir, nothing_is_small, monkeypatch, capsys, name
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    discover_queries()[name](spark, awkward_dir).explain("formatted")
    plans = capsys.readouterr().out.split("== Physical Plan ==")
    [parsing_plan] = [plan for plan in plans if "from_json" in plan]
    assert not re.search(r"Exchange\nInput.*body#", parsing_plan)


def test_explode_records_parses_each_body_once(spark, awkward_dir, final_plan):
    responses_df = read_table(spark, awkward_dir, "api_responses")
    parsing_plan = final_plan(
        responses_df.select(parse_usable_data(FULL_RECORD_SCHEMA).alias("data"))
    )
    explode_plan = final_plan(
        explode_records(responses_df, parse_usable_data(FULL_RECORD_SCHEMA))
    )
    assert explode_plan.count("from_json") == parsing_plan.count("from_json")


def test_skewed_country_is_split_across_files_and_lookup_prunes_partitions(
    spark, workspace, example_dir, nothing_is_small, final_plan
):
    skewed_country = when(col("id") % 3 == 0, "Peru").otherwise(col("country"))
    persons_df = read_table(spark, example_dir, "persons").withColumn(
        "country", skewed_country
    )
    files_df = publish_by_country(workspace, persons_df).select(
        input_file_name().alias("file")
    )
    rows_per_file = [
        row_count for _, row_count in files_df.groupBy("file").count().collect()
    ]
    assert max(rows_per_file) < sum(rows_per_file) / 8
    lookup_plan = final_plan(read_country(workspace, "Peru"))
    assert re.search(r"PartitionFilters: \[[^]]*folder#\d+ = ", lookup_plan)


def test_load_check_does_not_broadcast_large_persons_table_with_small_files(
    spark, tmp_path, final_plan
):
    records = [landed(1, 7), landed(2, 1_200_000), landed(3, 2_000_000, load_id=2)]
    dataset_dir = write_large_persons_dataset(spark, tmp_path, raw_persons=records)
    check_results_df = discover_queries()["strict_load_check"](spark, dataset_dir)
    assert "persons" not in find_broadcast_tables(final_plan(check_results_df))
    assert collect_sorted_tuples(check_results_df) == [
        (1, 2, 2, 0, 0, 2, 0, False),
        (2, 1, 1, 0, 0, 0, 0, True),
    ]


def test_erasure_does_not_broadcast_large_persons_table_with_small_files(
    spark, workspace, tmp_path, written_plans
):
    requests = [dict(request_id=id, requested_at=START, id=id) for id in (7, 2_000_000)]
    records = [landed(1, 7), landed(2, 8)]
    dataset_dir = write_large_persons_dataset(
        spark, tmp_path, raw_persons=records, erasure_requests=requests
    )
    report_df = discover_queries()["erase_persons"](spark, dataset_dir, workspace)
    assert collect_sorted_tuples(report_df) == [
        (7, 1, 1, 1, False),
        (2_000_000, 0, 0, 0, False),
    ]
    assert workspace.table("persons").read().count() == 1_199_999
    broadcast_tables = find_broadcast_tables(written_plans())
    assert broadcast_tables and "persons" not in broadcast_tables


def test_erasure_avoids_redundant_table_scans(
    spark, workspace, tmp_path, monkeypatch, written_plans
):
    dataset_dir = write_dataset(
        tmp_path / "dataset",
        raw_persons=[landed(1, 7), landed(2, 8)],
        persons=map(person, (7, 8)),
        erasure_requests=[dict(request_id=1, requested_at=START, id=7)],
    )
    landing_table(workspace).create(copy_of=table_location(dataset_dir, "raw_persons"))
    persons_table(workspace).create(copy_of=table_location(dataset_dir, "persons"))
    requests_df = read_table(spark, dataset_dir, "erasure_requests")

    def wrap_with_explain(action):
        def explain_and_run(df):
            df.explain()
            return action(df)

        return explain_and_run

    for name in ("collect", "count"):
        monkeypatch.setattr(
            type(requests_df), name, wrap_with_explain(getattr(type(requests_df), name))
        )
    erase(workspace, requests_df)
    scanned_tables = re.findall(
        rf"Location: [^]]*?{re.escape(workspace.root)}/(\w+)", written_plans()
    )
    # One scan each: detect hot keys, match by contact, match by ID, find affected files, rewrite them.
    assert scanned_tables.count("raw_persons") == 5
    assert scanned_tables.count("persons") == 2


def test_erasure_does_not_broadcast_large_key_set_matched_by_one_request(
    spark, workspace, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
    # The email address is synthetic.
    email = "orla@many.example"
    dataset_dir = write_dataset(
        tmp_path / "dataset",
        raw_persons=[*(landed(n, n, email=email) for n in range(1, 5)), landed(5, 5)],
        persons=map(person, range(1, 6)),
        erasure_requests=[dict(request_id=1, requested_at=START, email=email)],
    )
    report_df = discover_queries()["erase_persons"](spark, dataset_dir, workspace)
    assert collect_sorted_tuples(report_df) == [(1, 4, 4, 4, False)]
    for name in ("raw_persons", "person_history", "persons"):
        assert collect_sorted_tuples(workspace.table(name).read().select("id")) == [
            (5,)
        ]
    plans = written_plans()
    assert "shared" in find_broadcast_tables(plans)
    assert not find_broadcast_tables(plans) & {"seen", "keys", "stored", "persons"}
    assert not re.search(r"BroadcastHashJoin \[(id|seq)#.*Left(Semi|Anti)", plans)
