"""Compare queries with their reference SQL on typical, edge-case and empty datasets."""

import pytest

from tests.compare import assert_frame_equal, run_sql, get_reference_sql
from veilmart.catalog import discover_queries
from veilmart.errors import EmptyInputError

QUERIES = discover_queries()

# These queries' results are not fully specified; other modules test their invariants.
QUERIES_WITHOUT_SQL = {
    "dedupe_by_content_key",
    "identity_clusters",
    "spelling_variants",
    "stream_dedupe_load",
    "approx_uniqueness",
    "approx_distinct_ids_rollup",
    "approx_frequent_providers",
    "approx_key_precheck",
    "stratified_person_sample",
    "learn_gmail_propensity",
    "learn_missing_country",
    "learn_duplicate_match",
    "detect_anomalous_loads",
}
QUERIES_REJECTING_EMPTY_INPUT = {"load_masked_persons"}
SKEW_HANDLING_QUERIES = [
    "erase_persons",
    "id_collision_audit",
    "ingest_persons",
    "person_history",
    "provider_switches",
    "strict_load_check",
]


def test_only_exempt_queries_lack_reference_sql():
    assert {
        name for name in QUERIES if get_reference_sql(name) is None
    } == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql(spark, data_dir, empty_dir, name):
    if data_dir == empty_dir and name in QUERIES_REJECTING_EMPTY_INPUT:
        with pytest.raises(EmptyInputError):
            QUERIES[name](spark, data_dir)
    else:
        assert_frame_equal(
            QUERIES[name](spark, data_dir), run_sql(data_dir, get_reference_sql(name))
        )


@pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
def test_skew_handling_preserves_results(spark, awkward_dir, small_keys_are_hot, name):
    assert_frame_equal(
        QUERIES[name](spark, awkward_dir), run_sql(awkward_dir, get_reference_sql(name))
    )
