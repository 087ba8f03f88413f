"""Tests for data quality checks, quality scores, spelling variants and masking repair."""

import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.compare import read_staged_persons, collect_sorted_tuples
from tests.rows import (
    at,
    make_dataframe,
    landed,
    make_pair,
    person,
    response,
    run,
    write_dataset,
)
from veilmart.errors import DataTestError
from veilmart.functions.ages import age_bucket
from veilmart.functions.sql import EXAMPLE_SETTINGS
from veilmart.load.persons import persons_table
from veilmart.models import staging
from veilmart.privacy.audits import audit_masking
from veilmart.privacy.queries import repair_masking
from veilmart.quality import data_tests, profile, queries
from veilmart.sources.dataset import read_table


def test_input_checks_detect_constraint_violations(spark, tmp_path):
    conflicting_record = landed(3, 3, firstname=None, lastname="Orla")
    dataset = write_dataset(
        tmp_path,
        fetch_runs=[run(1), run(1)],
        api_responses=[
            response(1, 0, "{}"),
            response(1, 0, "{}"),
            response(9, 0, "{}"),
        ],
        raw_persons=[
            landed(2, 2),
            landed(2, 2, fetched_at=at(microseconds=1)),
            landed(4, 4, None),
        ]
        + [conflicting_record, landed(3, 3, lastname=None)],
        persons=[person(1), person(None)],
        match_labels=[make_pair(1, 2, 7), make_pair(2, 3, 7)],
    )
    results = queries.check_input_tables(spark, dataset)
    assert collect_sorted_tuples(
        results.filter("NOT passed"), "table_name", "test_name", "failures"
    ) == [
        ("api_responses", "known_run_id", 1),
        ("fetch_runs", "unique", 1),
        ("match_labels", "known_seq_b", 1),
        ("persons", "not_null", 1),
        ("raw_persons", "copies_agree", 2),
        ("raw_persons", "not_null", 1),
    ]


def test_quality_gate_error_lists_all_failed_tests(spark):
    rows = [
        ("[9-9]", None, ""),
        ("[9-9]", None, " "),
        ("[18-20]", "", ""),
        (None, "a", ""),
    ]
    results = data_tests.run_tests(
        spark.createDataFrame(rows, list(staging.STAGED_FIELDS))
    )
    with pytest.raises(DataTestError) as exc_info:
        data_tests.require_tests_passed(results)
    assert str(exc_info.value).endswith(
        "not_null(email_provider): 2, not_null(age_group): 1, accepted_values(age_group): 1"
    )


def test_quality_gate_ignores_persons_excluded_from_staging(spark):
    persons = make_dataframe(
        spark, "persons", [person(1), person(2, 17, None, None), person(3, None, None)]
    )
    data_tests.require_tests_passed(data_tests.run_tests(staging.stage(persons)))


def test_detects_shifted_age_bucket_boundary(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(staging, "age_bucket", lambda age: age_bucket(age + 1))
    with pytest.raises(DataTestError, match="must give"):
        queries.staging_boundary_test(spark, awkward_dir)


def test_accepted_values_check_supports_custom_column_and_values(spark, tmp_path):
    dataset = write_dataset(tmp_path, persons=[person(1), person(2, country="Peru")])
    rejected = queries.accepted_values_check(spark, dataset, "country", ["Germany"])
    assert collect_sorted_tuples(rejected, "value", "records") == [("Peru", 1)]


def test_failing_rows_are_overwritten_on_each_run(
    spark, workspace, awkward_dir, tmp_path
):
    queries.failing_test_rows(spark, awkward_dir, workspace)
    dataset = write_dataset(tmp_path, persons=[person(1, country=None), person(2)])
    queries.failing_test_rows(spark, dataset, workspace)
    assert collect_sorted_tuples(workspace.table("failing_rows").read()) == [
        (1, "country", 34)
    ]


def test_measured_profile_is_stricter_than_dashboard_profile(spark):
    persons = [
        person(1),
        person(2, 34, "", "049"),
        person(3, 34, None, masked_name="Orla"),
    ]
    persons = make_dataframe(spark, "persons", [*persons, person(4, 90)])
    value_counts = staging.count_staged_values(staging.stage(persons), EXAMPLE_SETTINGS)
    dashboard = profile.dashboard_profile(value_counts).first()
    assert (
        dashboard.valid_records,
        dashboard.country_validity,
        dashboard.pii_masking,
    ) == (3, 1.0, 1.0)
    completeness = 2 / 3 + 1 + 1
    uniqueness = 1 + 2 / 3 + 1 / 3
    assert dashboard.overall_score == pytest.approx(
        (completeness + uniqueness + 3 + 1) / 10
    )
    measured = profile.measured_profile(persons).first()
    assert (
        measured.valid_records,
        measured.country_validity,
        measured.pii_masking,
    ) == (1, 2 / 3, 0.75)


def test_profile_deduplicates_rows_and_counts_missing_address_as_nulls(spark, tmp_path):
    no_address = landed(1, None, address=None, email=None)
    empty_address = landed(
        2, 2, street=None, city=None, country=None, zipcode=None, email=""
    )
    # Rows with the same seq but different values are not duplicates.
    records = [
        no_address,
        no_address,
        empty_address,
        landed(3, 3, city="  "),
        landed(3, 3),
        landed(4, 3),
    ]
    dataset = write_dataset(tmp_path, raw_persons=records)
    fields = {
        field: stats
        for field, *stats in collect_sorted_tuples(
            queries.raw_column_profile(spark, dataset)
        )
    }
    assert len(fields) == 10
    assert fields["address.city"] == [5, 2, 1, 2, 2, 6]
    assert fields["email"] == [5, 1, 1, 2, 3, 19]
    assert fields["phone"] == [5, 5, 0, 0, 0, None]


def test_profile_distinguishes_null_address_from_struct_of_nulls(spark, tmp_path):
    empty_address = landed(1, 1, street=None, city=None, country=None, zipcode=None)
    dataset = write_dataset(
        tmp_path, raw_persons=[empty_address, landed(1, 1, address=None)]
    )
    assert set(
        collect_sorted_tuples(queries.raw_column_profile(spark, dataset), "records")
    ) == {(2,)}


def test_spelling_variants_match_brute_force(spark, data_dir):
    spelling_counts = defaultdict(Counter)
    for row in read_staged_persons(data_dir):
        for field in ("email_provider", "country"):
            if (value := row[field]) is not None:
                spelling_counts[
                    field, unicodedata.normalize("NFC", value.strip().lower())
                ][value] += 1
    expected = []
    for (field, _), spellings in spelling_counts.items():
        preferred, *variants = sorted(
            spellings.items(), key=lambda item: (-item[1], item[0])
        )
        expected += [(field, *variant, *preferred) for variant in variants]
    assert collect_sorted_tuples(queries.spelling_variants(spark, data_dir)) == sorted(
        expected
    )


def test_masking_repair_passes_audit_and_preserves_other_columns(
    spark, workspace, awkward_dir
):
    assert not repair_masking(spark, awkward_dir, workspace).isEmpty()
    repaired = persons_table(workspace).read()
    assert audit_masking(repaired).filter(col("unmasked") > 0).isEmpty()
    unmasked_cols = ("id", "age", "age_group", "email_provider", "country")
    assert collect_sorted_tuples(repaired, *unmasked_cols) == collect_sorted_tuples(
        read_table(spark, awkward_dir, "persons"), *unmasked_cols
    )
    assert repair_masking(spark, awkward_dir, workspace).isEmpty()
