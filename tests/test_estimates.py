"""Test approximate queries and sampling against exact results computed in plain Python."""

import math
from collections import Counter, defaultdict

import pytest

from tests.compare import (
    read_input_rows,
    extract_provider,
    read_staged_persons,
    collect_sorted_tuples,
)
from veilmart.estimates import queries
from veilmart.estimates.distributions import find_frequent_providers
from veilmart.estimates.sampling import stratified_sample
from veilmart.functions.sql import EXAMPLE_SETTINGS
from veilmart.models.staging import stage
from veilmart.sources.dataset import read_table


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_distinct_counts_per_field(spark, data_dir):
    rows = read_input_rows(data_dir, "raw_persons")
    values_by_field = {
        name: [row[name] for row in rows] for name in ("id", "email", "phone")
    }
    values_by_field["email_provider"] = [extract_provider(row["email"]) for row in rows]
    values_by_field["country"] = [
        row["address"] and row["address"]["country"] for row in rows
    ]
    result = collect_sorted_tuples(queries.approx_uniqueness(spark, data_dir))
    assert [row[0] for row in result] == sorted(values_by_field)
    for field, non_null_count, distinct_count, uniqueness in result:
        non_null_values = [
            value for value in values_by_field[field] if value is not None
        ]
        assert distinct_count <= non_null_count == len(non_null_values)
        assert distinct_count == about(len(set(non_null_values)))
        assert uniqueness == distinct_count / max(non_null_count, 1)


def test_distinct_ids_per_day_month_and_overall(spark, data_dir):
    ids_by_period = defaultdict(list, {("all", None): []})
    for row in read_input_rows(data_dir, "raw_persons"):
        day = row["fetched_at"].date()
        if row["id"] is not None:
            for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
                ids_by_period[period].append(row["id"])
    result = collect_sorted_tuples(queries.approx_distinct_ids_rollup(spark, data_dir))
    assert len(result) == len(ids_by_period)
    assert {row[:2]: row[2:] for row in result} == {
        period: (len(ids), about(len(set(ids))))
        for period, ids in ids_by_period.items()
    }


def assert_frequent_providers(result, provider_counts):
    total = provider_counts.total()
    reported = {provider for provider, _, _ in result}
    assert {
        provider for provider, count in provider_counts.items() if count >= total / 200
    } <= reported
    for provider, estimate, total_users in result:
        assert total_users == total
        assert provider_counts[provider] >= total / 400
        assert abs(estimate - provider_counts[provider]) <= math.ceil(total / 400)


def test_frequent_providers(spark, data_dir):
    providers = [row["email_provider"] for row in read_input_rows(data_dir, "persons")]
    provider_counts = Counter(provider for provider in providers if provider)
    assert_frequent_providers(
        collect_sorted_tuples(queries.approx_frequent_providers(spark, data_dir)),
        provider_counts,
    )


def test_finds_provider_at_frequency_threshold_in_long_tail(spark):
    provider_expr = "CASE WHEN id % 200 = 0 THEN 'at' WHEN id % 600 = 1 THEN 'below' ELSE string(id) END"
    persons = spark.range(120_000, numPartitions=7).selectExpr(
        f"{provider_expr} AS email_provider"
    )
    provider_counts = Counter(persons.toArrow()["email_provider"].to_pylist())
    assert_frequent_providers(
        collect_sorted_tuples(find_frequent_providers(persons)), provider_counts
    )


def test_key_precheck_has_no_false_negatives(spark, data_dir):
    stored_ids = {row["id"] for row in read_input_rows(data_dir, "persons")}
    incoming_ids = {row["id"] for row in read_input_rows(data_dir, "raw_persons")} - {
        None
    }
    result = collect_sorted_tuples(queries.approx_key_precheck(spark, data_dir))
    assert [id for id, _ in result] == sorted(incoming_ids)
    candidate_ids = {id for id, maybe_stored in result if maybe_stored}
    assert incoming_ids & stored_ids <= candidate_ids
    assert len(candidate_ids - stored_ids) <= 0.02 * len(incoming_ids - stored_ids) + 5


def test_sample_contains_ten_percent_of_each_stratum(spark, data_dir):
    staged_by_id = {
        row.id: row
        for row in stage(read_table(spark, data_dir, "persons"), "id").collect()
    }
    stratum_sizes = Counter(
        (row.country, row.age_group) for row in staged_by_id.values()
    )
    quotas = {stratum: math.ceil(size / 10) for stratum, size in stratum_sizes.items()}
    sample = queries.stratified_person_sample(spark, data_dir).collect()
    assert Counter((row.country, row.age_group) for row in sample) == quotas
    assert len({row.id for row in sample}) == len(sample)
    for row in sample:
        assert staged_by_id[row.id] == (
            row.id,
            row.age_group,
            row.email_provider,
            row.country,
        )
        assert (
            row.weight
            == stratum_sizes[row.country, row.age_group]
            / quotas[row.country, row.age_group]
        )


def test_sample_is_unbiased_and_deterministic_per_seed(spark, example_dir):
    staged_df = stage(read_table(spark, example_dir, "persons"), "id")
    sample = collect_sorted_tuples(stratified_sample(staged_df))
    assert sample == collect_sorted_tuples(stratified_sample(staged_df.repartition(7)))
    assert sample != collect_sorted_tuples(stratified_sample(staged_df, seed=1))
    provider = EXAMPLE_SETTINGS.provider
    uses_provider = [
        row["email_provider"] == provider for row in read_staged_persons(example_dir)
    ]
    weighted_count = sum(
        weight for *_, email_provider, weight in sample if email_provider == provider
    )
    assert abs(weighted_count - sum(uses_provider)) / len(
        uses_provider
    ) <= 2.5 / math.sqrt(len(sample))
