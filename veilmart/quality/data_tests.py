"""Declarative column-level data tests and the quality gate that runs before reporting."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from veilmart.errors import DataTestError
from veilmart.functions.ages import BUCKET_LABELS
from veilmart.functions.numbers import sum_or_zero
from veilmart.models.staging import stage
from veilmart.operators.reshape import (
    any_of,
    explode_rows,
    combine_on_keys,
    value_counts,
)


@dataclass(frozen=True)
class NotNull:
    """Test that counts one failure per row where the column is null. Empty strings pass."""

    column: str
    name: ClassVar[str] = "not_null"
    counts_rows: ClassVar[bool] = True

    def rejects(self, value: Column) -> Column:
        """Return whether the value fails the test."""
        return value.isNull()


@dataclass(frozen=True)
class AcceptedValues:
    """Test that counts one failure per distinct value not in ``values``. Nulls pass."""

    column: str
    values: tuple[str, ...]
    name: ClassVar[str] = "accepted_values"
    counts_rows: ClassVar[bool] = False

    def rejects(self, value: Column) -> Column:
        """Return whether the value, cast to string, fails the test."""
        return value.isNotNull() & ~value.cast("string").isin(*self.values)


DataTest = NotNull | AcceptedValues

STAGING_TESTS = (
    NotNull("email_provider"),
    NotNull("age_group"),
    NotNull("country"),
    AcceptedValues("age_group", BUCKET_LABELS),
)

# Expected buckets for the ages on either side of the first bucket boundary.
BOUNDARY_CASES = {20: "[18-20]", 21: "[21-30]"}


def run_tests(df: DataFrame, tests: Sequence[DataTest] = STAGING_TESTS) -> DataFrame:
    """Run all tests in a single pass, aggregating only failing rows. See ``evaluate_tests``."""
    failing_df = df.filter(any_of(test.rejects(col(test.column)) for test in tests))
    columns = sorted({test.column for test in tests})
    return evaluate_tests(value_counts(failing_df.select(columns), columns), tests)


def evaluate_tests(
    counts_df: DataFrame,
    tests: Sequence[DataTest] = STAGING_TESTS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return one row per test from value counts; ``gate_open`` is true if all tests passed."""
    tests_by_alias = {f"test_{index}": test for index, test in enumerate(tests)}
    failures_df = counts_df.groupBy(*scope).agg(
        *[_count_failures(test).alias(alias) for alias, test in tests_by_alias.items()]
    )
    all_passed = ~any_of(col(alias) > 0 for alias in tests_by_alias)
    result_rows = [
        {
            "test_name": test.name,
            "column_name": test.column,
            "failures": col(alias),
            "passed": col(alias) == 0,
            "gate_open": all_passed,
        }
        for alias, test in tests_by_alias.items()
    ]
    return failures_df.select(*scope, explode_rows(result_rows))


def require_tests_passed(results_df: DataFrame) -> None:
    """Raise ``DataTestError`` listing any failed tests in one model's ``evaluate_tests`` output."""
    failed_tests = results_df.filter(~col("passed")).collect()
    if failed_tests:
        messages = (
            f"{row.test_name}({row.column_name}): {row.failures}"
            for row in failed_tests
        )
        raise DataTestError(f"data tests failed: {', '.join(messages)}")


def failing_rows(df: DataFrame, tests: Sequence[DataTest] = STAGING_TESTS) -> DataFrame:
    """Return each row once per test it fails, tagged with ``test_name`` and ``column_name``."""
    predicates = {test: test.rejects(col(test.column)) for test in tests}
    checks = [
        {"test_name": test.name, "column_name": test.column, "fails": predicate}
        for test, predicate in predicates.items()
    ]
    checked_df = df.filter(any_of(predicates.values())).select(
        "*", explode_rows(checks)
    )
    return checked_df.filter("fails").drop("fails")


def rejected_values(df: DataFrame, test: DataTest) -> DataFrame:
    """Return each distinct ``value`` that fails the test, with its row count in ``records``."""
    value = col(test.column)
    rejected_by_value = df.filter(test.rejects(value)).groupBy(value.alias("value"))
    return rejected_by_value.agg(count("*").alias("records"))


def require_bucket_boundary(spark: SparkSession) -> None:
    """Raise ``DataTestError`` unless staging assigns the boundary ages to the expected buckets."""
    null_str = lit(None).cast("string")
    rows = [
        {"age": age, "email_provider": null_str, "country": null_str}
        for age in BOUNDARY_CASES
    ]
    input_df = spark.range(1, numPartitions=1).select(explode_rows(rows))
    actual = dict(stage(input_df, "age").select("age", "age_group").collect())
    if actual != BOUNDARY_CASES:
        raise DataTestError(f"staging gives {actual}, but must give {BOUNDARY_CASES}")


def buckets_by_age(df: DataFrame) -> DataFrame:
    """Return the stored and staged person counts and the assigned bucket for each age."""
    stored_df = df.groupBy("age").agg(count("*").alias("persons"))
    staged_df = (
        stage(df, "age").groupBy("age", "age_group").agg(count("*").alias("staged"))
    )
    combined_df = combine_on_keys([stored_df, staged_df], ["age"]).fillna(0, ["staged"])
    return combined_df.select("age", "persons", "staged", "age_group")


def _count_failures(test: DataTest) -> Column:
    is_failure = (col("field") == test.column) & test.rejects(col("value"))
    return sum_or_zero(when(is_failure, col("records") if test.counts_rows else 1))
