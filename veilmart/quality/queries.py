"""Data test and quality metric queries over a dataset directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from veilmart.functions.ages import BUCKET_LABELS
from veilmart.functions.formats import is_age_label
from veilmart.functions.numbers import score_text
from veilmart.models.staging import STAGED_FIELDS, stage
from veilmart.operators.reshape import value_counts
from veilmart.quality import data_tests, deliveries, inputs, profile, spellings
from veilmart.sources.dataset import read_table
from veilmart.storage import Workspace


def check_input_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a dataset's keys, duplicate consistency and referential integrity.

    Run this on a new dataset before relying on other results. Returns one row per table and test.
    """
    tables = {
        name: read_table(spark, data_dir, name) for name in inputs.TABLE_CONSTRAINTS
    }
    return inputs.check_tables(tables)


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four staging data tests; ``gate_open`` indicates whether reporting can proceed.

    Pass the result to ``data_tests.require_tests_passed`` to raise an error on failure.
    """
    return data_tests.run_tests(stage(read_table(spark, data_dir, "persons")))


def failing_test_rows(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the persons that fail a data test to a table, overwriting the previous run's output.

    Writes one row per staged person and null column so that the records can be fixed.
    """
    workspace = workspace or Workspace.fresh(spark, "tests")
    staged_df = stage(read_table(spark, data_dir, "persons"), "id", "age")
    failing_df = data_tests.failing_rows(staged_df).select("id", "column_name", "age")
    return workspace.table("failing_rows").replace(failing_df)


def accepted_values_check(
    spark: SparkSession,
    data_dir: str,
    column: str = "age_group",
    accepted_values: Sequence[str] = BUCKET_LABELS,
) -> DataFrame:
    """Find stored age labels that are not staging buckets and flag whether they are well-formed.

    Returns one row per rejected value across persons of all ages; an empty result means the test
    passes. Nulls are handled by the not-null test.
    """
    test = data_tests.AcceptedValues(column, tuple(accepted_values))
    rejected_df = data_tests.rejected_values(
        read_table(spark, data_dir, "persons"), test
    )
    return rejected_df.withColumn("well_formed", is_age_label(col("value")))


def staging_boundary_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bucket that staging gives every stored age. Fails if ages 20 and 21 are misplaced.

    One row per age, with how many of its persons are stored and how many staged.
    """
    data_tests.require_bucket_boundary(spark)
    return data_tests.buckets_by_age(read_table(spark, data_dir, "persons"))


def quality_field_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality dashboard's detail table, with three scores per staging field.

    Completeness is the fraction of non-null values, and uniqueness is the fraction of those that
    are distinct. Format validity is only a flag, set if at least one value is well-formed.
    """
    return profile.field_metrics(_dashboard_profile(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality dashboard's summary: record counts and the overall score.

    The score is the mean of the nine field scores and the masking score, which is assumed to be 1.
    Every staged record counts as valid.
    """
    formatted_score = score_text(col("overall_score")).alias("shown")
    return _dashboard_profile(spark, data_dir).select(
        "total_records",
        "valid_records",
        "pii_masking",
        "overall_score",
        formatted_score,
    )


def quality_profile_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality summary with validity, valid records and masking computed from the data.

    Unlike the dashboard score, this score drops as more values are malformed or unmasked.
    """
    return profile.measured_profile(read_table(spark, data_dir, "persons"))


def invalid_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the staged providers and countries that fail format validation.

    Returns one row per field and value, with the ``reason``, the person count and a sample id.
    """
    return profile.invalid_values(stage(read_table(spark, data_dir, "persons"), "id"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of staged providers and countries that the marts fail to match.

    The marts use exact string matching, so ``germany`` is not counted under ``Germany``. Returns
    one row per variant, with the most frequent spelling.
    """
    staged_df = stage(read_table(spark, data_dir, "persons"))
    return spellings.find_spelling_variants(staged_df, ["email_provider", "country"])


def quality_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the completeness, validity and uniqueness of each raw load.

    Returns one row per load, covering persons of all ages, so that bad data can be traced to the
    load that introduced it.
    """
    return deliveries.score_loads(read_table(spark, data_dir, "raw_persons"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each text field of the raw records without exposing any values.

    The profile is safe to share even though it is computed before masking. A high ``top_count``
    suggests a placeholder value, and a high ``max_length`` suggests text in the wrong field.
    """
    return deliveries.profile_columns(read_table(spark, data_dir, "raw_persons"))


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the provider, country and gender distributions.

    ``distance`` ranges from 0 (identical distributions) to 1 (no values in common). A month is
    included only if the previous calendar month also has records.
    """
    return deliveries.monthly_drift(read_table(spark, data_dir, "raw_persons"))


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late records arrive, which shows how long daily metrics may still change.

    Returns one row per delay in whole days, with its record and load counts.
    """
    return deliveries.delay_histogram(read_table(spark, data_dir, "raw_persons"))


def _dashboard_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    staged_df = stage(read_table(spark, data_dir, "persons"))
    return profile.dashboard_profile(value_counts(staged_df, STAGED_FIELDS))
