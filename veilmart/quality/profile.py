"""Completeness, uniqueness and format validity of the staging fields, and their overall score.

Dashboard scoring is lenient: a field is valid if at least one value is well-formed, and all records
are assumed to be valid and fully masked. ``measured_profile`` computes all three from the data.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, when

from veilmart.functions.ages import age_bucket, is_staged_age
from veilmart.functions.formats import FORMAT_RULES, is_valid_record
from veilmart.functions.masks import is_fully_masked
from veilmart.functions.numbers import share, sum_or_zero
from veilmart.models.staging import STAGED_FIELDS
from veilmart.operators.reshape import any_of, explode_rows, value_counts

MEASURES = ("completeness", "uniqueness", "validity")
SCORE_COLUMNS = tuple(
    f"{field}_{measure}" for field in FORMAT_RULES for measure in MEASURES
)


def dashboard_profile(
    value_counts_df: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per scope with record counts, ``SCORE_COLUMNS``, masking and overall score."""
    scores = _score_columns(lenient=True) | {"pii_masking": lit(1.0)}
    counts_df = value_counts_df.groupBy(*scope).agg(*_field_counts(col("records")))
    return counts_df.select(
        *scope,
        "total_records",
        col("total_records").alias("valid_records"),
        *[score.alias(name) for name, score in scores.items()],
        _mean(scores.values()).alias("overall_score"),
    )


def field_metrics(profile_df: DataFrame) -> DataFrame:
    """Unpivot a ``dashboard_profile`` into the detail table: one row per field in display order."""
    rows = [
        {"field": field, "position": position}
        | {measure: col(f"{field}_{measure}") for measure in MEASURES}
        for position, field in enumerate(FORMAT_RULES, start=1)
    ]
    return profile_df.select(explode_rows(rows)).withColumnRenamed(
        "validity", "format_validity"
    )


def measured_profile(persons_df: DataFrame) -> DataFrame:
    """Return one row with measured validity ratios, valid record count and masking coverage.

    Masking covers all persons; the other metrics cover only staged ones. To scan the table once,
    rows excluded from staging are kept with their values set to null.
    """
    is_staged = is_staged_age(col("age"))
    flagged_df = persons_df.select(
        age_bucket(col("age")).alias("age_group"),
        *[
            when(is_staged, col(name)).alias(name)
            for name in ("email_provider", "country")
        ],
        is_staged.alias("staged"),
        (is_staged & is_valid_record()).alias("valid"),
        is_fully_masked().alias("masked"),
    )
    flag_counts = [count_if(flag).alias(flag) for flag in ("staged", "valid", "masked")]
    counts_df = value_counts(flagged_df, STAGED_FIELDS, (), *flag_counts).agg(
        *_field_counts(col("staged")),
        _total_count(col("valid")).alias("valid_records"),
        share(_total_count(col("masked")), _total_count(col("records"))).alias(
            "masking"
        ),
    )
    scores = _score_columns(lenient=False)
    return counts_df.select(
        "total_records",
        "valid_records",
        scores["email_provider_validity"].alias("provider_validity"),
        scores["country_validity"].alias("country_validity"),
        col("masking").alias("pii_masking"),
        _mean([*scores.values(), col("masking")]).alias("overall_score"),
    )


def invalid_values(staged_df: DataFrame) -> DataFrame:
    """Return providers and countries that fail format validation. The input must include ``id``."""
    value = col("value")
    reason = (
        when(value.isNull(), "null")
        .when(value == "", "empty")
        .when(col("field") == "country", "digits")
        .otherwise("pattern")
    )
    invalid = staged_df.filter(~is_valid_record())
    counts = value_counts(
        invalid, ["email_provider", "country"], (), F.min("id").alias("first_id")
    )
    return counts.filter(~_is_well_formed()).select(
        "field", "value", reason.alias("reason"), "records", "first_id"
    )


def _is_well_formed() -> Column:
    rules = FORMAT_RULES.items()
    return any_of((col("field") == field) & rule(col("value")) for field, rule in rules)


def _total_count(count: Column) -> Column:
    """Sum ``count`` over a single field, since each field's value counts cover every row once."""
    return sum_or_zero(when(col("field") == STAGED_FIELDS[0], count))


def _field_counts(count: Column) -> list[Column]:
    """Build aggregates over value counts, so each format rule runs once per distinct value."""
    aggregates = [_total_count(count).alias("total_records")]
    for field, rule in FORMAT_RULES.items():
        has_value = (col("field") == field) & isnotnull("value")
        aggregates += [
            sum_or_zero(when(has_value, count)).alias(f"{field}_filled"),
            count_if(has_value).alias(f"{field}_distinct"),
            sum_or_zero(when(has_value & rule(col("value")), count)).alias(
                f"{field}_valid"
            ),
        ]
    return aggregates


def _score_columns(lenient: bool) -> dict[str, Column]:
    total, scores = col("total_records"), {}
    for field in FORMAT_RULES:
        non_null = col(f"{field}_filled")
        valid = col(f"{field}_valid")
        scores[f"{field}_completeness"] = share(non_null, total)
        scores[f"{field}_uniqueness"] = share(col(f"{field}_distinct"), non_null)
        scores[f"{field}_validity"] = (
            (valid > 0).cast("double") if lenient else share(valid, total)
        )
    return scores


def _mean(scores: Iterable[Column]) -> Column:
    scores = list(scores)
    return sum(scores) / len(scores)
