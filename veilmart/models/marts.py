"""The three marts: a provider's share in one country and among seniors, and its top countries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from veilmart.functions.ages import AGE_BUCKETS, SENIOR_BUCKET
from veilmart.functions.numbers import sum_or_zero
from veilmart.models.staging import stage, usage_by, uses_provider, with_percentage
from veilmart.operators.ranking import collect_top_n, filter_top_ranks
from veilmart.settings import Settings

TOP_RANKS = 3


@dataclass(frozen=True)
class Marts:
    """The marts for one staging model, backed by three aggregate DataFrames."""

    by_country: DataFrame
    seniors: DataFrame
    users_by_country: DataFrame
    settings: Settings
    scope: Sequence[str] = ()

    @classmethod
    def of_persons(
        cls, persons: DataFrame, settings: Settings, scope: Sequence[str] = ()
    ) -> Marts:
        """Build the marts from persons, filtering each separately to allow predicate pushdown."""
        is_senior = col("age") >= AGE_BUCKETS[-1][0]
        staged = stage(persons, *scope)
        seniors = stage(persons.filter(is_senior), *scope)
        grouped_users = staged.filter(uses_provider(settings)).groupBy(
            *scope, "country"
        )
        return cls(
            usage_by(staged, settings, *scope, "country"),
            usage_by(seniors, settings, *scope, "age_group"),
            grouped_users.agg(count("*").alias("gmail_users")),
            settings,
            scope,
        )

    @classmethod
    def of_census(
        cls, value_counts: DataFrame, settings: Settings, scope: Sequence[str] = ()
    ) -> Marts:
        """Build the marts from precomputed value counts of the staged rows."""

        def get_usage(field: str) -> DataFrame:
            renames = {"value": field, "records": "total_users"}
            return (
                value_counts.filter(col("field") == field)
                .drop("field")
                .withColumnsRenamed(renames)
            )

        seniors = get_usage("age_group").filter(col("age_group") == SENIOR_BUCKET)
        users_by_country = (
            get_usage("country").filter(col("gmail_users") > 0).drop("total_users")
        )
        return cls(get_usage("country"), seniors, users_by_country, settings, scope)

    def email_usage(self) -> DataFrame:
        """Return the provider's share in the configured country; always one row if unscoped."""
        country = self.settings.country
        sum_exprs = [
            sum_or_zero(col(name)).alias(name)
            for name in ("gmail_users", "total_users")
        ]
        usage = (
            self.by_country.filter(col("country") == country)
            .groupBy(*self.scope)
            .agg(*sum_exprs)
        )
        return with_percentage(
            usage.select(
                *self.scope, lit(country).alias("country"), "gmail_users", "total_users"
            )
        )

    def age_groups(self) -> DataFrame:
        """Return the provider's share in the oldest age bucket, or no rows if it is empty."""
        return with_percentage(self.seniors).withColumnRenamed(
            "total_users", "total_seniors"
        )

    def location(self) -> DataFrame:
        """Return the top-ranked countries by the provider's user count, including ties."""
        return top_countries(self.users_by_country, self.scope)

    def location_head(self) -> DataFrame:
        """Return the first ``TOP_RANKS`` rows of the location mart as the array column ``top``.

        The first N countries always fall within the top N ranks, so no rank has to be computed.
        """
        return collect_top_n(
            self.users_by_country, "country", "gmail_users", TOP_RANKS, self.scope
        )


def top_countries(by_country: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the top countries by dense ``rank`` of provider users, excluding those with none."""
    return filter_top_ranks(
        by_country.filter(col("gmail_users") > 0), "gmail_users", TOP_RANKS, scope
    )
