"""Detect anomalous loads by size, defect rates or email provider distribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    greatest,
    isnull,
    least,
    lit,
    log,
    signum,
    sqrt,
    when,
)

from veilmart.functions.formats import is_country, is_provider
from veilmart.functions.masks import email_provider
from veilmart.load.screening import (
    deduplicate_records,
    load_error_conditions,
    staging_error_conditions,
)
from veilmart.operators.reshape import matching_labels
from veilmart.settings import Settings
from veilmart.storage import materialize

# Flag loads that deviate by at least this many standard deviations.
ANOMALY_THRESHOLD = 3.5
# Track up to this many providers individually, if they appear in at least COMMON_SHARE of loads.
NUM_COMMON_PROVIDERS = 5
COMMON_SHARE = 0.25
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Floor on the log-size standard deviation, so a 25% size difference is always within one sigma.
_MIN_LOG_SIZE_SPREAD = 0.25


def build_defect_checks() -> dict[str, Column]:
    """Build the conditions for the monitored defects. Only high defect rates are anomalous."""
    provider = email_provider(col("email"))
    country = col("address.country")
    return {
        **load_error_conditions(),
        **staging_error_conditions(),
        "null_birthday": isnull("birthday"),
        "bad_provider": provider.isNotNull() & ~is_provider(provider),
        "bad_country": country.isNotNull() & ~is_country(country),
    }


def score_loads(
    records: DataFrame, settings: Settings, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each load's anomaly ``score`` (its largest z-score) and the ``reasons`` to flag it.

    Rates are scored by their likelihood given the load size, so one bad record out of five is
    not flagged. The baseline weights all loads equally regardless of size, and the spread is
    estimated from the interquartile range, which is robust to outliers.
    """
    defect_checks = build_defect_checks()
    provider = email_provider(col("email")).alias("provider")
    flags = [check.alias(name) for name, check in defect_checks.items()]
    provider_stats = deduplicate_records(records, "load_id", provider, *flags).groupBy(
        "load_id", "provider"
    )
    defect_counts = [count_if(name).alias(name) for name in defect_checks]
    provider_stats = materialize(
        provider_stats.agg(F.count("*").alias("records"), *defect_counts), "hosts"
    )

    provider_counts = _count_by_provider(provider_stats, settings)
    rate_features = [*defect_checks, *provider_counts]
    sums = [F.sum(name).alias(name) for name in ("records", *defect_checks)]
    loads = provider_stats.groupBy("load_id").agg(
        *sums, *[count.alias(name) for name, count in provider_counts.items()]
    )
    loads = materialize(loads, "loads")

    load_size = col("records")
    base_rates = loads.agg(
        *[avg(col(name) / load_size) for name in rate_features]
    ).first()
    features = {
        name: _deviance_residual(col(name), load_size, rate)
        for name, rate in zip(rate_features, base_rates)
    }
    features["size"] = log(load_size) / _MIN_LOG_SIZE_SPREAD
    loads = loads.withColumns(features)

    z_scores = {}
    feature_quartiles = loads.approxQuantile(
        list(features), [0.25, 0.5, 0.75], relativeError=1e-4
    )
    for name, quartiles in zip(features, feature_quartiles):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        z_score = (col(name) - median) / max((q3 - q1) / _NORMAL_IQR, 1.0)
        is_one_sided = name in defect_checks or name in ("other_hosts", "top_host")
        z_scores[name] = least(z_score, col(name)) if is_one_sided else F.abs(z_score)
    z_scores["provider_mix"] = greatest(
        *[z_scores.pop(name) for name in provider_counts]
    )
    score = greatest(*z_scores.values())
    reasons = matching_labels(
        {name: value >= threshold for name, value in z_scores.items()}
    )
    return loads.select(
        "load_id",
        "records",
        score.alias("score"),
        (score >= threshold).alias("is_anomalous"),
        reasons.alias("reasons"),
    )


def _count_by_provider(
    provider_stats: DataFrame, settings: Settings
) -> dict[str, Column]:
    """Build per-load record counts for each common provider, plus the sum and max of the rest."""
    provider = col("provider")
    record_count = col("records")
    load_counts = (
        provider_stats.filter(provider != settings.provider).groupBy("provider").count()
    )
    top_providers = load_counts.orderBy(desc("count"), "provider").take(
        NUM_COMMON_PROVIDERS - 1
    )
    min_loads = COMMON_SHARE * provider_stats.select("load_id").distinct().count()
    common_providers = [
        settings.provider,
        *(name for name, load_count in top_providers if load_count >= min_loads),
    ]
    other_count = when(~provider.isin(common_providers), record_count).otherwise(0)
    return {
        f"provider_{index}": F.sum(when(provider == name, record_count).otherwise(0))
        for index, name in enumerate(common_providers)
    } | {"other_hosts": F.sum(other_count), "top_host": F.max(other_count)}


def _deviance_residual(successes: Column, trials: Column, rate: float | None) -> Column:
    """Return the binomial deviance residual, approximately standard normal under ``rate``."""
    if not rate or rate == 1:
        return lit(0.0)

    def deviance_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    deviance = 2 * (
        deviance_term(successes, trials * rate)
        + deviance_term(trials - successes, trials * (1 - rate))
    )
    return signum(successes - trials * rate) * sqrt(F.abs(deviance))
