"""Approximate queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from veilmart.estimates import distinct, distributions
from veilmart.estimates.key_filter import probe_key_filter, write_key_filter
from veilmart.estimates.sampling import stratified_sample
from veilmart.models.staging import stage
from veilmart.sources.dataset import read_table
from veilmart.storage import Workspace


def approx_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uniqueness of landed fields, avoiding the shuffle of exact distinct counts.

    Returns one row per field. ``non_null`` is exact, and the estimate is usually within 2%.
    """
    return distinct.estimate_field_uniqueness(
        read_table(spark, data_dir, "raw_persons")
    )


def approx_distinct_ids_rollup(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Estimate distinct persons fetched per day, per month and overall from stored daily sketches.

    An id seen on several days counts once in its month, so distinct counts are not additive.
    ``row_count`` is exact, and the estimate is usually within 2%.
    """
    workspace = workspace or Workspace.fresh(spark, "sketches")
    sketches = distinct.daily_id_sketches(read_table(spark, data_dir, "raw_persons"))
    stored_sketches = workspace.table("daily_id_sketches").replace(sketches)
    return distinct.estimate_distinct_ids_by_period(stored_sketches)


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age quantiles per country to help evaluate the age limits and buckets.

    Returns one row per country, covering all persons with a non-null age, staged or not.
    """
    return distributions.compute_age_quantiles(read_table(spark, data_dir, "persons"))


def approx_frequent_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequent email providers in a long-tailed distribution using bounded memory.

    Frequent means at least one in 200 persons who have a provider. There are no false negatives.
    """
    return distributions.find_frequent_providers(read_table(spark, data_dir, "persons"))


def approx_key_precheck(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Check landed ids against a Bloom filter of the stored ids.

    Returns one row per incoming id. If ``maybe_stored`` is false the id is definitely new, so only
    the rest need an exact check. The filter uses 14 bits per stored id.
    """
    workspace = workspace or Workspace.fresh(spark, "precheck")
    write_key_filter(workspace, read_table(spark, data_dir, "persons"))
    return probe_key_filter(workspace, read_table(spark, data_dir, "raw_persons"))


def stratified_person_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a weighted 10% sample of staged persons, stratified by country and age bucket.

    The sample speeds up dashboards while still covering the smallest groups. Sum ``weight``
    instead of counting rows. Sampling is deterministic for a given ``seed``.
    """
    return stratified_sample(
        stage(read_table(spark, data_dir, "persons"), "id"), seed=seed
    )
