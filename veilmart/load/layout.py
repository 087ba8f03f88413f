"""Partition and sort the persons table for lookups by country, then by provider and age group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, pmod, xxhash64

from veilmart.sources.schemas import INT, PERSONS, struct
from veilmart.storage import Table, Workspace

# Partition by a hash of the country. Using the raw value would conflate null with '', parse '049'
# as a number, merge case variants on some file systems, and add a partition for every misspelling.
NUM_COUNTRY_PARTITIONS = 32


def publish_by_country(workspace: Workspace, persons: DataFrame) -> DataFrame:
    """Overwrite the ``persons_by_country`` table and return its rows, read back from storage.

    The range partitioning key ends with the id, which spreads even the largest country evenly over
    tasks. Files are sorted, so lookups can use Parquet statistics to skip most of a partition.
    """
    sort_cols = ["folder", "country", "email_provider", "age_group", "id"]
    with_partition = persons.withColumn("folder", _country_partition(col("country")))
    sorted_persons = with_partition.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols[:-1]
    )
    return (
        _persons_by_country_table(workspace)
        .replace(sorted_persons, partition_by=["folder"])
        .drop("folder")
    )


def read_country(workspace: Workspace, country: str | None) -> DataFrame:
    """Read the published persons for one country, scanning only its partition."""
    country_lit = lit(country).cast("string")
    partition_df = (
        _persons_by_country_table(workspace)
        .read()
        .filter(col("folder") == _country_partition(country_lit))
    )
    return partition_df.filter(col("country").eqNullSafe(country_lit)).drop("folder")


def summarize_by_country(persons: DataFrame) -> DataFrame:
    """Compute per-country statistics for reconciling two copies of the table."""
    return persons.groupBy("country").agg(
        count("*").alias("persons"),
        count_distinct("email_provider").alias("providers"),
        count_distinct("age_group").alias("age_groups"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def _persons_by_country_table(workspace: Workspace) -> Table:
    return workspace.table("persons_by_country", struct(PERSONS, folder=INT))


def _country_partition(country: Column) -> Column:
    return pmod(xxhash64(country), lit(NUM_COUNTRY_PARTITIONS)).cast("int")
