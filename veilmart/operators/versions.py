"""Build SCD Type 2 history from events, even when a single key holds most of them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from veilmart.operators.skew import (
    MAX_PIECES,
    find_hot_keys,
    is_hot,
    shuffle_partitions,
)
from veilmart.storage import materialize


def build_scd2_versions(
    events: DataFrame,
    key: str,
    time_col: str,
    tiebreaker: str,
    state_cols: Sequence[str],
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Return one version for each run of a key's consecutive events with equal ``state_cols``.

    The result has ``key``, ``version`` (1-based), the state columns, ``valid_from``, ``valid_to``
    (null for the current version) and ``records``. The key, time and tiebreaker must be non-null.
    Events that match on all three must be exact duplicates, and are counted once.

    A regular key is processed in a single task. Hot keys are range-partitioned into evenly sized
    slices; runs are computed per slice and then merged across slice boundaries. Detecting hot
    keys takes an extra scan of the events, so pass ``hot`` if they are known.
    """
    events = events.select(
        key, time_col, tiebreaker, struct(*state_cols).alias("state")
    )
    hot = find_hot_keys(events, [key]) if hot is None else hot
    is_hot_key = is_hot([key], hot)
    regular = (
        events.filter(~is_hot_key)
        .repartition(key)
        .distinct()
        .withColumn("slice", lit(0))
    )
    runs = _runs_within_slices(regular, key, time_col, tiebreaker)
    versions = runs.withColumnRenamed("run", "version").drop("slice")
    if hot:
        sliced = _partition_into_slices(
            events.filter(is_hot_key).distinct(), key, time_col, tiebreaker
        )
        # Spark resamples range boundaries on every action, so materialize to keep them stable.
        runs = materialize(
            _runs_within_slices(sliced, key, time_col, tiebreaker), "runs"
        )
        versions = versions.unionByName(_merge_runs_across_slices(runs, key))
    return versions.select(
        key, "version", "state.*", "valid_from", "valid_to", "records"
    )


def _partition_into_slices(events: DataFrame, *order_by: str) -> DataFrame:
    num_slices = min(shuffle_partitions(events), MAX_PIECES)
    partitioned = events.repartitionByRange(num_slices, *order_by).withColumn(
        "slice", spark_partition_id()
    )
    # Otherwise the windows would hash-partition the slices, assigning several to some tasks.
    return partitioned.repartitionById(num_slices, "slice")


def _runs_within_slices(
    sliced: DataFrame, key: str, time_col: str, tiebreaker: str
) -> DataFrame:
    window = Window.partitionBy(key, "slice").orderBy(time_col, tiebreaker)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = sliced.withColumns(
        {
            "place": row_number().over(window),
            "end": count("*").over(unbounded_window) + 1,
            "changed": ~col("state").eqNullSafe(lag("state").over(window)),
        }
    ).filter("changed")
    return run_starts.select(
        key,
        "slice",
        "state",
        row_number().over(window).cast("long").alias("run"),
        col(time_col).alias("valid_from"),
        lead(time_col).over(window).alias("valid_to"),
        (coalesce(lead("place").over(window), "end") - col("place")).alias("records"),
    )


def _merge_runs_across_slices(runs: DataFrame, key: str) -> DataFrame:
    """Assign sequential versions per key and merge runs that span a slice boundary."""
    at_boundary = (col("run") == 1) | isnull("valid_to")
    # Slices are ranges, so there are fewer boundaries than hot keys plus slices: 2 * MAX_PIECES.
    boundaries = broadcast(_slice_boundaries(runs.filter(at_boundary), key))
    numbered = runs.join(boundaries, [key, "slice"]).select(
        key,
        (col("run") + col("offset")).alias("version"),
        "state",
        "valid_from",
        coalesce("valid_to", "next_from").alias("valid_to"),
        "records",
        "slice",
        at_boundary.alias("at_seam"),
    )
    merged = (
        numbered.filter("at_seam")
        .groupBy(key, "version", "state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "slice").alias("valid_to"),
            F.sum("records").alias("records"),
        )
    )
    return numbered.filter(~col("at_seam")).drop("slice", "at_seam").unionByName(merged)


def _slice_boundaries(boundary_runs: DataFrame, key: str) -> DataFrame:
    """Return the version offset and the next slice's start time for each key and slice."""
    slices = boundary_runs.groupBy(key, "slice").agg(
        min_by("state", "run").alias("first_state"),
        max_by("state", "run").alias("last_state"),
        F.min("valid_from").alias("first_from"),
        F.max("run").alias("runs"),
    )
    window = Window.partitionBy(key).orderBy("slice")
    continues_run = (
        col("first_state").eqNullSafe(lag("last_state").over(window)).cast("int")
    )
    slices = slices.withColumn("new_runs", col("runs") - continues_run)
    return slices.select(
        key,
        "slice",
        (F.sum("new_runs").over(window) - col("runs")).alias("offset"),
        lead("first_from").over(window).alias("next_from"),
    )
