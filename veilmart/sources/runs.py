"""Validate run options and plan page requests. A run is one execution of the fetch job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    current_timestamp,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from veilmart.errors import InvalidOptionsError
from veilmart.functions.numbers import ceil_div
from veilmart.operators.skew import shuffle_partitions

# The values that the source accepts, and the defaults for unset options.
GENDERS = ("male", "female")
DEFAULT_GENDER = "male"
DEFAULT_BATCH_SIZE = 1000
DEFAULT_TOTAL = 30000

MIN_PAGES_PER_CHUNK = 1024


@dataclass(frozen=True)
class RunOptions:
    """Options for a single run, validated on construction before any Spark work starts."""

    gender: str = DEFAULT_GENDER
    batch_size: int = DEFAULT_BATCH_SIZE
    total: int = DEFAULT_TOTAL

    def __post_init__(self) -> None:
        if self.total < 1:
            raise InvalidOptionsError(f"total must be at least 1, not {self.total}")
        if self.gender not in GENDERS:
            raise InvalidOptionsError(
                f"gender must be one of {GENDERS}, not {self.gender!r}"
            )
        if self.batch_size < 1:
            raise InvalidOptionsError(
                f"batch_size must be at least 1, not {self.batch_size}"
            )

    def as_runs(self, spark: SparkSession, run_id: int) -> DataFrame:
        """Return a single-row runs DataFrame with these options."""
        # Spark would constant-fold a literal id into downstream joins, leaving them no join key.
        return spark.range(1, numPartitions=1).select(
            (col("id") + run_id).alias("run_id"),
            current_timestamp().alias("started_at"),
            lit(self.gender).alias("gender"),
            lit(self.batch_size).cast("int").alias("batch_size"),
            lit(self.total).cast("long").alias("total"),
        )


def validate_options(runs: DataFrame) -> DataFrame:
    """Return each run's effective options, first invalid option (``error``) and ``pages`` count."""
    gender = coalesce("gender", lit(DEFAULT_GENDER))
    batch_size = coalesce("batch_size", lit(DEFAULT_BATCH_SIZE))
    total = coalesce("total", lit(DEFAULT_TOTAL))
    error = (
        when(total < 1, "total")
        .when(~gender.isin(*GENDERS), "gender")
        .when(batch_size < 1, "batch_size")
    )
    return runs.select(
        "run_id",
        gender.alias("gender"),
        batch_size.alias("batch_size"),
        total.alias("total"),
        error.alias("error"),
        when(error.isNull(), ceil_div(total, batch_size)).alias("pages"),
    )


def valid_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that pass validation, with their effective options and ``pages`` count."""
    return validate_options(runs).filter(isnull("error")).drop("error")


def build_page_requests(runs: DataFrame) -> DataFrame:
    """Build one row per page request for each valid run.

    Every page requests a full batch, using its page number as the seed; ``wanted`` is the number of
    records that the run needs from it. Runs are first split into chunks of pages and repartitioned,
    so that no single array or task has to hold a very long run.
    """
    chunk_size = greatest(ceil(sqrt("pages")), lit(MIN_PAGES_PER_CHUNK))
    chunk_starts = sequence(lit(0).cast("long"), col("pages") - 1, col("length"))
    chunks = (
        valid_runs(runs)
        .withColumn("length", chunk_size)
        .withColumn("start", explode(chunk_starts))
        .repartition(shuffle_partitions(runs), "run_id", "start")
    )
    last_page = col("start") + least("length", col("pages") - col("start")) - 1
    remaining_records = col("total") - col("page_no") * col("batch_size")
    return chunks.withColumn("page_no", explode(sequence("start", last_page))).select(
        "run_id",
        "page_no",
        "gender",
        col("batch_size").alias("quantity"),
        col("page_no").alias("request_seed"),
        least("batch_size", remaining_records).cast("int").alias("wanted"),
    )
