"""Dataset readers. A dataset is a directory with a ``<table>.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from veilmart.errors import MissingTableError
from veilmart.sources.schemas import TABLES
from veilmart.storage.files import path_exists

# Approximate micro-batch size limit, for streams that start with a large backlog.
BYTES_PER_BATCH = 256 * 2**30


def table_location(data_dir: str, name: str) -> str:
    """Return the path of a table in a dataset."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return read_location(spark, table_location(data_dir, name), TABLES[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from a dataset."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a dataset table as a file stream with its declared schema."""
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # Spark can only stream a single file through a glob pattern; the braces make the path a glob.
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{name}.parquet}}")


def read_location(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read the Parquet data at ``location`` with the given schema."""
    df = (
        spark.read.schema(schema).parquet(location)
        if path_exists(spark, location)
        else None
    )
    if df is None or not df.inputFiles():
        raise MissingTableError(f"there is no table at {location}; has it been loaded?")
    return df
