"""Corpus helpers for reading tables, building row keys, assigning holdout folds and sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from veilmart.sources.dataset import table_location

# Composite key (id, text hash) that distinguishes documents even when ids are null or reused.
ROW_KEY = ("doc", "tag")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings``, ``pages``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(table_location(data_dir, name))


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` only if there are fewer partitions than the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def text_bytes(text: Column | str = "text") -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(text.cast("binary"), lit(b""))


def valid_text_bytes(text: Column | str = "text") -> Column:
    """Like ``text_bytes``, but replace invalid UTF-8 with U+FFFD so it can be decoded safely."""
    return text_bytes(make_valid_utf8(text))


def build_row_key() -> list[Column]:
    """Build the ``ROW_KEY`` columns from ``doc_id`` and ``text``. The key is never null."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(0))
    return [doc_id.alias("doc"), xxhash64("text").alias("tag")]


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join documents to findings on ``ROW_KEY``, nesting each document in a ``row`` struct."""
    keyed = docs.select(struct("*").alias("row"), *build_row_key())
    return keyed.join(findings, list(ROW_KEY), "left").drop(*ROW_KEY)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``, by the CRC32 of its id. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``key``, independently of partitioning."""
    sample_hash = pmod(xxhash64(key, lit("sample")), lit(2**52))
    # Filter first so that each task does not emit a full-size sample of its own.
    candidates = df.filter(
        sample_hash < min(1.0, 1.2 * max_rows / max(total_rows, 1)) * 2**52
    )
    return candidates.orderBy(sample_hash).limit(max_rows)
