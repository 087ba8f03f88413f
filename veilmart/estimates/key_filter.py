"""A persisted Bloom filter of stored ids that limits exact key checks to possible matches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from veilmart.operators.bloom import build_filter, probe_filter, required_word_count
from veilmart.storage import Workspace


def write_key_filter(workspace: Workspace, persons: DataFrame) -> None:
    """Overwrite the ``key_filter`` table. Each row stores the filter's word count in ``words``."""
    num_words = required_word_count(persons.count())
    bloom_filter = build_filter(persons, "id", num_words).sortWithinPartitions("word")
    workspace.table("key_filter").replace(
        bloom_filter.withColumn("words", lit(num_words).cast("long"))
    )


def probe_key_filter(workspace: Workspace, records: DataFrame) -> DataFrame:
    """Flag each distinct id with ``maybe_stored`` using only the filter (no false negatives)."""
    bloom_filter = workspace.table("key_filter").read()
    (num_words,) = bloom_filter.select("words").first() or (required_word_count(0),)
    ids = records.filter(isnotnull("id")).select("id").distinct()
    return probe_filter(
        ids, "id", bloom_filter.drop("words"), num_words, "maybe_stored"
    )
