"""Detect and remove benchmark contamination in a training corpus.

The corpus is not shuffled. Each task splits its texts into shards of a few megabytes, builds a
word-level FM-index per shard, and searches it for every benchmark window (word n-gram). The
benchmark is broadcast in blocks of bounded size, and each block requires one corpus scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    flatten,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    xxhash64,
)

from veilmart.llm import arrays, spans
from veilmart.llm.corpus import ROW_KEY, build_row_key, text_bytes, join_findings
from veilmart.llm.fm_index import NOTHING, FmIndex
from veilmart.llm.numbering import with_shuffled_offsets
from veilmart.llm.words import NON_ALPHANUMERIC, split_words
from veilmart.storage import leaves_only_result, materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2 * 2**20
# Target size of a benchmark block. A block may exceed it by less than one item.
BLOCK_BYTES = 8 * 2**20

_ITEM_OVERHEAD = 16
_END_OF_TEXT, _FIRST_WORD = 1, 2
_MATCHES_SCHEMA = (
    f"struct<n_words: long, word_spans: {spans.SPANS_SCHEMA}, spans: {spans.SPANS_SCHEMA},"
    " item_ids: array<string>>"
)


@dataclass(frozen=True)
class _WindowIndex:
    """Distinct word windows of benchmark items, one per row, encoded as ``vocabulary`` indices.

    Window ``i`` occurs in the ``item_ids`` at indices ``items[bounds[i]:bounds[i + 1]]``.
    """

    vocabulary: pa.Array
    phrases: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, width: int) -> _WindowIndex:
        words = split_words(
            items["data"].combine_chunks(), NON_ALPHANUMERIC, lower=True
        )
        window_counts = np.maximum(words.counts - width + 1, words.counts > 0)
        item_idx = arrays.lengths_to_segment_ids(window_counts)
        starts = arrays.ranges(words.bounds[:-1], window_counts)
        stops = words.bounds[item_idx + 1]
        columns = [
            np.where(
                starts + offset < stops,
                words.ids.take(starts + offset, mode="clip"),
                NOTHING,
            )
            for offset in range(width)
        ]
        phrases, window_idx = np.unique(
            np.column_stack(columns), axis=0, return_inverse=True
        )
        bounds = arrays.lengths_to_offsets(np.bincount(window_idx))
        item_ids = items["item_id"].combine_chunks()
        return cls(
            words.vocabulary,
            phrases,
            bounds,
            item_idx[np.argsort(window_idx)],
            item_ids,
        )

    def hits_in(self, shard: pa.Array) -> pa.Array:
        """Return the word count, matched spans and matching item ids for each text in a shard."""
        words = split_words(shard, NON_ALPHANUMERIC, lower=True)
        index = FmIndex(
            np.insert(words.ids + _FIRST_WORD, words.bounds[1:], _END_OF_TEXT)
        )
        window_idx, positions = index.find(self._in_symbols_of(words.vocabulary))

        order = np.argsort(positions)
        window_idx = window_idx[order]
        positions = positions[order]
        text_idx = (
            np.searchsorted(
                words.bounds + np.arange(len(shard) + 1), positions, "right"
            )
            - 1
        )
        starts = positions - text_idx
        stops = np.maximum.accumulate(
            starts + (self.phrases[window_idx] != NOTHING).sum(axis=1)
        )
        is_start = arrays.mark_run_starts(text_idx) | (starts > np.roll(stops, 1))
        span_rows = text_idx[is_start]
        starts = starts[is_start]
        stops = stops[np.roll(is_start, -1)]

        def to_relative_spans(
            offsets: np.ndarray, begins: np.ndarray, ends: np.ndarray
        ) -> pa.Array:
            start, stop = (
                (pos - offsets[span_rows]).astype(np.int32) for pos in (begins, ends)
            )
            return arrays.to_list_array(
                arrays.to_struct_array(start=start, stop=stop), span_rows, len(shard)
            )

        return arrays.to_struct_array(
            n_words=words.counts,
            word_spans=to_relative_spans(words.bounds, starts, stops),
            spans=to_relative_spans(
                words.text_starts, words.starts[starts], words.stops[stops - 1]
            ),
            item_ids=self._items_of(text_idx, window_idx, len(shard)),
        )

    def _in_symbols_of(self, shard_vocabulary: pa.Array) -> np.ndarray:
        """Encode the phrases with a shard's symbols. Unknown words become 0, which never matches."""
        word_ids = (
            pc.index_in(shard_vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        )
        symbols = np.zeros(len(self.vocabulary) + 1, np.int32)
        symbols[word_ids[word_ids >= 0]] = np.flatnonzero(word_ids >= 0) + _FIRST_WORD
        symbols[NOTHING] = NOTHING
        return symbols[self.phrases]

    def _items_of(
        self, text_idx: np.ndarray, window_idx: np.ndarray, num_rows: int
    ) -> pa.Array:
        text_idx, window_idx = _distinct_pairs(text_idx, window_idx)
        counts = self.bounds[window_idx + 1] - self.bounds[window_idx]
        item_idx = self.items[arrays.ranges(self.bounds[window_idx], counts)]
        text_idx, item_idx = _distinct_pairs(np.repeat(text_idx, counts), item_idx)
        return arrays.to_list_array(self.item_ids.take(item_idx), text_idx, num_rows)


@leaves_only_result
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find spans sharing ``width`` consecutive words with a benchmark item (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Items shorter
    than ``width`` words must match in full. Items with null text or no words match nothing.

    The result has ``doc_id``, the ``ROW_KEY``, ``n_words``, the merged matches as ``word_spans``
    and byte ``spans``, and the sorted ``item_ids`` as strings. It has one row per distinct id and
    text, so duplicate rows are reported once; null ids are treated like any other id. Items that
    share an id count as one, and a null item id is reported as the string ``null``.
    """
    if width < 1:
        raise ValueError("width must be positive")
    spark = docs.sparkSession
    block_results = []
    for block in _iter_benchmark_blocks(benchmark, block_bytes):
        index_bc = spark.sparkContext.broadcast(_WindowIndex.of(block, width))
        search_udf = arrays.make_text_udf(
            lambda shard: index_bc.value.hits_in(shard), _MATCHES_SCHEMA, SHARD_BYTES
        )
        matches = docs.select(
            "doc_id", *build_row_key(), search_udf(text_bytes()).alias("hits")
        )
        block_results.append(
            materialize(matches.select("doc_id", *ROW_KEY, "hits.*"), "hits")
        )
        index_bc.unpersist()

    def collect_across_blocks(column: str):
        return flatten(collect_set(column))

    return (
        reduce(DataFrame.unionByName, block_results)
        .groupBy("doc_id", *ROW_KEY)
        .agg(
            F.max("n_words").alias("n_words"),
            spans.merge_spans(collect_across_blocks("word_spans")).alias("word_spans"),
            spans.merge_spans(collect_across_blocks("spans")).alias("spans"),
            sort_array(array_distinct(collect_across_blocks("item_ids"))).alias(
                "item_ids"
            ),
        )
    )


def drop_contaminated(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the documents with no benchmark matches, preserving all columns."""
    return (
        join_findings(docs, _filter_nonempty_findings(findings))
        .filter(col("spans").isNull())
        .select("row.*")
    )


def remove_contaminated_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Remove the matched spans from each document; see ``spans.remove_document_spans``."""
    return spans.remove_document_spans(docs, _filter_nonempty_findings(findings))


def _filter_nonempty_findings(findings: DataFrame) -> DataFrame:
    # Materialize the few matches so that Spark knows their size and can avoid shuffling the corpus.
    return materialize(
        findings.filter(size("spans") > 0).select(*ROW_KEY, "spans"), "hit"
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield benchmark items one block at a time. An empty benchmark yields one empty block."""
    item_id = coalesce(col("item_id").cast("string"), lit("null"))
    items = benchmark.select(item_id.alias("item_id"), text_bytes().alias("data"))
    item_bytes = length("data") + octet_length("item_id") + _ITEM_OVERHEAD
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    shuffle_key = xxhash64(*items.columns)
    single_group = items.withColumn("line", lit(0))
    with_offsets = with_shuffled_offsets(
        single_group, "line", shuffle_key, [], item_bytes, "at"
    )
    with_offsets = materialize(with_offsets, "benchmark")
    for start in range(0, total_bytes, block_bytes):
        yield with_offsets.filter(
            col("at").between(start, start + block_bytes - 1)
        ).toArrow()


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first * 2**32 + second), 2**32)
