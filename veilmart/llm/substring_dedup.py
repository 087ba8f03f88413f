"""Exact substring deduplication using a bucketed suffix array.

A *window* is a substring of ``length`` bytes. It is a duplicate if its suffix shares a bucket with
another suffix at that depth. One row per suffix would be many times the size of the corpus, so the
full suffix array is never materialized:

1. Bucket each window by its minimizer (the q-gram with the smallest hash). Identical windows share
   a bucket, as do most adjacent windows, which are shuffled together as one *piece* of text.
2. Count the pieces per bucket and drop singleton buckets, which account for most of a corpus.
3. Shuffle the remaining buckets to tasks that refine them to full depth (see ``suffixes``).
4. Handle oversized buckets separately to avoid skew: count and deduplicate their pieces, then
   repeat these steps on the distinct pieces with a longer q-gram. The final q-gram is the whole
   window, which splits any bucket into groups of identical pieces.

Hashes are only used for bucketing. Window equality is always checked on the actual bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    inline,
    lit,
    sequence,
    struct,
    substring,
)

from veilmart.llm import arrays, spans
from veilmart.llm.corpus import ROW_KEY, build_row_key, text_bytes, join_findings
from veilmart.llm.suffixes import bucket_pointers
from veilmart.llm.workers import prepare_workers
from veilmart.operators import skew
from veilmart.operators.joins import salted_join
from veilmart.operators.reshape import union_by_name
from veilmart.storage import leaves_only_result, materialize

WINDOW_BYTES = 200
# Windows per segment. Long texts are split into overlapping segments.
SEGMENT_WINDOWS = 16_384
# Buckets with more pieces than this are oversized and flagged in the "crowded" column.
BUCKET_PIECES = 2048

_SEGMENT_KEY = [*ROW_KEY, "origin"]
_PIECES = "doc long, tag long, origin int, bucket long, first int, windows int"
_FOUND = "doc long, tag long, start int, stop int"
_HASHED_AT_ONCE = 2**16
_SORTED_AT_ONCE = 2**18
_PLACE_BITS = 24


def remove_duplicate_substrings(
    docs: DataFrame, length: int = WINDOW_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single text. Matches
    never cross text boundaries. Returns one row per input row with ``doc_id``, ``n_bytes``, the
    removed ``spans`` and the remaining bytes in ``kept``. Null text is treated as empty. IDs may be
    null or non-unique; a duplicate row counts as another occurrence of its text.
    """
    joined_df = join_findings(docs, repeated_spans(docs, length))
    data = text_bytes("row.text")
    return joined_df.select(
        "row.doc_id",
        F.length(data).cast("long").alias("n_bytes"),
        coalesce("spans", array().cast(spans.SPANS_SCHEMA)).alias("spans"),
        spans.remove_spans(data, col("spans")).alias("kept"),
    )


@leaves_only_result
def repeated_spans(docs: DataFrame, length: int = WINDOW_BYTES) -> DataFrame:
    """Return the merged byte ``spans`` of duplicate windows for each ``ROW_KEY`` that has any."""
    if not 0 < length < 2 ** (_PLACE_BITS - 1):
        raise ValueError(f"length must be positive and below {2 ** (_PLACE_BITS - 1)}")
    prepare_workers(docs.sparkSession)
    texts_df = docs.select(*build_row_key(), text_bytes().alias("data")).filter(
        F.length("data") >= length
    )
    segment_offsets = sequence(lit(0), F.length("data") - length, lit(SEGMENT_WINDOWS))
    segment_data = substring(
        "data", col("origin") + 1, lit(SEGMENT_WINDOWS + length - 1)
    )
    segments = texts_df.withColumn("origin", explode(segment_offsets)).withColumn(
        "data", segment_data
    )

    gram_sizes = sorted({length // 3, length * 7 // 8, length} - {0})
    duplicates_df = _find_duplicate_spans(segments, length, gram_sizes)
    # Merge per segment first, since a text of one repeated byte produces a span for every window.
    segment_spans = spans.merge_spans(collect_set(struct("start", "stop"))).alias(
        "spans"
    )
    per_segment_df = duplicates_df.groupBy(
        *ROW_KEY, floor(col("start") / SEGMENT_WINDOWS)
    ).agg(segment_spans)
    text_spans = spans.merge_spans(flatten(collect_list("spans"))).alias("spans")
    return per_segment_df.groupBy(*ROW_KEY).agg(text_spans)


def _find_duplicate_spans(
    segments: DataFrame, length: int, gram_sizes: list[int]
) -> DataFrame:
    """Return spans whose union covers exactly the duplicate windows in ``segments``."""
    gram, *remaining_sizes = gram_sizes
    pieces_df = _pieces_of_shared_buckets(segments, length, gram)
    bucketed_df = (
        pieces_df.filter(~col("crowded"))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    duplicates_df = bucketed_df.mapInArrow(
        partial(_find_duplicates_in_buckets, length=length), _FOUND
    )

    oversized_df = pieces_df.filter("crowded")
    if oversized_df.isEmpty():
        return duplicates_df
    counts_df = oversized_df.groupBy("data").agg(
        count("*").alias("copies"), F.min(struct(*_SEGMENT_KEY, "stop")).alias("first")
    )
    distinct_df = materialize(
        counts_df.select("first.*", "data", "copies"), "distinct-pieces"
    )
    duplicates_df = duplicates_df.unionByName(
        _covered_spans_excluding(oversized_df, distinct_df.filter(col("copies") == 1))
    )
    if not remaining_sizes:
        return duplicates_df
    return duplicates_df.unionByName(
        _find_duplicate_spans(
            distinct_df.select(*_SEGMENT_KEY, "data"), length, remaining_sizes
        )
    )


def _covered_spans_excluding(pieces_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the spans of non-excluded pieces, merged per segment since most are adjacent."""
    span = struct(col("origin").alias("start"), "stop")
    exclusion_markers_df = excluded_df.withColumn("excepted", col("origin"))
    combined_df = union_by_name(
        [pieces_df.withColumn("span", span), exclusion_markers_df]
    )
    per_segment_df = combined_df.groupBy(
        *ROW_KEY, floor(col("origin") / SEGMENT_WINDOWS)
    ).agg(collect_set("span").alias("spans"), collect_set("excepted").alias("excepted"))
    included_spans = F.filter(
        "spans", lambda x: ~array_contains("excepted", x["start"])
    )
    return per_segment_df.select(*ROW_KEY, inline(spans.merge_spans(included_spans)))


@leaves_only_result
def _pieces_of_shared_buckets(segments: DataFrame, length: int, gram: int) -> DataFrame:
    """Return the pieces in non-singleton buckets, along with their bytes."""
    piece_index_df = segments.mapInArrow(
        partial(_split_into_pieces, length=length, gram=gram), _PIECES
    )
    piece_index_df = materialize(piece_index_df, "pieces")
    bucket_counts_df = materialize(
        piece_index_df.groupBy("bucket").count().filter(col("count") > 1), "buckets"
    )
    hot_keys = skew.hot_keys_from_counts(bucket_counts_df, ["bucket"], "count")

    is_oversized = (col("count") > BUCKET_PIECES).alias("crowded")
    candidates_df = (
        salted_join(
            piece_index_df, bucket_counts_df, ["bucket"], spread_by="doc", hot=hot_keys
        )
        .groupBy(*_SEGMENT_KEY)
        .agg(
            collect_set(struct("bucket", "first", "windows", is_oversized)).alias(
                "pieces"
            )
        )
    )
    pieces_df = segments.join(candidates_df, _SEGMENT_KEY).select(
        *_SEGMENT_KEY, "data", inline("pieces")
    )
    return pieces_df.select(*ROW_KEY, "bucket", "crowded", *_piece_columns(length))


def _piece_columns(length: int) -> list[Column]:
    start = col("origin") + col("first")
    size = col("windows") + (length - 1)
    data = substring("data", col("first") + 1, size)
    return [start.alias("origin"), (start + size).alias("stop"), data.alias("data")]


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Split each segment into runs of consecutive windows with the same minimizer position."""
    for batch in batches:
        sub_batches = arrays.rebatch_by_bytes([batch], "data", _HASHED_AT_ONCE)
        yield pa.concat_batches(
            [_build_piece_batch(segments, length, gram) for segments in sub_batches]
        )


def _build_piece_batch(
    segments: pa.RecordBatch, length: int, gram: int
) -> pa.RecordBatch:
    data, offsets = arrays.flatten_bytes(segments["data"])
    hashes = _qgram_hashes(data, gram)
    minimizer_positions = _sliding_argmin(hashes, length - gram + 1)

    is_run_start = arrays.mark_run_starts(minimizer_positions)
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    segment_ids = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(minimizer_positions)),
        offsets[segment_ids + 1] - length + 1,
    )
    in_bounds = starts < stops
    starts = starts[in_bounds]
    stops = stops[in_bounds]
    segment_ids = segment_ids[in_bounds]
    return (
        segments.select(_SEGMENT_KEY)
        .take(segment_ids)
        .append_column(
            "bucket", pa.array(hashes[minimizer_positions[starts]].view(np.int64))
        )
        .append_column("first", pa.array(starts - offsets[segment_ids], pa.int32()))
        .append_column("windows", pa.array(stops - starts, pa.int32()))
    )


def _qgram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    if gram < 8:
        return _sliding_window_reduce(
            arrays.chain_hashes, data.astype(np.uint64), 1, gram
        )
    packed_8grams = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    return _sliding_window_reduce(arrays.chain_hashes, packed_8grams, 8, gram)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes."""
    index_mask = np.uint64(2**_PLACE_BITS - 1)
    indexed_hashes = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    return (
        _sliding_window_reduce(np.minimum, indexed_hashes, 1, width) & index_mask
    ).view(np.int64)


def _sliding_window_reduce(
    combine, values: np.ndarray, current_width: int, width: int
) -> np.ndarray:
    """Extend sliding-window aggregates from ``current_width`` to ``width`` by repeated doubling."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_duplicates_in_buckets(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort complete buckets to depth ``length`` and yield the spans of duplicate windows."""
    for pieces in arrays.rebatch_by_key(
        batches, "bucket", _SORTED_AT_ONCE // length + 1
    ):
        encoded = pieces["data"].dictionary_encode()
        piece_ids = encoded.indices.to_numpy()
        run_piece_ids, first_window, last_window = _find_duplicate_runs(
            encoded.dictionary, np.bincount(piece_ids), length
        )

        run_offsets = np.searchsorted(
            run_piece_ids, np.arange(len(encoded.dictionary) + 1)
        )
        run_counts = np.diff(run_offsets)[piece_ids]
        run_ids = arrays.ranges(run_offsets[piece_ids], run_counts)
        row_ids = arrays.lengths_to_segment_ids(run_counts)
        piece_starts = pieces["origin"].to_numpy()[row_ids]
        yield (
            pieces.select(ROW_KEY)
            .take(row_ids)
            .append_column(
                "start", pa.array(piece_starts + first_window[run_ids], pa.int32())
            )
            .append_column(
                "stop",
                pa.array(piece_starts + last_window[run_ids] + length, pa.int32()),
            )
        )


def _find_duplicate_runs(
    pieces: pa.Array, copies: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each duplicate run's piece index and first and last window offsets in that piece."""
    data, offsets = arrays.flatten_bytes(pieces)
    window_counts = np.diff(offsets) - length + 1
    window_starts = arrays.ranges(offsets[:-1], window_counts)
    buckets = bucket_pointers(data, length)[window_starts]
    duplicates = window_starts[
        np.bincount(buckets, np.repeat(copies, window_counts))[buckets] > 1
    ]

    piece_ids = np.searchsorted(offsets, duplicates, "right") - 1
    is_run_start = arrays.mark_run_starts(
        duplicates - np.arange(len(duplicates))
    ) | arrays.mark_run_starts(piece_ids)
    positions = duplicates - offsets[piece_ids]
    return (
        piece_ids[is_run_start],
        positions[is_run_start],
        positions[np.roll(is_run_start, -1)],
    )
