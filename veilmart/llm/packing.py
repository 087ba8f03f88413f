"""Pack documents into training sequences that each have the same mixture of sources.

Each source has a queue of tokens from its shuffled documents. Queues are scheduled by deficit
round-robin (Shreedhar and Varghese, 1995): in each turn (one pass over all queues), a queue is
credited with its share of one sequence, emits as many whole blocks of ``grain`` tokens as its
credit covers, and carries over the remainder. The resulting token stream is split into sequences.

The number of tokens a queue has emitted after any turn has a closed form. Each task can therefore
compute the deficits for its own documents, and the stream matches that of a sequential scheduler.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from veilmart.llm import arrays
from veilmart.llm.numbering import with_shuffled_offsets
from veilmart.llm.tokenizing import TextEncoder
from veilmart.storage import materialize

SEQUENCE_TOKENS = 2048
GRAIN_TOKENS = 16
# Maximum number of sources with a dedicated queue. Weighted sources come first, then the largest.
MAX_QUEUES = 256

# Credit units per token. Using fixed-point credit keeps all arithmetic in integers.
_UNITS = 2**16
_PLACED = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Scheduler for queues that hold ``sizes`` tokens and gain ``quanta`` credit units per turn."""

    sizes: np.ndarray
    quanta: np.ndarray
    grain: int

    @classmethod
    def of(
        cls, sizes: Sequence[int], weights: Sequence[float], window: int, grain: int
    ) -> DeficitRoundRobin:
        """Build a scheduler that allots ``window`` tokens per turn in proportion to ``weights``."""
        shares = np.array(weights, np.float64) / max(
            sum(weights), np.finfo(np.float64).tiny
        )
        quanta = np.maximum(np.ceil(shares * window * _UNITS), 1).astype(np.int64)
        return cls(np.array(sizes, np.int64), quanta, grain)

    def sent(self, queue: np.ndarray | int, turns: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue emits in its first ``turns`` turns."""
        turns = np.minimum(turns, self.turn_of(queue, self.sizes[queue]) + 1)
        num_blocks = turns * self.quanta[queue] // (self.grain * _UNITS)
        return np.minimum(num_blocks * self.grain, self.sizes[queue])

    def turn_of(self, queue: np.ndarray | int, token_index: np.ndarray) -> np.ndarray:
        """Return the zero-based turn in which a queue emits the token at ``token_index``."""
        required_credit = (token_index // self.grain + 1) * self.grain * _UNITS
        return (required_credit - 1) // self.quanta[queue]

    def place_of(self, queue: np.ndarray, token_index: np.ndarray) -> np.ndarray:
        """Return a token's stream offset: the number of tokens that all queues emit before it."""
        turn = self.turn_of(queue, token_index)
        offset = token_index.copy()
        for other in range(len(self.sizes)):
            offset += np.where(
                other == queue, 0, self.sent(other, turn + (other < queue))
            )
        return offset


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    weights: Mapping[str, float] | None = None,
    window: int = SEQUENCE_TOKENS,
    grain: int = GRAIN_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Split tokenized documents into pieces and pack them into sequences of ``window`` tokens.

    ``weights`` sets each source's target share of every sequence. Unweighted sources split the
    remainder by size, so without weights every sequence matches the corpus distribution. A source
    deviates from its target by at most a few blocks of ``grain`` tokens. When one is exhausted, the
    others fill its share: each token is packed exactly once, and only the last sequence is partial.

    Returns one row per piece: ``doc_id``, ``source``, its ``start`` and ``length`` within the
    document's ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids``
    as little-endian uint32. All rows are packed, including duplicates and rows with a null id.
    A null text yields only the end token. Null sources and any beyond ``MAX_QUEUES`` share a queue.
    """
    weights = dict(weights or {})
    if not 0 < grain <= window:
        raise ValueError("grain must be positive and at most a window")
    if len(weights) > MAX_QUEUES or min(weights.values(), default=1) <= 0:
        raise ValueError(
            f"at most {MAX_QUEUES} weights may be given, all of them positive"
        )

    ids = encoder.encode(docs.sparkSession, "text").alias("ids")
    encoded = docs.select("doc_id", col("source").cast("string"), ids)
    encoded = encoded.withColumn(
        "tokens", (F.length("ids") / encoder.id_bytes).cast("long")
    )
    encoded = materialize(encoded, "tokens", compression="zstd")

    sources, sizes = _plan_queues(encoded, list(weights))
    scheduler = DeficitRoundRobin.of(
        sizes, _resolve_source_weights([*sources, None], sizes, weights), window, grain
    )
    queued = with_shuffled_offsets(
        encoded.withColumn("queue", _get_queue_index(sources)),
        group="queue",
        draw=xxhash64(lit(seed), "doc_id", "tokens"),
        ties=["doc_id", "source", "ids"],
        size=col("tokens"),
        name="ahead",
    )
    place_pieces = partial(
        _place_pieces, ring=scheduler, window=window, id_bytes=encoder.id_bytes
    )
    return queued.mapInArrow(place_pieces, f"{encoded.schema[:2].toDDL()}, {_PLACED}")


def assemble_sequences(
    pieces: DataFrame, window: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into training sequences.

    Each row has ``sequence_id``, ``n_tokens``, the padded ``ids``, and the ``doc_ids`` and
    ``offsets`` of its pieces, which can be used to mask cross-document attention.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(ids, 4 * window, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _plan_queues(
    encoded: DataFrame, weighted_sources: list[str]
) -> tuple[list[str], list[int]]:
    """Return the sources with a dedicated queue and each queue's token count, shared queue last."""
    totals = encoded.filter(col("source").isNotNull()).groupBy("source").sum("tokens")
    ranked = totals.orderBy(
        ~col("source").isin(weighted_sources), desc("sum(tokens)"), "source"
    )
    dedicated = dict(ranked.take(MAX_QUEUES))
    total_tokens = encoded.agg(F.sum("tokens")).first()[0] or 0
    return list(dedicated), [
        *dedicated.values(),
        total_tokens - sum(dedicated.values()),
    ]


def _resolve_source_weights(
    sources: list[str | None], sizes: list[int], weights: dict[str, float]
) -> list[float]:
    remaining_share = max(0.0, 1 - sum(weights.values()))
    unweighted_tokens = sum(
        size for source, size in zip(sources, sizes) if source not in weights
    )
    if unweighted_tokens and remaining_share < 1e-9:
        raise ValueError("the weights leave no share for the sources that have none")
    return [
        weights.get(source, remaining_share * size / max(unweighted_tokens, 1))
        for source, size in zip(sources, sizes)
    ]


def _get_queue_index(sources: list[str]) -> Column:
    position = array_position(lit(sources).cast("array<string>"), col("source"))
    return when(position > 0, position - 1).otherwise(len(sources))


def _place_pieces(
    batches: Iterator[pa.RecordBatch],
    ring: DeficitRoundRobin,
    window: int,
    id_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for docs in arrays.rebatch_by_bytes(batches, "ids"):
        queues, doc_offsets, sizes = (
            docs[name].to_numpy() for name in ("queue", "ahead", "tokens")
        )
        doc_index, queue_offset, length = _split_by_turn(
            ring, queues, doc_offsets, sizes
        )
        stream_offset = ring.place_of(queues[doc_index], queue_offset)

        # A span emitted in a single turn may cross a sequence boundary.
        span_index, piece_start, length = _split_at_multiples(
            stream_offset, length, window
        )
        doc_index = doc_index[span_index]
        ids = arrays.flatten_bytes(docs["ids"])[0].view(f"u{id_bytes}").astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_index),
                "source": docs["source"].take(doc_index),
                "start": queue_offset[span_index]
                - doc_offsets[doc_index]
                + piece_start
                - stream_offset[span_index],
                "length": length,
                "doc_tokens": sizes[doc_index],
                "sequence_id": piece_start // window,
                "offset": piece_start % window,
                "ids": arrays.to_binary_array(ids, 4 * length).cast(pa.binary()),
            }
        )


def _split_by_turn(
    ring: DeficitRoundRobin,
    queues: np.ndarray,
    doc_offsets: np.ndarray,
    sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split documents into per-turn spans, returned as (document index, queue offset, length)."""
    doc_index, queue_offset, length = _split_at_multiples(
        doc_offsets, sizes, ring.grain
    )
    turns = ring.turn_of(queues[doc_index], queue_offset)
    run_starts = np.flatnonzero(
        arrays.mark_run_starts(doc_index) | arrays.mark_run_starts(turns)
    )
    return (
        doc_index[run_starts],
        queue_offset[run_starts],
        np.add.reduceat(length, run_starts),
    )


def _split_at_multiples(
    starts: np.ndarray, lengths: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges at multiples of ``step``. Return each part's range index, start and length."""
    stops = starts + lengths
    counts = (stops - 1) // step - starts // step + 1
    range_ids = arrays.lengths_to_segment_ids(counts)
    block_ids = arrays.ranges(starts // step, counts)
    part_starts = np.maximum(block_ids * step, starts[range_ids])
    return (
        range_ids,
        part_starts,
        np.minimum((block_ids + 1) * step, stops[range_ids]) - part_starts,
    )
