"""Prefix signatures and compact bitmap filters for the Jaccard similarity join.

Shingles are globally ordered, rarest first, and grouped into frequency classes. The signature at a
position in a text's sorted set is the shingle itself if it is rare, and otherwise its combination
with the next one or two shingles (based on Wang et al., 2016). Only adjacent shingles are combined,
so the number of signatures is linear in the set size.

A signature of k shingles has weight 1/k. A shingle missing from the other text invalidates
signatures of total weight at most 1, and a shingle found only in the other text invalidates a
weight below the threshold t. For similar texts, the invalidated weight in a set of size n is thus
at most (1 - t) n, so prefixes that exceed this weight must share a signature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from veilmart.llm import arrays
from veilmart.llm.words import split_words
from veilmart.llm.workers import prepare_workers

PROFILE_SCHEMA = "struct<digest: binary, size: int, rare: int, prefix: array<long>, bitmap: array<long>>"

# Shingles are counted in 2**CELL_BITS hash buckets (cells), regardless of corpus size.
CELL_BITS = 22
# Minimum frequency levels for combining shingles into pairs and triples.
_COMBINED_FROM = (1, 6)

_LEVEL_BITS = 4
_NUM_STRIPES = 1024
_STRIPE_SCHEMA = "stripe int, counts binary"
_WHOLE_WEIGHT = 6
_BITMAP_BITS_PER_SHINGLE = 2
_MAX_BLOCK_ELEMENTS = 2**22


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the ``width``-word shingles. Shorter texts yield one, or none if there are no words."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def count_shared_shingles(
    texts: list[bytes], width: int, left_indices: np.ndarray, right_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle count and the intersection size of every left/right pair.

    Intersections are computed as a matrix product over shingles that occur in multiple texts, so
    the result is not valid for a text paired with itself.
    """
    shingle_to_id: dict[bytes, int] = {}
    shingle_sets = [
        [
            shingle_to_id.setdefault(b" ".join(words), len(shingle_to_id))
            for words in shingle_set(text, width)
        ]
        for text in texts
    ]
    sizes = np.array([len(ids) for ids in shingle_sets])
    shingle_ids = np.fromiter(chain.from_iterable(shingle_sets), np.int64)
    is_shared = np.bincount(shingle_ids) > 1
    keep_mask = is_shared[shingle_ids]
    rows = arrays.lengths_to_segment_ids(sizes)[keep_mask]
    columns = np.cumsum(is_shared)[shingle_ids[keep_mask]] - 1

    overlaps = np.zeros((len(left_indices), len(right_indices)), np.int64)
    block_size = _MAX_BLOCK_ELEMENTS // len(texts) + 1
    for start in range(0, is_shared.sum(), block_size):
        in_block = (start <= columns) & (columns < start + block_size)
        incidence = np.zeros(
            (len(texts), min(block_size, is_shared.sum() - start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        overlaps += (incidence[left_indices] @ incidence[right_indices].T).astype(
            np.int64
        )
    return sizes, overlaps


def compute_frequency_levels(texts: DataFrame, width: int) -> np.ndarray:
    """Count shingles in the ``data`` column and return each cell's log2 level above background."""
    prepare_workers(texts.sparkSession)
    partial_counts = texts.select("data").mapInArrow(
        partial(_count_cells, width=width), _STRIPE_SCHEMA
    )
    counts = np.zeros((_NUM_STRIPES, 2**CELL_BITS // _NUM_STRIPES), np.float32)
    for stripe, totals in (
        partial_counts.repartition("stripe")
        .mapInArrow(_sum_cells, _STRIPE_SCHEMA)
        .collect()
    ):
        counts[stripe] = np.frombuffer(totals, np.float32)
    # Rare shingles add a uniform background count, with standard deviation around its square root.
    background = np.median(counts)
    excess = (counts.ravel() - background) / (1.5 * np.sqrt(background + 1))
    return np.log2(np.clip(excess, 1, 2.0 ** (2**_LEVEL_BITS - 1))).astype(np.uint8)


@dataclass(frozen=True)
class ShingleProfiler:
    """Builds text profiles using the global shingle order defined by ``levels``."""

    levels: np.ndarray
    width: int
    threshold: Fraction

    def profiles(self, texts: pa.Array) -> pa.Array:
        """Return each shingle set's ``digest``, ``size``, ``rare`` count, prefix and bitmap.

        The Hamming distance between two bitmaps is at most the size of the symmetric difference.
        """
        hashes, offsets = _hash_shingles(texts, self.width)
        levels = self.levels[_hashes_to_cells(hashes)].astype(np.uint64)
        ranks = levels << np.uint64(64 - _LEVEL_BITS) | hashes >> np.uint64(_LEVEL_BITS)
        class_starts = self._class_starts()

        digests = []
        sizes = []
        rare_counts = []
        prefixes = []
        bitmaps = []
        for shingles in np.split(ranks, offsets[1:-1]):
            shingles.sort()
            sorted_ranks = shingles[arrays.mark_run_starts(shingles)]
            class_bounds = [
                0,
                *sorted_ranks.searchsorted(class_starts).tolist(),
                len(sorted_ranks),
            ]
            digests.append(xxhash.xxh3_128_digest(sorted_ranks))
            sizes.append(len(sorted_ranks))
            rare_counts.append(class_bounds[1])
            prefixes.append(self._prefix(sorted_ranks, class_bounds).view(np.int64))
            bitmaps.append(_build_parity_bitmap(sorted_ranks))
        return arrays.to_struct_array(
            digest=pa.array(digests, pa.binary()),
            size=pa.array(sizes, pa.int32()),
            rare=pa.array(rare_counts, pa.int32()),
            prefix=pa.array(prefixes, pa.list_(pa.int64())),
            bitmap=pa.array(bitmaps, pa.list_(pa.int64())),
        )

    def _class_starts(self) -> np.ndarray:
        """Return each usable combined class's first rank. A set's weight must exceed (1 - t) n."""
        start_ranks = [
            level << (64 - _LEVEL_BITS)
            for signature_size, level in enumerate(_COMBINED_FROM, 2)
            if Fraction(1, signature_size) > 1 - self.threshold
        ]
        return np.array(start_ranks, np.uint64)

    def _prefix(self, sorted_ranks: np.ndarray, class_bounds: list[int]) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        weight_budget = (
            _WHOLE_WEIGHT * len(sorted_ranks) * (denominator - numerator) // denominator
        )
        padded = np.append(sorted_ranks, np.zeros(len(_COMBINED_FROM), np.uint64))
        parts = []
        for signature_size, (start, stop) in enumerate(
            zip(class_bounds, class_bounds[1:]), 1
        ):
            weight = _WHOLE_WEIGHT // signature_size
            stop = min(stop, start + weight_budget // weight + 1)
            signatures = padded[start:stop]
            for offset in range(1, signature_size):
                signatures = arrays.chain_hashes(
                    signatures, padded[start + offset : stop + offset]
                )
            parts.append(signatures)
            weight_budget -= weight * (stop - start)
            if weight_budget < 0:
                break
        return np.concatenate(parts)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, including duplicates, and each text's offsets into them."""
    words = split_words(texts, lower=True)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
    )
    # Zero padding stops shingles from crossing text boundaries and completes those of short texts.
    word_hashes = np.insert(
        vocab_hashes[words.ids], np.repeat(words.bounds[1:], width), 0
    )
    hashes = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        hashes = arrays.chain_hashes(hashes, word_hashes[offset : offset + len(hashes)])
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    return hashes[arrays.ranges(starts, counts)], arrays.lengths_to_offsets(counts)


def _hashes_to_cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(16)).view(np.int64) & (2**CELL_BITS - 1)


def _build_parity_bitmap(sorted_ranks: np.ndarray) -> np.ndarray:
    """Build a power-of-two-sized bitmap with the parity of the shingle count hashed to each bit."""
    num_bits = max(
        64, 1 << (_BITMAP_BITS_PER_SHINGLE * len(sorted_ranks) - 1).bit_length()
    )
    counts = np.bincount(
        sorted_ranks.view(np.int64) & (num_bits - 1), minlength=num_bits
    )
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64)


def _count_cells(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2**CELL_BITS, np.uint32)
    for batch in arrays.rebatch_by_bytes(batches, "data"):
        np.add.at(
            counts,
            _hashes_to_cells(_hash_shingles(batch["data"], width)[0]),
            np.uint32(1),
        )
    yield _encode_stripes(
        dict(enumerate(counts.reshape(_NUM_STRIPES, -1))), narrow=True
    )


def _sum_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cells_per_stripe = 2**CELL_BITS // _NUM_STRIPES
    sums = {}
    for batch in batches:
        for stripe, packed in zip(
            batch["stripe"].to_pylist(), batch["counts"].to_pylist()
        ):
            counts = np.frombuffer(packed, f"u{len(packed) // cells_per_stripe}")
            sums[stripe] = sums.get(stripe, np.int64(0)) + counts
    yield _encode_stripes(
        {stripe: total.astype(np.float32) for stripe, total in sums.items()}
    )


def _encode_stripes(
    counts: dict[int, np.ndarray], narrow: bool = False
) -> pa.RecordBatch:
    """Serialise nonzero stripes, downcasting to the smallest integer type that fits if ``narrow``."""
    packed = {
        stripe: (
            cells.astype(np.min_scalar_type(cells.max())) if narrow else cells
        ).tobytes()
        for stripe, cells in counts.items()
        if cells.any()
    }
    stripes = pa.array(list(packed), pa.int32())
    values = pa.array(packed.values(), pa.binary())
    return pa.record_batch({"stripe": stripes, "counts": values})
