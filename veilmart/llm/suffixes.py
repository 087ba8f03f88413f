"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007).

Suffixes are first bucketed by their leading q-gram, and each suffix stores a pointer to its bucket.
A bucket is refined by sorting its suffixes on the pointers at a later offset, without rereading the
text. All unresolved buckets are refined in one vectorized step. The next step reuses the updated
pointers, which now represent longer prefixes, so the offset can double each time.
"""

import numpy as np

from veilmart.llm.arrays import mark_run_starts


def bucket_pointers(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's rank: the number of suffixes with a smaller ``depth``-symbol prefix.

    Two suffixes get the same pointer if and only if their first ``depth`` symbols match.
    """
    size = len(symbols)
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    gram_size = max(1, min(depth, 63 // symbol_bits))
    # Zero is the end-of-input sentinel for both symbols and pointers.
    padded = np.concatenate(
        [symbols.astype(np.int64) + 1, np.zeros(gram_size, np.int64)]
    )
    qgrams = np.zeros(size, np.int64)
    for offset in range(gram_size):
        qgrams <<= symbol_bits
        qgrams |= padded[offset : offset + size]

    suffixes = np.argsort(qgrams)
    is_bucket_start = mark_run_starts(qgrams[suffixes])
    pointers = np.zeros(size + 1, np.int64)
    pointers[suffixes] = _bucket_starts(is_bucket_start) + 1
    _refine_buckets(
        pointers, suffixes[_non_singleton_mask(is_bucket_start)], gram_size, depth
    )
    return pointers[:size] - 1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes, ordered lexicographically by suffix."""
    suffixes = np.empty(len(symbols), np.int64)
    suffixes[bucket_pointers(symbols, len(symbols))] = np.arange(len(symbols))
    return suffixes


def _refine_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, sorted_depth: int, depth: int
) -> None:
    """Refine the bucket pointers of ``suffixes`` in place, from ``sorted_depth`` to ``depth``."""
    if sorted_depth >= depth or not len(suffixes):
        return
    offset = min(sorted_depth, depth - sorted_depth)
    _refine_buckets(
        pointers,
        _split_buckets(pointers, suffixes, offset),
        sorted_depth + offset,
        depth,
    )


def _split_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, offset: int
) -> np.ndarray:
    buckets = pointers[suffixes]
    sort_keys = buckets * len(pointers) + pointers.take(suffixes + offset, mode="clip")
    order = np.argsort(sort_keys, kind="stable")
    suffixes = suffixes[order]
    is_bucket_start = mark_run_starts(sort_keys[order])
    pointers[suffixes] = (
        buckets
        + _bucket_starts(is_bucket_start)
        - _bucket_starts(mark_run_starts(buckets))
    )
    return suffixes[_non_singleton_mask(is_bucket_start)]


def _bucket_starts(is_bucket_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_bucket_start)) * is_bucket_start)


def _non_singleton_mask(is_bucket_start: np.ndarray) -> np.ndarray:
    return ~(is_bucket_start & np.roll(is_bucket_start, -1))
