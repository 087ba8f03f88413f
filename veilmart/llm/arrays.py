"""Helpers for processing Arrow batches as flat NumPy arrays, chunked to bound task memory."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from veilmart.llm.workers import prepare_workers

CHUNK_BYTES = 2 * 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        size_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = max(size_limit_stop, start + 1)
        yield slice(start, stop)
        start = stop


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of ``column``."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch[column], max_bytes):
            yield batch[chunk]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key``, splitting at the first key change after ``target_rows``."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while pending.num_rows > target_rows:
            keys = pending[key].to_numpy()
            split_idx = int(np.searchsorted(keys, keys[target_rows - 1], "right"))
            if split_idx == pending.num_rows:
                break
            yield pending[:split_idx]
            pending = pending[split_idx:]
    if pending is not None and pending.num_rows:
        yield pending


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = CHUNK_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to texts in chunks. Texts must be non-null."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts, max_bytes)]
        )

    prepare_workers(SparkSession.active())
    return arrow_udf(apply, return_type)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets into that buffer."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: bytes | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary array from concatenated bytes and the length of each value."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def to_list_array(
    values: np.ndarray | pa.Array, row_idx: np.ndarray, num_rows: int
) -> pa.Array:
    """Group values into one list per row. Values must be sorted by ``row_idx``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(num_rows + 1)), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    nonempty = np.diff(offsets) > 0
    sums = np.zeros(len(nonempty), np.float64 if values.dtype.kind == "f" else np.int64)
    sums[nonempty] = np.add.reduceat(values, offsets[:-1][nonempty], dtype=sums.dtype)
    return sums


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine the 64-bit hashes of each sequence's two parts into a single hash."""
    combined = first * _HASH_MULTIPLIER
    combined ^= combined >> np.uint64(32)
    combined += second
    combined *= _HASH_MULTIPLIER
    return combined


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Hash non-null texts to signed 64-bit integers by summing (position, byte) hashes."""
    data, offsets = flatten_bytes(texts)
    packed = (ranges(1, np.diff(offsets)) << 8 | data).view(np.uint64)
    return sum_segments(
        chain_hashes(chain_hashes(packed, packed), packed).view(np.int64), offsets
    )
