"""Language-agnostic, document-level statistics for text quality filtering."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from veilmart.llm import arrays
from veilmart.llm.corpus import text_bytes
from veilmart.llm.words import WHITE_SPACE, Words, split_words

_SENTENCE_TERMINATORS = b".!?\"'"
_PROSE_PUNCTUATION = b".,;:'\"()-"
# Each byte class is reported as a fraction of the text's total bytes.
_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": WHITE_SPACE,
    "punctuation_share": _PROSE_PUNCTUATION,
    "symbol_share": string.punctuation.encode().translate(None, _PROSE_PUNCTUATION),
    "non_ascii_share": bytes(range(128, 256)),
}
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 25

STATISTICS = (
    *_BYTE_CLASSES,
    "n_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "n_lines",
    "mean_line_bytes",
    "distinct_line_share",
    "finished_line_share",
)


def text_statistics(text: Column | str = "text") -> Column:
    """Return the ``STATISTICS`` as a struct of doubles, all zero for null or empty text."""
    fields = ", ".join(f"{name}: double" for name in STATISTICS)
    return arrays.make_text_udf(_compute_statistics, f"struct<{fields}>")(
        text_bytes(text)
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.flatten_bytes(texts)
    raw = data.tobytes()
    stats = {
        name: _segment_means(_byte_class_mask(raw, byte_class), offsets)
        for name, byte_class in _BYTE_CLASSES.items()
    }

    words = split_words(texts, lower=True)
    word_lengths = words.stops - words.starts
    distinct_word_share, top_word_share = _distinct_and_mode_ratios(words, words.ids)
    next_word_ids = np.roll(words.ids, -1)
    next_word_ids[words.bounds[1:][words.counts > 0] - 1] = len(words.vocabulary)
    bigram_ids = (
        words.ids.astype(np.int64) * (len(words.vocabulary) + 1) + next_word_ids
    )

    lines = split_words(texts, b"\r\n")
    has_terminator = _byte_class_mask(
        data[lines.stops - 1].tobytes(), _SENTENCE_TERMINATORS
    )
    stats |= {
        "n_words": words.counts,
        "mean_word_bytes": _segment_means(word_lengths, words.bounds),
        "short_word_share": _segment_means(
            word_lengths <= _SHORT_WORD_BYTES, words.bounds
        ),
        "long_word_share": _segment_means(
            word_lengths >= _LONG_WORD_BYTES, words.bounds
        ),
        "distinct_word_share": distinct_word_share,
        "top_word_share": top_word_share,
        "distinct_pair_share": _distinct_and_mode_ratios(words, bigram_ids)[0],
        "n_lines": lines.counts,
        "mean_line_bytes": _segment_means(lines.stops - lines.starts, lines.bounds),
        "distinct_line_share": _distinct_and_mode_ratios(lines, lines.ids)[0],
        "finished_line_share": _segment_means(has_terminator, lines.bounds),
    }
    return arrays.to_struct_array(
        **{name: stats[name].astype(np.float64) for name in STATISTICS}
    )


def _byte_class_mask(raw: bytes, byte_class: bytes) -> np.ndarray:
    return np.frombuffer(
        raw.translate(bytes(byte in byte_class for byte in range(256))), np.uint8
    )


def _segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return arrays.sum_segments(values, offsets) / np.maximum(np.diff(offsets), 1)


def _distinct_and_mode_ratios(
    words: Words, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct count and mode count as fractions of its total value count."""
    is_run_start = arrays.mark_run_starts(
        np.sort(words.owners * (int(values.max(initial=0)) + 1) + values)
    )
    run_starts = np.flatnonzero(is_run_start)
    mode_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(
        mode_counts,
        words.owners[run_starts],
        np.diff(run_starts, append=len(is_run_start)),
    )
    totals = np.maximum(words.counts, 1)
    return (
        arrays.sum_segments(is_run_start, words.bounds) / totals,
        mode_counts / totals,
    )
