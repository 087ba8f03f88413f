"""Vectorized tokenization of texts into word ids from a shared vocabulary."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from veilmart.llm.arrays import to_binary_array, flatten_bytes, lengths_to_segment_ids

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Every ASCII character that is neither a letter nor a digit.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, where text ``i`` has word ids ``ids[bounds[i]:bounds[i + 1]]``.

    ``starts`` and ``stops`` hold each word's byte range, and ``text_starts`` each text's start
    offset. All byte offsets are relative to the concatenated texts.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_segment_ids(self.counts)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> Words:
    """Split texts into words on any byte in ``separators``; ``lower`` lowercases ASCII only."""
    data, text_bounds = flatten_bytes(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    is_word_byte = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )

    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

    words = to_binary_array(
        raw.translate(None, separators), stops - starts
    ).dictionary_encode()
    word_bounds = np.searchsorted(starts, text_bounds)
    ids = words.indices.to_numpy()
    return Words(words.dictionary, ids, word_bounds, starts, stops, text_bounds[:-1])
