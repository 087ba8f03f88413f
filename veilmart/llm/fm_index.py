"""An FM-index over a sequence of integers (Ferragina and Manzini, 2000).

The Burrows-Wheeler transform is stored in a level-wise wavelet tree (Claude and Navarro, 2012),
alongside a sampled suffix array. All operations are vectorized over batches of phrases or rows.
"""

import numpy as np

from veilmart.llm import arrays
from veilmart.llm.suffixes import suffix_array

SAMPLE_INTERVAL = 16
# Padding symbol for phrases shorter than the rest of the batch.
NOTHING = -1


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.before = arrays.lengths_to_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - int(self.before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level, stably partitioned by the previous level's bit.

    Levels start from the least significant bit, so the symbols end up sorted. A traversal from a
    position therefore ends at the number of smaller symbols plus the symbol's rank at that position.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self.levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LF mapping for ``symbols``, defaulting to the symbols at ``positions``."""
        for level, bits in enumerate(self.levels):
            go_right = (
                bits.at(positions) if symbols is None else symbols >> level & 1 == 1
            )
            ones = bits.rank(positions)
            positions = np.where(go_right, bits.zeros + ones, positions - ones)
        return positions


class FmIndex:
    """An index for exact phrase search over a sequence of symbols, which must be positive."""

    def __init__(
        self, symbols: np.ndarray, sample_interval: int = SAMPLE_INTERVAL
    ) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_interval == 0
        self.size = len(text)
        self.largest = int(text.max())
        self.transform = WaveletTree(text[suffixes - 1])
        self.sampled = BitVector(is_sampled)
        self.samples = suffixes[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of each match of ``phrases`` (one per row)."""
        phrase_idx, low, high = self._search(phrases)
        return np.repeat(phrase_idx, high - low), self._locate(
            arrays.ranges(low, high - low)
        )

    def _search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the suffix array range of each matching phrase by backward search."""
        phrase_idx = np.flatnonzero(
            ((phrases != 0) & (phrases <= self.largest)).all(axis=1)
        )
        bounds = np.tile([[0], [self.size]], len(phrase_idx))
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[phrase_idx, column]
            next_bounds = self.transform.sorted_rank(bounds, symbols)
            bounds = np.where(symbols == NOTHING, bounds, next_bounds)
            has_match = bounds[0] < bounds[1]
            phrase_idx = phrase_idx[has_match]
            bounds = bounds[:, has_match]
        return phrase_idx, bounds[0], bounds[1]

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to text positions by following the LF mapping to a sampled suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self.sampled.at(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self.transform.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions
