"""Count tokens under a unigram model without materializing them.

A pre-token is a space followed by all characters up to the next space. The distinct pre-tokens in a
batch of texts are inserted into a trie, one level at a time. The best segmentation of a prefix does
not depend on what follows, so its Viterbi score and token count are computed once per node and
shared by all pre-tokens with that prefix. A text's token count is the sum of the counts at its
pre-tokens' terminal nodes.

No shuffle is needed: building a trie per batch is much cheaper than joining each text to its words.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from veilmart.llm import arrays
from veilmart.llm.corpus import valid_text_bytes

# Longer runs without a space are split into multiple pre-tokens to bound the trie depth.
MAX_PRETOKEN_CHARS = 4096

_CHARACTER_BITS = 21
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_WIDTH_THRESHOLDS = np.array([0x80, 0x800, 0x10000])
_COUNTS_SCHEMA = "struct<n_pretokens: long, n_tokens: long, log_probability: double>"


@dataclass(frozen=True)
class UnigramModel:
    """A unigram vocabulary stored as a trie. Edge ``i`` leads to state ``i + 1``; the root is 0.

    ``scores`` holds the log probability of the piece ending at each state. Any character can fall
    back to its UTF-8 bytes at ``byte_score`` per byte, which is lower than every piece's score.
    """

    edges: pd.Index
    scores: np.ndarray
    byte_score: float

    @classmethod
    def of_pieces(cls, piece_scores: Mapping[str, float]) -> UnigramModel:
        """Build a model from a mapping of pieces to log probabilities."""
        transitions: dict[int, int] = {}
        terminal_states = []
        for piece in piece_scores:
            state = 0
            for character in piece:
                edge = state << _CHARACTER_BITS | ord(character)
                state = transitions.setdefault(edge, len(transitions) + 1)
            terminal_states.append(state)
        scores = np.full(len(transitions) + 1, -np.inf)
        scores[terminal_states] = list(piece_scores.values())
        edges = pd.Index(list(transitions), dtype=np.int64)
        return cls(edges, scores, min(piece_scores.values(), default=0.0) - 10)

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramModel:
        """Load a model from a SentencePiece file; see ``sentencepiece_scores``."""
        return cls.of_pieces(sentencepiece_scores(path))

    def follow(self, states: np.ndarray, codepoints: np.ndarray) -> np.ndarray:
        """Advance each row's states by that row's code point; -1 means no transition exists."""
        rows, columns = np.nonzero(states >= 0)
        edge_ids = self.edges.get_indexer(
            states[rows, columns] << _CHARACTER_BITS | codepoints[rows]
        )
        next_states = np.full_like(states, -1)
        next_states[rows, columns] = np.where(edge_ids < 0, -1, edge_ids + 1)
        return next_states


def sentencepiece_scores(path: str) -> dict[str, float]:
    """Return the log probabilities of the non-special pieces in a SentencePiece file.

    Unigram models store these directly. BPE models only store integer ranks, which are converted to
    probabilities using Zipf's law, so the resulting token counts only approximate the BPE counts.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id).replace("▁", " "): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return dict(zip(ranked_pieces, np.log(weights / weights.sum()).tolist()))


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id``, ``n_pretokens``, ``n_tokens`` and ``log_probability`` for each row.

    Values come from the most likely segmentation of the text with a space prepended. Ties are
    broken in favour of the shorter final piece. Null or empty text yields zeros. Rows are processed
    independently, so IDs may be null or non-unique.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    count_udf = arrays.make_text_udf(
        lambda texts: _count(texts, broadcast_model.value), _COUNTS_SCHEMA
    )
    counts_df = docs.select("doc_id", count_udf(valid_text_bytes()).alias("counts"))
    return counts_df.select("doc_id", "counts.*")


def _count(texts: pa.Array, model: UnigramModel) -> pa.Array:
    is_nonempty = pc.binary_length(texts).to_numpy() > 0
    words = pc.split_pattern(texts, " ")
    text_offsets = arrays.lengths_to_offsets(pc.list_value_length(words).to_numpy())
    encoded_words = words.flatten().dictionary_encode()

    prefixed_words = pc.binary_replace_slice(encoded_words.dictionary, 0, 0, " ")
    decoded = arrays.flatten_bytes(prefixed_words)[0].tobytes().decode()
    codepoints = np.frombuffer(decoded.encode("utf-32-le"), "<u4")
    word_starts = np.flatnonzero(codepoints == ord(" "))
    pretokens_per_word = -(
        -np.diff(word_starts, append=len(codepoints)) // MAX_PRETOKEN_CHARS
    )
    starts = np.repeat(
        word_starts, pretokens_per_word
    ) + MAX_PRETOKEN_CHARS * arrays.ranges(0, pretokens_per_word)
    scores, counts = _score_pretokens(codepoints, starts, model)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        word_sums = arrays.sum_segments(
            values, arrays.lengths_to_offsets(pretokens_per_word)
        )
        text_sums = arrays.sum_segments(
            word_sums[encoded_words.indices.to_numpy()], text_offsets
        )
        return np.where(is_nonempty, text_sums, 0)

    return arrays.to_struct_array(
        n_pretokens=sum_per_text(np.ones_like(counts)),
        n_tokens=sum_per_text(counts),
        log_probability=sum_per_text(scores),
    )


def _score_pretokens(
    codepoints: np.ndarray, starts: np.ndarray, model: UnigramModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Viterbi score and token count at each pre-token's terminal node."""
    stops = np.append(starts[1:], len(codepoints))
    scores = np.zeros(len(starts))
    counts = np.zeros(len(starts), np.int64)
    level = _TrieLevel(
        np.zeros((1, 1), np.int64), np.zeros((1, 1)), np.zeros((1, 1), np.int32)
    )
    pending = np.arange(len(starts))
    nodes = np.zeros(len(starts), np.int64)
    positions = starts
    while len(pending):
        nodes, edges = pd.factorize(nodes << _CHARACTER_BITS | codepoints[positions])
        level = level.extend(
            edges >> _CHARACTER_BITS, edges % 2**_CHARACTER_BITS, model
        )
        is_terminal = positions + 1 == stops[pending]
        scores[pending[is_terminal]] = level.scores[nodes[is_terminal], 0]
        counts[pending[is_terminal]] = level.counts[nodes[is_terminal], 0]
        pending = pending[~is_terminal]
        nodes = nodes[~is_terminal]
        positions = positions[~is_terminal] + 1
    return scores, counts


@dataclass(frozen=True)
class _TrieLevel:
    """One level of the pre-token trie: a row per node and a column per partially matched piece.

    Each column holds the piece's state in the vocabulary trie, plus the Viterbi score and token
    count of the ancestor where the match started. Column 0 is the piece starting at the node itself.
    """

    states: np.ndarray
    scores: np.ndarray
    counts: np.ndarray

    def extend(
        self, parents: np.ndarray, codepoints: np.ndarray, model: UnigramModel
    ) -> _TrieLevel:
        states = model.follow(self.states[parents], codepoints)
        scores = self.scores[parents]
        counts = self.counts[parents]
        match_scores = np.where(states < 0, -np.inf, scores + model.scores[states])
        best_idx = (np.arange(len(parents)), match_scores.argmax(axis=1))

        utf8_width = 1 + np.searchsorted(
            _UTF8_WIDTH_THRESHOLDS, codepoints, "right"
        ).astype(np.int32)
        fallback_score = scores[:, 0] + utf8_width * model.byte_score
        score = np.maximum(match_scores[best_idx], fallback_score)
        count = np.where(
            fallback_score > match_scores[best_idx],
            counts[:, 0] + utf8_width,
            counts[best_idx] + 1,
        )

        is_active = (states >= 0).any(axis=0)
        return _TrieLevel(
            np.column_stack([np.zeros_like(parents), states[:, is_active]]),
            np.column_stack([score, scores[:, is_active]]),
            np.column_stack([count, counts[:, is_active]]),
        )
