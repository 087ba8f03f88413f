"""Word-based language identification with n-gram backoff (Jauhiainen et al., 2016).

For an in-vocabulary word, each language's cost is the negative log of the word's frequency in that
language. Out-of-vocabulary words are scored by their character n-grams, using the largest n with at
least one known n-gram. A language that lacks a known word or n-gram gets a fixed penalty, and the
prediction is the language with the lowest mean cost per word.

The model is sparse: a feature is stored only for the languages that use it, as a ``saving`` (the
penalty minus its cost). Model size is therefore linear, not quadratic, in the number of languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, desc, lit, log

from veilmart.llm import arrays
from veilmart.llm.corpus import valid_text_bytes
from veilmart.llm.words import NON_ALPHANUMERIC, Words, split_words
from veilmart.llm.workers import prepare_workers
from veilmart.storage import materialize, scratch_scope

UNDETERMINED = "und"
LONGEST_GRAM = 4
# Minimum relative frequency for keeping a feature, per language and kind (words or one n-gram
# length). This caps each kind at 200,000 features per language, regardless of corpus size.
LEAST_SHARE = 5e-6
# Training fails if the number of languages or model entries (14 bytes each) exceeds these limits.
MAX_LANGUAGES = 1000
MAX_MODEL_ENTRIES = 2**24

_WORD = 0
_ENTRIES_AT_ONCE = 2**22
_NON_LETTERS = NON_ALPHANUMERIC + b"0123456789"
_COUNTS = "lang string, kind int, feature binary, count long"
_VERDICT = "struct<lang: string, score: double, n_words: long>"


@dataclass(frozen=True)
class Lexicon:
    """Lookup table for one feature kind, with one entry per (feature, language), sorted by hash."""

    hashes: np.ndarray
    languages: np.ndarray
    savings: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> Lexicon:
        """Build a lexicon from a table with ``hash``, ``language`` and ``saving`` columns."""
        sorted_entries = entries.sort_by("hash")
        return cls(
            *(
                sorted_entries[name].to_numpy()
                for name in ("hash", "language", "saving")
            )
        )

    def look_up(self, features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and number of entries for each feature."""
        encoded = features.dictionary_encode()
        # Searching in ascending order improves memory locality.
        hashes, indices = np.unique(
            arrays.hash_texts(encoded.dictionary), return_inverse=True
        )
        starts, stops = (
            self.hashes.searchsorted(hashes, side) for side in ("left", "right")
        )
        indices = indices[encoded.indices.to_numpy()]
        return starts[indices], (stops - starts)[indices]


@dataclass(frozen=True)
class LanguageModel:
    """Language identifier with ``lexicons`` indexed by feature kind: 0 for words, n for n-grams.

    Languages are sorted by amount of training text, so ties go to the language with the most.
    """

    languages: list[str]
    lexicons: list[Lexicon]

    @classmethod
    def train(cls, docs: DataFrame, least_share: float = LEAST_SHARE) -> LanguageModel:
        """Train on the word and n-gram counts of every ``text`` with a non-null ``lang``."""
        if not 0 < least_share <= 1:
            raise ValueError("least_share must be above 0 and at most 1")
        prepare_workers(docs.sparkSession)
        labelled = docs.filter(col("lang").isNotNull())
        texts = labelled.select(
            col("lang").cast("string"), valid_text_bytes().alias("data")
        )
        with scratch_scope():
            word_counts = _sum_counts(texts.mapInArrow(_count_words, _COUNTS), "words")
            counts = word_counts.unionByName(
                _sum_counts(word_counts.mapInArrow(_count_ngrams, _COUNTS), "grams")
            )
            totals = counts.groupBy("lang", "kind").agg(F.sum("count").alias("total"))
            totals = materialize(totals, "totals")

            ranked = totals.filter(col("kind") == _WORD).orderBy(desc("total"), "lang")
            languages = [row.lang for row in ranked.take(MAX_LANGUAGES + 1)]
            if len(languages) > MAX_LANGUAGES:
                raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
            frequency = col("count") / col("total")
            lang_index = (
                array_position(lit(languages).cast("array<string>"), col("lang")) - 1
            )
            frequent_features = counts.join(broadcast(totals), ["lang", "kind"]).filter(
                frequency >= least_share
            )
            hash_udf = arrays.make_text_udf(
                lambda chunk: pa.array(arrays.hash_texts(chunk)), "long"
            )
            entries = frequent_features.select(
                col("kind").cast("byte"),
                hash_udf("feature").alias("hash"),
                lang_index.cast("short").alias("language"),
                log(frequency / (least_share / 10)).cast("float").alias("saving"),
            )
            entries_upper_bound = len(languages) * (LONGEST_GRAM + 1) / least_share
            if (
                entries_upper_bound > MAX_MODEL_ENTRIES
                and entries.count() > MAX_MODEL_ENTRIES
            ):
                raise ValueError(
                    "the model would be too large to broadcast; raise least_share"
                )
            table = entries.toArrow()
        by_kind = (
            table.filter(pc.field("kind") == kind) for kind in range(LONGEST_GRAM + 1)
        )
        return cls(languages, [Lexicon.of(rows) for rows in by_kind])

    def identify(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a struct column of the predicted ``lang``, a ``score`` in [0, 1] and ``n_words``.

        The score is the probability of that language for an average word of the text. Null texts
        and texts without letters get ``und`` with score 0, as do all texts if the model is empty.
        """
        broadcast_model = spark.sparkContext.broadcast(self)
        # A chunk's words are scored for all languages at once, so more languages need smaller chunks.
        chunk_bytes = arrays.CHUNK_BYTES // (1 + len(self.languages) // 32)
        identify_udf = arrays.make_text_udf(
            lambda texts: broadcast_model.value._identify(texts), _VERDICT, chunk_bytes
        )
        # Nondeterministic, so Spark won't duplicate the UDF into a filter or move it before a shuffle.
        return identify_udf.asNondeterministic()(valid_text_bytes(text))

    def _identify(self, texts: pa.Array) -> pa.Array:
        tokens, words, word_offsets = _tokenize(texts)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            token_sums = arrays.sum_segments(word_values, word_offsets)
            return arrays.sum_segments(token_sums[tokens.ids], tokens.bounds)

        counts = sum_per_text(np.ones(len(words), np.int64))
        best_index = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            savings = np.zeros((len(words), len(self.languages)), np.float32)
            for chunk in arrays.iter_chunk_slices(
                words, _ENTRIES_AT_ONCE // len(self.languages)
            ):
                savings[chunk] = self._savings(words[chunk])
            totals = np.column_stack(
                [sum_per_text(lang_savings) for lang_savings in savings.T]
            )
            means = totals[counts > 0] / counts[counts > 0, None]
            best_index[counts > 0] = means.argmax(axis=1)
            score[counts > 0] = 1 / np.exp(
                means - means.max(axis=1, keepdims=True)
            ).sum(axis=1)
        predicted_langs = pa.array([*self.languages, UNDETERMINED]).take(best_index)
        return arrays.to_struct_array(lang=predicted_langs, score=score, n_words=counts)

    def _savings(self, words: pa.Array) -> np.ndarray:
        """Return the word-by-language savings matrix. Words with no known features get zeros."""
        num_languages = len(self.languages)
        savings = np.zeros((len(words), num_languages), np.float32)
        pending = np.arange(len(words))
        for kind in (_WORD, *range(LONGEST_GRAM, 0, -1)):
            lexicon = self.lexicons[kind]
            features, word_indices = _extract_features(words.take(pending), kind)
            starts, counts = lexicon.look_up(features)
            entries = arrays.ranges(starts, counts)
            flat_indices = (
                np.repeat(word_indices, counts) * num_languages
                + lexicon.languages[entries]
            )
            sums = np.bincount(
                flat_indices, lexicon.savings[entries], len(pending) * num_languages
            )
            hits = np.bincount(word_indices[counts > 0], minlength=len(pending))
            savings[pending] = (
                sums.reshape(-1, num_languages) / np.maximum(hits, 1)[:, None]
            )
            pending = pending[hits == 0]
        return savings


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` with the predicted ``lang``, ``score`` and ``n_words``.

    Predictions depend only on the text, so ids may be null or duplicated.
    """
    predictions = docs.select(
        "doc_id", model.identify(docs.sparkSession).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def _tokenize(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    """Return the tokens, the lowercased words of each distinct token, and offsets into those words.

    Tokens are split on ASCII non-letters. A word is a run of Unicode letters and marks, in any
    script, with at least one letter.
    """
    tokens = split_words(texts, _NON_LETTERS, lower=True)
    vocabulary = tokens.vocabulary.cast(pa.large_string())
    # ASCII tokens are already words, so most tokens can skip the regex.
    is_non_ascii = pc.invert(pc.string_is_ascii(vocabulary))
    lowercased = pc.utf8_lower(vocabulary.filter(is_non_ascii))
    normalized = pc.replace_substring_regex(lowercased, r"^\PL+|[^\pL\pM]\PL*", " ")
    parts = pc.split_pattern(
        pc.replace_with_mask(vocabulary, is_non_ascii, normalized), " "
    )
    words = parts.flatten().cast(pa.large_binary())
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        tokens,
        words.filter(is_non_empty),
        arrays.lengths_to_offsets(is_non_empty)[parts.offsets.to_numpy()],
    )


def _extract_features(words: pa.Array, kind: int) -> tuple[pa.Array, np.ndarray]:
    """Return the features (words, or n-grams of space-padded words) and each one's word index."""
    if kind == _WORD:
        return words, np.arange(len(words))
    space = pa.scalar(b" ", words.type)
    empty = pa.scalar(b"", words.type)
    data, byte_offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(space, words, space, empty)
    )
    char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_char_offsets = np.searchsorted(char_starts, byte_offsets)
    counts = np.maximum(np.diff(word_char_offsets) - kind + 1, 0)
    ngram_starts = arrays.ranges(word_char_offsets[:-1], counts)
    lengths = char_starts[ngram_starts + kind] - char_starts[ngram_starts]
    ngrams = arrays.to_binary_array(
        data[arrays.ranges(char_starts[ngram_starts], lengths)], lengths
    )
    return ngrams, arrays.lengths_to_segment_ids(counts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, rows in _split_by_language(batches):
        for texts in arrays.rebatch_by_bytes([rows], "data"):
            tokens, words, word_offsets = _tokenize(texts["data"])
            counts = np.repeat(np.bincount(tokens.ids), np.diff(word_offsets))
            yield _build_count_batch(lang, _WORD, words, counts)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words in _split_by_language(batches):
        for kind in range(1, LONGEST_GRAM + 1):
            ngrams, word_indices = _extract_features(words["feature"], kind)
            encoded = ngrams.dictionary_encode()
            counts = np.bincount(
                encoded.indices.to_numpy(), words["count"].to_numpy()[word_indices]
            )
            yield _build_count_batch(lang, kind, encoded.dictionary, counts)


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _build_count_batch(
    lang: pa.Scalar, kind: int, features: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(features)),
            "kind": np.full(len(features), kind, np.int32),
            "feature": features.cast(pa.binary()),
            "count": counts.astype(np.int64),
        }
    )


def _sum_counts(counts: DataFrame, label: str) -> DataFrame:
    summed = counts.groupBy("lang", "kind", "feature").agg(
        F.sum("count").alias("count")
    )
    return materialize(summed, label)
