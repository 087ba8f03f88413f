import math
from collections import Counter, defaultdict
from itertools import permutations, product
from statistics import fmean

import pyarrow as pa
import pytest
import regex

from tests.llm.samples import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from veilmart.llm import arrays, language_id, queries
from veilmart.llm.corpus import in_fold, read_corpus_table
from veilmart.llm.language_id import LanguageModel, identify_languages

TRAINING_ROWS = [
    (n, generate_text(n, 100 + n, lang), lang)
    for n, lang in enumerate(["en", "de", "ru"] * 3)
]


def tokenize(text):
    return regex.findall(r"\p{L}[\p{L}\p{M}]*", (text or "").lower())


def extract_features(word, order):
    padded = f" {word} "
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


class ReferenceBackoffModel:
    """Pure-Python reference implementation of the backoff model that scores one word at a time."""

    def __init__(self, rows):
        counts = defaultdict(Counter)
        for _, text, lang in rows:
            for order in range(5):
                counts[lang, order].update(
                    f for w in tokenize(text) for f in extract_features(w, order)
                )
        self.languages = sorted(
            {row[2] for row in rows}, key=lambda lang: -counts[lang, 0].total()
        )
        self.costs = defaultdict(dict)
        for (lang, order), feature_counts in counts.items():
            total = feature_counts.total()
            for feature, count in feature_counts.items():
                self.costs[order, feature][lang] = -math.log(count / total)

    def cost(self, word, lang):
        for order in (0, 4, 3, 2, 1):
            keys = [(order, feature) for feature in extract_features(word, order)]
            if known_costs := [self.costs[key] for key in keys if key in self.costs]:
                return sum(
                    costs.get(lang, -math.log(5e-7)) for costs in known_costs
                ) / len(known_costs)
        return 0.0

    def verdict(self, text):
        if not (words := tokenize(text)):
            return "und", 0.0, 0
        mean_costs = {
            lang: fmean(self.cost(word, lang) for word in words)
            for lang in self.languages
        }
        best_lang = min(mean_costs, key=mean_costs.get)
        return (
            best_lang,
            1
            / sum(
                math.exp(mean_costs[best_lang] - mean) for mean in mean_costs.values()
            ),
            len(words),
        )


def test_predictions_match_reference_backoff_model(spark):
    unseen_texts = [
        "Ungschpfkeitachzu",
        "ЩАЖИМЫКАЛОЕТ—ни«ка»",
        "üq",
        "梦",
        "…😀́ ²",
        "th3er_an",
    ]
    rows = [*enumerate(unseen_texts, 200), *make_edge_case_rows()]
    training_docs = documents(spark, [*TRAINING_ROWS, (9, "ü", None)])
    model = LanguageModel.train(with_conflicting_columns(training_docs))
    actual = identify_languages(with_conflicting_columns(documents(spark, rows)), model)

    reference_model = ReferenceBackoffModel(TRAINING_ROWS)
    reference_predictions = [(row[0], *reference_model.verdict(row[1])) for row in rows]
    expected = sort_rows(
        (doc_id, lang, n_words, score)
        for doc_id, lang, score, n_words in reference_predictions
    )
    actual = collect_sorted_rows(actual, "doc_id", "lang", "n_words", "score")
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-5
    )
    assert [prediction[1] for prediction in reference_predictions[:5]] == [
        "de",
        "ru",
        "de",
        "ru",
        "und",
    ]


def test_model_stays_sparse_with_hundreds_of_languages(spark):
    def make_language_row(lang_index, seed):
        """Build a document row in a synthetic language with its own alphabet of 26 ideographs."""
        char_map = {ord("a") + i: 0x4E00 + 26 * lang_index + i for i in range(26)}
        return (
            lang_index,
            generate_text(seed, 150).lower().translate(char_map),
            f"script-{lang_index}",
        )

    training_rows = [make_language_row(i, "seen") for i in range(400)]
    model = LanguageModel.train(documents(spark, training_rows))
    n_entries = sum(len(lexicon.hashes) for lexicon in model.lexicons)
    assert n_entries == len(training_rows) * len(
        ReferenceBackoffModel(training_rows[:1]).costs
    )

    unseen_docs = documents(spark, [make_language_row(i, "unseen") for i in range(400)])
    predictions = identify_languages(unseen_docs, model)
    assert collect_sorted_rows(predictions, "doc_id", "lang") == collect_sorted_rows(
        unseen_docs, "doc_id", "lang"
    )


def test_similar_features_have_no_hash_collisions():
    anagrams = map(bytes, permutations(b"abcdefgh"))
    short_ngrams = (
        bytes(ngram) for size in range(3) for ngram in product(range(256), repeat=size)
    )
    features = pa.array([*anagrams, *short_ngrams])
    hashes = arrays.hash_texts(features).tolist()
    assert len(set(hashes)) == len(features)
    assert arrays.hash_texts(features[7:9]).tolist() == hashes[7:9]


def test_filtering_on_score_evaluates_udf_once(spark, capsys):
    docs = documents(spark, TRAINING_ROWS)
    identify_languages(docs, LanguageModel([], [])).filter("score > 0.5").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_held_out_documents_are_classified_without_label_leakage(
    spark, example_dir, dataset
):
    docs = read_corpus_table(spark, example_dir, "documents")
    relabelled_docs = docs.filter(in_fold(2, 4)).replace(
        ["en", "de", "fr", "es"], "secret", "lang"
    )
    dataset_dir = dataset(documents=docs.filter(~in_fold(2, 4)).union(relabelled_docs))
    held_out = (
        queries.predicted_languages(spark, dataset_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    rows = held_out.select("lang", "lang_pred", "score").collect()
    assert len(rows) == relabelled_docs.count() and all(
        0 <= row.score <= 1 for row in rows
    )
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.95 * len(rows)
    assert "secret" not in {row.lang_pred for row in rows}


@pytest.mark.parametrize("limit", ["MAX_LANGUAGES", "MAX_MODEL_ENTRIES"])
def test_training_raises_when_model_exceeds_size_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(language_id, limit, 2)
    with pytest.raises(ValueError):
        LanguageModel.train(documents(spark, TRAINING_ROWS))
