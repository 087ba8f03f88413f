import math

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from veilmart.llm import queries
from veilmart.llm.corpus import in_fold, read_corpus_table
from veilmart.llm.quality import RuleEnsemble, compute_text_features, score_quality
from veilmart.llm.text_statistics import STATISTICS

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_features_match_hand_computed_values(spark):
    text = "Go go now.\nGo go now.\n#1 é"
    features_df = (
        compute_text_features(documents(spark, [None, text, ""], 1))
        .orderBy("doc_id")
        .drop("doc_id")
    )
    null_features, actual, empty_features = (
        row.asDict() for row in features_df.collect()
    )
    assert null_features == empty_features == dict.fromkeys(STATISTICS, 0.0)
    byte_counts = {
        "upper": 2,
        "digit": 1,
        "space": 7,
        "punctuation": 2,
        "symbol": 1,
        "non_ascii": 2,
    }
    word_counts = dict(
        short_word=6, long_word=0, distinct_word=4, top_word=4, distinct_pair=6
    )
    assert actual == pytest.approx(
        {f"{name}_share": count / 27 for name, count in byte_counts.items()}
        | {f"{name}_share": count / 8 for name, count in word_counts.items()}
        | {
            "n_words": 8,
            "mean_word_bytes": 20 / 8,
            "n_lines": 3,
            "mean_line_bytes": 25 / 3,
        }
        | {"distinct_line_share": 2 / 3, "finished_line_share": 2 / 3}
    )


def test_held_out_labels_are_predicted_without_leaking_into_training(
    spark, example_dir, dataset
):
    labels = read_corpus_table(spark, example_dir, "labels")
    # If held-out labels leaked into training, these flipped copies would outweigh all other labels.
    flipped = labels.filter(in_fold(0, 5)).withColumn("quality", 1 - col("quality"))
    flipped = flipped.withColumn("copy", explode(sequence(lit(1), lit(20)))).drop(
        "copy"
    )
    docs = read_corpus_table(spark, example_dir, "documents")
    dataset_dir = dataset(
        documents=docs, labels=labels.filter(~in_fold(0, 5)).union(flipped)
    )

    scores = queries.quality_scores(spark, dataset_dir)
    assert scores.filter("score BETWEEN 0 AND 1").count() == docs.count()
    rows = scores.filter("held_out").join(labels, "doc_id").collect()
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    num_correct = sum(row.predicted == row.quality for row in rows)
    assert num_correct >= 0.9 * len(rows) and num_correct > sum(
        row.quality for row in rows
    )


def test_compiled_score_is_sigmoid_of_summed_matching_rule_weights(spark):
    # Synthetic low-quality documents: all-caps text and a single repeated word.
    spam_texts = [generate_text(n, 50).upper().replace(" ", "!! ") for n in range(15)]
    spam_texts += ["buy " * n for n in range(20, 35)]
    texts = [generate_text(n, 20 + n) for n in range(60)] + spam_texts
    labels = [(n, int(n < 60)) for n in range(90) if n % 3]
    labels += [(0, None), (None, 1), (3, 7), (999, 0)]
    features_df = compute_text_features(
        with_conflicting_columns(documents(spark, texts + make_edge_case_rows()))
    )
    labels = with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    ensemble = RuleEnsemble.fit(features_df, labels, training_rows=50)

    assert len(str(ensemble).splitlines()) == len(ensemble.weights) + 1 > 1
    for row in features_df.withColumn("score", ensemble.score()).collect():
        log_odds = ensemble.intercept + sum(
            weight
            for rule, weight in ensemble.weights.items()
            if all(
                (row[condition.statistic] > condition.threshold) == condition.above
                for condition in rule
            )
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)))
        if row.doc_id in range(90):
            assert (row.score > 0.5) == (row.doc_id < 60)


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0), (1, 1)], 0.5)]
)
def test_uninformative_labels_fall_back_to_smoothed_class_prior(spark, labels, score):
    docs = documents(spark, ["a", "a", None])
    scores = score_quality(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.score for row in scores.collect()] == pytest.approx([score] * 3)
