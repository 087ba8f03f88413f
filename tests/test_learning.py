"""Tests for the ML models, covering baseline comparisons on held-out rows and degenerate input."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import (
    read_distinct_records,
    read_input_rows,
    read_staged_persons,
    collect_sorted_tuples,
)
from tests.rows import make_dataframe, landed, person
from veilmart.functions.sql import EXAMPLE_SETTINGS
from veilmart.learning import queries
from veilmart.learning.anomalies import score_loads
from veilmart.learning.country import propose_countries
from veilmart.learning.matching import score_pairs
from veilmart.learning.propensity import score_provider_propensity
from veilmart.learning.training import fit_logistic
from veilmart.sources.dataset import read_tables


def get_expected_split(row_id):
    return "train" if row_id % 5 else "test"


def get_address_field(row, name):
    return (row["address"] or {}).get(name)


@pytest.mark.parametrize("rows", [10**3, 10**6, 10**12])
def test_logistic_fit_recovers_known_log_odds_at_any_scale(spark, rows):
    counts = [
        (0, True, rows),
        (0, False, 3 * rows),
        (1, True, 2 * rows),
        (1, False, rows),
    ]
    train_df = spark.createDataFrame(counts, "x int, label boolean, count long")
    model = fit_logistic(train_df, {"x": col("x"), "never": lit(0)})
    assert model.intercept == pytest.approx(-math.log(3), abs=0.02)
    assert model.weights["x"] == pytest.approx(math.log(6), abs=0.02)


def test_propensity_log_loss_is_on_par_with_smoothed_country_baseline(
    spark, data_dir, example_dir
):
    persons = {row["id"]: row for row in read_staged_persons(data_dir)}
    predictions = collect_sorted_tuples(queries.learn_gmail_propensity(spark, data_dir))
    assert [id for id, _, _ in predictions] == sorted(persons)
    prob_by_features = {}
    rows_by_split = defaultdict(list)
    for id, split, prob in predictions:
        row = persons[id]
        assert split == (get_expected_split(id) if row["email_provider"] else "unknown")
        assert (
            0
            < prob
            == prob_by_features.setdefault((row["age"], row["country"]), prob)
            < 1
        )
        label = row["email_provider"] == EXAMPLE_SETTINGS.provider
        rows_by_split[split].append((row["country"], label, prob))
    if data_dir != example_dir:
        return

    totals = Counter(country for country, _, _ in rows_by_split["train"])
    positives = Counter(
        country for country, label, _ in rows_by_split["train"] if label
    )
    prior = 50 * positives.total() / totals.total()

    def log_loss(label, prob):
        return -math.log(prob if label else 1 - prob)

    test_rows = rows_by_split["test"]
    baseline_loss = mean(
        log_loss(label, (positives[country] + prior) / (totals[country] + 50))
        for country, label, _ in test_rows
    )
    assert (
        mean(log_loss(label, prob) for _, label, prob in test_rows)
        <= 1.01 * baseline_loss
    )


def test_propensity_does_not_train_on_held_out_rows(spark):
    persons = [
        person(id, 34, "post.example") if id % 5 else person(id) for id in range(99)
    ]
    scored_df = score_provider_propensity(
        make_dataframe(spark, "persons", persons), EXAMPLE_SETTINGS
    )
    assert all(0 < row.probability < 0.05 for row in scored_df.collect())


def test_country_prediction_accuracy_meets_zipcode_baseline(
    spark, data_dir, example_dir
):
    records = read_distinct_records(data_dir)
    country_by_seq = {
        seq: get_address_field(row, "country") for seq, row in records.items()
    }
    splits = {
        seq: get_expected_split(seq) if country_by_seq[seq] else "missing"
        for seq in records
    }
    train_seqs = [seq for seq in records if splits[seq] == "train"]
    country_counts = Counter(country_by_seq[seq] for seq in train_seqs)
    predictions = collect_sorted_tuples(queries.learn_missing_country(spark, data_dir))
    assert [row[:2] for row in predictions] == sorted(
        item for item in splits.items() if item[1] != "train"
    )
    assert all(
        predicted in country_counts and 0 <= confidence <= 1
        for _, _, predicted, confidence in predictions
    )
    if data_dir != example_dir:
        return

    def get_zipcode_prefix(seq):
        zipcode = get_address_field(records[seq], "zipcode")
        return zipcode and zipcode[:2]

    counts_by_prefix = defaultdict(Counter)
    for seq in train_seqs:
        counts_by_prefix[get_zipcode_prefix(seq)][country_by_seq[seq]] += 1

    def predict_baseline(seq):
        counts = counts_by_prefix.get(get_zipcode_prefix(seq), country_counts)
        return min(counts, key=lambda country: (-counts[country], country))

    test_predictions = {
        seq: predicted for seq, split, predicted, _ in predictions if split == "test"
    }
    accuracy = mean(
        predicted == country_by_seq[seq] for seq, predicted in test_predictions.items()
    )
    assert accuracy >= mean(
        predict_baseline(seq) == country_by_seq[seq] for seq in test_predictions
    )


def test_no_country_is_predicted_without_training_records(spark):
    records_df = make_dataframe(
        spark, "raw_persons", [landed(5, 1), landed(6, 2, address=None)]
    )
    assert collect_sorted_tuples(propose_countries(records_df)) == [
        (5, "test", None, 0.0),
        (6, "missing", None, 0.0),
    ]


def test_matching_makes_at_most_half_the_errors_of_email_baseline(
    spark, data_dir, example_dir
):
    records = read_distinct_records(data_dir)
    pairs = {
        row["pair_id"]: (
            records[row["seq_a"]],
            records[row["seq_b"]],
            row["same_person"],
        )
        for row in read_input_rows(data_dir, "match_labels")
        if row["seq_a"] in records and row["seq_b"] in records
    }
    predictions = collect_sorted_tuples(queries.learn_duplicate_match(spark, data_dir))
    assert [row[0] for row in predictions] == sorted(pairs)
    errors = Counter()
    for pair_id, split, prob, is_match in predictions:
        a, b, label = pairs[pair_id]
        assert split == ("unreviewed" if label is None else get_expected_split(pair_id))
        assert 0 <= prob <= 1 and is_match == (prob >= 0.5)
        if split == "test":
            errors["model"] += is_match != label
            errors["emails"] += (
                a["email"] is not None and a["email"] == b["email"]
            ) != label
    if data_dir == example_dir:
        assert errors["model"] <= errors["emails"] / 2


def test_matching_is_symmetric_and_ignores_held_out_labels(spark, example_dir):
    pairs_df, records_df = read_tables(
        spark, example_dir, "match_labels", "raw_persons"
    )
    flipped_label = col("same_person") != (col("pair_id") % 5 == 0)
    swapped_df = pairs_df.select("pair_id", "seq_b", "seq_a", flipped_label).toDF(
        *pairs_df.columns
    )
    scores_before, scores_after = (
        dict(
            collect_sorted_tuples(score_pairs(df, records_df), "pair_id", "probability")
        )
        for df in (pairs_df, swapped_df)
    )
    assert scores_after == pytest.approx(scores_before)


def test_only_loads_with_injected_anomalies_are_flagged(spark):
    rng = random.Random(4)

    def make_normal_fields():
        host = rng.choice(["gmail", "post", "box"])
        return {"email": None if rng.random() < 0.03 else f"orla@{host}.example"}

    loads = {
        load_id: [make_normal_fields() for _ in range(rng.randint(30, 60))]
        for load_id in range(80)
    }
    loads[100] = [make_normal_fields() | {"birthday": "31.12.1990"} for _ in range(40)]
    loads[101] = [{"email": "orla@gmail.example"}] * 40
    loads[102] = [make_normal_fields() for _ in range(1800)]
    loads[103] = [
        {"email": f"orla@{host}.example"} for host in ("gmail", "new", "new") * 14
    ]
    flattened_rows = [
        (load_id, fields) for load_id, rows in loads.items() for fields in rows
    ]
    records = [
        landed(seq, seq, load_id, **fields)
        for seq, (load_id, fields) in enumerate(flattened_rows)
    ]
    scored_df = score_loads(
        make_dataframe(spark, "raw_persons", records + records[:1] * 999),
        EXAMPLE_SETTINGS,
    )
    assert collect_sorted_tuples(
        scored_df.filter("is_anomalous"), "load_id", "reasons"
    ) == [
        (100, ["bad_birthday"]),
        (101, ["provider_mix"]),
        (102, ["size"]),
        (103, ["provider_mix"]),
    ]


def test_every_load_gets_an_anomaly_score(spark, data_dir):
    load_sizes = Counter(
        row["load_id"] for row in read_distinct_records(data_dir).values()
    )
    scored_loads = collect_sorted_tuples(
        queries.detect_anomalous_loads(spark, data_dir)
    )
    assert [row[:2] for row in scored_loads] == sorted(load_sizes.items())
    assert all(
        math.isfinite(score) and is_anomalous == bool(reasons)
        for _, _, score, is_anomalous, reasons in scored_loads
    )
