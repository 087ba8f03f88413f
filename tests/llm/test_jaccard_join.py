import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import samples
from tests.llm.samples import (
    documents,
    make_near_duplicate,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)
from veilmart.llm import graph, jaccard_join, shingles
from veilmart.llm.jaccard_join import near_duplicate_groups


def get_shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def are_similar(a, b, threshold):
    return bool(a) and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))


def assert_matches_brute_force(docs, width, threshold):
    shingle_sets = [
        (row.doc_id, get_shingle_set(row.text, width)) for row in docs.collect()
    ]
    sets_with_id = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(sets_with_id, 2)
        if are_similar(x, y, threshold)
    ]
    components = samples.label_connected_components(
        [doc_id for doc_id, _ in shingle_sets], edges
    )
    expected = [
        (doc_id, len(shingle_set), components[doc_id])
        for doc_id, shingle_set in shingle_sets
    ]
    assert collect_sorted_rows(
        near_duplicate_groups(docs, width, threshold), "*"
    ) == sort_rows(expected)


@pytest.mark.parametrize("threshold", [0.55, 0.7, 0.8, 0.9, 1])
@pytest.mark.parametrize("levels", [[0], [9], [0, 3, 9], [3, 9, 9, 9]])
def test_similar_sets_share_prefix_signature_for_any_ordering(threshold, levels):
    rng = random.Random(0)
    vocabularies = [[f"w{size}-{n}" for n in range(size)] for size in (3, 10, 20, 40)]
    word_lists = [
        rng.sample(v, rng.randint(len(v) * 2 // 3, len(v))) for v in vocabularies * 40
    ]
    order = np.random.default_rng(0).choice(
        np.array(levels, np.uint8), 2**shingles.CELL_BITS
    )
    profiler = shingles.ShingleProfiler(order, 1, Fraction(str(threshold)))
    profiles = profiler.profiles(
        pa.array([" ".join(words).encode() for words in word_lists])
    ).to_pylist()
    for (set_a, profile_a), (set_b, profile_b) in combinations(
        zip(map(set, word_lists), profiles), 2
    ):
        if are_similar(set_a, set_b, threshold):
            assert set(profile_a["prefix"]) & set(profile_b["prefix"])


def test_similarity_boundaries_and_edge_case_rows_match_brute_force(spark):
    words = [f"w{i}" for i in range(12)]
    texts = [
        *(" ".join(words), " ".join(words[:11]), " ".join(words[2:])),
        *("One  two", "one\ttwo\n", "one", "one two one two", "two one two one"),
        *("É a", "é a", "a b", "a b"),
        make_near_duplicate(generate_text("long", 30_000), 1, 300),
        make_near_duplicate(generate_text("the other", 60), 2, 1),
        generate_text("no id", 60),
    ]
    assert_matches_brute_force(
        samples.with_conflicting_columns(
            documents(spark, texts + make_edge_case_rows())
        ),
        3,
        0.9,
    )


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8)])
def test_clusters_and_transitive_chains_match_brute_force(
    spark, monkeypatch, request, width, threshold
):
    if width == 5:
        request.getfixturevalue("small_keys_are_hot")
        monkeypatch.setattr(graph, "LINKS_PER_TASK", 150)
        monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 3000)
        monkeypatch.setattr(jaccard_join, "CROWD", 4)
    rng = random.Random(width)
    chain = [generate_text("chain", 130)]
    for step in range(30):
        chain.append(make_near_duplicate(chain[-1], step, 2))
    texts = [
        make_near_duplicate(generate_text(n % 3, 125 + n % 8), n, rng.randrange(5))
        for n in range(100, 250)
    ]
    texts += (
        chain
        + [chain[3]] * 20
        + [f"{chain[0]} {generate_text(n, n)}" for n in range(0, 60, 3)]
    )
    rng.shuffle(texts)
    assert_matches_brute_force(documents(spark, texts), width, threshold)


def test_similar_pairs_returns_all_matches_between_distinct_sets(spark):
    texts = [
        make_near_duplicate(generate_text(n // 50, 100), n, 1 + n % 3)
        for n in range(56)
    ]
    shingle_sets = [get_shingle_set(text, 5) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    expected = [
        (a, b, False)
        for a, b in pairs
        if are_similar(shingle_sets[a], shingle_sets[b], 0.8)
    ]
    actual = jaccard_join.similar_pairs(
        documents(spark, [*texts, texts[3].upper(), None, None])
    )
    assert collect_sorted_rows(actual, "*") == sort_rows([*expected, (56, 3, True)])


def test_near_duplicate_cluster_needs_linear_number_of_comparisons(spark, monkeypatch):
    pair_counts = []
    original_plausible = jaccard_join._plausible

    def plausible_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_plausible(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_plausible", plausible_spy)
    texts = [
        make_near_duplicate(generate_text("family", 150), seed, 1)
        for seed in range(1000)
    ]
    assert set(
        collect_sorted_rows(
            near_duplicate_groups(documents(spark, texts)), "component_id"
        )
    ) == {(0,)}
    assert sum(pair_counts) < 10 * len(texts)
