import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from veilmart.llm import queries, substring_dedup
from veilmart.llm.corpus import read_corpus_table
from veilmart.llm.suffixes import bucket_pointers, suffix_array


def brute_force_dedup(docs, length):
    """Yield each document's ID, size, removed span lengths and remaining bytes by counting all windows."""
    texts = [(row.doc_id, (row.text or "").encode()) for row in docs.collect()]
    window_counts = Counter(
        t[i : i + length] for _, t in texts for i in range(len(t) - length + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = True
        span_lengths = [
            len(list(run))
            for is_duplicate, run in groupby(duplicate_mask.tolist())
            if is_duplicate
        ]
        yield doc_id, len(text), span_lengths, np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def assert_matches_brute_force(docs, length):
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            [span.stop - span.start for span in row.spans],
            bytes(row.kept),
        )
        for row in substring_dedup.remove_duplicate_substrings(docs, length).collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(docs, length))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 70_000]), min_size=1, max_size=80),
    st.integers(1, 30),
)
def test_bucket_pointers_and_suffix_array_match_brute_force(symbols, depth):
    prefixes = [symbols[i : i + depth] for i in range(len(symbols))]
    expected_ranks = [sum(other < prefix for other in prefixes) for prefix in prefixes]
    assert bucket_pointers(np.array(symbols), depth).tolist() == expected_ranks
    expected_order = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert suffix_array(np.array(symbols)).tolist() == expected_order


def test_example_corpus_matches_brute_force(spark, example_dir):
    docs = read_corpus_table(spark, example_dir, "documents")
    expected = [
        (
            doc_id,
            size,
            sum(span_lengths),
            len(span_lengths),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, span_lengths, remaining_bytes in brute_force_dedup(docs, 200)
    ]
    assert collect_sorted_rows(
        queries.repeated_passages(spark, example_dir), "*"
    ) == sort_rows(expected)


def test_boundary_conditions_and_edge_case_rows_match_brute_force(spark):
    short_text, exact_text, split_text = (
        generate_text(seed, 80) for seed in ("short", "exact", "halves")
    )
    cross_segment_text = generate_text("long", 30_000)[16_300:16_600]
    texts = [
        *(f"1{short_text[:199]}2", f"3{short_text[:199]}4"),
        *(f"5{exact_text[:200]}6", exact_text[:200]),
        *(split_text[:150], split_text[150:300], split_text[:300]),
        *("z" * 200, "q" * 201, "é" * 300, f"<{cross_segment_text}>"),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(documents(spark, texts + make_edge_case_rows())), 200
    )


@pytest.mark.parametrize("length", [9, 30])
def test_skewed_buckets_match_brute_force(
    spark, monkeypatch, small_keys_are_hot, length
):
    monkeypatch.setattr(substring_dedup, "BUCKET_PIECES", 3)
    monkeypatch.setattr(substring_dedup, "SEGMENT_WINDOWS", 25)
    rng = random.Random(length)

    def random_text(size):
        return "".join(rng.choices("abc", k=size))

    shared_substrings = [
        random_text(length * 2 // 3),
        random_text(length * 2),
        "ab" * length,
    ]
    texts = [
        random_text(rng.randrange(40)) + rng.choice(shared_substrings) + random_text(20)
        for _ in range(60)
    ]
    assert_matches_brute_force(documents(spark, texts + texts[:1] * 20), length)
