import random
import re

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
from veilmart.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from veilmart.llm.fm_index import NOTHING, FmIndex

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(rows, items, width):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            item_key = "null" if item_id is None else str(item_id)
            ngram_index.setdefault(tuple(words[start : start + width]), set()).add(
                item_key
            )
    for doc_id, text in {row[:2] for row in rows}:
        words = tokenize(text)
        matched_positions = set()
        matched_items = set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - size + 1):
                if item_keys := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_items |= item_keys
        yield doc_id, len(words), sorted(matched_positions), sorted(matched_items)


def assert_matches_brute_force(spark, rows, items, width, **options):
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark = with_conflicting_columns(spark.createDataFrame(items, BENCHMARK_SCHEMA))
    actual = [
        (
            row.doc_id,
            row.n_words,
            [i for span in row.word_spans for i in range(*span)],
            row.item_ids,
        )
        for row in find_contamination(docs, benchmark, width, **options).collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force_overlap(rows, items, width))


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 4), max_size=150),
    st.lists(
        st.lists(st.integers(0, 9), min_size=1, max_size=3), min_size=1, max_size=8
    ),
    st.integers(1, 20),
)
def test_fm_index_finds_all_occurrences(text, patterns, sample_rate):
    padded = np.array(
        [pattern + [NOTHING] * (3 - len(pattern)) for pattern in patterns]
    )
    pattern_ids, positions = FmIndex(np.array(text), sample_rate).find(padded)
    assert sorted(zip(pattern_ids.tolist(), positions.tolist())) == [
        (pattern_id, start)
        for pattern_id, pattern in enumerate(patterns)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]


def test_overlap_boundaries_and_edge_case_rows_match_brute_force(spark):
    item_words = generate_text("item", 30).split()
    texts = [
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
        "-".join(item_words[5:15]).upper(),
        " ".join([*item_words[:12], "gap", *item_words[12:]]),
        "Ünï and ÜNÏ; 12, 34",
    ]
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[3:14])),
        (9, "12 34"),
        (None, "Ünï"),
    ]
    items += [
        (3, None),
        (4, "?!"),
        (5, generate_text("long", 30_000)[-300:]),
        (6, generate_text("twice", 60)),
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *make_edge_case_rows()], items, 10
    )


@pytest.mark.parametrize("block_bytes", [150, 10**6])
def test_dense_matches_are_independent_of_block_size(spark, block_bytes):
    rng = random.Random(1)

    def generate_rows(count, max_words):
        return [
            (n, " ".join(rng.choices("abcd", k=rng.randint(2, max_words))))
            for n in range(count)
        ]

    assert_matches_brute_force(
        spark, generate_rows(40, 60), generate_rows(14, 7), 4, block_bytes=block_bytes
    )


def test_empty_benchmark_produces_no_matches(spark):
    assert_matches_brute_force(spark, [(1, "some words"), (2, None)], [], 10)


def test_removes_contaminated_spans_or_drops_documents(spark):
    docs = documents(
        spark, ["Café: One, two THREE four; später", "one two three", "one two", None]
    )
    benchmark = spark.createDataFrame([(1, "one two three four")], BENCHMARK_SCHEMA)
    contamination = find_contamination(docs, benchmark, 3)
    assert collect_sorted_rows(drop_contaminated(docs, contamination), "doc_id") == [
        (2,),
        (3,),
    ]
    cleaned_rows = collect_sorted_rows(
        remove_contaminated_spans(docs, contamination), "doc_id", "text", "n_chars"
    )
    assert cleaned_rows == [
        (0, "Café: ; später", 14),
        (2, "one two", 7),
        (3, None, None),
    ]
