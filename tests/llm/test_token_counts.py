import math

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
    with_conflicting_columns,
)
from veilmart.llm import queries, token_counts
from veilmart.llm.corpus import read_corpus_table
from veilmart.llm.token_counts import UnigramModel, count_tokens, sentencepiece_scores
from veilmart.llm.tokenizing import resolve_tokenizer_path


def viterbi(pretoken, piece_scores, byte_score):
    best = [(0.0, 0)]
    for stop in range(1, len(pretoken) + 1):
        candidates = [
            (best[start][0] + piece_scores[pretoken[start:stop]], best[start][1] + 1)
            for start in reversed(range(max(0, stop - 20), stop))
            if pretoken[start:stop] in piece_scores
        ]
        num_bytes = len(pretoken[stop - 1].encode())
        candidates.append(
            (best[-1][0] + num_bytes * byte_score, best[-1][1] + num_bytes)
        )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1]


def assert_matches_viterbi(counts_df, docs, piece_scores):
    max_chars = token_counts.MAX_PRETOKEN_CHARS
    byte_score = min(piece_scores.values()) - 10
    expected = []
    for doc in docs.collect():
        words = [f" {word}" for word in doc.text.split(" ")] if doc.text else []
        pretokens = [
            word[i : i + max_chars]
            for word in words
            for i in range(0, len(word), max_chars)
        ]
        results = [
            viterbi(pretoken, piece_scores, byte_score) for pretoken in pretokens
        ]
        scores = [score for score, _ in results]
        counts = [count for _, count in results]
        expected.append((doc.doc_id, len(pretokens), sum(counts), math.fsum(scores)))
    for row, expected_row in zip(
        collect_sorted_rows(counts_df, "*"), sort_rows(expected), strict=True
    ):
        assert row[:3] == expected_row[:3] and row[3] == pytest.approx(expected_row[3])


def test_uses_most_likely_segmentation_instead_of_greedy(spark):
    piece_scores = {
        " ": -1.0,
        " a": -1.0,
        " ab": -1.0,
        "b": -1.0,
        "bc": -1.0,
        "c": -5.0,
        "bb": -2.0,
    }
    docs = documents(spark, ["abc", "ab", "abb abc  ab", "aé😀"])
    counts_df = count_tokens(docs, UnigramModel.of_pieces(piece_scores))
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == [
        (0, 2),
        (1, 1),
        (2, 6),
        (3, 7),
    ]
    assert_matches_viterbi(counts_df, docs, piece_scores)


def test_edge_case_rows_match_reference_viterbi(spark):
    piece_scores = sentencepiece_scores(
        resolve_tokenizer_path(queries.COUNTING_VOCABULARY)
    )
    docs = documents(spark, [*make_edge_case_rows(), "unbroken" * 1200, "a\nb▁c 梦"])
    counts_df = count_tokens(
        with_conflicting_columns(docs), UnigramModel.of_pieces(piece_scores)
    )
    assert_matches_viterbi(counts_df, docs, piece_scores)


def test_sliced_arrow_batch_counts_match_full_batch():
    model = UnigramModel.of_pieces({" ": -1.0, "é": -2.0, "ab": -1.0})
    texts = [text.encode() for text in ("ab é" * 40, "", "éab ab", "b é")]
    slice_counts = token_counts._count(pa.array(texts)[1:], model)
    assert (
        slice_counts.to_pylist()
        == token_counts._count(pa.array(texts), model).to_pylist()[1:]
    )


def test_example_corpus_counts_are_close_to_sentencepiece(spark, example_dir):
    texts = [
        doc.text for doc in read_corpus_table(spark, example_dir, "documents").collect()
    ]
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.COUNTING_VOCABULARY)
    )
    counts = [
        row.n_tokens
        for row in queries.unigram_token_counts(spark, example_dir).collect()
    ]
    assert len(counts) == len(texts)
    assert sum(counts) == pytest.approx(
        sum(map(len, tokenizer.encode(texts))), rel=0.05
    )
