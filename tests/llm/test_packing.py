import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from veilmart.llm import packing, queries
from veilmart.llm.corpus import read_corpus_table
from veilmart.llm.tokenizing import TextEncoder, resolve_tokenizer_path

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(resolve_tokenizer_path(WORD_BPE), end_id=1)


@cache
def plain_tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_with_reference_tokenizer(texts, name=WORD_BPE):
    tokenizer = plain_tokenizer(name)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def assert_sequences_are_full(pieces, window):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, window)
        assert 0 < piece.length <= window - piece.offset
        position += piece.length


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 200), st.integers(1, 50)), min_size=1, max_size=5
    ),
    st.integers(1, 8),
)
def test_closed_form_matches_simulated_deficit_round_robin(queues, grain):
    scheduler = packing.DeficitRoundRobin.of(*zip(*queues), window=16, grain=grain)
    deficits = [0.0] * len(queues)
    sent = [0] * len(queues)
    stream = []
    while len(stream) < scheduler.sizes.sum():
        for queue, (size, _) in enumerate(queues):
            deficits[queue] += scheduler.quanta[queue] / 2**16
            while deficits[queue] >= grain and sent[queue] < size:
                stream += [
                    (queue, t)
                    for t in range(sent[queue], min(sent[queue] + grain, size))
                ]
                sent[queue] += grain
                deficits[queue] -= grain
    positions = scheduler.place_of(*np.array(stream, np.int64).reshape(-1, 2).T)
    assert positions.tolist() == list(range(len(stream)))


@pytest.mark.parametrize("name, by_word", [(WORD_BPE, True), (BYTE_BPE, False)])
def test_token_ids_match_reference_tokenizer(spark, name, by_word):
    texts = [
        None,
        "It's 3.14, isn't it?.. A.,. b.'s x'. ''s, ΟΔΟΣ. İ, é. ́a  b c\x1cd\x85e",
        "a<|endoftext|>b <|startoftext|>. <|ENDOFTEXT|>,\x0b\x0c\r\n😀. "
        + "long" * 500,
    ]
    encoder = TextEncoder(resolve_tokenizer_path(name), end_id=1)
    rows = (
        documents(spark, texts)
        .orderBy("doc_id")
        .select(encoder.encode(spark, "text"))
        .collect()
    )
    assert encoder.by_word == by_word
    assert [
        np.frombuffer(ids, "u2").tolist() for (ids,) in rows
    ] == encode_with_reference_tokenizer(texts, name)


@pytest.fixture(scope="module")
def used_encoder():
    """Provide an in-process encoder whose word cache persists across texts."""
    return TextEncoder(resolve_tokenizer_path(WORD_BPE), end_id=1)


FRAGMENTS = st.one_of(
    st.sampled_from(
        [*" .,'#<>|\n7asTéßİΣǅ\u0301", "'re", "'LL", "<|endoftext|>", "<|EndOfText|>"]
    ),
    st.characters(max_codepoint=0x600),
    st.characters(codec="utf-8"),
)


@settings(deadline=None, max_examples=1000)
@given(st.lists(FRAGMENTS, max_size=20).map("".join))
def test_cached_word_encoding_matches_full_text_encoding(used_encoder, text):
    (ids,) = used_encoder.encode_texts(pa.array([text.encode()])).to_pylist()
    assert [np.frombuffer(ids, "u2").tolist()] == encode_with_reference_tokenizer(
        [text]
    )


def test_packed_pieces_cover_all_tokens_in_example_corpus(spark, example_dir):
    docs = read_corpus_table(spark, example_dir, "documents").collect()
    expected = dict(
        zip(
            (doc.doc_id for doc in docs),
            encode_with_reference_tokenizer(doc.text for doc in docs),
        )
    )
    pieces = queries.packed_pieces(spark, example_dir).collect()
    covered_tokens = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            covered_tokens[piece.doc_id],
            len(ids),
        )
        piece_token_ids = np.array(ids[piece.start : piece.start + piece.length], "<u4")
        assert piece.ids_crc32 == zlib.crc32(piece_token_ids)
        covered_tokens[piece.doc_id] += piece.length
    assert covered_tokens == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert_sequences_are_full(pieces, 2048)


def test_sequences_match_source_weights_regardless_of_partitioning(
    spark, encoder, request
):
    rows = [(n, generate_text(n, 20 + n), "en", "aab-c"[n % 5]) for n in range(100)]
    weights = {"a": 0.2, "b": 0.5}

    def pack(n_partitions):
        return packing.pack_documents(
            documents(spark, rows, n_partitions), encoder, weights, 128, grain=2
        )

    pieces = pack(1).collect()
    request.getfixturevalue("nothing_is_small")
    assert collect_sorted_rows(pack(4), "*") == sort_rows(map(tuple, pieces))

    mixtures = defaultdict(Counter)
    for piece in pieces:
        mixtures[piece.sequence_id][piece.source] += piece.length
    n_mixed_sequences = max(
        seq_id for seq_id, mixture in mixtures.items() if mixture["b"]
    )
    assert n_mixed_sequences > 20
    for source, weight in weights.items():
        errors = [
            mixtures[seq_id][source] - weight * 128
            for seq_id in range(n_mixed_sequences)
        ]
        assert max(map(abs, errors)) <= 8 and abs(sum(errors)) <= 8
    assert_sequences_are_full(pieces, 128)


def test_preserves_tokens_of_edge_case_rows_and_overflow_sources(
    spark, encoder, monkeypatch
):
    monkeypatch.setattr(packing, "MAX_QUEUES", 2)
    rows = make_edge_case_rows() + [
        (n, generate_text(n, 30), "en", f"host{n}") for n in range(5)
    ]
    pieces = packing.pack_documents(
        with_conflicting_columns(documents(spark, rows)), encoder
    )
    assert_sequences_are_full(pieces.collect(), 2048)

    token_counts = Counter()
    for sequence in packing.assemble_sequences(pieces, pad_id=70_000).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [70_000] * (2048 - sequence.n_tokens)
        token_counts.update(ids[: sequence.n_tokens])
    assert token_counts == Counter(
        token_id
        for ids in encode_with_reference_tokenizer(row[1] for row in rows)
        for token_id in ids
    )


def test_raises_when_weights_leave_no_share_for_a_source(spark, encoder):
    with pytest.raises(ValueError, match="no share"):
        packing.pack_documents(documents(spark, ["some text"]), encoder, {"books": 1.0})
