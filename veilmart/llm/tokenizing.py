"""Encode text as token IDs using a ``tokenizers`` file, which only needs to exist on the driver."""

import os
import re
import string
from array import array
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from veilmart.llm.arrays import make_text_udf
from veilmart.llm.corpus import valid_text_bytes
from veilmart.llm.words import WHITE_SPACE

# Maximum entry count and word length for each Python worker's token ID cache.
WORD_CACHE_SIZE = 2**19
_MAX_CACHED_WORD_BYTES = 64

_TRAILING_PUNCTUATION = b".,"
_PERIOD_AFTER_LETTER = re.compile(rb"\.(?<=[A-Za-z]\.)")
_COMMA_AFTER_LETTER = re.compile(rb",(?<=[A-Za-z],)")
# Upper bound for Latin, Greek and Cyrillic letters. No two of them compose into one character.
_ALPHABET_CODEPOINT_LIMIT = 0x530
_PROBE_TEXT = "One, two  three.\n\tFour's five... (six) 78 naïve,\r\n McEnd. "


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


class TextEncoder:
    """Encodes text as token IDs, packed as unsigned integers of ``id_bytes`` bytes each.

    ``end_id`` is appended to every text; no other special tokens are added. If the tokenizer
    encodes words independently and discards whitespace, word encodings are cached per worker.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        tokenizer = self._load()
        self.id_bytes = 2 if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else 4
        self.by_word = _supports_word_cache(tokenizer)

    def encode(self, spark: SparkSession, text: Column | str) -> Column:
        """Encode a text column as packed token IDs. Null text yields only ``end_id``."""
        broadcast_encoder = spark.sparkContext.broadcast(self)
        encode_udf = make_text_udf(
            lambda texts: broadcast_encoder.value.encode_texts(texts), "binary"
        )
        return encode_udf(valid_text_bytes(text))

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of valid UTF-8 byte strings as packed token IDs."""
        word_cache = self._words
        encode = word_cache.encode_by_word if self.by_word else word_cache.encode_whole
        packed_end_id = array(word_cache.typecode, [self.end_id]).tobytes()
        return pa.array(
            [encode(text) + packed_end_id for text in texts.to_pylist()], pa.binary()
        )

    @cached_property
    def _words(self) -> "_WordIds":
        return _WordIds(self._load(), "H" if self.id_bytes == 2 else "I")

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _WordIds(dict[bytes, bytes]):
    """Bounded cache of packed token IDs by word. Never evicts, as frequent words appear early."""

    def __init__(self, tokenizer: Tokenizer, typecode: str) -> None:
        self.tokenizer = tokenizer
        self.typecode = typecode
        self.model = tokenizer.model
        self.folds_case = self.encode_whole(b"A") == self.encode_whole(b"a")
        self.spellings = _normalized_letters(tokenizer)
        self.letters = frozenset(map(chr, self.spellings))
        self.added = [token.lower() for token in _added_tokens(tokenizer)]
        self.marks = "".join(filter(self._ends_a_word, string.punctuation))

    def encode_whole(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        return array(self.typecode, ids).tobytes()

    def encode_by_word(self, text: bytes) -> bytes:
        # Lowercasing and splitting off commas and periods greatly improves the cache hit rate.
        lowercased = text.lower()
        if self.folds_case and not any(token in lowercased for token in self.added):
            text = lowercased
        text = _COMMA_AFTER_LETTER.sub(b" ,", _PERIOD_AFTER_LETTER.sub(b" .", text))
        return b"".join(map(self.__getitem__, text.split()))

    def _ends_a_word(self, punctuation: str) -> bool:
        punctuation = punctuation.encode()
        is_boundary = self.encode_whole(b"a" + punctuation) == self.encode_whole(
            b"a " + punctuation
        )
        return is_boundary and not any(punctuation in token for token in self.added)

    def __missing__(self, word: bytes) -> bytes:
        decoded = word.decode()
        if self.letters.issuperset(decoded):
            # A run of letters is a single pre-token, and calling the model directly is much faster.
            tokens = self.model.tokenize(decoded.translate(self.spellings))
            packed_ids = array(self.typecode, [token.id for token in tokens]).tobytes()
        elif (stem := decoded.rstrip(self.marks)) != decoded and stem[
            -1:
        ] in self.letters:
            return self[stem.encode()] + self[decoded[len(stem) :].encode()]
        else:
            packed_ids = self.encode_whole(word)
        if len(self) < WORD_CACHE_SIZE and len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = packed_ids
        return packed_ids


def _added_tokens(tokenizer: Tokenizer) -> list[bytes]:
    return [
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]


def _normalized_letters(tokenizer: Tokenizer) -> dict[int, str]:
    """Map letter code points to their normalized form, skipping letters that split a word."""
    translation_table = {}
    for letter in filter(str.isalpha, map(chr, range(_ALPHABET_CODEPOINT_LIMIT))):
        word = f"a{letter}a"
        if tokenizer.normalizer:
            word = tokenizer.normalizer.normalize_str(word)
        match tokenizer.pre_tokenizer and tokenizer.pre_tokenizer.pre_tokenize_str(
            word
        ):
            case [(pretoken, _)] if pretoken[0] == pretoken[-1] == "a":
                translation_table[ord(letter)] = pretoken[1:-1]
    return translation_table


def _supports_word_cache(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer splits text at every boundary the word cache uses."""
    added_tokens = _added_tokens(tokenizer)
    conflicts = (
        token.isalpha() or set(token) & set(_TRAILING_PUNCTUATION + WHITE_SPACE)
        for token in added_tokens
    )
    if tokenizer.pre_tokenizer is None or any(conflicts):
        return False
    pretokens = [
        pretoken
        for pretoken, _ in tokenizer.pre_tokenizer.pre_tokenize_str("a, b.\nc\td")
    ]
    word_cache = _WordIds(tokenizer, "I")
    probe = _PROBE_TEXT.encode()
    return pretokens == list("a,b.cd") and word_cache.encode_by_word(
        probe
    ) == word_cache.encode_whole(probe)
