"""Text encoding with the `tokenizers` library, caching token ids per word to avoid repeated tokenization."""

import re
import struct
from itertools import count

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hazecast.llm.arrays import split_rows, flatten_binary_array, map_and_join_parts

MAX_CACHED_WORDS = 340_000
MAX_CACHED_WORD_BYTES = 32

_LATIN_WORD = re.compile(r"[ \n]?([A-Za-zÀ-ÖØ-öø-ÿ]+)")
_VALIDATION_TEXT = " It's 2024,  Größe\nDÉJÀ-vu... naïve, café.\t'll ΟΔΟΣ 東京 end."


def _byte_alphabet() -> dict[int, int]:
    """Map bytes that are not visible Latin-1 characters to the code points used by byte-level vocabularies."""
    return dict(
        zip(
            (byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()),
            count(256),
        )
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    A lowercasing tokenizer with an end-of-word suffix encodes each word independently of its context, so texts
    are split into words and their ids are cached. Other tokenizers encode full texts, which is several times slower.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._alphabet = _byte_alphabet()
        self._remembered: dict[bytes, bytes] = {}
        sample = pa.array([_VALIDATION_TEXT])
        has_word_suffix = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        self.is_wordwise = has_word_suffix and self._encode_wordwise(sample).equals(
            self._encode_whole(sample)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed as little-endian unsigned 32-bit integers."""
        return (
            self._encode_wordwise(texts)
            if self.is_wordwise
            else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._encode_text, texts.to_pylist()), pa.binary())

    def _encode_text(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_wordwise(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(texts)
        follows_letter = np.roll((data >= ord("a")) & (data <= ord("z")), 1)
        is_punctuation = (data == ord(".")) | (data == ord(","))
        is_boundary = (
            (data == ord(" ")) | (data == ord("\n")) | (is_punctuation & follows_letter)
        )
        return map_and_join_parts(
            split_rows(data, offsets, is_boundary), self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        cache = self._remembered
        tokenize = self._tokenizer.model.tokenize

        def encode_and_cache(word: bytes) -> bytes:
            text = word.decode()
            if latin_match := _LATIN_WORD.fullmatch(text):
                # Skip normalization and pre-tokenization: they dominate the cost and would only lowercase this word.
                byte_level_word = (
                    latin_match[1]
                    .lower()
                    .encode()
                    .decode("latin-1")
                    .translate(self._alphabet)
                )
                ids = _pack_ids([token.id for token in tokenize(byte_level_word)])
            else:
                ids = self._encode_text(text)
            if len(cache) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_WORD_BYTES:
                cache[word] = ids
            return ids

        return pa.array(
            [cache.get(word) or encode_and_cache(word) for word in words.to_pylist()],
            pa.binary(),
        )
