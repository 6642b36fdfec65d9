"""Byte-level BPE encoding and decoding with tiktoken-compatible token ids.

Each task processes its partition in batches: it deduplicates the words, applies all merges to the distinct words,
and reassembles each text's ids from them. There is no shuffle, so frequent words and duplicate texts cause no skew.
"""

from base64 import b64decode

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import (
    TOKEN_ID,
    to_binary_array,
    split_rows,
    flatten_binary_array,
    map_and_join_parts,
)
from hazecast.llm.columns import column, sanitize_text, with_struct_fields
from hazecast.llm.merge_replay import MergeReplay, MergeRules
from hazecast.llm.tasks import make_model_udf, read_tokenizer_file

# Pre-tokenization pattern used by GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The code points of the letters and digits assigned after Unicode 16, which tiktoken treats as neither.
_RECENT_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_CODE_POINTS
    )
    + "]"
)
_NONCHARACTER = "\uffff"

# Merge replay has a fixed overhead per merge applied, so it uses larger batches than other operators.
_REPLAY_BYTES = 8 << 20


def encode_texts(
    docs: DataFrame,
    rank_file: str,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Add `ids`, the token ids of the full text packed as little-endian uint32 values, and `n_tokens`.

    `rank_file` has one base64 token and its rank per line, each token being a merge of earlier ones. Each match
    of `pattern` is encoded independently. Overlapping pairs of equal rank merge leftmost first, and special tokens
    are treated as plain text. Letters and digits follow Unicode 16. Null or empty text produces no ids. All rows,
    including duplicates, and all columns are preserved, except that existing `ids` and `n_tokens` columns are
    replaced. Empty input produces empty output.
    """
    encoder = Encoder(read_ranks(rank_file), pattern)
    encode_udf = make_model_udf(
        docs.sparkSession, encoder, Encoder.encode, "binary", _REPLAY_BYTES
    )
    return _with_token_count(
        with_struct_fields(
            docs, F.struct(encode_udf(sanitize_text(text_column)).alias("ids"))
        )
    )


def decode_ids(
    encoded: DataFrame, rank_file: str, ids_column: str = "ids"
) -> DataFrame:
    """Decode token ids into a binary `decoded` column, replacing any existing column of that name.

    The output is binary because a slice of ids may end mid-character. Null ids decode to empty bytes,
    out-of-vocabulary ids decode to U+FFFD, and a truncated trailing id is ignored.
    """
    decode_udf = make_model_udf(
        encoded.sparkSession, Decoder(read_ranks(rank_file)), Decoder.decode, "binary"
    )
    ids = F.coalesce(column(ids_column), F.lit(b""))
    complete_ids = F.substring(
        ids, 1, F.length(ids) - F.length(ids) % TOKEN_ID.itemsize
    )
    return encoded.withColumn("decoded", decode_udf(complete_ids))


def round_trip(
    docs: DataFrame,
    rank_file: str,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Run the equivalent of `encode_texts` then `decode_ids`, using one Python worker per task instead of two."""
    ranks = read_ranks(rank_file)

    def encode_and_decode(codec: tuple[Encoder, Decoder], texts: pa.Array) -> pa.Array:
        encoder, decoder = codec
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(ids)], ["ids", "decoded"]
        )

    codec = Encoder(ranks, pattern), Decoder(ranks)
    codec_udf = make_model_udf(
        docs.sparkSession,
        codec,
        encode_and_decode,
        "ids binary, decoded binary",
        _REPLAY_BYTES,
    )
    return _with_token_count(
        with_struct_fields(docs, codec_udf(sanitize_text(text_column)))
    )


def _with_token_count(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn(
        "n_tokens", F.expr(f"length(ids) DIV {TOKEN_ID.itemsize}")
    )


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Read a rank file into a mapping from token bytes to rank."""
    lines = map(bytes.split, read_tokenizer_file(rank_file).splitlines())
    return {b64decode(token): int(rank) for token, rank in filter(None, lines)}


class Encoder:
    """Encodes batches of texts as token ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._rules = MergeRules(ranks)
        self._pattern = pattern

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text."""
        if self._pattern != SPLIT_PATTERN:
            return self._split_and_merge(texts)
        # With the default pattern, a space next to a visible character starts a match regardless of context,
        # so the regex only needs to run once per distinct segment between such spaces.
        data, offsets = flatten_binary_array(texts)
        is_visible = (data > ord(" ")) & (data <= ord("~"))
        is_boundary = (data == ord(" ")) & (
            np.roll(is_visible, 1) | np.roll(is_visible, -1)
        )
        is_boundary[offsets[offsets > 0] - 1] = False
        return map_and_join_parts(
            split_rows(data, offsets, is_boundary), self._split_and_merge
        )

    def _split_and_merge(self, texts: pa.Array) -> pa.Array:
        pattern = regex.compile(self._pattern)
        texts = texts.cast(pa.string())

        def split_masked(text: str) -> list[str]:
            return [
                text[slice(*match.span())]
                for match in pattern.finditer(regex.sub(_RECENT, _NONCHARACTER, text))
            ]

        needs_masking = pc.any(pc.match_substring_regex(texts, _RECENT)).as_py()
        matches = map(
            split_masked if needs_masking else pattern.findall, texts.to_pylist()
        )
        return map_and_join_parts(pa.array(matches, pa.list_(pa.string())), self._merge)

    def _merge(self, words: pa.Array) -> pa.Array:
        return to_binary_array(
            *MergeReplay(self._rules, *flatten_binary_array(words)).run()
        )


class Decoder:
    """Decodes batches of packed token ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.binary())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Return the decoded bytes for each row."""
        data, offsets = flatten_binary_array(packed_ids)
        ids = np.minimum(data.view(TOKEN_ID), len(self._tokens) - 1)
        decoded, token_offsets = flatten_binary_array(self._tokens.take(ids))
        return to_binary_array(decoded, token_offsets[offsets // TOKEN_ID.itemsize])
