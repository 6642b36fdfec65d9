"""Tests for byte-level BPE encoding against tiktoken, and for decoding back to bytes."""

import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm.byte_bpe import (
    SPLIT_PATTERN,
    Encoder,
    decode_ids,
    encode_texts,
    read_ranks,
    round_trip,
)
from hazecast.llm.queries import RANK_FILE
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    table,
    with_clashes,
)


def make_reference_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def assert_same_ids(encoder, reference, texts):
    encoded = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == list(
        map(reference.encode_ordinary, texts)
    )


@pytest.fixture(scope="module")
def coders():
    ranks = read_ranks(RANK_FILE)
    return Encoder(ranks), make_reference_encoding(ranks)


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.text("as é.'\n\t\xa01=") | st.text("ab "), min_size=1, max_size=4
    )
)
def test_token_ids_match_tiktoken(coders, texts):
    assert_same_ids(*coders, texts)


def test_matches_tiktoken_across_unicode_scripts(coders):
    characters = (
        chr(code_point)
        for code_point in [*range(0x3100), *range(0x3100, sys.maxunicode, 17)]
    )
    assert_same_ids(
        *coders,
        [
            f"a{c} {c}1 {c}'s"
            for c in characters
            if unicodedata.category(c) not in ("Cs", "Cn")
        ],
    )


def test_matches_tiktoken_on_recently_assigned_code_points(coders):
    unknown_to_python = "".join(
        c for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c) == "Cn"
    )
    recent_characters = regex.findall(r"[\p{L}\p{N}]", unknown_to_python)
    assert_same_ids(
        *coders, ["plain", *(f"a{c} {c}1 {c}'s" for c in recent_characters)]
    )


def test_supports_custom_ranks_and_split_pattern():
    ranks = read_ranks("byte_bpe_50k.tiktoken")
    pattern = r"\S+ *|\s+"
    assert_same_ids(
        Encoder(ranks, pattern),
        make_reference_encoding(ranks, pattern),
        EDGE_CASE_TEXTS[1:],
    )


def test_round_trip_preserves_edge_case_rows(spark, coders):
    docs_df = with_clashes(make_documents(spark, EDGE_CASE_TEXTS))
    rows = decode_ids(
        encode_texts(docs_df.union(docs_df), RANK_FILE), RANK_FILE
    ).collect()
    assert [row.asDict() for row in rows] == [
        row.asDict() for row in round_trip(docs_df, RANK_FILE).collect()
    ] * 2
    for row in rows:
        expected = coders[1].encode_ordinary(row.text or "")
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.n_tokens) == (
            expected,
            len(expected),
        )
        assert (row.decoded.decode(), row["a.b"]) == (row.text or "", "mine")


def test_plan_encodes_once_without_shuffle(spark):
    decoded_df = decode_ids(
        encode_texts(make_documents(spark, ["a"]), RANK_FILE), RANK_FILE
    ).filter("n_tokens > 0")
    plan = get_physical_plan(decoded_df)
    assert (plan.count("apply_model("), plan.count("Exchange")) == (2, 0)


def test_decode_handles_malformed_ids(spark):
    valid_id = np.array([read_ranks(RANK_FILE)[b"a"]], "<u4").tobytes()
    # Deliberately malformed token IDs: null, truncated and out of vocabulary.
    malformed_df = table(
        spark, [(None,), (valid_id + b"\x01",), (b"\xff" * 4 + valid_id,)], "ids binary"
    )
    assert [
        row.decoded.decode() for row in decode_ids(malformed_df, RANK_FILE).collect()
    ] == ["", "a", "�a"]


def test_empty_input(spark):
    assert (
        decode_ids(
            encode_texts(make_documents(spark, []), RANK_FILE), RANK_FILE
        ).collect()
        == []
    )
