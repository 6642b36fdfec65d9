"""Tests that compare the compiled transducer's token counts with the sentencepiece library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hazecast.llm import token_counts, transducer
from hazecast.llm.queries import COUNTING_MODEL
from hazecast.llm.tasks import read_tokenizer_file
from hazecast.llm.token_counts import TokenCounter, with_token_counts
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, generate_text, with_clashes

TEXTS_WITHOUT_BOUNDARIES = [
    "a" * 3001,
    " " * 1000 + "x",
    "ab" * 700,
    "-" * 999,
    "international" * 90,
    "*" * 257,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_tokenizer_file(COUNTING_MODEL))


@pytest.fixture(scope="module", params=[5, 128])
def counter(request):
    return TokenCounter(read_tokenizer_file(COUNTING_MODEL), chunk_length=request.param)


def assert_same_counts(counter, library, texts):
    assert counter.count(pa.array(texts)).to_pylist() == [
        len(library.encode(text)) for text in texts
    ]


@settings(max_examples=100, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.text("aeinrst ▁\r\n=", max_size=200), min_size=1, max_size=6
    )
)
def test_counts_match_sentencepiece(counter, library, texts):
    assert_same_counts(counter, library, texts)


def test_counts_match_for_randomly_concatenated_pieces(counter, library):
    rng = random.Random(3)
    pieces = library.id_to_piece(list(range(len(library))))
    assert_same_counts(
        counter, library, ["".join(rng.choices(pieces, k=12)) for _ in range(300)]
    )


def test_state_propagates_through_long_repeated_sequences(counter, library):
    assert_same_counts(
        counter,
        library,
        TEXTS_WITHOUT_BOUNDARIES + [" " * length for length in range(70)],
    )


def test_lookback_expands_until_all_entry_states_are_predicted(
    counter, library, monkeypatch
):
    monkeypatch.setattr(token_counts, "_FIRST_LOOKBACK", 1)
    assert_same_counts(
        counter, library, [*TEXTS_WITHOUT_BOUNDARIES, generate_text(4, 500)]
    )


def test_state_eviction_does_not_change_counts(counter, library, monkeypatch):
    monkeypatch.setattr(transducer, "MAX_TABLE_SLOTS", 0)
    for seed in range(3):
        assert_same_counts(counter, library, [generate_text(seed, 200)])


def test_handles_edge_case_rows(spark, library):
    docs_df = with_clashes(make_documents(spark, EDGE_CASE_TEXTS))
    rows = with_token_counts(docs_df.union(docs_df), COUNTING_MODEL).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens, row["row"]) == (
            len(text.encode()),
            len(library.encode(text)),
            "mine",
        )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, library):
    row = (
        with_token_counts(spark.sql("SELECT string(X'61FF62') AS text"), COUNTING_MODEL)
        .drop("text")
        .first()
    )
    assert tuple(row) == (3, len(library.encode("a�b")))


def test_empty_input_returns_no_rows(spark):
    assert with_token_counts(make_documents(spark, []), COUNTING_MODEL).collect() == []
