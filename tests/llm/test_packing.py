"""Tests for bin completion against exhaustive search, and for sequence packing against the reference tokenizer."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazecast.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
    iter_bin_completions,
    is_dominated,
)
from hazecast.llm.packing import assemble_sequences, pack_chunks, tokenize_and_chunk
from hazecast.llm.queries import PACKING_VOCABULARY
from hazecast.llm.tasks import read_tokenizer_file
from hazecast.llm.word_tokens import WordTokenizer
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, table, with_clashes

PIECES_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def library_ids():
    reference_tokenizer = Tokenizer.from_buffer(read_tokenizer_file(PACKING_VOCABULARY))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer(read_tokenizer_file(PACKING_VOCABULARY))


def compute_min_bins(lengths, capacity):
    best_by_subset = {0: (0, capacity)}
    for mask in range(1, 1 << len(lengths)):
        candidates = (
            (best_by_subset[mask ^ 1 << i], length)
            for i, length in enumerate(lengths)
            if mask >> i & 1
        )
        best_by_subset[mask] = min(
            (
                (num_bins, load + length)
                if load + length <= capacity
                else (num_bins + 1, length)
            )
            for (num_bins, load), length in candidates
        )
    return best_by_subset[(1 << len(lengths)) - 1][0]


def assert_gapless(packed_df, capacity):
    for _, chunks_df in packed_df.sort_values("offset").groupby("sequence_id"):
        assert (
            chunks_df.offset.tolist()
            == (chunks_df.length.cumsum() - chunks_df.length).tolist()
        )
        assert chunks_df.length.sum() <= capacity


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=10))
def test_bin_completion_is_optimal(lengths):
    bins = complete_bins(lengths, 30, 10**6)
    assert sorted(length for items in bins for length in items) == sorted(lengths)
    assert all(sum(items) <= 30 for items in bins)
    assert (
        bin_count_lower_bound(lengths, 30) <= len(bins) == compute_min_bins(lengths, 30)
    )


def test_search_beats_best_fit_and_falls_back_when_budget_is_exhausted():
    lengths = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12
    assert len(best_fit_decreasing(lengths, 100)) == 11
    assert len(complete_bins(lengths, 100, 1000)) == 9
    assert complete_bins(lengths, 100, 3) == best_fit_decreasing(lengths, 100)


def test_prunes_dominated_completions():
    length_counts = Counter([2, 3, 5, 6])
    completions = list(iter_bin_completions(length_counts, 7, 7))
    assert completions == [(5, 2), (6,), (5,), (3, 2), (3,), (2,), ()]
    assert [
        items
        for items in completions
        if not is_dominated(items, length_counts, 7 - sum(items))
    ] == [(5, 2), (6,)]


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.text("aZsé.,' \n\t1ßÿ\xad́<|>"), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, library_ids, texts):
    assert tokenizer.is_wordwise
    encoded = tokenizer.encode(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == list(
        map(library_ids, texts)
    )


def test_whitespace_preserving_tokenizer_encodes_full_text():
    tokenizer_json = read_tokenizer_file("byte_bpe_50k.json")
    text = "Two  words,\n\nmore."
    ids = WordTokenizer(tokenizer_json).encode(pa.array([text]))[0].as_py()
    assert (
        np.frombuffer(ids, "<u4").tolist()
        == Tokenizer.from_buffer(tokenizer_json).encode(text).ids
    )


def test_sequences_contain_every_token_exactly_once(spark, library_ids):
    chunks_df = tokenize_and_chunk(
        with_clashes(make_documents(spark, EDGE_CASE_TEXTS)),
        PACKING_VOCABULARY,
        1,
        capacity=512,
    )
    packed_df = pack_chunks(chunks_df, capacity=512, sequences_per_group=40)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    packed_df = packed_df.toPandas()
    assert_gapless(packed_df, 512)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        doc_chunks_df, expected = packed_df[packed_df.doc_id == doc_id].sort_values(
            "piece"
        ), [*library_ids(text), 1]
        assert doc_chunks_df.start.tolist() == list(range(0, len(expected), 512))
        token_slices = [
            sequences[row.sequence_id][row.offset :][: row.length]
            for row in doc_chunks_df.itertuples()
        ]
        assert np.concatenate(token_slices).tolist() == expected


def test_grouped_packing_is_near_optimal_and_partition_independent(spark):
    rng = random.Random(5)
    rows = [
        (doc_id, 0, min(1000, 1 + int(rng.lognormvariate(4.5, 1))))
        for doc_id in range(6000)
    ]
    chunks_df = table(spark, rows, PIECES_SCHEMA)
    baseline_df, repartitioned_df = (
        pack_chunks(chunks_df.repartition(n), 1000, sequences_per_group=50).toPandas()
        for n in (1, 5)
    )
    assert_gapless(baseline_df, 1000)
    assert baseline_df.sequence_id.nunique() <= baseline_df.length.sum() // 1000 + 6
    assert sorted(baseline_df.values.tolist()) == sorted(
        repartitioned_df.values.tolist()
    )


def test_duplicate_rows_are_distributed_across_groups(spark):
    packed_df = pack_chunks(
        table(spark, [(None, 0, 5)] * 2000, PIECES_SCHEMA), 10, sequences_per_group=50
    ).toPandas()
    assert_gapless(packed_df, 10)
    assert packed_df.sequence_id.nunique() == 1000
    assert (packed_df.sequence_id // 2**32).value_counts().max() < 200


def test_handles_edge_case_chunks_and_column_name_collisions(spark):
    rows = [(1, 0, 5), (1, 0, 5), (None, None, 10), (2, 0, None), (3, 0, 0), (4, 0, 11)]
    chunks_df = table(spark, rows, PIECES_SCHEMA).selectExpr(
        "*", "'mine' AS row", "'old' AS offset", "7 AS group", "1 AS `a.b`"
    )
    packed_df = pack_chunks(chunks_df, 10).toPandas()
    assert list(packed_df.columns) == [
        "doc_id",
        "piece",
        "length",
        "row",
        "group",
        "a.b",
        "sequence_id",
        "offset",
    ]
    assert sorted(packed_df[packed_df.sequence_id.isna()].doc_id) == [2, 3, 4]
    assert packed_df.groupby("sequence_id").length.sum().tolist() == [10, 10]


def test_empty_input(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(make_documents(spark, []), PACKING_VOCABULARY, 1)
        ).count()
        == 0
    )
