"""Tests that compare the block-max index with brute force, and toxicity scores with held-out labels."""

import random

import numpy as np
import pytest

from hazecast.llm.arrays import lengths_to_offsets
from hazecast.llm.block_max import BlockMaxIndex
from hazecast.llm.neighbour_votes import fit_platt
from hazecast.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from hazecast.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    generate_text,
    table,
    with_clashes,
)

# Nonsense words used as placeholder insults.
INSULTS = ("zork", "blargh", "frobnitz", "wibble")
LABELS_SCHEMA = "doc_id long, toxic int"


def rude(seed: int) -> str:
    return f"{generate_text(seed, 40)} {', '.join(random.Random(seed).sample(INSULTS, 2))}! {generate_text(-seed, seed % 90)}"


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        rude(seed) if seed % 4 == 0 else generate_text(seed, 30 + seed % 90)
        for seed in range(200)
    ]
    edge_case_labels = [(0, 1), (1, None), (2, 7), (None, 1), (999, 1)]
    return make_documents(spark, texts), table(
        spark,
        [(n, int(n % 4 == 0)) for n in range(200)] + edge_case_labels,
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*map(with_clashes, training))


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_index_matches_brute_force_with_ties(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 4, (500, 30)) * (rng.random((500, 30)) < 0.1) / 4
    rows, terms = np.nonzero(matrix)
    index = BlockMaxIndex(
        lengths_to_offsets(np.bincount(rows, minlength=500)),
        terms,
        matrix[rows, terms],
        30,
        block_rows=8,
    )
    for query in matrix[:80]:
        scores = matrix @ query
        expected_rows = [
            row for row in np.argsort(-scores, kind="stable")[:k] if scores[row] > 0
        ]
        actual_rows, actual_scores = index.search(
            np.flatnonzero(query), query[query > 0], k
        )
        assert (actual_rows.tolist(), actual_scores.tolist()) == (
            expected_rows,
            scores[expected_rows].tolist(),
        )


def test_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        np.arange(801), np.zeros(800, int), np.linspace(0.1, 1, 800), 1, block_rows=8
    )
    original_score_blocks = index._score_blocks
    scored_blocks = []
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda *args: scored_blocks.extend(args[-1]) or original_score_blocks(*args),
    )
    assert index.search(np.array([0]), np.array([1.0]), 3)[0].tolist() == [
        799,
        798,
        797,
    ]
    assert len(scored_blocks) == 4


def test_platt_scaling_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    votes = rng.normal(0, 3, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(1 - 0.5 * votes))).astype(float)
    assert fit_platt(votes, labels, np.ones(20_000)) == pytest.approx(
        [0.5, -1], abs=0.05
    )


def test_classifies_unseen_texts_with_evidence(spark, model):
    toxic_texts = [*map(rude, range(1000, 1020)), rude(7).upper()]
    rows = sorted(
        with_toxicity(
            with_clashes(make_documents(spark, [*toxic_texts, *EDGE_CASE_TEXTS])), model
        ).collect()
    )
    assert [row.score >= 0.5 for row in rows] == [True] * len(toxic_texts) + [
        False
    ] * len(EDGE_CASE_TEXTS)
    assert all(0 < row.score < 1 for row in rows)
    for row in rows[: len(toxic_texts)]:
        assert set(row.matched_terms) == {
            insult for insult in INSULTS if insult in row.text.lower()
        }
        assert all(
            example.example_id % 4 == 0 and example.label == 1
            for example in row.evidence
        )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    assert (
        with_toxicity(
            make_documents(spark, [EDGE_CASE_TEXTS[-1] + " zork blargh" * 200]), model
        )
        .first()
        .score
        > 0.5
    )


def test_filter_preserves_non_toxic_rows_and_their_columns(spark, model):
    rows = [(1, rude(3)), (None, None), (2, "fine"), (2, "fine")]
    docs_df = with_clashes(table(spark, rows, "doc_id long, text string"))
    assert get_physical_plan(drop_toxic(docs_df, model)).count("ArrowEvalPython") == 1
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[1:]


def test_fit_respects_max_examples(training):
    assert fit_toxicity(*training, max_examples=60, max_terms=2)._texts.sum() == 60


def test_rejects_model_exceeding_broadcast_limit(spark, configure, model):
    configure({BROADCAST_LIMIT_SETTING: "100"})
    with pytest.raises(ValueError, match="broadcastLimitBytes"):
        with_toxicity(make_documents(spark, ["text"]), model)


@pytest.mark.parametrize(
    ("texts", "labels", "expected"),
    [([], [], []), (["a"], [], [0]), (["a"], [(0, 1)], [1])],
)
def test_handles_insufficient_training_labels(spark, texts, labels, expected):
    docs_df = make_documents(spark, texts)
    scored_df = with_toxicity(
        docs_df, fit_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
    )
    assert [round(row.score) for row in scored_df.collect()] == expected
