"""Tests for document quality rules against brute force, and for host filtering on synthetic hosts."""

import random
from collections import Counter

import numpy as np
import pytest

from hazecast.llm.quality import drop_low_quality, fit_beta_prior, with_quality_verdicts
from hazecast.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    uses_python_workers,
    split_words,
    table,
    with_clashes,
)

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(2)
    passage = generate_text(3, 12)
    text_at_threshold = passage + " ".join(map(str, range(56))) + " " + passage
    texts = [*EDGE_CASE_TEXTS, "a " * 8, "a " * 9, "x #\n\n \nx #\n \nx #\r\n<&>"]
    texts += [text_at_threshold, text_at_threshold.replace("55 ", "")]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 60))) for _ in range(40)]
    verdicts_df = with_quality_verdicts(
        with_clashes(make_documents(spark, texts, source=None))
    )
    rows = sorted(verdicts_df.collect())
    assert [tuple(row[name] for name in MEASURES) for row in rows] == list(
        map(measures, texts)
    )
    assert all(
        row.kept != row.base_failed and row.host == row["a.b"] == "mine" for row in rows
    )
    assert [row.kept for row in rows[len(EDGE_CASE_TEXTS) + 3 :][:2]] == [True, False]
    assert not uses_python_workers(verdicts_df)


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_only_hosts_with_enough_evidence_are_rejected(
    spark, configure, broadcast_limit
):
    configure({BROADCAST_LIMIT_SETTING: broadcast_limit})
    host_counts = {
        "spam": (90, 10),
        "unlucky": (2, 1),
        None: (50, 5),
        **{f"fine{n}": (n, 50) for n in range(8)},
    }
    rows = [
        (1, text, host)
        for host, (num_failed, num_passed) in host_counts.items()
        for text in ["short"] * num_failed + [generate_text(1, 40)] * num_passed
    ]
    docs_df = with_clashes(
        table(spark, rows, "doc_id long, text string, source string")
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = {
        host: num_passed
        for host, (_, num_passed) in host_counts.items()
        if host != "spam"
    }
    assert Counter(row.source for row in filtered_df.collect()) == expected


def test_fit_beta_prior_recovers_distribution_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 3000)
    host_counts = zip(
        doc_counts.tolist(), rng.binomial(doc_counts, rng.beta(2, 8, 3000)).tolist()
    )
    assert fit_beta_prior(
        table(spark, host_counts, "documents long, failures long")
    ) == pytest.approx((2, 8), rel=0.1)


@pytest.mark.parametrize(
    "tallies", [[(10, 0)], [(10, 10), (5, 5)], [(1, 0), (1, 1)], [(100, 10), (100, 10)]]
)
def test_fit_beta_prior_pools_hosts_without_overdispersion(spark, tallies):
    prior = fit_beta_prior(table(spark, tallies, "documents long, failures long"))
    assert (sum(prior), prior.failed) == pytest.approx(np.sum(tallies, axis=0))


def test_empty_input(spark):
    assert with_quality_verdicts(make_documents(spark, [])).collect() == []
