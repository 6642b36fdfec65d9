"""Document-level and host-level quality filtering, using only built-in functions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.columns import (
    WORD_PATTERN,
    column,
    let,
    unnest_columns,
    sanitize_text,
    extract_words,
)
from hazecast.operators.joins import lookup_join
from hazecast.storage.scratch import materialize, materialize_as_parquet

SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_PRIOR_STRENGTH = 2.0


class QualityRules(NamedTuple):
    """Thresholds for rejecting documents and hosts.

    A document fails if it has fewer than `min_words` words, or if more than `max_repeat_percent` of them are in
    repeated n-grams of `window_words` words. A host is rejected if both its observed failure rate and the
    posterior mean of that rate minus `deviations` posterior standard deviations exceed `max_host_rate`.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    max_host_rate: float = 0.5
    deviations: float = 2.0


class BetaPrior(NamedTuple):
    """Beta prior on host failure rates, expressed as pseudo-counts added to every host."""

    failed: float
    passed: float


def with_quality_verdicts(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host_column: str = "source",
    text_column: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add the `compute_quality_metrics` fields, plus `base_failed`, `host_failure_rate`, `host_rejected` and `kept`.

    A document is kept unless it fails the rules or its host is rejected; a value exactly at a threshold passes.
    Null or empty text scores 0 on every metric, so it fails the minimum word count. A document with a null host
    skips the host check and has a null host failure rate. Duplicate rows are preserved and counted separately.
    Empty input produces empty output.

    The columns in `carry` (default: all) are passed through unless an added column has the same name. They are
    materialized while hosts are evaluated, so omit the text column if it is not needed.
    """
    carry = carry or docs.columns
    evaluated = _evaluate_quality(docs, rules, host_column, text_column, carry)
    added_columns = [name for name in evaluated.columns if name not in ("row", "host")]
    passthrough_columns = (
        F.col("row")[name].alias(name)
        for name in carry
        if name.lower() not in added_columns
    )
    return evaluated.select(*passthrough_columns, *added_columns)


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `with_quality_verdicts` marks as `kept`, with exactly the columns of `docs`."""
    return unnest_columns(
        _evaluate_quality(docs, rules, host_column, text_column, docs.columns).filter(
            "kept"
        )
    )


def compute_quality_metrics(text: Column, ngram_size: int) -> Column:
    """Return a struct of quality metrics, each computed per row from the full text.

    `n_words` and `word_chars` count words and their code points, and `n_symbols` counts markup-like characters.
    `n_dup_lines` counts lines that contain a word and duplicate an earlier line. `n_repeat_words` counts the words
    covered by any n-gram of `ngram_size` words that occurs more than once.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(tokens: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(tokens, ngram_size),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(extract_words(text), build_metrics)


def compute_host_verdicts(
    host_counts: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the posterior `host_failure_rate` and `host_rejected` from `documents` and `failures` per `host`."""
    prior = fit_beta_prior(host_counts)
    posterior_strength = F.col("documents") + (prior.failed + prior.passed)
    rate = (F.col("failures") + prior.failed) / posterior_strength
    lower_bound = rate - rules.deviations * F.sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    is_rejected = (
        F.least(lower_bound, F.col("failures") / F.col("documents"))
        > rules.max_host_rate
    )
    return host_counts.select(
        "host", rate.alias("host_failure_rate"), is_rejected.alias("host_rejected")
    )


def fit_beta_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to the overdispersion in host failure rates, using the method of moments.

    If the rates vary no more than sampling noise would explain, the prior strength equals the corpus size.
    """
    num_hosts, num_docs, num_failures, weighted_rate_sq_sum, docs_sq_sum = (
        host_counts.selectExpr(
            "count(*)",
            "sum(documents)",
            "sum(failures)",
            "sum(pow(failures, 2) / documents)",
            "sum(pow(documents, 2))",
        ).first()
    )
    if not num_hosts:
        return BetaPrior(1.0, 1.0)
    mean = num_failures / num_docs
    variance = mean * (1 - mean)
    excess = weighted_rate_sq_sum - num_failures * mean - variance * (num_hosts - 1)
    max_excess = variance * (num_docs - docs_sq_sum / num_docs - (num_hosts - 1))
    strength = (
        min(max_excess / excess - 1, num_docs)
        if excess > 0 and max_excess > 0
        else num_docs
    )
    strength = max(strength, MIN_PRIOR_STRENGTH)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def _evaluate_quality(
    docs: DataFrame,
    rules: QualityRules,
    host_column: str,
    text_column: str,
    carry: Sequence[str],
) -> DataFrame:
    """Apply the document and host rules, computing the text metrics only once.

    Host counts use map-side aggregation, and skewed hosts are split when joining back to the documents.
    """
    metrics = docs.select(
        F.struct(*map(column, carry)).alias("row"),
        column(host_column).cast("string").alias("host"),
        F.inline(
            F.array(
                compute_quality_metrics(sanitize_text(text_column), rules.window_words)
            )
        ),
    )
    failure_sql = f"n_words < {rules.min_words:d} OR 100 * n_repeat_words > {rules.max_repeat_percent:d} * n_words"
    metrics = materialize_as_parquet(
        metrics.withColumn("base_failed", F.expr(failure_sql)), "measures"
    )
    host_counts = metrics.filter("host IS NOT NULL").groupBy("host")
    host_counts = materialize(
        host_counts.agg(
            F.expr("count(*) AS documents"), F.expr("count_if(base_failed) AS failures")
        )
    )
    evaluated = lookup_join(
        metrics, compute_host_verdicts(host_counts, rules), ["host"], how="left"
    ).fillna(False, "host_rejected")
    return evaluated.withColumn("kept", F.expr("NOT (base_failed OR host_rejected)"))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(tokens: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are only sorted and compared for texts that contain a duplicate n-gram hash.
    """
    starts = F.sequence(F.lit(1), F.size(tokens) - (ngram_size - 1))
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(tokens, start, ngram_size))
    )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(tokens, start, ngram_size)).alias("text"),
            start.alias("start"),
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(ngrams, i - 1)["text"], F.get(ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda start, i: F.least(
                F.lit(ngram_size), start - F.get(positions, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    exact_count = let(
        let(F.sort_array(F.transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    return (
        F.when(F.size(tokens) <= ngram_size, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(exact_count)
    )
