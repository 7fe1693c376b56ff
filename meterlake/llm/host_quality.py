"""Rule-based quality filtering at the document and host level.

A host whose documents mostly fail the rules is treated as low quality, even for those that pass.
Failure rates are noisy for small hosts, so each rate is shrunk towards the overall mean using a
beta prior fitted across all hosts. Document text is read once and never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import ColumnOrName, as_column, with_columns_evaluated_once
from meterlake.llm.expressions import (
    WORD_PATTERN,
    let,
    or_empty,
    split_words,
    total,
    word_ngrams,
)
from meterlake.llm.frames import checkpoint_and_release
from meterlake.operators.lookup import Lookup

SYMBOL_PATTERN = "[#*$%&|<>]"
# Skip an optional scheme, user info and "www.", then capture the host up to its port or path.
_HOST_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
)
# Bounds on prior strength, in pseudo-counts. The minimum matches a uniform prior. The maximum
# approximates infinity, the estimate when sampling noise explains all variance between hosts.
_PRIOR_STRENGTHS = (2.0, 10_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for failing documents and blocking hosts.

    Attributes:
        min_words: documents with fewer words fail.
        window_words: n-gram length, in words, used to detect repetition.
        max_repeat_percent: documents with a higher percentage of words in repeated n-grams fail.
        max_host_failure_rate: hosts with a higher smoothed failure rate are blocked.
    """

    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    max_host_failure_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, as pseudo-counts of failed and passed documents."""

    failed: float
    passed: float

    def shrink(self, num_failures: Column, num_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (num_failures + self.failed) / (num_docs + self.failed + self.passed)


def evaluate_document_quality(
    docs: DataFrame,
    url_col: ColumnOrName = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return quality signals, host statistics and a ``kept`` flag for each row of ``docs``.

    ``url_col`` holds a URL or a bare hostname. Documents without one get an empty host, which is
    never blocked because those documents may be unrelated. Null text has no words and fails.
    Duplicate rows are counted separately, ids may be null, and other columns are ignored.
    """
    signals = checkpoint_and_release(compute_quality_signals(docs, url_col, rules))
    host_lookup = Lookup.of(
        evaluate_hosts(signals, rules), ["host"], weight="host_documents"
    )
    is_kept = ~F.col("base_failed") & ~F.col("host_blocked")
    doc_cols = [name for name in signals.columns if name != "host"]
    return host_lookup.attach(signals).select(
        *doc_cols,
        is_kept.alias("kept"),
        "host",
        "host_documents",
        "host_failure_rate",
        "host_blocked",
    )


def compute_quality_signals(
    docs: DataFrame, url_col: ColumnOrName, rules: QualityRules
) -> DataFrame:
    """Compute each document's host and quality signals, and flag those that fail the rules."""
    texts = docs.select(
        "doc_id", extract_host(url_col).alias("host"), or_empty("text").alias("text")
    )
    words, lines = F.col("words"), F.col("lines")
    tokenized = with_columns_evaluated_once(
        texts,
        words=split_words("text"),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    signal_exprs = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(
            word_ngrams(words, rules.window_words),
            lambda ngrams: _count_repeated_ngram_words(ngrams, rules.window_words),
        ),
    }
    signals = tokenized.select(
        "doc_id",
        "host",
        *(expr.cast("bigint").alias(name) for name, expr in signal_exprs.items()),
    )
    is_too_short = F.col("n_words") < rules.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return signals.withColumn("base_failed", is_too_short | is_repetitive)


def extract_host(url_col: ColumnOrName) -> Column:
    """Extract the lowercase host, without ``www.``, from a URL or hostname; empty if missing."""
    return F.regexp_extract(
        F.lower(F.trim(or_empty(as_column(url_col)))), _HOST_PATTERN, 1
    )


def evaluate_hosts(signals: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the document count, smoothed failure rate and blocked flag for each host."""
    host_counts = checkpoint_and_release(
        signals.groupBy("host").agg(
            F.count("*").alias("documents"), F.count_if("base_failed").alias("failures")
        )
    )
    has_host = F.col("host") != ""
    rate = fit_prior(host_counts.filter(has_host)).shrink(
        F.col("failures"), F.col("documents")
    )
    return host_counts.select(
        "host",
        F.col("documents").alias("host_documents"),
        rate.alias("host_failure_rate"),
        (has_host & (rate > rules.max_host_failure_rate)).alias("host_blocked"),
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``failures`` and ``documents`` using the method of moments.

    Hosts are weighted equally so that a very large host cannot dominate the prior. The prior's
    variance is the observed variance of the failure rates minus the part due to sampling noise.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, noise = host_counts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTHS
    if mean is None:
        return BetaPrior(min_strength / 2, min_strength / 2)
    strength = max_strength
    if variance and noise < 1:
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), max_strength)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def _count_repeated_ngram_words(ngrams: Column, n: int) -> Column:
    """Count the words covered by at least one repeated n-gram."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(n))

        return total(F.transform(starts, count_non_overlapping))

    indexed_ngrams = F.transform(
        ngrams,
        lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
    )
    has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
    return F.when(
        has_duplicates,
        let(
            let(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        ),
    ).otherwise(0)
