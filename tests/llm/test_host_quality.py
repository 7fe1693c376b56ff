"""Test quality signals against reference counts, and shrinkage of per-host failure rates."""

import random
import re
from collections import Counter

import pytest

from meterlake.llm import queries
from meterlake.llm.host_quality import fit_prior, evaluate_document_quality
from meterlake.llm.tables import DOCUMENTS
from tests.builders import make_df, collect_sorted_rows
from tests.llm.brute_force import WHITESPACE_TOKEN_PATTERN, windows
from tests.llm.texts import prose, with_conflicting_columns

SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_signals(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WHITESPACE_TOKEN_PATTERN, text)
    lines = [
        line for line in text.split("\n") if re.search(WHITESPACE_TOKEN_PATTERN, line)
    ]
    ngram_counts = Counter(ngrams := windows(words, 5))
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    counts = (
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        len(words),
        *counts,
        len(repeated_positions),
        len(words) < 10 or 5 * len(repeated_positions) > len(words),
    )


def make_docs_with_source(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string, source string", rows)
    )


def test_signals_match_reference_on_edge_case_texts(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n\x0b\n \n",
        "a\r\na\na\r\n😀\xa0<é>\x1c",
        "a " * 6,
        "x " * 100_000,
    ]
    texts += ["".join(rng.choices(["a ", "b ", "A\t", "\n"], k=60)) for _ in range(100)]
    texts += [f"a b c d e {prose(count, 0)} a b c d e" for count in (39, 40, 100_000)]
    quality_df = evaluate_document_quality(
        make_docs_with_source(spark, [(n, text, None) for n, text in enumerate(texts)])
    )
    assert collect_sorted_rows(quality_df, "doc_id", *SIGNAL_COLUMNS) == [
        (n, *compute_expected_signals(t)) for n, t in enumerate(texts)
    ]


def test_query_keeps_clean_sample_documents(spark, sample_dir):
    docs = DOCUMENTS.read(spark, sample_dir).collect()
    expected = [(doc.doc_id, *compute_expected_signals(doc.text)) for doc in docs]
    actual = collect_sorted_rows(
        queries.host_quality_verdicts(spark, sample_dir),
        "doc_id",
        *SIGNAL_COLUMNS,
        "kept",
    )
    assert actual == sorted((*row, not row[-1]) for row in expected)


def test_blocks_only_hosts_with_sufficient_evidence(spark):
    counts_by_source = {f"site{n}.example": (2 + n % 3, 30) for n in range(30)}
    counts_by_source |= {"https://u@WWW.Spam.example:8080/a?b": (90, 10)}
    counts_by_source |= {"tiny.example": (2, 1), None: (50, 1)}
    rows = [
        (None, text, source)
        for source, (n_failing, n_passing) in counts_by_source.items()
        for text in ["short"] * n_failing + [prose(20, 0)] * n_passing
    ]
    quality_df = evaluate_document_quality(make_docs_with_source(spark, rows))
    assert quality_df.count() == len(rows)
    assert (
        collect_sorted_rows(quality_df.filter("NOT kept AND NOT base_failed"), "host")
        == [("spam.example",)] * 10
    )


def test_prior_is_recovered_from_hosts_of_any_size(spark):
    rng, host_counts = random.Random(0), []
    for n_docs in rng.choices([1, 3, 10, 100], k=6000):
        failure_rate = rng.betavariate(2, 8)
        host_counts.append(
            (n_docs, sum(rng.random() < failure_rate for _ in range(n_docs)))
        )
    prior = fit_prior(
        make_df(
            spark, "documents bigint, failures bigint", [*host_counts, (10**9, 10**9)]
        )
    )
    assert (prior.failed, prior.passed) == pytest.approx((2, 8), rel=0.25)


def test_empty_table(spark):
    assert evaluate_document_quality(make_docs_with_source(spark, [])).collect() == []
