"""Test decontamination against brute-force n-gram matching."""

import hashlib
import random
from collections import defaultdict

import pytest

from meterlake.llm import queries
from meterlake.llm.decontamination import (
    ContaminationSettings,
    drop_contaminated,
    find_contamination,
)
from meterlake.llm.tables import BENCHMARK, DOCUMENTS
from tests.builders import make_df, collect_sorted_rows
from tests.llm.brute_force import (
    ALPHANUMERIC_TOKEN_PATTERN,
    tokenize_lowercase,
    windows,
)
from tests.llm.texts import documents, prose


def make_reference_matcher(items):
    """Build a matcher that returns a text's word count, matched word positions and item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        words = tokenize_lowercase(item_text, ALPHANUMERIC_TOKEN_PATTERN)
        for ngram in windows(words, min(len(words), 10)) if words else ():
            item_ids_by_ngram[ngram].add(item_id)

    def find_matches(text: str | None) -> tuple[int, set, list]:
        words = tokenize_lowercase(text, ALPHANUMERIC_TOKEN_PATTERN)
        hit_positions = set()
        item_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(windows(words, width)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    item_ids |= item_ids_by_ngram[ngram]
        return len(words), hit_positions, sorted(map(str, item_ids - {None}))

    return find_matches


@pytest.mark.parametrize("automaton_bytes", [10**6, 400])
def test_hits_and_offsets_match_brute_force(spark, automaton_bytes):
    rng = random.Random(0)

    def make_random_text(word_count: int) -> str:
        separators = rng.choices([" ", ",\n", "_"], k=word_count)
        return "".join(rng.choice("aAé") + separator for separator in separators)

    items = [(n % 11, make_random_text(12)) for n in range(14)]
    items += [(20, "É 😀"), (None, "x"), (3, None), (4, "?")]
    texts = [make_random_text(rng.randrange(120)) for _ in range(80)]
    texts += [
        None,
        "",
        "😀😀 (É—😀) É, 😀! é 😀 X xx",
        prose(100_000, 0) + f" {items[0][1]}",
    ]
    settings = ContaminationSettings(automaton_bytes=automaton_bytes)
    docs_df = documents(spark, [*enumerate(texts)] * 2)
    find_matches = make_reference_matcher(items)
    actual = find_contamination(
        docs_df, make_df(spark, BENCHMARK.schema, items), settings
    ).collect()
    assert len(actual) == 2 * len(texts)
    for doc_id, n_words, n_hit, item_ids, spans in actual:
        text = texts[doc_id]
        hit_positions = [
            pos for span in spans for pos in range(span.first_word, span.end_word)
        ]
        assert (n_words, set(hit_positions), item_ids) == find_matches(
            text
        ) and n_hit == len(set(hit_positions))
        for first_word, end_word, start, end in spans:
            span_words = tokenize_lowercase(text, ALPHANUMERIC_TOKEN_PATTERN)[
                first_word:end_word
            ]
            assert (
                tokenize_lowercase(text[start:end], ALPHANUMERIC_TOKEN_PATTERN)
                == span_words
            )


def test_questions_and_answers_are_matched_separately(spark):
    schema = "item_id string, question string, answer string"
    items_df = make_df(spark, schema, [("q", "Who won?", "Ada L")])
    docs_df = documents(
        spark, [(None, "ada l."), (2, "won ada"), (3, "WHO WON"), (4, None)]
    )
    settings = ContaminationSettings(fields=("question", "answer"))
    clean_df = drop_contaminated(docs_df, items_df, settings)
    assert clean_df.columns == docs_df.columns and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(2,), (4,)]
    assert drop_contaminated(docs_df, items_df.limit(0), settings).count() == 4
    assert drop_contaminated(docs_df.limit(0), items_df, settings).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    find_matches = make_reference_matcher(BENCHMARK.read(spark, sample_dir).collect())
    expected = []
    for doc in DOCUMENTS.read(spark, sample_dir).collect():
        n_words, hit_positions, item_ids = find_matches(doc.text)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc.doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(row[-1] for row in expected)
    actual = collect_sorted_rows(queries.benchmark_contamination(spark, sample_dir))
    assert [row[:6] for row in actual] == sorted(expected)
