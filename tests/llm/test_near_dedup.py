"""Tests for MinHash grouping and connected components against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.llm import minhash, queries, queries_sql
from meterlake.llm.components import connected_components
from meterlake.llm.minhash import MinHashSettings
from meterlake.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.builders import make_df, collect_sorted_rows
from tests.comparison import assert_same_rows, run_sql
from tests.llm.brute_force import (
    WHITESPACE_TOKEN_PATTERN,
    tokenize_lowercase,
    find_connected_components,
    windows,
)
from tests.llm.texts import documents, replace_words, prose, words


def shingles(text: str | None) -> set:
    tokens = tokenize_lowercase(text, WHITESPACE_TOKEN_PATTERN)
    return set(windows(tokens, min(5, len(tokens)))) if tokens else set()


def jaccard(left: set, right: set) -> float:
    return len(left & right) / max(len(left | right), 1)


def test_groups_match_brute_force(spark):
    rng = random.Random(0)
    passage = prose(100, "passage")
    variants = [prose(120, "drift")]
    for i in range(90):
        positions = rng.sample(range(120), rng.randint(1, 5))
        variants.append(replace_words(rng.choice(variants), *positions, seed=i))
    boundary_words = words(104, "limit")
    texts = [
        *variants,
        *(f"{passage} {prose(10 + i, i)}" for i in range(30)),
        *(
            " ".join(part)
            for part in (boundary_words, boundary_words[:79], boundary_words[26:])
        ),
        *[prose(40, "copy")] * 60,
        *(prose(60_000, "long"), replace_words(prose(60_000, "long"), 7, 59_000)),
        *("Two\tWORDS", "two \r\n words", "words two", "É", "é", "a\xa0b", "a b"),
        *(None, None, "", " \n"),
    ]
    rng.shuffle(texts)
    shingle_sets = list(map(shingles, texts))
    candidate_pairs = [
        pair
        for pair in combinations(range(len(shingle_sets)), 2)
        if len(shingle_sets[pair[0]] & shingle_sets[pair[1]])
    ]
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.75
    ]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in find_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]
    docs = documents(spark, enumerate(texts))
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(docs, MinHashSettings(tile_shingles=5_000))
        )
        == expected
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    first, second, third = (prose(80, seed) for seed in range(3))
    rows = [
        (None, first),
        (9, first),
        (9, first),
        (9, second),
        (None, third),
        (1, None),
        (2, None),
    ]
    docs = documents(spark, [*rows, (12, replace_words(second, 40))])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        collect_sorted_rows(deduplicated_df, "doc_id", "text"), key=repr
    ) == sorted(rows[2:], key=repr)


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.NEAR_DUPLICATES)
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_similarity_estimates_correct_for_random_collisions(spark, bits):
    settings = MinHashSettings(bits=bits)
    pairs = [
        (
            prose(200, n),
            " ".join(words(200, n)[: 4 * n] + words(200 - 4 * n, f"new {n}")),
        )
        for n in range(51)
    ]
    signatures_df = make_df(spark, "a string, b string", pairs).select(
        "*",
        *(
            minhash.signature(name, settings)["bits"].alias(f"bits_{name}")
            for name in "ab"
        ),
    )
    similarity_col = minhash.estimated_similarity(
        F.col("bits_a"), F.col("bits_b"), settings
    )
    errors = []
    for a, b, bits_a, bits_b, spark_estimate in signatures_df.select(
        "*", similarity_col
    ).collect():
        assert len(bits_a) == 4 * bits
        numpy_estimates = minhash.estimated_similarities(
            np.array(bits_a), np.array([bits_b]), settings
        )
        assert numpy_estimates[0] == pytest.approx(spark_estimate)
        errors.append(spark_estimate - jaccard(shingles(a), shingles(b)))
    assert abs(np.mean(errors)) < 0.02 and np.abs(errors).max() < 0.2


def test_connected_components_of_chains_stars_and_cycles(spark):
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1400)]
    edges += [(2000 + n, 2000 + (n + 1) % 8) for n in range(8)] + [
        (-1, -1),
        (5, 6),
        (6, 5),
    ]
    labels = dict(
        connected_components(make_df(spark, "id bigint, other bigint", edges)).collect()
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    component_labels = {
        (component, labels.get(node, node)) for node, component in expected.items()
    }
    assert len(component_labels) == 4 and all(
        expected[label] == component for component, label in component_labels
    )
