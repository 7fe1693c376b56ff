"""Test line deduplication against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from meterlake.llm import buckets, line_dedup, simhash, window_keys
from meterlake.llm.components import connected_components
from meterlake.llm.frames import short_lived_store, store
from meterlake.llm.line_dedup import (
    LineDedupSettings,
    encode_words_as_symbols,
    normalize_words,
    remove_repeated_lines,
    similar,
)
from meterlake.sources import files
from tests.builders import make_df
from tests.llm.brute_force import edit_distance, find_connected_components
from tests.llm.texts import documents, replace_words, prose, words


def run_line_dedup(docs_df, settings=LineDedupSettings()) -> list[tuple]:
    result_df = remove_repeated_lines(docs_df, settings).select(
        "row.doc_id", "text", "removed_lines"
    )
    return sorted(map(tuple, result_df.collect()), key=repr)


def is_similar(left: list[str], right: list[str]) -> bool:
    return 100 * edit_distance(left, right) <= 20 * max(len(left), len(right))


def get_retained_line_ids(
    spark, lines: list[list[str]], settings=LineDedupSettings()
) -> set[int]:
    docs_df = documents(spark, enumerate(map(" ".join, lines)))
    return {doc_id for doc_id, text, _ in run_line_dedup(docs_df, settings) if text}


def brute_force_retained_line_ids(
    lines: list[list[str]], min_percent: int = 80
) -> set[int]:
    """Compare all pairs and return the lowest line ID in each near-duplicate cluster.

    The number of unmatched words is a lower bound on edit distance, so it is used as a prefilter.
    """
    word_counts = [Counter(line) for line in lines]
    edges = []
    for a, b in combinations(range(len(lines)), 2):
        max_length = max(len(lines[a]), len(lines[b]))
        max_edits = max_length * (100 - min_percent) // 100
        n_unmatched = max_length - (word_counts[a] & word_counts[b]).total()
        if n_unmatched <= max_edits and edit_distance(lines[a], lines[b]) <= max_edits:
            edges.append((a, b))
    return set(find_connected_components(range(len(lines)), edges).values())


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_handles_edge_case_rows(spark):
    notice = prose(14, "notice")
    long_line = prose(30_000, "long")
    reformatted_notice = "  " + notice.upper().replace(" ", " — ") + "!\r"
    rows = [
        (1, f"{notice}\n\n***\n{prose(12, 1)}\n{notice}\n"),
        (2, f"{prose(12, 2)}\n\n***\n{reformatted_notice}"),
        (3, replace_words(notice, 6)),
        (None, f"{notice}\nown words"),
        (4, None),
        (5, ""),
        *[(6, "twice\nTwice.")] * 2,
        (6, "same id\ntwice again"),
        (7, long_line),
        (8, "inserted " + replace_words(long_line, 5, 29_990)),
    ]
    assert run_line_dedup(documents(spark, rows)) == [
        (1, f"{notice}\n\n***\n{prose(12, 1)}\n", [4]),
        (2, f"{prose(12, 2)}\n\n***", [3]),
        (3, "", [0]),
        (4, None, []),
        (5, "", []),
        (6, "same id\ntwice again", []),
        *[(6, "twice", [1])] * 2,
        (7, long_line, []),
        (8, "", [0]),
        (None, "own words", [0]),
    ]


def test_empty_table(spark):
    assert run_line_dedup(documents(spark, [])) == []


def test_large_buckets_match_brute_force(spark):
    """SimHash ignores short words, so each group shares all keys but only some lines are similar."""
    rng, lines = random.Random(0), []
    for group_id in range(3):
        variants = [words(8, group_id) + ["a"] * 12]
        for _ in range(40):
            variant = list(rng.choice(variants))
            for pos in rng.sample(range(8, 20), rng.randint(2, 6)):
                variant[pos] = str(rng.randrange(999))
            variants.append(variant)
        lines += variants
    rng.shuffle(lines)
    pairs = combinations(range(len(lines)), 2)
    edges = [(a, b) for a, b in pairs if is_similar(lines[a], lines[b])]
    expected_ids = set(find_connected_components(range(len(lines)), edges).values())
    assert 10 < len(expected_ids) < 100

    docs_df = documents(spark, enumerate(map(" ".join, lines)))
    retained_ids = {
        doc_id
        for doc_id, text, _ in run_line_dedup(
            docs_df, LineDedupSettings(tile_words=400)
        )
        if text
    }
    assert retained_ids == expected_ids


def test_near_duplicates_dissimilar_to_pivot_avoid_all_pairs_edges(spark, monkeypatch):
    """Use synthetic near-duplicates of two paragraphs, plus longer dissimilar lines containing them."""
    paragraphs = [prose(40, name) for name in ("one", "two")]
    edge_counts = []
    near_duplicates = [
        replace_words(text, n % 40, seed=n) for text in paragraphs for n in range(150)
    ]

    def connected_components_spy(edges_df):
        edges_df = store(edges_df.select("id", "other"))
        edge_counts.append(edges_df.count())
        return connected_components(edges_df)

    monkeypatch.setattr(line_dedup, "connected_components", connected_components_spy)
    lines = [
        *near_duplicates,
        *(f"{text} {text}" for text in paragraphs),
        " ".join(paragraphs),
    ]
    assert get_retained_line_ids(spark, [line.split() for line in lines]) == {
        0,
        150,
        300,
        301,
        302,
    }
    assert sum(edge_counts) < 10 * len(lines)


def test_shared_passage_yields_one_key_regardless_of_length(spark, monkeypatch):
    """Use synthetic 300-word lines, each with one near-duplicate."""
    lines = []
    member_counts = []
    original_with_pivots = buckets.with_pivots
    for i in range(3):
        lines += [words(300, i), words(300, i)[:280] + words(20, f"end {i}")]

    def with_pivots_spy(members_df):
        member_counts.append(members_df.count())
        return original_with_pivots(members_df)

    monkeypatch.setattr(buckets, "with_pivots", with_pivots_spy)
    assert get_retained_line_ids(spark, lines) == {0, 2, 4}
    assert member_counts == [len(lines)]


def test_ngrams_of_unrelated_lines_are_not_shuffled_individually(spark, monkeypatch):
    """Use synthetic 300-word lines where only the first has a near-duplicate."""
    lines = [words(300, i) for i in range(100)]
    shuffle_counts = []
    lines.append(lines[0][:280] + words(20, "end"))

    def store_spy(df):
        df.collect()
        shuffle_counts.append(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return store(df)

    monkeypatch.setattr(window_keys, "store", store_spy)
    assert get_retained_line_ids(spark, lines) == set(range(100))
    assert 0 < sum(shuffle_counts) < sum(map(len, lines)) / 10


def test_candidate_filter_handles_frequent_ngrams_and_many_batches(spark, monkeypatch):
    """Use synthetic lines sharing a frequent or rare passage, at or one word below minimum length."""
    monkeypatch.setattr(window_keys, "_BATCH", 50)
    monkeypatch.setattr(window_keys, "_STRIDE", 1)
    rng = random.Random(5)
    rows = []
    expected_ids = set()
    for n_lines in (2, 3, 20):
        for passage_length in (19, 20):
            passage = rng.sample(range(2**31), passage_length)
            for _ in range(n_lines):
                line_id = rng.randrange(-(2**63), 2**63)
                rows.append(
                    (
                        line_id,
                        passage + rng.sample(range(2**31), 50 - passage_length),
                        50,
                    )
                )
                if passage_length == 20:
                    expected_ids.add(line_id)
    lines_df = spark.createDataFrame(rows, "id bigint, line array<int>, length int")
    assert {
        row.id for row in window_keys.filter_candidate_lines(lines_df, 3, 80).collect()
    } == expected_ids


def test_shared_word_count_matches_multiset_intersection(spark):
    rng = random.Random(4)
    lines = [rng.choices("abcde", k=length) for length in (1, 1, 2, 9, 30, 300)]
    pairs_df = make_df(
        spark, "a string, b string", list(combinations(map(" ".join, lines), 2))
    )
    occurrence_cols = [
        line_dedup._word_occurrence_ids(
            encode_words_as_symbols(normalize_words(F.col(name)))
        )
        for name in "ab"
    ]
    for a, b, n_shared in pairs_df.withColumn(
        "shared", line_dedup._count_shared_words(*occurrence_cols)
    ).collect():
        assert n_shared == (Counter(a.split()) & Counter(b.split())).total()


def test_short_lived_store_removes_only_its_own_tables(spark):
    with short_lived_store(spark) as store_temp:
        temp_df = store_temp(spark.range(3))
        temp_paths = temp_df.inputFiles()
        stored_df = store(temp_df)
    assert temp_paths and not any(files.exists(spark, path) for path in temp_paths)
    assert stored_df.count() == 3


def test_detects_all_single_edit_duplicates_of_short_lines(spark):
    """All words are too short to contribute to SimHash, so fingerprints alone would find nothing."""
    rng, lines = random.Random(2), []
    for length in [*range(2, 9)] * 8:
        line = [str(rng.randrange(999)) for _ in range(length)]
        lines.append(line)
        for n_deleted, inserted_words in (
            (1, ["new"]),
            (0, ["now"]),
            (1, []),
            (2, ["a", "b"]),
        ):
            pos = rng.randint(0, length - n_deleted)
            lines.append([*line[:pos], *inserted_words, *line[pos + n_deleted :]])
    rng.shuffle(lines)
    pairs = combinations(range(len(lines)), 2)
    edges = [(a, b) for a, b in pairs if is_similar(lines[a], lines[b])]
    expected_ids = set(find_connected_components(range(len(lines)), edges).values())
    assert 50 < len(expected_ids) < 200

    docs_df = documents(spark, enumerate(map(" ".join, lines)))
    assert {
        doc_id for doc_id, text, _ in run_line_dedup(docs_df) if text
    } == expected_ids


@pytest.mark.parametrize("min_percent", [80, 65])
def test_detects_all_similar_lines_regardless_of_edit_count(spark, min_percent):
    """Use synthetic lines with evenly spaced edits, which leave the fewest n-grams intact."""
    lines = []
    for length in (8, 10, 11, 15, 25, 50, 84, 126, 400):
        for n_edits in sorted(
            {length // 20, length // 10, length // 5, length // 4, length // 3}
        ):
            for n_deleted, n_inserted in ((1, 1), (0, 1), (1, 0)):
                line = words(length, len(lines))
                variant = list(line)
                for i in reversed(range(n_edits)):
                    pos = (i + 1) * length // (n_edits + 1)
                    variant[pos : pos + n_deleted] = words(
                        n_inserted, f"{len(lines)} {i}"
                    )
                lines += [line, variant]
    expected_ids = brute_force_retained_line_ids(lines, min_percent)
    assert len(lines) / 2 <= len(expected_ids) < 0.75 * len(lines)
    assert (
        get_retained_line_ids(spark, lines, LineDedupSettings(min_percent=min_percent))
        == expected_ids
    )


def test_detects_long_duplicate_with_added_prefix(spark):
    """A synthetic 200-word line stays at least 80% similar with a prefix of up to 50 words."""
    lines = []
    for prefix_length in [*range(15, 41), 50, 51]:
        line = words(200, prefix_length)
        lines += [line, words(prefix_length, f"lead-in {prefix_length}") + line]
    expected_ids = brute_force_retained_line_ids(lines)
    assert expected_ids == {*range(0, len(lines), 2), len(lines) - 1}
    assert get_retained_line_ids(spark, lines) == expected_ids


def test_deduplicates_lines_with_only_short_words(spark):
    """Use synthetic lines of small numbers, CJK characters and bits (which repeat n-grams)."""
    rng, lines = random.Random(3), []
    numbers = list(map(str, range(999)))
    cjk_chars = list(map(chr, range(0x4E00, 0x4F00)))
    for vocabulary in (numbers, cjk_chars, ["0", "1"]):
        for length in (12, 13, 20, 60, 150):
            for n_edits in (1, length // 5, length // 5 + 1):
                line = rng.choices(vocabulary, k=length)
                edit_positions = rng.sample(range(length), n_edits)
                lines += [
                    line,
                    [
                        "x" if pos in edit_positions else word
                        for pos, word in enumerate(line)
                    ],
                ]
    expected_ids = brute_force_retained_line_ids(lines)
    assert 45 < len(expected_ids) <= 60
    assert get_retained_line_ids(spark, lines) == expected_ids


def test_fingerprint_bits_match_majority_vote(spark):
    line = words(300, "votes") + ["the", "of"]
    lines_df = make_df(spark, "line string", [(" ".join(line),)])
    lines_df = lines_df.select(
        F.lit(0).alias("id"), normalize_words(F.col("line")).alias("words")
    )
    hashes = lines_df.select(
        F.transform("words", lambda word: F.xxhash64(word))
    ).first()[0][:300]
    fingerprints = simhash.compute_fingerprints(
        lines_df, simhash.SimHashSettings()
    ).collect()
    assert sorted(row.section for row in fingerprints) == [0, 1, 2]
    for row in fingerprints:
        section_hashes = hashes[127 * row.section : 127 * (row.section + 1)]
        for block, bits in enumerate(row.blocks):
            block_hashes = [value for value in section_hashes if value % 5 == block]
            for lane in range(1, 9):
                for half in (0, 1):
                    vote_sum = sum(
                        2 * (value >> 7 * lane + half & 1) - 1 for value in block_hashes
                    )
                    assert vote_sum == 0 or (bits >> 7 * lane % 9 + 9 * half & 1) == (
                        vote_sum > 0
                    )


def test_only_near_duplicates_share_a_bucket_key(spark):
    originals = [prose(12 + i % 60, i) for i in range(400)]
    rows = [
        (n, text)
        for n, line in enumerate(originals)
        for text in (line, replace_words(line, n % 12))
    ]
    lines_df = make_df(spark, "pair bigint, line string", rows)
    settings = simhash.SimHashSettings()
    fingerprints_df = simhash.compute_fingerprints(
        lines_df.withColumn("words", normalize_words(F.col("line"))), settings
    )
    keys_df = simhash.with_pigeonhole_keys(fingerprints_df, settings)
    bucket_members = [
        row[1]
        for row in keys_df.groupBy("bucket").agg(F.collect_list("pair")).collect()
    ]
    assert all(len(set(pair_ids)) == 1 for pair_ids in bucket_members)
    assert len(
        {pair_ids[0] for pair_ids in bucket_members if len(pair_ids) == 2}
    ) >= 0.99 * len(originals)


def test_similarity_matches_word_level_edit_distance(spark):
    rng, pairs = random.Random(1), []
    for length in [*range(1, 60), 300, 300, 300, 300]:
        line = rng.choices(words(30, 0), k=length)
        variant = list(line)
        for _ in range(rng.randint(0, 1 + length // 3)):
            pos = rng.randrange(len(variant) + 1)
            variant[pos : pos + rng.randint(0, 1)] = rng.choice(([], ["new"]))
        pairs.append((" ".join(line), " ".join(variant)))
    symbol_cols = [
        encode_words_as_symbols(normalize_words(F.col(name))) for name in "ab"
    ]
    result_df = make_df(spark, "a string, b string", pairs).withColumn(
        "linked", similar(*symbol_cols, 80)
    )
    for a, b, is_linked in result_df.collect():
        assert is_linked == is_similar(re.findall(r"\w+", a), re.findall(r"\w+", b))
