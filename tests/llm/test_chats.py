"""Test reply tree paths against brute-force traversal, and chat template round trips.

All conversation turns are synthetic.
"""

import hashlib
import random
import re

from pyspark.sql import functions as F

from meterlake.llm import chat_template, queries
from meterlake.llm.reply_trees import select_best_paths, build_conversation_paths
from meterlake.llm.tables import CONVERSATIONS
from tests.builders import make_df, collect_sorted_rows
from tests.comparison import get_physical_plan
from tests.llm.texts import with_conflicting_columns

TURN_SCHEMA = "role string, text string"
MESSAGES_SCHEMA = (
    f"tree_id bigint, message_id bigint, parent_id bigint, score double, {TURN_SCHEMA}"
)
PATHS_SCHEMA = f"tree_id bigint, branch bigint, leaf_id bigint, path_score double, depth bigint, {TURN_SCHEMA}"


def test_best_paths_match_brute_force_traversal(spark):
    rng, rows, expected = random.Random(0), [], []
    for tree_id, lookback in enumerate([1, 2, 5, 1000]):
        parents = {
            n: rng.randrange(max(n - lookback, 0), n) if n else None for n in range(70)
        }
        scores = {n: float(rng.randrange(3)) for n in parents}
        rows += [
            (tree_id, n, parents[n], scores[n], "user", f"text {n}") for n in parents
        ]
        paths = [[leaf] for leaf in parents.keys() - set(parents.values())]
        for path in paths:
            while path[0]:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (tree_id, branch, depth, f"text {n}")
            for branch, path in enumerate(paths[:3], start=1)
            for depth, n in enumerate(path)
        ]
    result_df = select_best_paths(
        with_conflicting_columns(make_df(spark, MESSAGES_SCHEMA, rows + rows[:90])),
        branches=3,
    )
    assert (
        collect_sorted_rows(result_df, "tree_id", "branch", "depth", "text") == expected
    )


def test_orphans_are_roots_and_cycles_have_no_path(spark):
    rows = [
        (None, 1, 99, None, None, None),
        (None, 2, 1, float("nan"), "assistant", "old"),
        (None, 2, 1, 4.0, "assistant", "better"),
        *((7, *edge, 1.0, "user", "") for edge in [(1, 2), (2, 1), (3, 2), (4, 4)]),
    ]
    result_df = select_best_paths(make_df(spark, MESSAGES_SCHEMA, rows))
    assert collect_sorted_rows(
        result_df, "tree_id", "path_score", "depth", "role", "text"
    ) == [
        (None, 2, 0, "", ""),
        (None, 2, 1, "assistant", "better"),
    ]


def test_template_round_trips_arbitrary_text(spark):
    rng = random.Random(0)
    fragments = ["\\", "#", "### ", "</turn>", "</turn", ">", ": ", ":", " ", "\n"]
    fragments += ["$1", "😀", "\N{BYTE ORDER MARK}"]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (rng.choice(["user", "assistant", make_random_text()]), make_random_text())
            for _ in range(5)
        ]
        for _ in range(300)
    ]
    rows = [
        (n, 1, 1, 0.0, depth, *chats[n][depth])
        for n in range(300)
        for depth in range(5)
    ]
    formatted_df = chat_template.format_paths(make_df(spark, PATHS_SCHEMA, rows))
    text_col = F.col("text")
    parsed_cols = chat_template.parse_turns(
        text_col
    ), chat_template.extract_loss_span_texts(text_col, F.col("loss_spans"))
    for tree_id, text, turns, loss_texts in formatted_df.select(
        "tree_id", text_col, *parsed_cols
    ).collect():
        assert list(map(tuple, turns)) == chats[tree_id]
        assert loss_texts == [
            content for role, content in chats[tree_id] if role == "assistant"
        ]
        assert text.count("### ") == text.count("</turn>") == 5


def test_digests_cover_every_row_in_order(spark):
    def compute_digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    long_text = "é" * 1_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, "assistant", long_text),
        *[(1, 0, "user", None)] * 2,
    ]
    turns_df = with_conflicting_columns(
        make_df(spark, CONVERSATIONS.schema, [*rows, (None, 3, None, "x")])
    )
    assert [
        row[:5] for row in collect_sorted_rows(queries.compute_chat_digests(turns_df))
    ] == [
        (None, 1, compute_digest("\nx\n"), 0, compute_digest("")),
        (
            1,
            4,
            compute_digest(f"user\n\nuser\n\nassistant\n{long_text}\nuser\nlast\n"),
            len(long_text),
            compute_digest(long_text),
        ),
    ]
    assert queries.compute_chat_digests(turns_df.limit(0)).collect() == []


def test_turn_ties_break_by_role_and_text_and_text_is_shuffled_once(spark):
    turns = [
        (-4, "user", "z"),
        (7, "assistant", "b"),
        *[(7, "user", "a")] * 2,
        (7, "user", "b"),
    ]
    turns_df = make_df(
        spark, CONVERSATIONS.schema, [(1, *row) for row in reversed(turns)]
    )
    paths_df = build_conversation_paths(turns_df)
    assert collect_sorted_rows(paths_df, "depth", "message_id", "role", "text") == [
        (depth, *row) for depth, row in enumerate(turns)
    ]
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*",
        get_physical_plan(chat_template.format_paths(paths_df)),
    )
    assert (
        sum(bool(re.search(r"\b(text|turn)#", columns)) for columns in exchange_inputs)
        == 1
    )
