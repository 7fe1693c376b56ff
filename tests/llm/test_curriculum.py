"""Test data mixing against a reference allocation, and training order against its schedules."""

from collections import defaultdict

import pytest
from pyspark.errors import SparkRuntimeException

from meterlake.llm import queries
from meterlake.llm.curriculum import (
    MixSettings,
    allocate_documents,
    integrate_schedules,
    build_training_order,
)
from meterlake.llm.tables import DOCUMENTS
from tests.builders import make_df, collect_sorted_rows, write_table
from tests.llm.texts import with_conflicting_columns

SCHEDULES_SCHEMA = "source string, progress double, weight double"
DOC_SIZES_SCHEMA = "doc_id bigint, source string, n bigint"


def redistribute_capped_shares(sizes: list[int], weights: list[float]) -> list[float]:
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes) - sum(2 * sizes[n] for n in capped)
        scale = remaining_budget / sum(
            weight for n, weight in enumerate(weights) if n not in capped
        )
        over_cap = {n for n, size in enumerate(sizes) if scale * weights[n] > 2 * size}
        if over_cap <= capped:
            return [
                min(scale * weight, 2 * size) for size, weight in zip(sizes, weights)
            ]
        capped |= over_cap


def test_query_meets_targets_and_is_deterministic(spark, tmp_path):
    counts = {
        "": 3,
        "B": 40,
        "a": 300,
        "blank": 0,
        "é": 25,
        "\uffff": 90,
        "😀": 200,
        None: 60,
    }
    rows = [
        (
            1000 * source_index + n,
            "word " * (n % 17 + 1) if n < count else None,
            None,
            source,
            None,
        )
        for source_index, (source, count) in enumerate(counts.items())
        for n in range(count + 1)
    ]
    rows += rows[:2]
    write_table(DOCUMENTS.path_in(str(tmp_path)), DOCUMENTS, rows)
    mix = queries.curriculum_mix(spark, str(tmp_path)).collect()
    by_source = defaultdict(list)
    for row in sorted(mix):
        by_source[row.doc_id // 1000].append(row)
    sizes = [sum(row.size for row in docs) for docs in by_source.values()]
    targets = redistribute_capped_shares(sizes, [5, 2, 1, 5, 2, 1, 5, 2])
    for docs, size, target in zip(by_source.values(), sizes, targets, strict=True):
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in docs
        )
        assert abs(sum(row.taken for row in docs) - target) <= 17 / 2
        assert all(row.taken in (0, row.size, 2 * row.size) for row in docs)
    assert len(mix) == len(rows)
    assert sorted(queries.curriculum_mix(spark, str(tmp_path)).collect()) == sorted(mix)


def test_training_order_follows_schedule_integrals(spark):
    knots = [
        ("rising", 0, 0),
        ("rising", 1, 2),
        ("falling", 0.25, 2),
        ("falling", 0.75, 0),
    ]
    source_names = "rising", "falling", "unscheduled"
    docs_df = make_df(
        spark, DOC_SIZES_SCHEMA, [(n, source_names[n % 3], 10) for n in range(3000)]
    )
    allocation = allocate_documents(
        with_conflicting_columns(docs_df),
        "n",
        make_df(spark, SCHEDULES_SCHEMA, knots),
        MixSettings(1.0),
    )
    ordered = build_training_order(allocation).collect()
    assert [row.position for row in ordered] == sorted(row.position for row in ordered)
    expected_shares = {
        0.25: (0.0625, 0.5),
        0.5: (0.25, 0.875),
        0.75: (0.5625, 1),
        1: (1, 1),
    }
    for progress, shares in expected_shares.items():
        sources = [row.source for row in ordered if row.position <= progress]
        counts = [sources.count(name) for name in ("rising", "falling")]
        assert counts == pytest.approx([1500 * share for share in shares], abs=1)
    epochs = [row.epoch for row in ordered if row.source == "rising"]
    assert len(ordered) == 3000 and epochs == sorted(epochs)


def test_handles_edge_case_rows_and_unreachable_budget(spark):
    docs_df = make_df(
        spark,
        DOC_SIZES_SCHEMA,
        [(None, None, 5)] * 2 + [(1, None, None), (2, None, 10**12)],
    )
    schedules_df = make_df(
        spark, SCHEDULES_SCHEMA, [(None, 0.5, 1), (None, 0.5, 3), (None, None, None)]
    )
    ordered_df = build_training_order(
        allocate_documents(docs_df, "n", schedules_df, MixSettings(budget=9))
    )
    assert collect_sorted_rows(ordered_df.groupBy("doc_id").count()) == [
        (None, 4),
        (2, 2),
    ]
    assert (
        build_training_order(
            allocate_documents(docs_df.limit(0), "n", schedules_df)
        ).collect()
        == []
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(SparkRuntimeException, match="A schedule needs"):
        integrate_schedules(make_df(spark, SCHEDULES_SCHEMA, [("a", 0, -1)])).collect()
