"""Tests for query plan scalability and fault tolerance on large clusters."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from meterlake.operators import anomalies, lookup
from meterlake.queries.listing import QUERIES
from meterlake.session import unless_set
from meterlake.sources.inputs import READINGS
from meterlake.sources.scratch import CHECKPOINT_DIR_SETTING, get_shared_dir
from tests.comparison import assert_same_rows, get_physical_plan
from tests.failures import lose_executor_data

# Simulate a cluster where lookup tables are too large to broadcast.
NO_BROADCAST_SETTINGS = {
    lookup.BROADCAST_BYTES_SETTING: 0,
    lookup.ROWS_PER_SHARD_SETTING: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize(
    "name",
    [
        "anomaly_detection_job",
        "clipped_baseline_anomalies",
        "dump_load_job",
        "iqr_anomalies",
        "power_swings",
        "stored_forecast_accuracy",
        "stream_anomaly_scoring",
        "stream_critical_alerts",
    ],
)
def test_sharded_join_matches_broadcast_join(spark, awkward_dir, name):
    broadcast_result = QUERIES[name](spark, awkward_dir).toArrow()
    assert broadcast_result.num_rows
    with unless_set(spark, NO_BROADCAST_SETTINGS):
        assert_same_rows(QUERIES[name](spark, awkward_dir), broadcast_result)


@pytest.mark.parametrize(
    "value", ["id", "0"], ids=["distinct rows", "copies of one row"]
)
def test_join_spreads_skewed_key_across_partitions(spark, value):
    facts = spark.range(4000, numPartitions=40).selectExpr(
        "'hot' AS key", f"{value} AS value"
    )
    with unless_set(spark, NO_BROADCAST_SETTINGS):
        joined_df = lookup.Lookup.of(
            facts.groupBy("key").count(), ["key"], "count"
        ).attach(facts)
        partition_sizes = [
            row_count
            for _, row_count in joined_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 2000


def test_only_lookups_below_size_threshold_are_broadcast(spark):
    def uses_sort_merge_join(key_length: int) -> bool:
        keys = spark.range(10).selectExpr(
            f"repeat(string(id), {key_length}) AS key", "1 AS n"
        )
        joined_df = lookup.Lookup.of(keys, ["key"], "n").attach(keys.drop("n"))
        return "SortMergeJoin" in get_physical_plan(joined_df)

    with unless_set(
        spark, NO_BROADCAST_SETTINGS | {lookup.BROADCAST_BYTES_SETTING: 1000}
    ):
        assert not uses_sort_merge_join(key_length=1)
        assert uses_sort_merge_join(key_length=300)


def test_pinned_lookup_is_not_reshuffled_on_join(spark, awkward_dir):
    readings = READINGS.read(spark, awkward_dir)

    def count_shuffles(baselines: lookup.Lookup) -> int:
        return get_physical_plan(anomalies.with_z_score(readings, baselines)).count(
            "ENSURE_REQUIREMENTS"
        )

    with unless_set(spark, NO_BROADCAST_SETTINGS):
        large_lookup = anomalies.build_baseline_lookup(
            anomalies.compute_hourly_baselines(readings)
        )
        assert (
            count_shuffles(large_lookup),
            count_shuffles(large_lookup.pinned()),
        ) == (2, 1)


def test_minimum_kwh_filter_is_pushed_down_to_scan(spark, awkward_dir):
    assert "GreaterThan(kwh,0.5)" in get_physical_plan(
        QUERIES["anomaly_episodes"](spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "name", ["hourly_profile", "peak_hour_heatmap", "forecast_outlook"]
)
def test_grid_aggregates_scan_once_and_prune_id_column(spark, awkward_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert [line for line in plan.splitlines() if line.startswith("ReadSchema")] == [
        "ReadSchema: struct<reading_datetime:timestamp_ntz,kwh:double>"
    ]


@pytest.mark.parametrize(
    "name",
    [
        "consumption_drops",
        "holt_winters_household_forecast",
        "household_forecast",
        "household_ranking",
        "household_summary",
        "missing_interval_gaps",
        "stuck_meter_runs",
        "topic_offset_audit",
    ],
)
def test_queries_with_unbounded_output_avoid_single_partition(spark, awkward_dir, name):
    assert "SinglePartition" not in get_physical_plan(QUERIES[name](spark, awkward_dir))


@pytest.mark.parametrize(
    "name", ["anomaly_episodes", "household_ranking", "power_swings"]
)
def test_result_survives_executor_data_loss(spark, awkward_dir, name):
    result = QUERIES[name](spark, awkward_dir)
    expected = result.toArrow()
    lose_executor_data(spark)
    assert_same_rows(result, expected)


def make_fake_cluster_session(settings: dict) -> SimpleNamespace:
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        conf=settings, sparkContext=spark_context, checkpoint_folders=checkpoint_dirs
    )


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({CHECKPOINT_DIR_SETTING: "hdfs:///shared"})
    assert get_shared_dir(session) == "hdfs:///shared"
    assert session.checkpoint_folders == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_shared_dir(make_fake_cluster_session({}))
