"""Tests that compare each built-in query with its reference SQL."""

from importlib import import_module

import pytest

from meterlake.plans.gates import GateError
from meterlake.queries.listing import QUERIES
from tests.comparison import assert_same_rows, run_sql

# These are tested against brute-force results or held-out data instead.
QUERIES_WITHOUT_SQL = {
    "approx_active_households",
    "approx_load_quantiles",
    "approx_tercile_tiers",
    "boosted_forecast_publish_job",
    "boosted_grid_load",
    "boosted_household_demand",
    "learned_unusual_days",
    "load_shape_segments",
}
QUERIES_REQUIRING_READINGS = {
    "daily_analytics_run",
    "ingestion_gate",
    "stored_dashboard_cards",
}
# Physical operators that have quadratic cost or call Python for each row.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_reference_sql(name: str) -> str:
    return getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper())


@pytest.fixture
def executed_plans(spark, monkeypatch) -> list[str]:
    """Capture the plan of every write, checkpoint and collect, including in jobs and streams."""
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_capture(action):
        def record_and_run(df, *args):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(df, *args)

        return record_and_run

    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, with_plan_capture(getattr(dataframe_cls, name))
        )
    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_capture(dataframe_cls.write.fget))
    )
    return plans


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL))
def test_query_matches_reference_sql(spark, request, executed_plans, name, data):
    data_dir = request.getfixturevalue(data)
    result = QUERIES[name](spark, data_dir)
    assert_same_rows(result, run_sql(data_dir, get_reference_sql(name)))
    assert executed_plans
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in executed_plans
        if operator in plan
    ]


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_on_empty_tables(spark, empty_dir, name):
    if name in QUERIES_REQUIRING_READINGS:
        with pytest.raises(GateError, match="no readings"):
            QUERIES[name](spark, empty_dir)
    elif name in QUERIES_WITHOUT_SQL:
        assert QUERIES[name](spark, empty_dir).collect() == []
    else:
        assert_same_rows(
            QUERIES[name](spark, empty_dir), run_sql(empty_dir, get_reference_sql(name))
        )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="meter_readings not found"):
        QUERIES["ingestion_gate"](spark, str(tmp_path))
