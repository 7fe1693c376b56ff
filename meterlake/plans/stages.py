"""Helpers for running independent pipeline stages concurrently and retrying failed ones."""

import logging
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from meterlake.sources.tables import Table

log = logging.getLogger(__name__)
Result = TypeVar("Result")


def side_by_side(spark: SparkSession, *stages: Callable[[], Result]) -> list[Result]:
    """Run stages concurrently so that their Spark jobs share the cluster.

    Waits for all stages to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(len(stages)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(stage)) for stage in stages
        ]
    return [future.result() for future in futures]


def write_tables(
    spark: SparkSession,
    write_fn: Callable[[Table, DataFrame], int],
    table_dfs: Mapping[Table, DataFrame],
) -> dict[str, int]:
    """Write tables concurrently with the given warehouse method and return their row counts."""
    results = side_by_side(
        spark, *[partial(write_fn, *item) for item in table_dfs.items()]
    )
    counts = {
        table.name: row_count
        for table, row_count in zip(table_dfs, results, strict=True)
    }
    log.info("Rows written per table: %s", counts)
    return counts


def with_one_retry(
    name: str, stage: Callable[..., Result], *arguments: object, delay_seconds: float
) -> Result:
    """Run a stage, retrying once after ``delay_seconds`` if it fails."""
    try:
        return stage(*arguments)
    except Exception:
        log.exception("Stage %s failed; trying once more in %g s", name, delay_seconds)
    time.sleep(delay_seconds)
    return stage(*arguments)
