"""Checkpoint and cache intermediate results in ways that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from meterlake.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors must be able to access.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="meterlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def get_unique_work_dir(spark: SparkSession) -> str:
    """Return a unique working path under the shared directory."""
    return files.join_path(get_shared_dir(spark), f"meterlake-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is kept to recompute lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
