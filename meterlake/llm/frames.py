"""Checkpointing helpers for long corpus jobs, and document keys independent of extra columns."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.session import unless_set
from meterlake.sources import files
from meterlake.sources.scratch import materialize, get_unique_work_dir

_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and let Spark delete upstream shuffle files.

    Peak disk usage then depends on the job's largest step rather than the sum of all steps.
    """
    with unless_set(rows.sparkSession, _FREE_SHUFFLE_FILES):
        # A DataFrame captures this setting when it is created, hence the select.
        return materialize(rows.select("*"))


def store(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint_and_release`, but write Parquet for accurate planner size statistics.

    Use this for iterative joins. A checkpoint inherits its plan's size estimate, and the number of
    digits in that estimate multiplies with each join until planning takes longer than execution.
    """
    return _materialize_parquet(get_unique_work_dir(rows.sparkSession), rows)


@contextmanager
def short_lived_store(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`store` variant whose tables are deleted on exit and must not be read later."""
    created_paths = []

    def store_temporarily(rows: DataFrame) -> DataFrame:
        path = get_unique_work_dir(spark)
        stored_df = _materialize_parquet(path, rows)
        files.track_created_path(path)
        created_paths.append(path)
        return stored_df

    try:
        yield store_temporarily
    finally:
        for path in created_paths:
            files.remove_if_own(spark, path)


def _materialize_parquet(path: str, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    with unless_set(spark, _FREE_SHUFFLE_FILES):
        rows.select("*").write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def document_key(text_hash: Column | None = None) -> Column:
    """Build a join key that identifies a document even if its ``doc_id`` is null or not unique.

    Rows with the same id and text are treated as the same document. Keys sort by id, nulls last.
    """
    text_hash = F.xxhash64("text") if text_hash is None else text_hash
    return F.struct(
        F.isnull("doc_id").alias("unnumbered"), "doc_id", text_hash.alias("text_hash")
    )


def wrap_row_in_struct(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct and add ``columns`` alongside, avoiding name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )
