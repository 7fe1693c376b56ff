"""Global row numbers, running totals and exact quantiles without a single-partition sort.

:func:`sort_and_checkpoint` range-partitions and sorts a DataFrame. Functions that take
``sorted_df`` expect its output, or a filter or projection of it, and collect one value per
partition to compute each partition's starting offset.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import ColumnOrName, row_index_in_partition
from meterlake.sources.scratch import materialize


def sort_and_checkpoint(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort a DataFrame globally using range partitioning and checkpoint the result.

    Spark picks partition boundaries by sampling, so the checkpoint keeps them stable across later
    steps and task retries. End ``order_by`` with a unique key to make row numbers deterministic
    and allow a large group of ties to be split across partitions.
    """
    return materialize(df.repartitionByRange(*order_by).sortWithinPartitions(*order_by))


def with_row_number(
    sorted_df: DataFrame, output_col: str = "position", first: int = 1
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``, without reshuffling the rows."""
    partition_offset = _sum_preceding_partitions(sorted_df, F.lit(1))
    return sorted_df.withColumn(
        output_col, partition_offset + row_index_in_partition() + first
    )


def with_running_total(
    sorted_df: DataFrame, output_col: str, amount: Column
) -> DataFrame:
    """Add the cumulative sum of the integer column ``amount``, including the current row."""
    indexed = sorted_df.select(
        "*",
        _sum_preceding_partitions(sorted_df, amount).alias("_before"),
        F.spark_partition_id().alias("_partition"),
        row_index_in_partition().alias("_place"),
    )
    partition_cumsum = F.sum(amount).over(
        Window.partitionBy("_partition").orderBy("_place")
    )
    return indexed.select(
        *sorted_df.columns, (F.col("_before") + partition_cumsum).alias(output_col)
    )


def _sum_preceding_partitions(sorted_df: DataFrame, amount: Column) -> Column:
    totals = dict(
        sorted_df.groupBy(F.spark_partition_id()).agg(F.sum(amount)).collect()
    )
    partitions = range(max(totals, default=0))
    prefix_sums = accumulate(
        (totals.get(partition, 0) for partition in partitions), initial=0
    )
    literals = ", ".join(f"{total}L" for total in prefix_sums)
    return F.expr(f"get(array({literals}), spark_partition_id())")


def compute_exact_quantiles(
    sorted_df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute quantiles of the first sort column, interpolated at ``probability * (count - 1)``."""
    count = sorted_df.count()
    if not count:
        return [None] * len(probabilities)
    # Use Fraction so that floating-point error cannot make an integer position fractional.
    positions = [
        Fraction(str(probability)) * (count - 1) for probability in probabilities
    ]
    row_indices = [
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    ]
    numbered = with_row_number(sorted_df, first=0).select("position", column)
    values = dict(numbered.filter(F.col("position").isin(row_indices)).collect())
    quantiles = []
    for position in positions:
        low = values[math.floor(position)]
        high = values[math.ceil(position)]
        quantiles.append(low + (high - low) * float(position % 1))
    return quantiles


def get_top_n(df: DataFrame, order_by: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a leading ``position`` column.

    No task retains more than ``limit`` rows.
    """
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")
