"""Detect first-seen keys in a stream for skew-tolerant deduplication.

``dropDuplicates`` shuffles every duplicate of a key to the task that holds its state, so a producer
stuck resending one message would overload that task. An aggregation in update mode combines
duplicates before the shuffle. It tracks the timestamps of the first and last batch containing each
key, and the key is new while they are equal. A replayed batch keeps its timestamp, so it flags the
same keys as new.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_batch_time(df: DataFrame) -> DataFrame:
    """Add the ``batch_time`` column required by :func:`is_new_key`."""
    return df.withColumn("batch_time", F.current_timestamp())


def is_new_key() -> Column:
    """Return an aggregate that is true only in the first batch containing the grouping key."""
    return F.min("batch_time") == F.max("batch_time")


def new_values_bitmask(column: str, num_values: int) -> Column:
    """Return an aggregate bitmask of the values below ``num_values`` that are new to the group."""
    bit_exprs = (
        f"IF(min(IF({column} = {value}, batch_time, NULL)) = max(batch_time), {1 << value}, 0)"
        for value in range(num_values)
    )
    return F.expr(" | ".join(bit_exprs))
