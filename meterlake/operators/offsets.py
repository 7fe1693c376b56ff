"""Audit a topic's offsets: which are missing and which were ingested into the raw table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.energy import to_kwh, to_ticks

_WORD_BITS = 6
_BLOCK_BITS = 24


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Return message counts and offset gap statistics for each topic partition.

    Topic partitions are few and very large, so they are never sorted in full. Each range of 64
    offsets is packed into a bitmap before the shuffle. The ranges are then merged by block, and
    the blocks by topic partition.
    """
    offset = F.col("topic_offset")
    bitmaps = messages.groupBy("topic_partition", F.shiftright(offset, _WORD_BITS)).agg(
        F.count("*").alias("message_count"),
        F.count_if(F.col("message_key").isNull()).alias("keyless_count"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.expr("bit_or(shiftleft(1L, int(topic_offset & 63))) AS present"),
    )
    gaps = F.regexp_extract_all(F.bin("present"), F.lit("0+(?=1)"), 0)
    bitmaps = bitmaps.withColumns(
        {"gap_count": F.size(gaps), "longest_gap": F.length(F.array_max(gaps))}
    )
    blocks = _merge_offset_ranges(
        bitmaps.withColumn("block", F.shiftright("first_offset", _BLOCK_BITS)),
        ["topic_partition", "block"],
    )
    expected_count = F.col("last_offset") - F.col("first_offset") + 1
    return _merge_offset_ranges(blocks, ["topic_partition"]).select(
        "topic_partition",
        "message_count",
        "keyless_count",
        "first_offset",
        "last_offset",
        "gap_count",
        (expected_count - F.col("message_count")).alias("missing_offsets"),
        "longest_gap",
    )


def _merge_offset_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each key's disjoint offset ranges into one, also counting the gaps between them."""
    window = Window.partitionBy(keys).orderBy("first_offset")
    gap = F.col("first_offset") - F.lag("last_offset").over(window) - 1
    return (
        ranges.withColumn("gap", F.coalesce(gap, F.lit(0)))
        .groupBy(keys)
        .agg(
            F.sum("message_count").alias("message_count"),
            F.sum("keyless_count").alias("keyless_count"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gap_count") + F.count_if(F.col("gap") > 0)).alias("gap_count"),
            F.max(F.greatest("longest_gap", "gap")).alias("longest_gap"),
        )
    )


def summarise_ingested_offsets(raw: DataFrame) -> DataFrame:
    """Summarise the raw table's rows and source offsets by topic partition and reading date."""
    reading_date = F.to_date("reading_datetime").alias("reading_date")
    return (
        raw.filter("topic_partition IS NOT NULL")
        .groupBy("topic_partition", reading_date)
        .agg(
            F.count("*").alias("landed_rows"),
            F.count_distinct("lcl_id").alias("household_count"),
            to_kwh(F.sum(to_ticks("kwh"))).alias("total_kwh"),
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
        )
    )


def find_rows_expired_from_topic(raw: DataFrame, messages: DataFrame) -> DataFrame:
    """Return raw rows that a replay from the topic's earliest offsets would not re-ingest."""
    earliest_offsets = messages.groupBy("topic_partition").agg(
        F.min("topic_offset").alias("earliest")
    )
    is_expired = F.isnull("earliest") | (F.col("topic_offset") < F.col("earliest"))
    # Safe to broadcast: there is only one row per topic partition.
    joined = raw.join(F.broadcast(earliest_offsets), "topic_partition", "left")
    return joined.filter(is_expired).drop("earliest")
