"""Summary tables updated incrementally from the topic.

Each batch writes rows only for the hours, dates or households that it has readings for.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions import set_bit_positions
from meterlake.functions.calendar import HOURS_PER_DAY, timestamp_from_date
from meterlake.functions.curves import hourly_curve
from meterlake.functions.energy import consumer_tier, to_kwh, to_ticks
from meterlake.operators.rollups import kwh_metric_columns, to_partial_aggregates
from meterlake.sources.tables import LIVE_DAILY, LIVE_HOURLY, LIVE_HOUSEHOLD
from meterlake.sources.warehouse import Warehouse
from meterlake.streaming.novelty import new_values_bitmask, with_batch_time
from meterlake.streaming.runner import Batch, StreamSetup

_HOURLY_AGGREGATES = {
    "ticks": F.sum,
    "min_kwh": F.min,
    "max_kwh": F.max,
    "reading_count": F.sum,
}


def start_hourly_summary(setup: StreamSetup) -> StreamingQuery:
    """Maintain one row per clock hour with kWh metrics, reading count and exact household count.

    The stream cannot count distinct values and is limited to one aggregation, so it groups by two
    kinds of key: hour, for the running metrics, and household-day, for a bitmask of first-seen
    hours. Both are partially aggregated before the shuffle, so a hot key does not cause skew.
    """
    is_household_row = F.col("of_household")
    updates_df = (
        with_batch_time(to_partial_aggregates(setup.readings()))
        .withColumn("of_household", F.explode(F.lit([False, True])))
        .groupBy(
            "reading_date",
            F.when(is_household_row, F.col("lcl_id")).alias("lcl_id"),
            F.when(~is_household_row, F.col("hour")).alias("whole_hour"),
        )
        .agg(
            *[
                agg_func(name).alias(name)
                for name, agg_func in _HOURLY_AGGREGATES.items()
            ],
            new_values_bitmask("hour", HOURS_PER_DAY).alias("new_hours"),
        )
    )
    write_batch = partial(_upsert_hourly_summaries, setup.warehouse)
    return setup.start(
        updates_df,
        setup.progress("hourly-summary"),
        write_batch,
        "update",
        large_state=True,
    )


def _upsert_hourly_summaries(warehouse: Warehouse, batch: Batch) -> None:
    """Upsert the changed hours, adding first-seen households to the existing counts.

    Each stored row records the batch that wrote it, so a replay does not double-count households.
    """
    is_total = F.isnotnull("whole_hour")
    new_hours = set_bit_positions("new_hours", HOURS_PER_DAY)
    affected_hours = F.when(is_total, F.array("whole_hour")).otherwise(new_hours)
    hourly_df = (
        batch.rows.withColumn("hour", F.explode(affected_hours))
        .groupBy(
            timestamp_from_date("reading_date", F.col("hour") * 3600).alias(
                "reading_hour"
            )
        )
        .agg(
            F.count_if(~is_total).alias("new_households"),
            *[
                F.max(F.when(is_total, F.col(name))).alias(name)
                for name in _HOURLY_AGGREGATES
            ],
        )
    )
    existing_df = (
        warehouse.read(LIVE_HOURLY)
        .filter(F.col("generation") == batch.generation)
        .select("reading_hour", "household_count", "batch_id")
    )
    increment = F.when(F.col("batch_id") == batch.batch_id, 0).otherwise(
        F.col("new_households")
    )
    # Use a sort-merge join, or Spark would collect and broadcast all stored hours in each batch.
    updated_df = hourly_df.join(
        existing_df.hint("merge"), "reading_hour", "left"
    ).select(
        "reading_hour",
        *kwh_metric_columns(),
        "reading_count",
        (F.coalesce("household_count", F.lit(0)) + increment).alias("household_count"),
    )
    warehouse.upsert(LIVE_HOURLY, batch.signed(updated_df))


def start_daily_peaks(setup: StreamSetup) -> StreamingQuery:
    """Maintain one row per date with demand, peak hour and count of readings sent a later day."""
    reading_date = F.to_date("reading_datetime")
    peak_ticks = F.array_max("hour_ticks")
    daily_df = (
        setup.readings()
        .withColumns({"hour": F.hour("reading_datetime"), "ticks": to_ticks("kwh")})
        .groupBy(reading_date.alias("reading_date"))
        .agg(
            to_kwh(F.sum("ticks")).alias("total_kwh"),
            F.count("*").alias("reading_count"),
            F.count_if(F.to_date("sent_at") > reading_date).alias("late_count"),
            hourly_curve("sum", "ticks").alias("hour_ticks"),
        )
        .withColumn("peak_hour", F.array_position("hour_ticks", peak_ticks) - 1)
        .withColumn("peak_kwh", to_kwh(peak_ticks))
    )

    def write_batch(batch: Batch) -> None:
        setup.warehouse.upsert(LIVE_DAILY, batch.rows)

    return setup.start(daily_df, setup.progress("daily-peaks"), write_batch, "update")


def start_household_summary(setup: StreamSetup, history: DataFrame) -> StreamingQuery:
    """Maintain per-household totals over the ingested ``history`` and all streamed messages.

    Query the totals with :func:`read_households`. Each batch appends monthly partial aggregates of
    its own readings, so it needs neither streaming state nor the stored rows.

    A reading present in both sources is counted twice. The history is aggregated once, on first
    start. Restarts reuse that snapshot, as the raw table may by then hold readings already counted.
    """
    warehouse = setup.warehouse
    checkpoint = setup.progress("household-summary")
    if checkpoint.is_new:
        snapshot_df = to_partial_aggregates(history).withColumn(
            "streamed_count", F.lit(0)
        )
        warehouse.replace(LIVE_HOUSEHOLD, _aggregate_by_household_month(snapshot_df))

    def write_batch(batch: Batch) -> None:
        monthly_df = _aggregate_by_household_month(
            batch.rows.withColumn("streamed_count", F.lit(1))
        )
        warehouse.write_load(
            LIVE_HOUSEHOLD,
            monthly_df,
            batch.load_id,
            gather=False,
            merge=_aggregate_by_household_month,
        )

    return setup.start(to_partial_aggregates(setup.readings()), checkpoint, write_batch)


def read_households(warehouse: Warehouse) -> DataFrame:
    """Return one row per household with its totals and consumer tier, as of the latest batch."""
    days_active = F.sum(F.bit_count("day_mask"))
    total_ticks = F.sum("ticks")
    return (
        _aggregate_by_household_month(warehouse.read(LIVE_HOUSEHOLD))
        .groupBy("lcl_id")
        .agg(
            F.max("last_reading").alias("last_reading"),
            days_active.cast("int").alias("days_active"),
            F.sum("reading_count").alias("reading_count"),
            F.sum("streamed_count").alias("streamed_count"),
            to_kwh(total_ticks).alias("total_kwh"),
            consumer_tier(to_kwh(total_ticks, per=days_active)).alias("consumer_tier"),
        )
    )


def _aggregate_by_household_month(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*LIVE_HOUSEHOLD.key).agg(
        F.max("last_reading").alias("last_reading"),
        F.bit_or("day_mask").alias("day_mask"),
        *[
            F.sum(name).alias(name)
            for name in ("reading_count", "streamed_count", "ticks")
        ],
    )
