"""Score incoming readings against baselines computed from the ingested history.

Baselines are fixed when a stream starts and are never updated by incoming messages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators import anomalies
from meterlake.operators.lookup import Lookup
from meterlake.sources.tables import LIVE_ALERTS, LIVE_ANOMALIES
from meterlake.streaming.runner import Batch, StreamSetup

ALERT_SHARE = 0.05
ALERT_WINDOW_DURATION = "3 hours"
ALERT_SLIDE_DURATION = "1 hour"


def start_scoring(setup: StreamSetup, baselines: DataFrame) -> StreamingQuery:
    """Append every anomalous reading to the live anomaly table."""

    def write_batch(batch: Batch) -> None:
        setup.warehouse.write_load(LIVE_ANOMALIES, batch.rows, batch.load_id)

    flagged_df = anomalies.score(setup.readings(), _distribute_baselines(baselines))
    return setup.start(
        flagged_df.select(*LIVE_ANOMALIES.types), setup.progress("scoring"), write_batch
    )


def start_alerts(
    setup: StreamSetup, baselines: DataFrame, alert_share: float = ALERT_SHARE
) -> StreamingQuery:
    """Track the sliding windows whose share of Critical readings exceeds ``alert_share``.

    Later normal readings can clear an alert, so each batch overwrites the whole table. The
    streaming state holds two counts per calendar hour.
    """

    def write_batch(batch: Batch) -> None:
        setup.warehouse.replace(LIVE_ALERTS, batch.rows)

    alerts_df = (
        anomalies.with_z_score(setup.readings(), _distribute_baselines(baselines))
        .groupBy(
            F.window("reading_datetime", ALERT_WINDOW_DURATION, ALERT_SLIDE_DURATION)
        )
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(F.col("z") >= anomalies.CRITICAL_Z).alias("critical_count"),
        )
        .filter(F.col("critical_count") / F.col("reading_count") > alert_share)
        .withColumn("period_start", F.col("window.start"))
    )
    return setup.start(alerts_df, setup.progress("alerts"), write_batch, "complete")


def _distribute_baselines(baselines: DataFrame) -> Lookup:
    """Partition the baselines once, so that each batch shuffles only its own readings."""
    return anomalies.build_baseline_lookup(baselines, may_broadcast=False).pinned()
