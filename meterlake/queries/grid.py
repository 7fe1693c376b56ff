"""Reports for grid operations and capacity planning."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.capacity import capacity_by_month
from meterlake.plans.catalog import generate_database_name
from meterlake.plans.daily_chain import run_daily_pipeline
from meterlake.plans.loading import load_readings
from meterlake.sources.inputs import DUMP_FILES, DUMP_LINES, READINGS
from meterlake.sources.warehouse import Warehouse


def dumps_to_grid_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append validated dumps to the landed readings and run the full grid report pipeline.

    Intermediate stages write quarantined and pending dumps, gaps, summaries, anomalies, power
    swings and next-day forecasts. The report is written only if the summaries reconcile with the
    raw table.
    """
    warehouse = Warehouse.scratch(spark)
    load_readings(READINGS.read(spark, data_dir), warehouse, "landed")
    dumps = DUMP_FILES.read(spark, data_dir), DUMP_LINES.read(spark, data_dir)
    return run_daily_pipeline(
        *dumps, warehouse, database=generate_database_name(), retry_delay_seconds=0
    )


def grid_capacity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly peak demand, load factor and coincidence factor.

    Peak demand determines how much capacity to procure. A low load factor indicates mostly idle
    capacity. A high coincidence factor means households peak together, so load shifting would help.
    """
    return capacity_by_month(READINGS.read(spark, data_dir))
