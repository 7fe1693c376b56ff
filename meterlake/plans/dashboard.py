"""Queries that serve the dashboard's pages from warehouse tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.energy import to_kwh, to_ticks
from meterlake.operators import anomalies, forecast, households, reports
from meterlake.sources import tables
from meterlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dashboard:
    """Chart data filtered by the selected slicers.

    Each slicer filters the tables that have its column: ``year`` and ``month`` apply to tables with
    a date, ``tier`` to the household table, and ``search`` to the household and anomaly tables. No
    chart reads the raw table.
    """

    warehouse: Warehouse
    year: int | None = None
    month: int | None = None
    tier: str | None = None
    search: str | None = None

    def cards(self) -> DataFrame:
        """Return all KPIs in one row, counting only households active in the selected period."""
        ticks = to_ticks("total_kwh")
        is_weekend = F.col("is_weekend") == 1
        anomaly_counts = self._anomalies().agg(*anomalies.severity_counts())
        forecast_summary = forecast.summarize_forecast(self._forecast())
        active_households = self._households()
        if self.year is not None or self.month is not None:
            active_households = active_households.join(
                self._by_month(tables.HOUSEHOLD_MONTHS), "lcl_id", "semi"
            )
        consumption = self._by_month(tables.DAILY).agg(
            to_kwh(F.sum(ticks)).alias("total_kwh"),
            to_kwh(F.avg(ticks)).alias("avg_daily_kwh"),
            F.max("total_kwh").alias("peak_daily_kwh"),
            F.sum("reading_count").alias("total_readings"),
            to_kwh(F.sum(F.when(is_weekend, ticks))).alias("weekend_kwh"),
            to_kwh(F.sum(F.when(~is_weekend, ticks))).alias("weekday_kwh"),
        )
        return consumption.withColumns(
            {
                "total_households": active_households.agg(F.count("*")).scalar(),
                "total_anomalies": anomaly_counts.select("anomaly_count").scalar(),
                "critical_anomalies": anomaly_counts.select("critical_count").scalar(),
                "future_demand_kwh": forecast_summary.select(
                    "future_demand_kwh"
                ).scalar(),
                "forecast_variance": forecast_summary.select("variance").scalar(),
            }
        )

    def daily_trend(self) -> DataFrame:
        """Return consumption per date, oldest first."""
        return (
            self._by_month(tables.DAILY)
            .select(reports.DAILY_TREND_COLUMNS)
            .orderBy("reading_date")
        )

    def latest_days(self) -> DataFrame:
        """Return the ten most recent dates."""
        return reports.get_latest_days(self._by_month(tables.DAILY))

    def monthly_trend(self) -> DataFrame:
        """Return consumption per month with its season, oldest first."""
        return (
            self._monthly()
            .select(reports.MONTHLY_TREND_COLUMNS)
            .orderBy("year", "month")
        )

    def season_totals(self) -> DataFrame:
        """Return consumption by season and calendar month."""
        return reports.compute_season_totals(self._monthly()).orderBy("month")

    def hourly_profile(self) -> DataFrame:
        """Return weekday and weekend load by hour of day."""
        return reports.compute_load_profile(self._by_month(tables.HOURLY)).orderBy(
            "hour", "is_weekend"
        )

    def peak_hours(self) -> DataFrame:
        """Return daily peaks pivoted by day of week and hour."""
        return reports.pivot_peak_hours(self._by_month(tables.DAILY)).orderBy(
            "day_of_week"
        )

    def household_ranking(self) -> DataFrame:
        """Return all households, largest consumer first."""
        return households.rank_households(self._households()).orderBy("position")

    def top_consumers(self) -> DataFrame:
        """Return the ten largest consumers."""
        return households.largest_consumers(self._households())

    def tiers(self) -> DataFrame:
        """Return households and consumption per tier."""
        return households.compute_tier_shares(self._households())

    def severities(self) -> DataFrame:
        """Count anomalies and affected households per severity."""
        return anomalies.summarize_by_severity(self._anomalies())

    def anomaly_list(self) -> DataFrame:
        """Return all anomalies for the timeline and its table, highest z-score first."""
        return self._anomalies().orderBy(
            F.desc("z_score"), "lcl_id", "reading_datetime"
        )

    def critical_anomalies(self) -> DataFrame:
        """Return the ten most extreme readings with Critical severity."""
        return anomalies.most_critical(self._anomalies())

    def forecast_chart(self) -> DataFrame:
        """Return actual and forecast demand with the prediction interval, oldest first."""
        return self._forecast().drop("generated_at").orderBy("forecast_date")

    def _by_month(self, table: tables.Table) -> DataFrame:
        """Read a table's rows for the selected months, using partition pruning."""
        df = self.warehouse.scan(table)
        partition_col = F.col("year_month")
        if self.year is not None:
            df = df.filter(F.floor(partition_col / 100) == self.year)
        if self.month is not None:
            df = df.filter(partition_col % 100 == self.month)
        return df.select(*table.types)

    def _monthly(self) -> DataFrame:
        return reports.apply_slicers(
            self.warehouse.read(tables.MONTHLY), year=self.year, month=self.month
        )

    def _forecast(self) -> DataFrame:
        date_parts = {
            "year": F.year("forecast_date"),
            "month": F.month("forecast_date"),
        }
        df = self.warehouse.read(tables.FORECAST).withColumns(date_parts)
        return reports.apply_slicers(df, year=self.year, month=self.month).drop(
            *date_parts
        )

    def _households(self) -> DataFrame:
        df = self.warehouse.read(tables.HOUSEHOLD)
        return self._searched(reports.apply_slicers(df, consumer_tier=self.tier))

    def _anomalies(self) -> DataFrame:
        return self._searched(self._by_month(tables.ANOMALIES))

    def _searched(self, df: DataFrame) -> DataFrame:
        return (
            households.filter_households_by_id(df, self.search) if self.search else df
        )
