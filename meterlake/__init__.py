"""Ingestion, analytics and forecasting for half-hourly electricity meter readings on Spark."""

__version__ = "0.1.0"
