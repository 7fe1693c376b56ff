"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterlake.queries import (
    anomalies,
    dashboard,
    estimates,
    forecasts,
    grid,
    households,
    ingest,
    maintenance,
    models,
    quality,
    streams,
    summaries,
)

_MODULES = (
    ingest,
    streams,
    summaries,
    maintenance,
    dashboard,
    households,
    anomalies,
    forecasts,
    models,
    estimates,
    quality,
    grid,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
