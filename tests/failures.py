"""Fault injection helpers for tests."""

from pyspark.sql import SparkSession


def lose_executor_data(spark: SparkSession) -> None:
    """Simulate executor loss by discarding all shuffle outputs and cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
