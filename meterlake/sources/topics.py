"""Topics that carry readings as keyed JSON messages, backed by Kafka or a Parquet directory.

Both backends are read with the schema of :data:`meterlake.sources.inputs.MESSAGES`, so every job
works with either.
"""

import math
import re
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions import row_index_in_partition
from meterlake.session import get_core_count
from meterlake.sources import files
from meterlake.sources.inputs import MESSAGES

MESSAGES_PER_BATCH = 100_000
MESSAGES_PER_FILE = 10_000
CATCH_UP_BATCHES = 4
# Each task in a micro-batch writes its own files, so smaller tasks would create many small files.
_MIN_MESSAGES_PER_TASK = 12_500
_MAX_MESSAGES_PER_TASK = 2_000_000
_KAFKA_SCHEME = "kafka://"


class Topic(Protocol):
    """The interface that jobs use to read from and publish to a topic."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset in size-limited micro-batches."""

    def catching_up(self) -> "Topic":
        """Return this topic configured for backlog catch-up, with larger batches if supported."""

    def backlog(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch DataFrame."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish rows of ``message_key``, ``message_value`` and the source export's ``row_no``."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str
    messages_per_batch: int = MESSAGES_PER_BATCH

    def read_options(self) -> dict[str, str | int]:
        """Return the Kafka source options.

        Offsets lost to retention or compaction do not fail the query, and large partitions are
        split into offset ranges across multiple tasks.
        """
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": _MAX_MESSAGES_PER_TASK,
        }

    def stream_options(self, num_cores: int) -> dict[str, str | int]:
        """Return the source options for streaming, including batch size and parallelism."""
        num_tasks = _tasks_per_batch(self.messages_per_batch, num_cores)
        limits = {
            "maxOffsetsPerTrigger": self.messages_per_batch,
            "minPartitions": num_tasks,
        }
        return self.read_options() | limits

    def stream(self, spark: SparkSession) -> DataFrame:
        options = self.stream_options(get_core_count(spark))
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def catching_up(self) -> "KafkaTopic":
        return self

    def backlog(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def publish(self, messages_df: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        to_kafka(messages_df).write.format("kafka").options(**options).save()


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the ``MESSAGES`` schema."""
    return kafka_df.select(
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("sent_at"),
        F.col("key").alias("message_key"),
        F.col("value").alias("message_value"),
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records, with a header tracing each to its export row."""
    row_no = F.col("row_no").cast("string").cast("binary")
    return messages_df.select(
        F.col("message_key").cast("binary").alias("key"),
        F.col("message_value").cast("binary").alias("value"),
        F.array(F.struct(F.lit("row_no").alias("key"), row_no.alias("value"))).alias(
            "headers"
        ),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, such as a topic archive.

    Each micro-batch reads whole files, oldest first: as many as are guaranteed to fit within
    ``messages_per_batch``, and at least one. Publishing caps each file at ``messages_per_file``;
    if larger files exist when a stream starts, the file limit is based on the largest.

    If ``backlog_batches`` is set, the batch size grows as needed to process the backlog in that
    many batches. Each batch scans all partitions of the stream's state and lookup tables, which
    grow with the data, so with a fixed batch size the cost is quadratic in the backlog size.
    """

    path: str
    messages_per_batch: int = MESSAGES_PER_BATCH
    messages_per_file: int = MESSAGES_PER_FILE
    backlog_batches: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        files.require_exists(spark, self.path, "Topic")
        row_counts_df = self.backlog(spark).groupBy("_metadata.file_path").count()
        file_count, max_file_rows, total_rows = row_counts_df.agg(
            F.count("*"), F.max("count"), F.sum("count")
        ).first()
        batch_size = self.messages_per_batch
        max_files = max(
            batch_size // max(max_file_rows or 0, self.messages_per_file), 1
        )
        if self.backlog_batches and file_count:
            max_files = max(max_files, math.ceil(file_count / self.backlog_batches))
            batch_size = max(batch_size, math.ceil(total_rows / self.backlog_batches))
        # The file source only accepts a single file as a glob, so convert the name to a pattern.
        parent_dir, slash, name = self.path.rstrip("/").rpartition("/")
        pattern = (
            parent_dir + slash + "{" + re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", name) + "}"
        )
        # By default, Spark skips files more than a week older than the newest one it has read.
        reader = spark.readStream.options(
            maxFilesPerTrigger=max_files, maxFileAge="36500d"
        )
        messages_df = reader.schema(MESSAGES.schema).parquet(pattern)
        # Repartition: a row group is read by one task, and parsing costs far more than the shuffle.
        num_tasks = _tasks_per_batch(batch_size, get_core_count(spark))
        num_waves = math.ceil(batch_size / num_tasks / _MAX_MESSAGES_PER_TASK)
        return messages_df.repartition(
            num_tasks * num_waves, "topic_partition", "topic_offset"
        )

    def catching_up(self) -> "FolderTopic":
        return replace(self, backlog_batches=self.backlog_batches or CATCH_UP_BATCHES)

    def backlog(self, spark: SparkSession) -> DataFrame:
        return MESSAGES.read_path(spark, self.path)

    def publish(self, messages_df: DataFrame) -> None:
        """Append without a shuffle, one topic partition per task, continuing existing offsets."""
        records_df = messages_df.select(
            F.spark_partition_id().cast("bigint").alias("topic_partition"),
            (
                row_index_in_partition() + self._next_offset(messages_df.sparkSession)
            ).alias("topic_offset"),
            F.localtimestamp().alias("sent_at"),
            F.col("message_key").cast("binary"),
            F.col("message_value").cast("binary"),
            "row_no",
        )
        writer = records_df.write.mode("append").option(
            "maxRecordsPerFile", self.messages_per_file
        )
        writer.parquet(self.path)

    def _next_offset(self, spark: SparkSession) -> int:
        if not files.exists(spark, self.path):
            return 0
        return (
            self.backlog(spark)
            .agg(F.coalesce(F.max("topic_offset") + 1, F.lit(0)))
            .first()[0]
        )


def _tasks_per_batch(messages_per_batch: int, num_cores: int) -> int:
    """Return the number of tasks for a full micro-batch, capped at the core count."""
    return min(num_cores, math.ceil(messages_per_batch / _MIN_MESSAGES_PER_TASK))


def resolve_topic(address: str, messages_per_batch: int = MESSAGES_PER_BATCH) -> Topic:
    """Return a KafkaTopic for ``kafka://host:port[,host:port]/name``, otherwise a FolderTopic."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address, messages_per_batch)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {_KAFKA_SCHEME}host:port/name, not {address!r}")
    return KafkaTopic(servers, name, messages_per_batch)
