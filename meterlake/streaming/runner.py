"""Shared streaming configuration: setup, checkpoints, state store and trigger."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators.messages import get_valid_readings
from meterlake.session import unless_set
from meterlake.sources import files, loads
from meterlake.sources.topics import Topic
from meterlake.sources.warehouse import Warehouse

BATCH_INTERVAL = "5 seconds"

# Streams accept arbitrarily late readings, so state that grows with the data is kept on disk.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Batch:
    """A micro-batch within one checkpoint generation; see :meth:`StreamSetup.progress`."""

    rows: DataFrame
    batch_id: int
    generation: str

    @property
    def load_id(self) -> str:
        """A unique load ID that is stable across replays."""
        return loads.format_load_id(f"stream-{self.generation}", self.batch_id)

    def signed(self, rows: DataFrame) -> DataFrame:
        """Tag rows with this batch's generation and ID so that a replay can recognise them."""
        return rows.withColumns(
            {"generation": F.lit(self.generation), "batch_id": F.lit(self.batch_id)}
        )


@dataclass(frozen=True)
class StreamCheckpoint:
    """A stream's checkpointed offsets and state. ``is_new`` means nothing has been consumed yet."""

    folder: str
    generation: str
    is_new: bool


@dataclass(frozen=True)
class StreamSetup:
    """Source, sink and checkpoint configuration for a stream.

    Attributes:
        topic: the source.
        warehouse: the sink.
        progress_dir: a shared checkpoint root, with one subdirectory per kind of stream.
        interval: the trigger interval, or None to process the available data and stop.
        from_start: ignore existing checkpoints and start from the earliest offset. Tables that are
            appended to then receive the messages again.
    """

    topic: Topic
    warehouse: Warehouse
    progress_dir: str
    interval: str | None = BATCH_INTERVAL
    from_start: bool = False

    def messages(self) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""
        return self.topic.stream(self.warehouse.spark)

    def readings(self) -> DataFrame:
        """Return the readings parsed from valid messages as a streaming DataFrame."""
        return get_valid_readings(self.messages())

    def progress(self, stream_name: str) -> StreamCheckpoint:
        """Return the checkpoint that the stream should run from.

        Starting over deletes nothing: it uses a new generation alongside the old one. Batch IDs
        then restart at 0, so a random suffix in the generation name keeps load IDs unique.
        """
        base_dir = files.join_path(self.progress_dir, stream_name)
        generations = files.list_names(self.warehouse.spark, base_dir)
        if generations and not self.from_start:
            return StreamCheckpoint(
                files.join_path(base_dir, generations[-1]),
                generations[-1],
                is_new=False,
            )
        next_number = int(generations[-1].partition("-")[0]) + 1 if generations else 1
        generation = f"{next_number:06}-{uuid.uuid4().hex[:12]}"
        return StreamCheckpoint(
            files.join_path(base_dir, generation), generation, is_new=True
        )

    def start(
        self,
        rows: DataFrame,
        progress: StreamCheckpoint,
        batch_handler: Callable[[Batch], object],
        output_mode: str = "append",
        *,
        large_state: bool = False,
    ) -> StreamingQuery:
        """Start a streaming query that passes each micro-batch to ``batch_handler``.

        ``large_state`` selects the RocksDB state store, unless the session configures another.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_handler(Batch(batch_df, batch_id, progress.generation))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A streaming query copies the session config when it starts.
        with unless_set(self.warehouse.spark, STATE_ON_DISK if large_state else {}):
            return (
                rows.writeStream.outputMode(output_mode)
                .foreachBatch(process_batch)
                .option("checkpointLocation", progress.folder)
                .trigger(**trigger)
                .start()
            )
