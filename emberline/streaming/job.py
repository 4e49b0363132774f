"""Handles for streaming queries that are fully defined but not yet running."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from emberline.session import FILE_SETTINGS, default_settings, is_local
from emberline.sinks.tables import AppendTable, Sink
from emberline.storage import Location

STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# Default Spark configuration for streaming jobs. Session settings take precedence.
STREAM_SETTINGS = {
    **FILE_SETTINGS,
    # Keep sorts and writes parallel even for small batches.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Use RocksDB because keyed state may not fit in the heap.
    "spark.sql.streaming.stateStore.providerClass": f"{STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # DataFrames are cached for one batch only, so compression isn't worth the cost, and their size is unknown up front.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Keep plan strings short: every stage of every batch regenerates them, including all nested cached plans.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.maxPlanStringLength": "16k",
}
# On a local file system, the default checkpoint manager spawns a subprocess for every file rename.
LOCAL_CHECKPOINT_MANAGER = (
    f"{STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
)
# Sentinel timestamp, well beyond the year 9999.
END_OF_INPUT_SECONDS = 10**12
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
OUT_OF_ORDER = "out_of_order"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count.

    Local sessions default to one partition per core, because state store partitions are never coalesced.
    """
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@dataclass(frozen=True)
class StreamJob:
    """A restartable streaming query and its outputs. Each run resumes from the checkpoint."""

    spark: SparkSession
    writer: DataStreamWriter
    outputs: dict[str, Any]
    announce_end: Callable[[], None] | None = None
    complete_end: Callable[[], None] = field(default=lambda: None)

    def start(self, every: str = "1 second") -> StreamingQuery:
        """Start the query with the given processing-time trigger interval. It runs until stopped."""
        return self._start(processingTime=every)

    def run(self, end_of_input: bool = False) -> None:
        """Process all available input, then stop.

        With ``end_of_input``, open windows close, pending timers fire, and the job accepts no further input.
        """
        self._start(availableNow=True).awaitTermination()
        if end_of_input and self.announce_end:
            self.finish()

    def finish(self) -> None:
        """Signal the end of input and run the final micro-batch. All unread input must fit in that batch."""
        if self.announce_end:
            self.announce_end()
        self.run()
        self.complete_end()

    def set_aside_out_of_order(self, path: str) -> None:
        """Quarantine out-of-order rows as JSON in the ``out_of_order`` output instead of failing the batch."""
        self.outputs[OUT_OF_ORDER] = AppendTable(self.spark, path)

    def read(self, output_name: str) -> DataFrame:
        """Read the rows written to the named output so far."""
        return self.outputs[output_name].read()

    def _start(self, **trigger: Any) -> StreamingQuery:
        settings = {
            **STREAM_SETTINGS,
            SHUFFLE_PARTITIONS: str(shuffle_partitions(self.spark)),
        }
        if is_local(self.spark):
            settings["spark.sql.streaming.checkpointFileManagerClass"] = (
                LOCAL_CHECKPOINT_MANAGER
            )
        with default_settings(self.spark, settings):
            return self.writer.trigger(**trigger).start()


@dataclass(frozen=True)
class RunningQueryGroup:
    """A group of streaming queries that run and stop together."""

    queries: Sequence[StreamingQuery]

    def awaitTermination(self, timeout: float | None = None) -> bool:
        """Wait for any query to terminate and raise its error if it failed, like ``StreamingQuery``."""
        while not any(
            query.awaitTermination((timeout or 1) / len(self.queries))
            for query in self.queries
        ):
            if timeout:
                return False
        return True

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


@dataclass(frozen=True, kw_only=True)
class ChainedJob(StreamJob):
    """A job whose query reads a table written by the ``upstream`` job."""

    upstream: StreamJob

    def start(self, every: str = "1 second") -> RunningQueryGroup:
        return RunningQueryGroup([self.upstream.start(every), super().start(every)])

    def run(self, end_of_input: bool = False) -> None:
        self.upstream.run(end_of_input)
        super().run()

    def finish(self) -> None:
        self.upstream.finish()
        super().run()


class EndOfInputSignal:
    """Advance Spark's watermark at the end of input, which a bounded stream does not do by itself.

    The signal is a marker file in the job's checkpoint. It enters the stream as a sentinel row with a far-future
    timestamp, which advances the watermark past every window and timer and is then filtered out.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.folder = Location(spark, checkpoint) / "end-signal"

    def send(self) -> None:
        if not (self.folder / "end").exists():
            (self.folder / "end").write_text("end")

    def with_watermark(
        self, stream: DataFrame, column_name: str, time: Column, delay: str
    ) -> DataFrame:
        """Add the event-time column ``column_name``, with a watermark that also advances on the signal."""
        self.folder.make_folder()
        sentinel_time = timestamp_seconds(lit(END_OF_INPUT_SECONDS))
        signal_df = stream.sparkSession.readStream.text(self.folder.path).select(
            sentinel_time.alias(column_name)
        )
        combined_df = stream.withColumn(column_name, time).unionByName(
            signal_df, allowMissingColumns=True
        )
        return combined_df.withWatermark(column_name, delay).where(
            ~col(column_name).eqNullSafe(sentinel_time)
        )


def build_sink_job(
    stream: DataFrame,
    name: str,
    sink: Sink,
    checkpoint: str,
    *,
    mode: str = "append",
    end: EndOfInputSignal | None = None,
) -> StreamJob:
    """Build a job that writes a stream to one sink. In ``update`` mode, each batch writes the aggregates it changed."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.write(batch_df, batch_id)

    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    job = StreamJob(stream.sparkSession, writer, {name: sink})
    return replace(job, announce_end=end.send) if end else job
