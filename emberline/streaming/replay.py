"""Replay stored tables through a streaming job, for backfills and for testing settings."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, when, xxhash64

from emberline.sinks.tables import Sink
from emberline.sources.tables import TABLE_SCHEME, bytes_per_batch
from emberline.storage import Location, create_scratch_folder
from emberline.streaming.job import StreamJob

MIN_DELIVERIES_SETTING = "spark.emberline.minDeliveries"
MIN_DELIVERIES = 2
SAMPLES_PER_DELIVERY = 128
FILE_SAMPLE_SIZE = 32
# The minimum input size that justifies a task, and the typical size of a row group, which a scan cannot split.
MIN_TASK_BYTES = 128 << 10
ROW_GROUP_BYTES = 128 << 20


class ReplayFeed:
    """Splits stored rows into ranges of ``order`` and delivers them to a stream one range at a time.

    No data is copied. Each delivery writes a one-line marker file, which the stream joins to the stored rows in that
    range; the range filter supports predicate pushdown. Rows with the same ``order`` value are delivered together.

    If ``deliveries`` is omitted, each delivery is about the size of a micro-batch. If it is given, the range boundaries
    depend only on the data, not on the file layout or the cluster. A delivery with too few row groups to keep the cores
    busy is repartitioned; larger ones are not shuffled.
    """

    def __init__(
        self, rows: DataFrame, order: Column | str, deliveries: int | None = None
    ):
        spark = rows.sparkSession
        total_bytes = _estimate_stored_bytes(rows)
        min_deliveries = int(
            spark.conf.get(MIN_DELIVERIES_SETTING, str(MIN_DELIVERIES))
        )
        deliveries = deliveries or max(
            min_deliveries, math.ceil(total_bytes / int(bytes_per_batch(spark)))
        )
        self._rows = rows
        self._order = col(order) if isinstance(order, str) else order
        self._ranges = list(pairwise([None, *self._cuts(deliveries), None]))
        self._tasks = _choose_partition_count(
            total_bytes / deliveries, spark.sparkContext.defaultParallelism
        )
        self._notices = create_scratch_folder(spark, "feed")
        self._view = f"feed_{uuid.uuid4().hex}"

    @property
    def location(self) -> str:
        """The source location for a job. A job reads the latest delivery as of the time it was defined."""
        return f"{TABLE_SCHEME}{self._view}"

    @property
    def exhausted(self) -> bool:
        return not self._ranges

    def deliver(self) -> None:
        """Publish the next range to the stream, if any remain."""
        if self.exhausted:
            return
        name, (lower, upper) = f"delivery-{len(self._ranges)}", self._ranges.pop(0)
        in_range = lit(lower is None or self._order >= lower) & lit(
            upper is None or self._order < upper
        )
        (self._notices / name).write_text(name)
        markers = self._rows.sparkSession.readStream.text(self._notices.path).toDF(
            "_notice"
        )
        delivery_df = self._rows.where(in_range).join(
            broadcast(markers), when(in_range, name) == col("_notice")
        )
        if self._tasks:
            delivery_df = delivery_df.repartition(self._tasks, self._order)
        delivery_df.drop("_notice").createOrReplaceTempView(self._view)

    def close(self) -> None:
        self._rows.sparkSession.catalog.dropTempView(self._view)
        self._notices.discard()

    def _cuts(self, deliveries: int) -> list[int]:
        """Return the range boundaries: quantiles of a deterministic sample, the positions with the lowest hashes."""
        positions = self._rows.select(self._order.alias("position"))
        sample = sorted(
            positions.orderBy(xxhash64("position"))
            .limit(SAMPLES_PER_DELIVERY * deliveries)
            .collect()
        )
        return sorted(
            {
                sample[len(sample) * index // deliveries].position
                for index in range(1, deliveries)
                if sample
            }
        )


def _choose_partition_count(delivery_bytes: float, cores: int) -> int | None:
    """Return a delivery's partition count, or None if repartitioning would not at least double its parallelism.

    The count is capped at half the cores because a batch's outputs are written concurrently.
    """
    n_partitions = min(cores // 2, int(delivery_bytes // MIN_TASK_BYTES))
    return (
        n_partitions
        if n_partitions >= 2 * math.ceil(delivery_bytes / ROW_GROUP_BYTES) > 0
        else None
    )


def _estimate_stored_bytes(rows: DataFrame) -> float:
    """Estimate the total size of a DataFrame's input files from a sample of them."""
    files = rows.inputFiles()
    sample = files[:: len(files) // FILE_SAMPLE_SIZE + 1]
    return (
        sum(Location(rows.sparkSession, unquote(file)).size() for file in sample)
        * len(files)
        / max(len(sample), 1)
    )


class CrashDrill:
    """A sink that fails its job once, after writing a batch but before Spark commits it."""

    def __init__(self, sink: Sink, batch_id: int):
        self.sink = sink
        self.batch_id = batch_id
        self.has_crashed = False

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self.sink.write(rows, batch_id)
        if batch_id == self.batch_id and not self.has_crashed:
            self.has_crashed = True
            raise RuntimeError(f"recovery drill: planned crash after batch {batch_id}")


def replay_feeds(define: Callable[[], StreamJob], *feeds: ReplayFeed) -> StreamJob:
    """Replay the feeds until all are exhausted, redefining and restarting the job for each delivery."""
    while True:
        for feed in feeds:
            feed.deliver()
        job = define()
        if all(feed.exhausted for feed in feeds):
            break
        job.run()
    job.finish()
    for feed in feeds:
        feed.close()
    return job


def replay(
    spark: SparkSession,
    define: Callable[..., StreamJob],
    *sources: ReplayFeed | str,
    **options: Any,
) -> StreamJob:
    """Run the job ``define(spark, *sources, output, checkpoint, **options)`` to completion in a scratch folder."""
    scratch_dir = create_scratch_folder(spark, "replay").path
    locations = [
        source.location if isinstance(source, ReplayFeed) else source
        for source in sources
    ]
    build_job = partial(
        define,
        spark,
        *locations,
        f"{scratch_dir}/output",
        f"{scratch_dir}/checkpoint",
        **options,
    )
    if feeds := [source for source in sources if isinstance(source, ReplayFeed)]:
        return replay_feeds(build_job, *feeds)
    job = build_job()
    job.run(end_of_input=True)
    return job
