"""User-defined per-key processing, backed by Spark's keyed state and timers.

Spark does not guarantee the order of a key's rows in a stateful processor, so the job runs as two queries. The first
validates, pre-filters and sorts each batch, and writes each key's rows as ordered pages. The second applies the
user's logic to those pages with ``transformWithState``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import namedtuple
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, islice
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import StructType

from emberline.functions.times import MICROS_PER_SECOND, ingestion_time
from emberline.operators.measures import count
from emberline.operators.timeline import Timeline
from emberline.sinks.tables import AppendTable, Sink
from emberline.streaming.job import (
    END_OF_INPUT_SECONDS,
    ChainedJob,
    StreamJob,
    build_sink_job,
)
from emberline.streaming.micro_batch import MicroBatch, build_step_job
from emberline.streaming.watermarks import with_ingestion_clock

PAGE_ROWS = 256


@dataclass
class KeyContext:
    """Mutable per-key context passed to callbacks. A key with no state and no timers is evicted."""

    key: Any
    state: dict[str, Any] = field(default_factory=dict)
    timers: set[int] = field(default_factory=set)
    emitted: list[tuple] = field(default_factory=list)

    def emit(self, *values: Any) -> None:
        """Emit an output row matching ``KeyedLogic.schema``."""
        self.emitted.append(values)


class KeyedLogic(ABC):
    """Callbacks for a key's rows and timers, invoked in clock order. A timer fires before rows with the same timestamp.

    ``schema`` declares the output columns and ``state_schema`` declares the fields of ``context.state``. Timers and
    each row's ``clock`` are in epoch microseconds.
    """

    schema: str
    state_schema: str

    @abstractmethod
    def on_row(self, row: Any, context: KeyContext) -> None:
        """Handle a row, given as a named tuple without the key."""

    def on_timer(self, due_at: int, context: KeyContext) -> None:
        """Handle an expired timer, which has already been removed from ``context.timers``."""

    def thin(self, df: DataFrame) -> DataFrame:
        """Pre-filter a batch, dropping rows that can't affect the output.

        A key's callbacks run sequentially, so override this to keep a hot key from becoming a bottleneck.
        """
        return df

    def finish(self, result_df: DataFrame) -> DataFrame:
        """Post-process the emitted rows into the final output."""
        return result_df


class _KeyedProcessor(StatefulProcessor):
    """Run a :class:`KeyedLogic` over each key's ordered pages.

    Spark timers have millisecond precision, so a key's exact timers are kept in state and a single Spark timer is
    registered for the earliest one.

    Spark's watermark only advances after a batch. Pages include the upcoming watermark so that timers due by then fire
    immediately, which avoids saving the key's state only to reload it in the next batch.
    """

    def __init__(self, logic: KeyedLogic, page_schema: StructType):
        self.logic = logic
        self.page = page_schema
        self.stored = StructType.fromDDL(f"_timers array<bigint>, {logic.state_schema}")
        self.as_row = namedtuple(
            "KeyRow", page_schema["rows"].dataType.elementType.names
        )._make
        self.as_result = Row(*StructType.fromDDL(logic.schema).names)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("state", self.stored)
        self.parked = handle.getMapState(
            "parked", "clock bigint, seq bigint", self.page
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        context = self._load(key)
        if context.timers:
            self.handle.deleteTimer(_next_timer_ms(context))
        watermark_ms = 0
        for page, watermark_ms in self._in_order(rows):
            for row in map(self.as_row, page):
                self._fire(context, row.clock)
                self.logic.on_row(row, context)
            yield from self._results(context)
        if context.timers and _next_timer_ms(context) <= watermark_ms:
            self._fire(context, watermark_ms * 1000)
            yield from self._results(context)
        self._save(context)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        context = self._load(key)
        self._fire(context, timerValues.getCurrentWatermarkInMs() * 1000)
        self._save(context)
        return self._results(context)

    def _in_order(self, rows: Iterator[Row]) -> Iterator[tuple[list[tuple], int]]:
        """Yield a key's pages in order, with their watermarks.

        Multiple pages are spilled to the state store and read back one at a time to bound memory use.
        """
        pages = (
            ([tuple(row.values()) for row in page.rows], page["_watermark_ms"] or 0)
            for page in rows
        )
        first_two = list(islice(pages, 2))
        if len(first_two) == 1:
            yield from first_two
            return
        page_index = []
        for page, watermark_ms in chain(first_two, pages):
            sort_key = page[0][:2]
            page_index.append((sort_key, watermark_ms))
            self.parked.updateValue(sort_key, (page,))
        for sort_key, watermark_ms in sorted(page_index):
            yield self.parked.getValue(sort_key)[0], watermark_ms
        self.parked.clear()

    def _fire(self, context: KeyContext, now: int) -> None:
        while context.timers and (due_at := min(context.timers)) <= now:
            context.timers.remove(due_at)
            self.logic.on_timer(due_at, context)

    def _results(self, context: KeyContext) -> Iterator[Row]:
        emitted, context.emitted = context.emitted, []
        return (self.as_result(*values) for values in emitted)

    def _load(self, key: tuple) -> KeyContext:
        timers, *values = self.state.get() or [()]
        state = {
            name: value
            for name, value in zip(self.stored.names[1:], values)
            if value is not None
        }
        return KeyContext(key[0], state, set(timers))

    def _save(self, context: KeyContext) -> None:
        if context.timers:
            self.handle.registerTimer(_next_timer_ms(context))
        if context.timers or context.state:
            self.state.update(
                (list(context.timers), *map(context.state.get, self.stored.names[1:]))
            )
        else:
            self.state.clear()


def _next_timer_ms(context: KeyContext) -> int:
    """Return the earliest timer, rounded up to milliseconds. The minimum is 1 because Spark's watermark starts at 0."""
    return max(-(-min(context.timers) // 1000), 1)


def build_keyed_process_job(
    stream: DataFrame,
    key: str,
    logic: KeyedLogic,
    name: str,
    sink: Sink,
    checkpoint: str,
    *,
    clock_column: str | None = "received_at",
) -> StreamJob:
    """Build a job that applies ``logic`` per key and writes the results to the output ``name``.

    The stream must arrive ordered by ``clock_column`` and ``seq``. Its clock drives the timers of all keys, including
    idle ones. If ``clock_column`` is None, the wall clock is used and timers fire even while the whole stream is idle.
    """
    spark = stream.sparkSession
    value_columns = [
        column
        for column in stream.columns
        if column not in (key, "seq", "received_at", clock_column)
    ]
    stream = stream.select(
        key, ingestion_time(clock_column).alias("received_at"), "seq", *value_columns
    )
    row_struct = struct("clock", "seq", *value_columns)

    def write_pages(batch: MicroBatch) -> None:
        batch_df, now = with_ingestion_clock(batch, batch.cache(batch.rows))
        timeline = Timeline.of(
            batch.cache(logic.thin(batch_df)), [key], ["clock", "seq"]
        ).running(_place=count())
        # Unsplit keys reuse the row-numbering partitioning to avoid a shuffle. A split key's pages span its blocks.
        group_keys = [key] if timeline.is_cut else timeline.sorted_groups
        paged = timeline.frame.groupBy(
            *group_keys, expr(f"_place div {PAGE_ROWS}").alias("_page")
        )
        paged = paged.agg(sort_array(collect_list(row_struct)).alias("rows"))
        watermark = min(max(now, 0), END_OF_INPUT_SECONDS * MICROS_PER_SECOND)
        paged = paged.select(
            key, "rows", lit(watermark // 1000).cast("bigint").alias("_watermark_ms")
        )
        # Only the tick row has an event time, so it alone advances Spark's watermark and no page is dropped as late.
        tick_time = timestamp_micros(lit(watermark))
        tick_df = batch.spark.range(1, numPartitions=1).select(tick_time.alias("_tick"))
        batch.emit("_pages", paged.unionByName(tick_df, allowMissingColumns=True))

    pages_table = AppendTable(spark, f"{checkpoint}/pages")
    pages_table.folder.make_folder()
    outputs = {"_pages": pages_table, name: sink}
    upstream = build_step_job(
        stream,
        write_pages,
        outputs,
        f"{checkpoint}/sorting",
        heartbeat=not clock_column,
    )

    timestamped_df = stream.withColumn("clock", unix_micros("received_at"))
    schema = timestamped_df.select(
        key, array(row_struct).alias("rows"), col("received_at").alias("_tick")
    ).schema.toNullable()
    schema = schema.add("_watermark_ms", "long")
    pages_df = spark.readStream.schema(schema).parquet(
        pages_table.folder.path, recursiveFileLookup=True
    )
    pages_by_key = (
        pages_df.withWatermark("_tick", "0 seconds")
        .where(col("_tick").isNull())
        .groupBy(key)
    )
    processor = _KeyedProcessor(logic, StructType([schema["rows"]]))
    result_df = logic.finish(
        pages_by_key.transformWithState(processor, logic.schema, "append", "EventTime")
    )
    return ChainedJob(
        spark,
        build_sink_job(result_df, name, sink, f"{checkpoint}/logic").writer,
        outputs,
        upstream=upstream,
    )
