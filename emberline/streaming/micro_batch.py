"""``foreachBatch`` with multiple outputs and DataFrame state carried over between batches.

Batch n reads the state of batch n - 1, writes its outputs, and then commits its own state with a single rename. A
failed batch is retried with the same input and state, and sinks are idempotent, so every result is written exactly
once. Long-lived per-key state is upserted into keyed tables with the same guarantee.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial, reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    lit,
    struct,
    to_json,
    unix_micros,
)
from pyspark.sql.types import StructType

from emberline.sinks.tables import UpsertTable, Sink
from emberline.storage import Location, ManagedFolder, scratch_scope
from emberline.streaming.job import OUT_OF_ORDER, StreamJob

# Batch ID of the historical data that bootstraps a job.
BOOTSTRAP_BATCH_ID = -1
CONCURRENT_WRITES = 8
MARKS_FILE = "marks.json"
HEARTBEAT = "_heartbeat"


class OutOfOrderInput(RuntimeError):
    """Rows arrived after others that should have followed them."""


class MicroBatch:
    """The input, state and outputs of one micro-batch, as passed to a step function.

    ``rows`` is the new input, and ``is_last`` is true for the final batch. ``marks`` holds small JSON values, such as
    the stream's clock, that persist across batches. ``wall_clock`` is the time the batch was first planned, in epoch
    microseconds, if the job has a heartbeat. Writes are submitted immediately and run concurrently.
    """

    def __init__(
        self,
        rows: DataFrame,
        batch_id: int,
        is_last: bool,
        state_dir: Location,
        sinks: Mapping[str, Sink],
        get_keyed_table: Callable[[str, Sequence[str]], UpsertTable],
    ):
        self.wall_clock: int | None = None
        if HEARTBEAT in rows.columns:
            heartbeat_row = rows.select(HEARTBEAT).dropna().first()
            self.wall_clock = heartbeat_row and heartbeat_row[0]
            rows = rows.where(col(HEARTBEAT).isNull()).drop(HEARTBEAT)
        self.rows = rows
        self.id = batch_id
        self.is_last = is_last
        self.spark = rows.sparkSession
        self._sinks = sinks
        self._keyed_table = get_keyed_table
        self._previous = state_dir / str(batch_id - 1)
        self._next = ManagedFolder(state_dir, "_staged")
        if batch_id > 0 and not self._previous.exists():
            raise FileNotFoundError(
                f"the rows carried over from the previous batch are missing: {self._previous.path}"
            )
        self.marks = (
            json.loads((self._previous / MARKS_FILE).read_text())
            if self._previous.exists()
            else {}
        )
        self._earlier_marks = dict(self.marks)
        self._set_aside: list[DataFrame] = []
        self._pool = ThreadPoolExecutor(CONCURRENT_WRITES)
        self._checks: list[Future] = []
        self._writes: list[Future] = []
        self._cached: list[DataFrame] = []

    def cache(self, rows: DataFrame) -> DataFrame:
        """Persist a DataFrame shared by multiple outputs until the batch completes."""
        self._cached.append(rows)
        return rows.persist()

    def carried(self, name: str, like: DataFrame) -> DataFrame:
        """Read the previous batch's state ``name`` with the schema of ``like``. The result is empty if none exists."""
        state_dir = self._previous / name
        return (
            self.spark.read.schema(like.schema).parquet(state_dir.path)
            if state_dir.exists()
            else like.limit(0)
        )

    def with_carried(self, name: str, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the previous batch's state ``name``."""
        return rows.unionByName(self.carried(name, like=rows))

    def carry(self, name: str, rows: DataFrame) -> None:
        """Save ``rows`` as state for the next batch. State that isn't saved again is dropped."""
        if not self.is_last:
            self._writes.append(
                self._submit(lambda: rows.write.parquet(f"{self._next.path}/{name}"))
            )

    def recall(self, name: str, keys: Sequence[str], like: DataFrame) -> DataFrame:
        """Look up the latest rows in state table ``name`` for the keys in ``like``, which has the same columns."""
        table = self._keyed_table(name, keys)
        if self.id <= 0 and not table.holds(self.id - 1):
            return like.limit(0)
        # Start the union from the batch's own DataFrame to keep the result in the batch's session.
        return self.cache(
            like.limit(0).unionByName(table.read(as_of=self.id - 1, keys_of=like))
        )

    def remember(self, name: str, keys: Sequence[str], rows: DataFrame) -> None:
        """Upsert ``rows``, one per key, into state table ``name``. Must be called in every batch."""
        if not self.is_last:
            self._write_once_checked(self._keyed_table(name, keys), rows)

    def emit(self, output_name: str, rows: DataFrame) -> None:
        """Write ``rows`` to the named output once all ordering checks submitted so far have passed."""
        self._write_once_checked(self._sinks[output_name], rows)

    def in_order(
        self, name: str, rows: DataFrame, *sort_columns: Column | str
    ) -> DataFrame:
        """Return ``rows`` and validate that none sort before an earlier batch's rows. Sort columns must be integers.

        Out-of-order rows fail the batch unless the job quarantines them.
        """
        rows = self.without_set_aside(name, rows, *sort_columns)
        sort_key = array(*sort_columns) if len(sort_columns) > 1 else sort_columns[0]
        self._checks.append(
            self._submit(
                lambda: self.pass_over(
                    name, *rows.agg(F.min(sort_key), F.max(sort_key)).first()
                )
            )
        )
        return rows

    def without_set_aside(
        self, name: str, rows: DataFrame, *sort_columns: Column | str
    ) -> DataFrame:
        """Quarantine out-of-order rows, if enabled, and return the rest.

        This is the first half of :meth:`in_order`, for steps that compute the sort key range themselves.
        """
        last_key = self._earlier_marks.get(f"last_{name}")
        if OUT_OF_ORDER not in self._sinks:
            return rows
        is_late = array(*sort_columns) < (
            lit(last_key) if isinstance(last_key, list) else array(lit(last_key))
        )
        self._set_aside.append(
            rows.where(is_late)
            .select(lit(name), to_json(struct("*")))
            .toDF("order", "row")
        )
        return rows.where(~is_late)

    def pass_over(self, name: str, min_key: Any, max_key: Any) -> None:
        """Validate this batch's sort key range and advance the high-water mark of the ordering ``name``.

        ``min_key`` and ``max_key`` are None for an empty batch.
        """
        last_key = self._earlier_marks.get(f"last_{name}")
        if min_key is None:
            return
        if last_key is not None and min_key < last_key:
            raise OutOfOrderInput(f"{name} {min_key} arrived after {last_key}")
        self.marks[f"last_{name}"] = max_key

    def reached(self, name: str) -> Any:
        """Wait for pending checks and return the high-water mark of the ordering ``name``, or None."""
        for check in self._checks:
            check.result()
        return self.marks.get(f"last_{name}")

    def apply(self, step: Step) -> ManagedFolder:
        """Run the step, wait for its writes, and return the staged, uncommitted state directory."""
        try:
            with scratch_scope(), self._pool:
                step(self)
                if self._set_aside:
                    self.emit(OUT_OF_ORDER, reduce(DataFrame.union, self._set_aside))
            for future in self._checks + self._writes:
                future.result()
        finally:
            for cached_df in reversed(self._cached):
                cached_df.unpersist()
        (self._next / MARKS_FILE).write_text(json.dumps(self.marks))
        return self._next

    def _write_once_checked(self, sink: Sink, rows: DataFrame) -> None:
        checks = list(self._checks)

        def write() -> None:
            for check in checks:
                check.result()
            sink.write(rows, self.id)

        self._writes.append(self._submit(write))

    def _submit(self, action: Callable[[], Any]) -> Future:
        return self._pool.submit(inheritable_thread_target(self.spark)(action))


Step = Callable[[MicroBatch], None]


class MicroBatchRunner:
    """Run a step function on every micro-batch, storing its state in the query's checkpoint directory."""

    def __init__(self, checkpoint: Location, step: Step, sinks: Mapping[str, Sink]):
        self._checkpoint = checkpoint
        self._carried = checkpoint / "carried"
        self._last_id_file = checkpoint / "last-batch"
        self._ended_file = checkpoint / "ended"
        self._step = step
        self._sinks = sinks
        self._published: list[ManagedFolder] = []
        self._tables: dict[str, UpsertTable] = {}

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        final_batch_id = self._last_id()
        if final_batch_id is not None and (
            batch_id > final_batch_id or self._ended_file.exists()
        ):
            raise OutOfOrderInput("rows arrived after the end of input")
        self._apply(rows, batch_id, batch_id == final_batch_id)

    def next_id(self) -> int:
        """Return the ID of the next batch that Spark will plan."""
        planned_ids = [
            int(name)
            for name in (self._checkpoint / "offsets").names()
            if name.isdigit()
        ]
        return max(planned_ids, default=BOOTSTRAP_BATCH_ID) + 1

    def announce_end(self) -> None:
        """Mark the next batch as final, persisting its ID so that it remains final on retry."""
        if self._last_id() is None:
            self._last_id_file.write_text(str(self.next_id()))

    def complete_end(self, schema: StructType) -> None:
        """Run the final batch on an empty DataFrame if Spark found no input for it."""
        if not self._ended_file.exists():
            self._ended_file.write_text("")
        if not (self._carried / str(self._last_id())).exists():
            self._apply(
                self._checkpoint.spark.createDataFrame([], schema).limit(0),
                self._last_id(),
                is_last=True,
            )

    def _keyed_table(self, name: str, keys: Sequence[str]) -> UpsertTable:
        if name not in self._tables:
            path = f"{self._checkpoint.path}/remembered/{name}"
            self._tables[name] = UpsertTable(
                self._checkpoint.spark, path, keys, shared=True
            )
        return self._tables[name]

    def _last_id(self) -> int | None:
        return (
            int(self._last_id_file.read_text()) if self._last_id_file.exists() else None
        )

    def _apply(self, rows: DataFrame, batch_id: int, is_last: bool) -> None:
        target_dir = self._carried / str(batch_id)
        if target_dir.exists():
            return
        state_dir = MicroBatch(
            rows, batch_id, is_last, self._carried, self._sinks, self._keyed_table
        ).apply(self._step)
        state_dir.move_to(target_dir)
        self._published.append(state_dir)
        if len(self._published) > 2:
            self._published.pop(0).discard()


def build_step_job(
    stream: DataFrame,
    step: Step,
    sinks: dict[str, Sink],
    checkpoint: str,
    *,
    holds_back: bool = True,
    heartbeat: bool = False,
) -> StreamJob:
    """Build a job that applies ``step`` to every micro-batch of a stream.

    Set ``holds_back`` if the step buffers results and must know which batch is final; otherwise the end of input has no
    effect. With ``heartbeat``, every trigger produces a batch, so the wall clock advances even when no rows arrive.
    """
    spark = stream.sparkSession
    if heartbeat:
        heartbeat_df = (
            spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        heartbeat_df = heartbeat_df.select(
            unix_micros(current_timestamp()).alias(HEARTBEAT)
        )
        stream = heartbeat_df.unionByName(stream, allowMissingColumns=True)
    runner = MicroBatchRunner(Location(spark, checkpoint), step, sinks)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        runner
    )
    if not holds_back:
        return StreamJob(spark, writer, sinks)
    return StreamJob(
        spark,
        writer,
        sinks,
        runner.announce_end,
        partial(runner.complete_end, stream.schema),
    )


def bootstrap_state(
    history_df: DataFrame, step: Step, sinks: Mapping[str, Sink], checkpoint: str
) -> None:
    """Initialize a new job's state by applying ``step`` to historical data. No-op if the job has already started."""
    runner = MicroBatchRunner(
        Location(history_df.sparkSession, checkpoint), step, sinks
    )
    if runner.next_id() == 0:
        runner(history_df, BOOTSTRAP_BATCH_ID)
