"""Exact watermarks and clocks across micro-batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, unix_micros

from emberline.operators.idle_partitions import with_min_active_clock
from emberline.operators.measures import highest, merge, seed
from emberline.operators.timeline import Timeline
from emberline.operators.watermarks import (
    MIN_TIME,
    MAX_TIME,
    MAX_CLOCK_STEPS,
    Arrivals,
    with_min_partition_watermark,
    with_watermark,
)
from emberline.operators.windows import top_n_per_group
from emberline.streaming.micro_batch import MicroBatch
from emberline.streaming.rolling import with_rolling_aggregates


@dataclass(frozen=True)
class WatermarkedBatch:
    """A batch's rows with a ``watermark`` column, and the stream's watermark before and after the batch."""

    rows: DataFrame
    before: int
    after: int


def advance_clock(
    batch: MicroBatch,
    name: str,
    rows: DataFrame,
    time: Column | str,
    order_check_name: str | None = None,
) -> int:
    """Advance the clock to the maximum ``time`` seen so far and return it, or ``MAX_TIME`` for the final batch.

    ``order_check_name`` identifies the batch's order check of these rows by ``time``. Reusing its result avoids a scan.
    """
    if order_check_name:
        return _update_clock(batch, name, batch.reached(order_check_name))
    return _update_clock(
        batch, name, None if batch.is_last else rows.agg(F.max(time)).first()[0]
    )


def _update_clock(batch: MicroBatch, name: str, time: int | None) -> int:
    if time is not None:
        batch.marks[name] = max(time, batch.marks.get(name, time))
    return MAX_TIME if batch.is_last else batch.marks.get(name, MIN_TIME)


def with_ingestion_clock(batch: MicroBatch, rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with ``received_at`` replaced by ``clock``, in microseconds, and the current ingestion time.

    Rows must arrive in (clock, seq) order. In a job with a heartbeat, the clock advances even when no rows arrive.
    """
    timestamped = rows.withColumn("clock", unix_micros("received_at")).drop(
        "received_at"
    )
    timestamped = batch.in_order("receipt", timestamped, "clock", "seq")
    # Always wait for the order check: it populates the cache, and a concurrent scan would recompute the rows.
    max_position = batch.reached("receipt")
    if batch.is_last or batch.wall_clock:
        return timestamped, _update_clock(batch, "clock", batch.wall_clock)
    return timestamped, _update_clock(batch, "clock", max_position and max_position[0])


def assign_watermarks(
    batch: MicroBatch,
    rows: DataFrame,
    delay: int,
    *,
    time: Column | str = "ts",
    order: str = "seq",
    name: str = "clock",
    max_steps: int = MAX_CLOCK_STEPS,
) -> WatermarkedBatch:
    """Apply :func:`with_watermark` as if the whole stream were one table, validating row order in the same pass."""
    prev_max_time = batch.marks.get(name)
    rows = batch.without_set_aside(order, rows, order)
    stats = Arrivals.of(rows, time, order, batch.cache) if max_steps else None
    if stats:
        min_position = stats.first
        max_position = stats.last
        max_time = stats.greatest_time
    else:
        min_position, max_position, max_time = rows.agg(
            F.min(order), F.max(order), F.max(time)
        ).first()
    batch.pass_over(order, min_position, max_position)
    watermarked = with_watermark(
        rows,
        delay,
        time=time,
        order=order,
        seen=prev_max_time,
        max_steps=max_steps,
        arrivals=stats,
    )
    prev_clock = MIN_TIME if prev_max_time is None else prev_max_time
    return WatermarkedBatch(
        watermarked, prev_clock - delay, _update_clock(batch, name, max_time) - delay
    )


def assign_min_partition_watermarks(
    batch: MicroBatch,
    rows: DataFrame,
    delay: int,
    partition_col: str,
    n_partitions: int,
    order: Sequence[str],
    time: str = "ts",
) -> WatermarkedBatch:
    """Assign watermarks from the minimum partition clock. There is no watermark until every partition has a clock."""
    measures = {"_clock": highest(time)}
    new_clocks = seed(rows, measures).select(partition_col, "_clock")
    clocks = merge(
        batch.with_carried("partition_clocks", new_clocks), [partition_col], measures
    )
    n_seen, min_clock = clocks.agg(count("*"), F.min("_clock")).first()
    prev_clock = batch.marks.get("slowest_clock", MIN_TIME)
    min_clock = batch.marks["slowest_clock"] = (
        min_clock if n_seen >= max(n_partitions, 1) else MIN_TIME
    )
    if n_seen > n_partitions:
        raise ValueError(
            f"expected {n_partitions} partitions, but rows came from {n_seen}"
        )

    sort_cols = [column for column in order if column != partition_col]
    options = {"including_own_row": False, "only_while": lit(True)}
    with_clocks = with_rolling_aggregates(
        batch, "partition_clocks", rows, [partition_col], sort_cols, measures, **options
    )
    watermarked = with_min_partition_watermark(
        with_clocks, delay, clock="_clock", order=order, slowest=min_clock
    ).drop("_clock")
    return WatermarkedBatch(
        watermarked,
        prev_clock - delay,
        (MAX_TIME if batch.is_last else min_clock) - delay,
    )


def assign_min_active_partition_watermarks(
    batch: MicroBatch,
    rows: DataFrame,
    delay: int,
    partition_col: str,
    order: Sequence[str],
    idle_timeout: int,
    time: str = "ts",
) -> WatermarkedBatch:
    """Assign watermarks from the minimum clock across active partitions.

    A partition is active if its latest row is less than ``idle_timeout`` old, measured by ``order[0]``. The watermark
    never decreases, even when a lagging partition becomes active again. Each partition's latest row is kept in state.
    """
    new_rows = rows.withColumns({"_clock": col(time), "_new": lit(True)})
    sort_cols = [column for column in order if column != partition_col]
    timeline = Timeline.of(
        batch.with_carried("partition_clocks", new_rows), [partition_col], sort_cols
    )
    with_clocks = batch.cache(timeline.running(_clock=highest("_clock")).rows)
    latest = top_n_per_group(
        with_clocks, [partition_col], list(map(desc, sort_cols)), 1
    )
    batch.carry("partition_clocks", latest.drop("place").withColumn("_new", lit(False)))

    with_min_clock = batch.cache(
        with_min_active_clock(
            with_clocks, partition_col, order, "_clock", idle_timeout
        ).where("_new")
    )
    prev_clock = batch.marks.get("slowest_clock", MIN_TIME)
    watermarked = (
        Timeline.of(with_min_clock, [], order).before(watermark=highest("slowest")).rows
    )
    watermarked = watermarked.select(
        *rows.columns,
        (greatest("watermark", lit(prev_clock)) - delay).alias("watermark"),
    )
    return WatermarkedBatch(
        watermarked,
        prev_clock - delay,
        advance_clock(batch, "slowest_clock", with_min_clock, "slowest") - delay,
    )
