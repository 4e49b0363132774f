"""Time windows and sessions that stay open across micro-batches until a watermark closes them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence, when

from emberline.functions.numbers import floor_to
from emberline.operators.disordered_sessions import reduce_out_of_order_sessions
from emberline.operators.measures import (
    Measures,
    first,
    highest,
    merge,
    to_merge_measures,
    seed,
    total,
)
from emberline.operators.timeline import Timeline
from emberline.operators.watermarks import MIN_TIME, watermark_reached
from emberline.operators.windows import Windows
from emberline.streaming.micro_batch import MicroBatch
from emberline.streaming.watermarks import WatermarkedBatch, with_ingestion_clock


def accepted(
    watermarked: DataFrame, windows: Windows, grace: int = 0, time: str = "ts"
) -> DataFrame:
    """Assign each row to its windows, excluding windows whose grace period had ended when the row arrived."""
    return windows.assign(watermarked, time).where(
        ~watermark_reached(windows.end + grace)
    )


def get_late_rows(
    watermarked: DataFrame, windows: Windows, grace: int = 0, time: str = "ts"
) -> DataFrame:
    """Return the rows that arrived too late for all of their windows."""
    return watermarked.where(watermark_reached(windows.last_end(col(time)) + grace))


def emit_closed_windows(
    batch: MicroBatch,
    windowed_rows: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    measures: Measures,
    watermark: int,
    *,
    grace: int = 0,
    name: str = "open_windows",
) -> DataFrame:
    """Aggregate rows into their windows and return those that the watermark has closed and that have a new result.

    Each window stays in state as one aggregate row until its grace period ends. With no grace period, it is emitted
    exactly once.
    """
    measures = {**measures, "_unsent": highest("true")}
    partials = seed(windowed_rows, measures).select(*keys, "window_start", *measures)
    merged = batch.cache(
        merge(batch.with_carried(name, partials), [*keys, "window_start"], measures)
    )
    is_closed = windows.end <= watermark
    batch.carry(
        name,
        merged.where(windows.end + grace > watermark).withColumn("_unsent", ~is_closed),
    )
    return merged.where(is_closed & col("_unsent")).drop("_unsent")


def emit_windows_with_late_updates(
    batch: MicroBatch,
    watermarked: WatermarkedBatch,
    keys: Sequence[str],
    windows: Windows,
    measures: Measures,
    grace: int,
) -> DataFrame:
    """Emit each window's result when it closes, and an update for each late row that arrives within the grace period.

    Results include ``emission_no``, starting at 1 for each window, and the late row's ``seq`` as ``trigger_seq``.
    """
    window_keys = [*keys, "window_start"]
    is_closed = windows.end <= watermarked.after
    late_seq = when(watermark_reached(windows.end), col("seq"))
    state_measures = {**measures, "_unsent": highest("true"), "_n_sent": total("0L")}
    partials = seed(accepted(watermarked.rows, windows, grace), state_measures).select(
        *window_keys, late_seq.alias("trigger_seq"), *state_measures
    )
    merged = merge(
        batch.with_carried("open_windows", partials),
        [*window_keys, "trigger_seq"],
        state_measures,
    )
    should_emit = is_closed & col("_unsent")
    merged = batch.cache(
        merged.withColumn("_n_sent", col("_n_sent") + should_emit.cast("bigint"))
    )

    unexpired = merge(
        merged.where(windows.end + grace > watermarked.after),
        window_keys,
        state_measures,
    )
    batch.carry(
        "open_windows",
        unexpired.withColumns(
            {"_unsent": ~is_closed, "trigger_seq": lit(None).cast("bigint")}
        ),
    )
    timeline = Timeline.of(merged.where(is_closed), window_keys, ["trigger_seq"])
    results = timeline.running(
        emission_no=total("_n_sent"), **to_merge_measures(measures)
    )
    return results.rows.where(should_emit).select(
        *window_keys, "emission_no", "trigger_seq", *measures
    )


def emit_closed_sessions(
    batch: MicroBatch,
    watermarked: WatermarkedBatch,
    keys: Sequence[str],
    gap: int,
    measures: Measures,
) -> DataFrame:
    """Return the sessions closed by this batch's watermark. Each open session stays in state as one aggregate row."""
    bounds = [
        lit(0).cast("bigint").alias(name)
        for name in ("first_seq", "session_start", "session_end")
    ]
    open_sessions = batch.carried(
        "open_sessions",
        like=seed(watermarked.rows, measures).select(*keys, *bounds, *measures),
    )
    sessions = reduce_out_of_order_sessions(
        watermarked.rows,
        keys,
        gap,
        measures,
        still_open=open_sessions,
        open_at=watermarked.before,
    )
    sessions = batch.cache(sessions)
    batch.carry("open_sessions", sessions.where(col("session_end") > watermarked.after))
    return sessions.where(col("session_end") <= watermarked.after)


def emit_closed_window_rows(
    batch: MicroBatch, windowed_rows: DataFrame, windows: Windows, watermark: int
) -> DataFrame:
    """Return all rows of the windows closed by the watermark. Rows of open windows are buffered in state."""
    rows = batch.cache(batch.with_carried("open_rows", windowed_rows))
    batch.carry("open_rows", rows.where(windows.end > watermark))
    return rows.where(windows.end <= watermark)


def emit_due_snapshots(
    batch: MicroBatch, rows: DataFrame, keys: Sequence[str], interval: int, max_age: int
) -> DataFrame:
    """For each ``tick`` the clock has newly reached, return each key's latest prior row, if at most ``max_age`` old.

    Ticks are multiples of ``interval`` and, like ``clock``, are in microseconds. A key's latest row stays in state only
    while it can still appear in a snapshot.
    """
    prev_clock = batch.marks.get("clock", MIN_TIME)
    timestamped, now = with_ingestion_clock(batch, rows)
    timeline = Timeline.of(
        batch.with_carried("last_rows", timestamped), keys, ["clock", "seq"]
    )
    versions = batch.cache(timeline.after(_replaced_at=first("clock")).rows)
    expires_at = col("clock") + max_age
    batch.carry(
        "last_rows",
        versions.where(col("_replaced_at").isNull() & (expires_at > now)).drop(
            "_replaced_at"
        ),
    )
    first_tick = floor_to(greatest("clock", lit(prev_clock)), interval) + interval
    emit_until = least("_replaced_at", expires_at, lit(now))
    ticks = explode(sequence(first_tick, emit_until, lit(interval)))
    return (
        versions.where(first_tick <= emit_until)
        .withColumn("tick", ticks)
        .drop("_replaced_at")
    )
