"""Session windows with streaming semantics: late rows may extend or merge open sessions, but never reopen closed ones.

The semantics are sequential. Before a row is processed, sessions that end at or before its watermark are finalized. The
row's interval [time, time + gap] is then merged with any open sessions it overlaps. If there are none, it starts a new
session, unless its watermark has passed the entire interval. Three properties allow a parallel implementation:

* A *fresh* row, whose interval the watermark hasn't passed, is always accepted. Any other row is *stale* and can only
  move a session's start earlier, so session ends depend only on fresh rows.
* A session ends after time t unless a fresh row in (t, t + gap] arrived before the watermark reached t + gap.
* A stale row can only join the first session that ends after its watermark.

Only the rare stale rows that precede all fresh rows in their session depend on each other and need a sequential fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from emberline.functions.numbers import floor_to
from emberline.operators.folds import STATE, Fold, fold_timeline
from emberline.operators.measures import Measures, first, highest, lowest, merge, seed
from emberline.operators.timeline import Timeline
from emberline.operators.watermarks import MIN_TIME, watermark_reached
from emberline.storage import materialize


def reduce_out_of_order_sessions(
    watermarked: DataFrame,
    keys: Sequence[str],
    gap: int,
    measures: Measures,
    *,
    time_col: str = "ts",
    seq_col: str = "seq",
    still_open: DataFrame | None = None,
    open_at: int = MIN_TIME,
) -> DataFrame:
    """Aggregate to one row per session, including ``first_seq``, ``session_start`` and ``session_end``.

    The input must have a ``watermark`` column. ``still_open`` holds sessions from earlier rows that were still open at
    watermark ``open_at``.
    """
    session_measures = {
        "first_seq": lowest(seq_col),
        "session_start": lowest(time_col),
        **measures,
    }
    points = _rows_as_points(
        seed(watermarked, session_measures),
        keys,
        gap,
        session_measures,
        col(time_col),
        col(seq_col),
    )
    if still_open is not None:
        open_session_points = _sessions_as_points(
            still_open, keys, gap, session_measures, open_at
        )
        points = points.unionByName(open_session_points, allowMissingColumns=True)

    is_fresh = col("_stale_seq").isNull()
    end_boundary = when(
        is_fresh & ~coalesce(col("_held_from") <= col("_at"), lit(False)),
        col("_at") + gap,
    )
    by_arrival = (
        Timeline.of(materialize(points), keys, ["_at", "_stale_seq", "_early"])
        .after(_held_from=lowest("_holds_from"))
        .after(session_end=first(end_boundary))
        .with_columns({"session_end": coalesce(end_boundary, "session_end")})
        .where(col("session_end").isNotNull() & col("first_seq").isNotNull())
        .reordered(["first_seq"], within=["session_end"])
        .running(_fresh_start=lowest(when(is_fresh, col("session_start"))))
    )
    assigned = materialize(by_arrival.rows)
    session_keys = [*keys, "session_end"]
    is_within_session = col("session_start") >= col("_fresh_start")

    def update_session_start(start: int | None, row_time: int, fresh_start: int) -> int:
        start = fresh_start if start is None else min(start, fresh_start)
        return min(start, row_time) if row_time + gap >= start else start

    fold = Fold(update_session_start, ["session_start", "_fresh_start"], "bigint")
    stale_candidates = fold_timeline(
        Timeline.of(assigned.where(~is_within_session), session_keys, ["first_seq"]),
        fold,
        handover=lowest,
    )
    overlapping = stale_candidates.where(col("session_start") + gap >= col(STATE)).drop(
        STATE
    )
    return merge(
        assigned.where(is_within_session).unionByName(overlapping),
        session_keys,
        session_measures,
    )


def _rows_as_points(
    seeded: DataFrame,
    keys: Sequence[str],
    gap: int,
    measures: Measures,
    event_time: Column,
    seq: Column,
) -> DataFrame:
    """Pre-aggregate rows into time points, with ``_at`` as the event time if fresh or ``watermark - gap`` if stale.

    A fresh point prevents sessions from ending between ``_holds_from`` and its own time. Fresh rows with the same
    timestamp are merged into one point. So are all rows in a gap-sized bucket that arrived before the watermark reached
    it, which covers most rows: they share a session, and no stale row arriving between them could overlap it.
    """
    watermark = col("watermark")
    bucket_start = floor_to(event_time, gap)
    is_stale = watermark_reached(event_time + gap)
    is_early = ~watermark_reached(bucket_start)
    points = seeded.withColumns(
        {
            "_at": when(is_stale, watermark - gap).otherwise(event_time),
            "_holds_from": when(~is_stale, greatest(event_time, watermark + 1) - gap),
            "_stale_seq": when(is_stale, seq),
            "_early": is_early,
            "_point": when(is_early, bucket_start).otherwise(event_time),
        }
    )
    point_measures = {
        **measures,
        "_at": highest("_at"),
        "_holds_from": lowest("_holds_from"),
    }
    return merge(
        points, [*keys, "_stale_seq", "_early", "_point"], point_measures
    ).drop("_point")


def _sessions_as_points(
    sessions: DataFrame,
    keys: Sequence[str],
    gap: int,
    measures: Measures,
    watermark: int,
) -> DataFrame:
    """Expand each open session into fresh points, ``gap`` apart, over the range that new fresh rows can overlap."""
    last_time = col("session_end") - gap
    first_time = greatest("session_start", lit(watermark - gap))
    times = array_union(sequence(first_time, last_time, lit(gap)), array(last_time))
    point_time = col("_at")
    return sessions.withColumn("_at", explode(times)).select(
        *keys,
        point_time,
        (point_time - gap).alias("_holds_from"),
        *(when(point_time == last_time, col(name)).alias(name) for name in measures),
    )
