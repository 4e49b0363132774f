"""Group each key's rows into sessions and episodes separated by inactivity gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from emberline.functions.numbers import floor_to
from emberline.operators.measures import (
    Measures,
    highest,
    last,
    lowest,
    merge,
    summarize,
)
from emberline.operators.timeline import Timeline

# Length of a segment (``_stretch``) in gaps. With ten-digit times, a key has at most 10^10 / (gap * 2^14) segments.
GAPS_PER_SEGMENT = 1 << 14
# Bucket width in gaps for the range join to other rows, so each row is compared with at most this many sessions.
GAPS_PER_BUCKET = 32


def aggregate_sessions(
    df: DataFrame,
    keys: Sequence[str],
    gap: int,
    measures: Measures,
    time_col: str = "ts",
) -> DataFrame:
    """Sessionize each key's rows and return one row of measures per session.

    Consecutive rows at most ``gap`` apart share a session, which spans ``session_start`` to ``gap`` after its last row.

    Spark's ``session_window`` sorts all rows of a key in one task. Here rows are pre-aggregated into cells of width
    ``gap``, cells are merged within fixed time segments, and only the two boundary sessions of each segment are merged
    across segments. The size of every sorted group is therefore bounded by the time range, not by the row count.
    """
    session_measures = {
        "session_start": lowest(time_col),
        "session_end": highest(col(time_col) + gap),
        **measures,
    }
    cells_df = summarize(
        df.withColumn("_cell", floor_to(col(time_col), gap)),
        [*keys, "_cell"],
        session_measures,
    )
    segment_length = gap * GAPS_PER_SEGMENT
    partial_sessions_df = _merge_overlapping_spans(
        cells_df.withColumn("_stretch", floor_to(col("_cell"), segment_length)),
        [*keys, "_stretch"],
        session_measures,
    )
    is_interior = (col("session_start") - gap >= col("_stretch")) & (
        col("session_end") < col("_stretch") + segment_length
    )
    regrouped_df = partial_sessions_df.withColumn(
        "_stretch", when(is_interior, col("_stretch"))
    )
    return _merge_overlapping_spans(
        regrouped_df, [*keys, "_stretch"], session_measures
    ).drop("_stretch")


def _merge_overlapping_spans(
    spans_df: DataFrame, group_cols: Sequence[str], measures: Measures
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("session_start")
    is_new_session = coalesce(
        col("session_start") > lag("session_end").over(window), lit(True)
    )
    numbered_df = spans_df.withColumn("_opens", is_new_session).withColumn(
        "_run", count_if("_opens").over(window)
    )
    return merge(numbered_df, [*group_cols, "_run"], measures).drop("_run")


def aggregate_within_sessions(
    sessions_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    gap: int,
    measures: Measures,
    event_time: Column,
) -> DataFrame:
    """Add to each session the measures of its key's events in [session_start, session_end); null if none match."""
    bucket_width = gap * GAPS_PER_BUCKET
    per_time_df = summarize(
        events_df.withColumn("_time", event_time), [*keys, "_time"], measures
    )
    per_time_df = per_time_df.withColumnsRenamed({key: f"_of_{key}" for key in keys})
    buckets = sequence(
        floor_to(col("session_start"), bucket_width),
        col("session_end") - 1,
        lit(bucket_width),
    )
    join_conditions = [
        *(col(key) == col(f"_of_{key}") for key in keys),
        col("_bucket") == floor_to(col("_time"), bucket_width),
        col("_time").between(col("session_start"), col("session_end") - 1),
    ]
    joined_df = sessions_df.withColumn("_bucket", explode(buckets)).join(
        per_time_df, join_conditions, "left"
    )
    return merge(joined_df, sessions_df.columns, measures)


def aggregate_episodes(
    df: DataFrame,
    keys: Sequence[str],
    condition: Column,
    gap: int,
    measures: Measures,
    *,
    time_col: str = "ts",
    seq_col: str = "seq",
) -> DataFrame:
    """Return one row per episode: a maximal run of consecutive rows that meet ``condition``, at most ``gap`` apart.

    An episode is identified by ``first_seq``, the sequence number of its first row in (time, sequence) order.
    """
    is_match = coalesce(condition, lit(False))
    continues_episode = col("_previous.inside") & (
        col(time_col) - col("_previous.time") <= gap
    )
    episodes = (
        Timeline.of(df, keys, [time_col, seq_col])
        .before(
            _previous=last(
                struct(is_match.alias("inside"), col(time_col).alias("time"))
            )
        )
        .where(is_match)
        .running(first_seq=last(when(continues_episode, None).otherwise(col(seq_col))))
    )
    return summarize(episodes.rows, ["first_seq", *keys], measures)
