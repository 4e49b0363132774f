"""Temporal joins, implemented as equi-joins or sorted scans so that hot keys are distributed across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from emberline.functions.numbers import floor_to
from emberline.operators.measures import last
from emberline.operators.timeline import Timeline


def left_join_aggregates(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to a DataFrame that was just aggregated by ``keys``. The last key must be an integer column.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Joining on the
    bitwise complement of the last key forces another shuffle of the aggregates, so skewed buckets can be split.
    """
    *leading_keys, last_key = keys
    complement = bitwise_not(last_key)
    aggregates = aggregates.withColumn("_complement", complement).drop(last_key)
    joined = rows.withColumn("_complement", complement).join(
        aggregates, [*leading_keys, "_complement"], "left"
    )
    return joined.drop("_complement")


def semi_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose join keys appear in ``right``, using null-safe equality.

    If the distinct keys are small enough, Spark broadcasts them and filters ``left`` without a shuffle.
    """
    right_keys = right.select(
        *(col(key).alias(f"_wanted_{key}") for key in keys)
    ).distinct()
    return left.join(
        right_keys,
        [col(key).eqNullSafe(col(f"_wanted_{key}")) for key in keys],
        "left_semi",
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    lower: int,
    upper: int,
) -> DataFrame:
    """Join on ``keys`` where ``right_time - left_time`` is between ``lower`` and ``upper``, inclusive.

    Timestamps must be integers, and the inputs may share only the key columns. Rows are joined by key and time bucket,
    with buckets as wide as the interval. Each left row is replicated to at most two buckets, so pass the smaller input
    as ``left``.
    """
    if lower > upper:
        raise ValueError("the interval is empty")
    width = upper - lower + 1
    buckets = sequence(
        floor_to(col(left_time) + lower, width), col(left_time) + upper, lit(width)
    )
    return (
        left.withColumn("_bucket", explode(buckets))
        .join(
            right.withColumn("_bucket", floor_to(col(right_time), width)),
            [*keys, "_bucket"],
        )
        .where((col(right_time) - col(left_time)).between(lower, upper))
        .drop("_bucket")
    )


def interval_anti_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    lower: int,
    upper: int,
) -> DataFrame:
    """Return the left rows with no match under :func:`interval_join`, without materializing the matching pairs.

    Each right row matches an interval of left timestamps that includes the start or end of every bucket it overlaps.
    It is therefore enough to check the earliest and latest such interval per key and bucket.
    """
    if lower > upper:
        raise ValueError("the interval is empty")
    width = upper - lower + 1
    start = col(right_time) - upper
    end = col(right_time) - lower
    bucket = col("_bucket")
    match_bounds = (
        right.withColumn(
            "_bucket", explode(sequence(floor_to(start, width), end, lit(width)))
        )
        .groupBy(*keys, "_bucket")
        .agg(
            F.max(when(start < bucket, end)).alias("_until"),
            F.min(when(start >= bucket, start)).alias("_from"),
        )
    )
    time = col(left_time)
    joined = left_join_aggregates(
        left.withColumn("_bucket", floor_to(time, width)),
        match_bounds,
        [*keys, "_bucket"],
    )
    has_match = coalesce((time <= col("_until")) | (time >= col("_from")), lit(False))
    return joined.where(~has_match).select(*left.columns)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    left_id: str,
    right_id: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Unmatched left rows get nulls. Timestamp ties are broken by ``right_id``. Each ID must be unique within its input.
    """
    value_cols = [name for name in right.columns if name not in (*keys, time_col)]
    tagged_left = left.withColumns({"_asks": lit(True), "_id": col(left_id)})
    tagged_right = right.select(
        *keys,
        time_col,
        lit(False).alias("_asks"),
        col(right_id).alias("_id"),
        struct(*value_cols).alias("_latest"),
    )
    timeline = Timeline.of(
        tagged_left.unionByName(tagged_right, allowMissingColumns=True),
        keys,
        [time_col, "_asks", "_id"],
    )
    return (
        timeline.running(_latest=last("_latest"))
        .rows.where("_asks")
        .select(*left.columns, "_latest.*")
    )
