"""Alerts that compare each reading with earlier readings from the same sensor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, signum, when

from emberline.operators.measures import first, last
from emberline.operators.throttle import throttle
from emberline.operators.timeline import Timeline

JUMP_THRESHOLD = 10.0
JUMP_COLUMNS = ("seq", "sensor_id", "previous_temperature", "temperature")
# State required for jump alerts: the last temperature per sensor.
LAST_TEMPERATURE = {"previous_temperature": last("temperature")}


def with_previous_temperature(
    readings: DataFrame, order: Sequence[str] = ("seq",), initial: float | None = 0.0
) -> DataFrame:
    """Add the lag column ``previous_temperature``, defaulting to ``initial`` for each sensor's first reading."""
    return fill_previous_temperature(
        Timeline.of(readings, ["sensor_id"], order).before(**LAST_TEMPERATURE).rows,
        initial,
    )


def fill_previous_temperature(readings: DataFrame, initial: float | None) -> DataFrame:
    """Fill nulls in ``previous_temperature`` with ``initial``."""
    return readings.withColumn(
        "previous_temperature", coalesce("previous_temperature", lit(initial))
    )


def is_jump(threshold: float = JUMP_THRESHOLD) -> Column:
    """Return whether the temperature differs from the previous one by more than ``threshold``."""
    return F.abs(col("temperature") - col("previous_temperature")) > threshold


def find_sustained_rises(
    readings: DataFrame,
    time_col: str,
    duration: int,
    *,
    cancel_on_drop: bool = True,
    initial: float | None = 0.0,
) -> DataFrame:
    """Return ``sensor_id``, ``time_col`` and ``seq`` for rises that start a timer not cancelled within ``readings``.

    In (time_col, seq) order, a rise starts a timer for ``duration`` unless one is pending, and a drop cancels it. A
    timer fires before any reading at its due time is processed. A non-null value in the optional ``trend`` column
    overrides the temperature comparison (1 for a rise, 0 for no change), which lets streaming jobs pass in their state.

    A rise cancelled by a drop neither fires nor suppresses any rise that does. Once those are filtered out, the
    remaining rises only need to be throttled to at least ``duration`` apart.
    """
    trend = signum(col("temperature") - coalesce("previous_temperature", lit(initial)))
    if "trend" in readings.columns:
        trend = coalesce("trend", trend)
    timeline = Timeline.of(readings, ["sensor_id"], [time_col, "seq"]).before(
        **LAST_TEMPERATURE
    )
    timeline = timeline.with_columns({"trend": trend}).where(col("trend") != 0)
    if cancel_on_drop:
        timeline = timeline.after(
            _drops_at=first(when(col("trend") < 0, col(time_col)))
        )
        timeline = timeline.where(
            col("_drops_at").isNull() | (col("_drops_at") >= col(time_col) + duration)
        )
    return throttle(timeline.where(col("trend") > 0).select(), duration)
