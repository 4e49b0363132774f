"""Parse and validate raw input into readings: ``sensor_id``, ``ts`` in epoch seconds, and ``temperature``."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    format_string,
    get,
    inline,
    size,
    split,
    struct,
    when,
)

from emberline.functions.numbers import is_finite, parse_decimal
from emberline.functions.text import is_full_match, trim_padding
from emberline.functions.times import MAX_EPOCH_SECONDS

READING_FIELDS = ("sensor_id", "ts", "temperature")
OK = "ok"
MALFORMED_POLICIES = ("flag", "drop", "fail")


def valid_readings(df: DataFrame) -> DataFrame:
    """Filter typed readings to those with a sensor ID, a valid epoch-second timestamp and a finite temperature."""
    return df.where(
        col("sensor_id").isNotNull()
        & col("ts").between(0, MAX_EPOCH_SECONDS)
        & is_finite(col("temperature"))
    )


def valid_events(df: DataFrame) -> DataFrame:
    """Filter device events to those with a non-null sensor ID and event time."""
    return df.where(col("sensor_id").isNotNull() & col("event_time").isNotNull())


def valid_setpoints(df: DataFrame) -> DataFrame:
    """Filter setpoint changes to those with a non-null sensor ID and a finite setpoint."""
    return df.where(col("sensor_id").isNotNull() & is_finite(col("setpoint")))


def drop_empty_lines(lines_df: DataFrame, column: str = "line") -> DataFrame:
    """Drop null and zero-length lines. Whitespace-only lines are kept."""
    return lines_df.where(col(column) != "")


def parse_lines(
    lines_df: DataFrame,
    column: str = "line",
    *,
    trim: bool = False,
    on_malformed: str = "flag",
) -> DataFrame:
    """Add ``status`` and the reading's fields to each non-empty ``sensor_id,ts,temperature`` line.

    ``status`` is ``ok`` or the first fault found: ``too_few_fields``, ``empty_id``, ``bad_ts`` or
    ``bad_temperature``. The fields of a malformed line are null. Further fields are ignored, and quotes are ordinary
    characters. A temperature may always be padded, the id and the time only with ``trim``.

    ``on_malformed`` keeps malformed lines (``flag``), leaves them out (``drop``) or stops the query (``fail``).
    """
    if on_malformed not in MALFORMED_POLICIES:
        raise ValueError(f"on_malformed must be one of {MALFORMED_POLICIES}")
    typed_cols, status_expr, output_expr = _build_parse_expressions(trim)
    split_df = drop_empty_lines(lines_df, column).withColumn(
        "_fields", split(column, ",", 4)
    )
    parsed_df = (
        split_df.withColumns(typed_cols)
        .withColumn("_status", status_expr)
        .select(*lines_df.columns, output_expr)
    )
    is_valid = col("status") == OK
    if on_malformed == "fail":
        message = format_string("malformed line (%s): %s", "status", column)
        return parsed_df.where(assert_true(is_valid, message).isNull())
    return parsed_df.where(is_valid) if on_malformed == "drop" else parsed_df


@cache
def _build_parse_expressions(trim: bool) -> tuple[dict[str, Column], Column, Column]:
    """Build the typed-column, status and output expressions for ``_fields``. Cached to avoid rebuilding per batch."""
    sensor_id, ts, temperature = (get("_fields", index) for index in range(3))
    if trim:
        sensor_id = trim_padding(sensor_id)
        ts = trim_padding(ts)
    typed_cols = {
        "_sensor_id": sensor_id,
        "_ts": when(is_full_match(ts, "[0-9]{1,10}"), ts.try_cast("bigint")),
        "_temperature": parse_decimal(trim_padding(temperature)),
    }
    status_expr = (
        when(size("_fields") < 3, "too_few_fields")
        .when(col("_sensor_id") == "", "empty_id")
        .when(col("_ts").isNull(), "bad_ts")
        .when(is_finite(col("_temperature")), OK)
        .otherwise("bad_temperature")
    )
    fields = [
        when(col("_status") == OK, col(f"_{name}")).alias(name)
        for name in READING_FIELDS
    ]
    # The generator blocks predicate pushdown, which would make each downstream filter split the line again.
    return (
        typed_cols,
        status_expr,
        inline(array(struct(col("_status").alias("status"), *fields))),
    )
