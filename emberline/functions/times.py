"""Conversions between epoch values and timestamps, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    current_timestamp,
    timestamp_millis,
    timestamp_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
# Epoch values with up to 10 digits are treated as seconds, and those with 11 to 13 digits as milliseconds.
MAX_EPOCH_SECONDS = 9_999_999_999
MAX_EPOCH_MILLIS = 9_999_999_999_999


def infer_epoch_unit(epoch: Column) -> Column:
    """Infer ``seconds`` or ``milliseconds`` from an epoch value's magnitude. Returns null if it is out of range."""
    return when(epoch.between(0, MAX_EPOCH_SECONDS), "seconds").when(
        epoch.between(MAX_EPOCH_SECONDS + 1, MAX_EPOCH_MILLIS), "milliseconds"
    )


def to_event_time(epoch: Column, unit: Column) -> Column:
    """Convert an epoch value to a timestamp. Returns null if the unit is unknown."""
    return when(unit == "seconds", timestamp_seconds(epoch)).when(
        unit == "milliseconds", timestamp_millis(epoch)
    )


def ingestion_time(column: str | None) -> Column:
    """Return ``column`` if given, otherwise the current timestamp, which is stable across micro-batch retries."""
    return col(column) if column else current_timestamp()
