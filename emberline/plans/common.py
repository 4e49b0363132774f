"""Shared query inputs: DataFrame loaders, replay feeds and SQL fragments."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from emberline.operators.readings import valid_readings
from emberline.sources.tables import SENSOR_READINGS, Table
from emberline.storage import create_scratch_folder
from emberline.streaming.replay import ReplayFeed

LINE_END = "\n"


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_readings(SENSOR_READINGS.load(spark, data_dir))


def feed_by_arrival(
    table: Table, spark: SparkSession, data_dir: str, deliveries: int | None = None
) -> ReplayFeed:
    """Create a replay feed ordered by the table's first column, its arrival sequence number."""
    df = table.load(spark, data_dir)
    return ReplayFeed(df, df.columns[0], deliveries)


def feed_by_clock(
    table: Table, spark: SparkSession, data_dir: str, time_column: str = "received_at"
) -> ReplayFeed:
    """Create a replay feed ordered by a timestamp column."""
    return ReplayFeed(table.load(spark, data_dir), unix_micros(time_column))


@contextmanager
def as_text_files(table: Table, spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Write a table's raw lines to plain text files in a temporary directory and yield its path."""
    scratch_dir = create_scratch_folder(spark, "text")
    table.load(spark, data_dir).select("line").write.text(
        f"{scratch_dir.path}/lines", lineSep=LINE_END
    )
    try:
        yield f"{scratch_dir.path}/lines"
    finally:
        scratch_dir.discard()


def build_parse_sql(table_name: str, trim: bool = False) -> str:
    """Build SQL that parses a table's ``line`` column into readings, dropping malformed rows."""
    padding = r"[\x00-\x20]*"
    sensor_id_regex = (
        rf"{padding}([^,\x00-\x20](?:[^,]*[^,\x00-\x20])?){padding}"
        if trim
        else "([^,]+)"
    )
    ts_regex = f"{padding}([0-9]{{1,10}}){padding}" if trim else "([0-9]{1,10})"
    temperature_regex = (
        rf"{padding}([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){padding}"
    )
    return f"""
        SELECT * EXCLUDE (line, fields), fields.sensor_id, TRY_CAST(fields.ts AS BIGINT) AS ts,
               TRY_CAST(fields.temperature AS DOUBLE) AS temperature
        FROM (SELECT *, regexp_extract(line, '^{sensor_id_regex},{ts_regex},{temperature_regex}(?:,|$)',
                                       ['sensor_id', 'ts', 'temperature']) AS fields FROM {table_name})
        WHERE isfinite(TRY_CAST(fields.temperature AS DOUBLE))"""


READINGS_SQL = """readings AS (
    SELECT * FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts BETWEEN 0 AND 9999999999 AND isfinite(temperature))"""

LINE_READINGS_SQL = f"readings AS ({build_parse_sql('sensor_lines')})"

# DuckDB replaces malformed bytes with a question mark.
SENSOR_MESSAGES_SQL = """messages AS (
    SELECT DISTINCT partition_id, msg_offset, appended_at,
           coalesce(try(decode(payload)), replace(decode(payload, 'replace'), '?', chr(65533))) AS line
    FROM topic_messages WHERE topic = 'sensor')"""

EVENTS_SQL = """events AS (
    SELECT *, epoch_us(event_time) AS us,
           row_number() OVER (PARTITION BY sensor_id ORDER BY event_time, event_id) AS place
    FROM (SELECT DISTINCT * FROM device_events WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL))"""

EARLIER_ROWS_SQL = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# Each reading with the start of its 5-second window and the maximum event time seen before it arrived.
CLOCKED_SQL = f"""clocked AS (
    SELECT *, ts // 5 * 5 AS window_start, max(ts) OVER (ORDER BY seq {EARLIER_ROWS_SQL}) AS clock FROM readings)"""

COMPARED_SQL = """compared AS (
    SELECT *, lag(temperature, 1, 0.0) OVER (PARTITION BY sensor_id ORDER BY seq) AS previous_temperature
    FROM readings)"""

COUNTED_EXTREMES_SQL = (
    "max(ts) AS max_ts, min(temperature) AS min_temperature, count(*) AS n_readings"
)
