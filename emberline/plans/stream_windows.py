"""Queries that replay the streaming window jobs."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs import summaries
from emberline.jobs import windows as jobs
from emberline.operators.readings import parse_lines
from emberline.operators.window_functions import (
    Aggregate,
    WindowContents,
    WindowFunction,
)
from emberline.plans.common import (
    CLOCKED_SQL,
    COUNTED_EXTREMES_SQL,
    EARLIER_ROWS_SQL,
    LINE_READINGS_SQL,
    READINGS_SQL,
    SENSOR_MESSAGES_SQL,
    feed_by_arrival,
    feed_by_clock,
    build_parse_sql,
)
from emberline.sources.tables import SENSOR_LINES, SENSOR_READINGS, TOPIC_MESSAGES
from emberline.sources.topics import decode_topic_lines
from emberline.streaming.replay import replay

ACCEPTED_WINDOWS_SQL = f"""WITH {LINE_READINGS_SQL}, {CLOCKED_SQL}
SELECT sensor_id, window_start, {COUNTED_EXTREMES_SQL} FROM clocked
WHERE clock IS NULL OR clock - 20 < window_start + 6 GROUP BY ALL"""


def event_time_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return max timestamp and min temperature per sensor and 5-second event-time window, with allowed lateness."""
    return replay(
        spark, jobs.event_time_windows, feed_by_arrival(SENSOR_LINES, spark, data_dir)
    ).read("windows")


LATE_READINGS_SQL = f"""WITH {LINE_READINGS_SQL}, {CLOCKED_SQL}
SELECT seq, sensor_id, ts, temperature, clock - 20 AS watermark FROM clocked WHERE clock - 20 >= window_start + 6"""


def event_time_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event-time window job's side output: late readings, each with the watermark at its arrival."""
    return replay(
        spark, jobs.event_time_windows, feed_by_arrival(SENSOR_LINES, spark, data_dir)
    ).read("late")


RECEIPT_WINDOWS_SQL = f"""WITH {LINE_READINGS_SQL}
SELECT sensor_id, epoch_us(received_at) // 5000000 * 5 AS window_start, {COUNTED_EXTREMES_SQL} FROM readings
GROUP BY ALL"""


def processing_time_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return max timestamp and min temperature per sensor and 5-second processing-time (``received_at``) window."""
    feed = feed_by_clock(SENSOR_LINES, spark, data_dir)
    return replay(
        spark, jobs.processing_time_windows, feed, clock_column="received_at"
    ).read("windows")


PUNCTUATED_WINDOWS_SQL = f"""WITH {LINE_READINGS_SQL},
marked AS (SELECT *, ts // 5 * 5 AS window_start,
                  max(ts) FILTER (translate(sensor_id, 'SENOR', 'senor') = 'sensor1')
                    OVER (ORDER BY seq {EARLIER_ROWS_SQL}) AS clock
           FROM readings)
SELECT sensor_id, window_start, {COUNTED_EXTREMES_SQL} FROM marked WHERE clock IS NULL OR clock - 1 < window_start + 5
GROUP BY ALL"""


def punctuated_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate 5-second windows per sensor, using a punctuated watermark that only the marker sensor advances."""
    return replay(
        spark, jobs.punctuated_windows, feed_by_arrival(SENSOR_LINES, spark, data_dir)
    ).read("windows")


SLIDING_MINIMA_SQL = f"""WITH readings AS ({build_parse_sql("sensor_lines", trim=True)}), {CLOCKED_SQL},
assigned AS (SELECT * REPLACE (ts // 3 * 3 - unnest([0, 3, 6, 9]) AS window_start) FROM clocked)
SELECT sensor_id, window_start, min(temperature) AS min_temperature, count(*) AS n_readings FROM assigned
WHERE ts < window_start + 10 AND (clock IS NULL OR clock - 1 < window_start + 10) GROUP BY ALL"""


def sliding_min_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's min temperature over 10-second event-time windows sliding every 3 seconds."""
    feed = feed_by_arrival(SENSOR_LINES, spark, data_dir)
    return replay(spark, jobs.sliding_windows, feed).read("windows").drop("max_ts")


CASCADED_WINDOWS_SQL = f"""WITH short AS ({ACCEPTED_WINDOWS_SQL})
SELECT sensor_id, window_start, max(max_ts) AS max_ts, min(min_temperature) AS min_temperature, count(*) AS n_windows
FROM (SELECT * REPLACE (window_start - unnest([0, 5, 10]) AS window_start) FROM short) GROUP BY ALL"""


def chained_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate 5-second event-time window results into 15-second windows sliding every 5 seconds."""
    return replay(
        spark, jobs.chained_windows, feed_by_arrival(SENSOR_LINES, spark, data_dir)
    ).read("windows")


WINDOW_EMISSIONS_SQL = f"""WITH {READINGS_SQL}, {CLOCKED_SQL},
parts AS (SELECT sensor_id, window_start, if(clock - 20 >= window_start + 5, seq, NULL) AS trigger_seq,
                 {COUNTED_EXTREMES_SQL}
          FROM clocked WHERE clock IS NULL OR clock - 20 < window_start + 65 GROUP BY ALL)
SELECT sensor_id, window_start, row_number() OVER so_far AS emission_no, trigger_seq, max(max_ts) OVER so_far AS max_ts,
       min(min_temperature) OVER so_far AS min_temperature, (sum(n_readings) OVER so_far)::BIGINT AS n_readings
FROM parts WINDOW so_far AS (PARTITION BY sensor_id, window_start ORDER BY trigger_seq NULLS FIRST)"""


def allowed_lateness_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's initial result and an update per late reading within the one-minute allowed lateness."""
    return replay(
        spark, jobs.window_update_log, feed_by_arrival(SENSOR_READINGS, spark, data_dir)
    ).read("emissions")


MISSED_ALL_WINDOWS_SQL = f"""WITH {READINGS_SQL}, {CLOCKED_SQL}
SELECT seq, sensor_id, ts, temperature, clock - 20 AS watermark FROM clocked WHERE clock - 20 >= window_start + 75"""


def sliding_late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that exceed the one-minute allowed lateness for all of their 15-second sliding windows."""
    feed = feed_by_arrival(SENSOR_READINGS, spark, data_dir)
    return replay(spark, jobs.sliding_windows_with_grace, feed).read("late")


def periodic_watermark_windows(
    spark: SparkSession, data_dir: str, n_watermark_updates: int = 4
) -> DataFrame:
    """Aggregate 5-second windows with a periodic watermark, which accepts some late readings between updates."""
    feed = feed_by_arrival(
        SENSOR_READINGS, spark, data_dir, deliveries=n_watermark_updates
    )
    return replay(spark, jobs.periodic_windows, feed).read("windows")


SLOWEST_PARTITION_WINDOWS_SQL = f"""WITH {SENSOR_MESSAGES_SQL},
readings AS (SELECT *, ts // 5 * 5 AS window_start,
                    row_number() OVER (ORDER BY appended_at, partition_id, msg_offset) AS seq
             FROM ({build_parse_sql("messages")})),
clocks AS (SELECT seq, max(ts) FILTER (partition_id = watched)
                  OVER (PARTITION BY watched ORDER BY seq {EARLIER_ROWS_SQL}) AS clock
           FROM readings, (SELECT DISTINCT partition_id AS watched FROM readings)),
watermarks AS (SELECT seq, if(count(clock) = count(*), min(clock) - 20, NULL) AS watermark FROM clocks GROUP BY seq)
SELECT sensor_id, window_start, {COUNTED_EXTREMES_SQL} FROM readings JOIN watermarks USING (seq)
WHERE watermark IS NULL OR watermark < window_start + 5 GROUP BY ALL"""


def partition_watermark_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sensor topic into 5-second windows, using the minimum watermark across its partitions."""
    readings = parse_lines(
        decode_topic_lines(TOPIC_MESSAGES.load(spark, data_dir), "sensor"),
        on_malformed="drop",
    )
    n_partitions = readings.select("partition_id").distinct().count()
    feed = feed_by_clock(TOPIC_MESSAGES, spark, data_dir, "appended_at")
    return replay(spark, jobs.topic_windows, feed, n_partitions=n_partitions).read(
        "windows"
    )


def watermarked_session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize an out-of-order stream, where delayed readings may extend or merge open sessions."""
    return replay(
        spark, jobs.stream_sessions, feed_by_arrival(SENSOR_READINGS, spark, data_dir)
    ).read("sessions")


WINDOW_MEANS_SQL = f"""WITH {READINGS_SQL}
SELECT sensor_id, ts // 15 * 15 AS window_start, count(*) AS n_readings, avg(temperature) AS mean_temperature
FROM readings GROUP BY ALL"""


def window_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the mean temperature per sensor and 15-second window."""
    return replay(
        spark, summaries.window_means, SENSOR_READINGS.location(data_dir)
    ).read("summaries")


ROLLUPS_SQL = f"""WITH {READINGS_SQL}
SELECT size_seconds, sensor_id, ts // size_seconds * size_seconds AS window_start, count(*) AS n_readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM (SELECT *, unnest([60, 3600, 86400]) AS size_seconds FROM readings) GROUP BY ALL"""


def window_rollup_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minute, hour and day rollups per sensor, including late readings."""
    return replay(spark, summaries.rollups, SENSOR_READINGS.location(data_dir)).read(
        "summaries"
    )


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of active sensors per minute, hour and day."""
    return replay(
        spark, summaries.active_sensors, SENSOR_READINGS.location(data_dir)
    ).read("summaries")


def idle_partition_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sensor topic into 5-second windows; the watermark ignores partitions idle for 10 seconds."""
    feed = feed_by_clock(TOPIC_MESSAGES, spark, data_dir, "appended_at")
    return replay(spark, jobs.active_topic_windows, feed, idle=10).read("windows")


def _find_median_outliers(window: WindowContents) -> Iterator[tuple]:
    counts = Counter(reading.temperature for reading in window.rows())
    values = sorted(counts)
    n_readings = counts.total()
    median = values[
        bisect_left(list(accumulate(map(counts.get, values))), n_readings / 2)
    ]
    for position, reading in enumerate(window.rows(), 1):
        if abs(reading.temperature - median) > 10:
            yield reading.seq, reading.sensor_id, window.start, position, reading.temperature, median, n_readings


OUTLIERS = WindowFunction(
    _find_median_outliers,
    "seq bigint, sensor_id string, window_start bigint, place bigint, temperature double, median_temperature double,"
    " n_readings bigint",
    passes=2,
)

WINDOW_OUTLIERS_SQL = f"""WITH {READINGS_SQL}, {CLOCKED_SQL},
accepted AS (SELECT * REPLACE (ts // 60 * 60 AS window_start) FROM clocked
             WHERE clock IS NULL OR clock - 20 < ts // 60 * 60 + 60)
SELECT seq, sensor_id, window_start, row_number() OVER (own ORDER BY ts, seq) AS place, temperature,
       quantile_disc(temperature, 0.5) OVER own AS median_temperature, count(*) OVER own AS n_readings
FROM accepted WINDOW own AS (PARTITION BY sensor_id, window_start) QUALIFY abs(temperature - median_temperature) > 10"""


def user_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings more than 10 degrees from their sensor's per-minute median, using a full-window function."""
    feed = feed_by_arrival(SENSOR_READINGS, spark, data_dir)
    return replay(spark, jobs.processed_windows, feed, function=OUTLIERS).read(
        "results"
    )


def _increment_degree_count(counts: dict[float, int], reading: Any) -> dict[float, int]:
    degree = float(math.floor(reading.temperature))
    counts[degree] = counts.get(degree, 0) + 1
    return counts


def _merge_counts(counts: dict[float, int], more: dict[float, int]) -> dict[float, int]:
    for degree, n_readings in more.items():
        counts[degree] = counts.get(degree, 0) + n_readings
    return counts


def _get_mode_summary(counts: dict[float, int]) -> tuple:
    mode = min(counts, key=lambda degree: (-counts[degree], degree))
    return sum(counts.values()), len(counts), mode, counts[mode]


MOST_COMMON_DEGREE = Aggregate(
    create=dict,
    add=_increment_degree_count,
    merge=_merge_counts,
    result=_get_mode_summary,
    accumulator_type="map<double, bigint>",
    schema="n_readings bigint, n_degrees bigint, commonest_degree double, n_commonest bigint",
)

MOST_COMMON_DEGREES_SQL = f"""WITH {READINGS_SQL}
SELECT sensor_id, window_start, sum(n)::BIGINT AS n_readings, count(*) AS n_degrees,
       first(degree ORDER BY n DESC, degree) AS commonest_degree, max(n) AS n_commonest
FROM (SELECT sensor_id, ts // 3600 * 3600 AS window_start, floor(temperature) + 0.0 AS degree, count(*) AS n
      FROM readings GROUP BY ALL)
GROUP BY ALL"""


def user_window_accumulator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's hourly mode in whole degrees, using a custom aggregate with a mergeable accumulator."""
    feed = feed_by_arrival(SENSOR_READINGS, spark, data_dir)
    return replay(
        spark, summaries.aggregated_windows, feed, aggregate=MOST_COMMON_DEGREE
    ).read("summaries")
