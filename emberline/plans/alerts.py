"""Queries that alert on temperature jumps, temperature rises and sensor inactivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from emberline.jobs import alerts as jobs
from emberline.operators.alerts import find_sustained_rises
from emberline.plans.common import (
    CLOCKED_SQL,
    COMPARED_SQL,
    LINE_READINGS_SQL,
    READINGS_SQL,
    SENSOR_MESSAGES_SQL,
    feed_by_arrival,
    feed_by_clock,
    load_readings,
    build_parse_sql,
)
from emberline.sources.tables import SENSOR_LINES, SENSOR_READINGS, TOPIC_MESSAGES
from emberline.streaming.replay import ReplayFeed, replay

JUMPS_SQL = f"""WITH {LINE_READINGS_SQL}, {COMPARED_SQL}
SELECT seq, sensor_id, previous_temperature, temperature FROM compared
WHERE abs(temperature - previous_temperature) > 10"""


def change_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on readings that differ from the sensor's previous reading by more than 10 degrees."""
    return replay(
        spark, jobs.jump_alerts, feed_by_arrival(SENSOR_LINES, spark, data_dir)
    ).read("alerts")


RECENT_JUMPS_SQL = f"""WITH {READINGS_SQL}
SELECT seq, sensor_id, lag(temperature) OVER heard AS previous_temperature, temperature
FROM readings WINDOW heard AS (PARTITION BY sensor_id ORDER BY received_at, seq)
QUALIFY abs(temperature - previous_temperature) > 10
    AND received_at < lag(received_at) OVER heard + INTERVAL 60 SECONDS"""


def change_alert_expiring_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on jumps of more than 10 degrees between readings received less than a minute apart."""
    return replay(
        spark,
        jobs.expiring_jump_alerts,
        feed_by_clock(SENSOR_READINGS, spark, data_dir),
    ).read("alerts")


PHASED_JUMPS_SQL = f"""WITH {READINGS_SQL}, {COMPARED_SQL}
SELECT seq,
       if(2 * seq::HUGEINT <= (SELECT min(seq)::HUGEINT + max(seq) FROM sensor_readings), 'history', 'live') AS phase,
       sensor_id, previous_temperature, temperature
FROM compared WHERE abs(temperature - previous_temperature) > 10"""


def backfill_then_stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill jump alerts for the first half of the ``seq`` range in batch mode, then stream the rest."""
    readings = SENSOR_READINGS.load(spark, data_dir)
    min_seq, max_seq = readings.agg(F.min("seq"), F.max("seq")).first()
    is_history = col("seq") <= ((min_seq or 0) + (max_seq or 0)) // 2
    live_feed = ReplayFeed(readings.where(~is_history), "seq")
    return replay(
        spark,
        jobs.backfilled_jump_alerts,
        live_feed,
        history=readings.where(is_history),
    ).read("alerts")


COMBINED_ALERTS_SQL = f"""WITH {LINE_READINGS_SQL}, {COMPARED_SQL}, {CLOCKED_SQL}
SELECT seq, 'high' AS alert, sensor_id, ts, temperature FROM compared
WHERE temperature > 30 AND previous_temperature <= 30
UNION ALL SELECT seq, 'change', sensor_id, ts, temperature FROM compared
WHERE abs(temperature - previous_temperature) > 10
UNION ALL SELECT seq, 'late', sensor_id, ts, temperature FROM clocked WHERE clock - 20 >= window_start + 6"""


def combined_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit threshold, jump and late-data alerts from a single stream of lines."""
    return replay(
        spark, jobs.combined_alerts, feed_by_arrival(SENSOR_LINES, spark, data_dir)
    ).read("alerts")


def rising_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on temperature rises not followed by a drop within 10 seconds of ingestion time."""
    return replay(
        spark, jobs.rise_alerts, feed_by_clock(SENSOR_LINES, spark, data_dir)
    ).read("alerts")


def rising_alert_uncancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on any temperature rise, throttled to one alert per sensor every 10 seconds."""
    return replay(
        spark,
        jobs.throttled_rise_alerts,
        feed_by_clock(SENSOR_READINGS, spark, data_dir),
    ).read("alerts")


def rising_alert_event_time(
    spark: SparkSession, data_dir: str, hold_seconds: int = 10
) -> DataFrame:
    """Find temperature rises in stored readings not followed by a drop within ``hold_seconds`` of event time."""
    rises = find_sustained_rises(load_readings(spark, data_dir), "ts", hold_seconds)
    return rises.select(
        "seq",
        "sensor_id",
        col("ts").alias("armed_ts"),
        (col("ts") + hold_seconds).alias("fired_ts"),
    )


INACTIVITY_ALERTS_SQL = f"""WITH {READINGS_SQL},
heard AS (SELECT *, received_at + INTERVAL 60 SECONDS AS due,
                 lag(received_at) OVER in_time + INTERVAL 60 SECONDS AS due_before,
                 lead(received_at) OVER in_time AS heard_next
          FROM readings WINDOW in_time AS (PARTITION BY sensor_id ORDER BY received_at, seq))
SELECT seq, 'online' AS notice, sensor_id, received_at AS noticed_at FROM heard
WHERE due_before IS NULL OR due_before <= received_at
UNION ALL SELECT seq, 'offline', sensor_id, due FROM heard WHERE heard_next IS NULL OR due <= heard_next"""


def sensor_silence_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an offline notice when a sensor is inactive for a minute, and an online notice when it becomes active."""
    return replay(
        spark, jobs.silence_notices, feed_by_clock(SENSOR_READINGS, spark, data_dir)
    ).read("notices")


TOPIC_JUMPS_SQL = f"""WITH {SENSOR_MESSAGES_SQL}
SELECT partition_id, msg_offset, sensor_id, ts,
       lag(temperature, 1, 0.0) OVER (PARTITION BY sensor_id ORDER BY appended_at, partition_id, msg_offset)
         AS previous_temperature,
       temperature
FROM ({build_parse_sql("messages")}) QUALIFY abs(temperature - previous_temperature) > 10"""


def topic_change_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on jumps of more than 10 degrees in the sensor topic, including each message's partition and offset."""
    feed = feed_by_clock(TOPIC_MESSAGES, spark, data_dir, "appended_at")
    return replay(spark, jobs.topic_jump_alerts, feed).read("alerts")
