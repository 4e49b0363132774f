"""Queries that join readings with events, setpoints and rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from emberline.jobs import joins as jobs
from emberline.operators.alerts import is_jump, with_previous_temperature
from emberline.operators.joins import as_of_join, interval_anti_join, interval_join
from emberline.operators.readings import valid_events, valid_setpoints
from emberline.plans.common import (
    CLOCKED_SQL,
    COMPARED_SQL,
    EVENTS_SQL,
    READINGS_SQL,
    feed_by_arrival,
    feed_by_clock,
    load_readings,
)
from emberline.sources.tables import (
    ALERT_RULES,
    DEVICE_EVENTS,
    SENSOR_READINGS,
    SETPOINT_CHANGES,
)
from emberline.streaming.replay import replay


def _load_events(spark: SparkSession, data_dir: str, event_name: str) -> DataFrame:
    events = valid_events(DEVICE_EVENTS.load(spark, data_dir)).where(
        col("event_name") == event_name
    )
    return events.select(
        "event_id", "sensor_id", unix_seconds("event_time").alias("event_ts")
    )


READINGS_AROUND_FAULTS_SQL = f"""WITH {READINGS_SQL}, {EVENTS_SQL}
SELECT event_id, seq, sensor_id, ts - us // 1000000 AS offset_seconds, readings.temperature
FROM events JOIN readings USING (sensor_id) WHERE event_name = 'fault' AND offset_seconds BETWEEN -5 AND 5"""


def fault_reading_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fault to its sensor's readings from 5 seconds before to 5 seconds after the fault."""
    faults = _load_events(spark, data_dir, "fault").distinct()
    joined = interval_join(
        faults, load_readings(spark, data_dir), ["sensor_id"], "event_ts", "ts", -5, 5
    )
    return joined.select(
        "event_id",
        "seq",
        "sensor_id",
        (col("ts") - col("event_ts")).alias("offset_seconds"),
        "temperature",
    )


READINGS_BEFORE_FAULTS_SQL = f"""WITH {READINGS_SQL}, {CLOCKED_SQL}, {EVENTS_SQL},
faults AS (SELECT event_id, sensor_id, us // 1000000 AS event_ts FROM events
           QUALIFY event_ts >= max(event_ts) OVER (ORDER BY event_id) - 20 AND event_name = 'fault')
SELECT event_id, seq, sensor_id, event_ts - ts AS seconds_before, temperature
FROM faults JOIN clocked USING (sensor_id)
WHERE seconds_before BETWEEN 0 AND 10 AND (clock IS NULL OR ts >= clock - 20)"""


def fault_reading_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join two out-of-order streams to match each fault with its sensor's readings from the preceding 10 seconds."""
    feeds = (
        feed_by_arrival(table, spark, data_dir)
        for table in (DEVICE_EVENTS, SENSOR_READINGS)
    )
    return replay(spark, jobs.readings_before_faults, *feeds).read("pairs")


UNACKNOWLEDGED_JUMPS_SQL = f"""WITH {READINGS_SQL}, {COMPARED_SQL}, {EVENTS_SQL}
SELECT seq, sensor_id, ts, previous_temperature, temperature FROM compared
WHERE abs(temperature - previous_temperature) > 10 AND NOT EXISTS (
    FROM events WHERE events.sensor_id = compared.sensor_id AND event_name = 'ack'
                  AND us >= ts * 1000000 AND us < (ts + 10) * 1000000)"""


def unacknowledged_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature jumps that are not followed by an ``ack`` event within 10 seconds."""
    jumps = with_previous_temperature(load_readings(spark, data_dir)).where(is_jump())
    jumps = jumps.select(
        "seq", "sensor_id", "ts", "previous_temperature", "temperature"
    )
    return interval_anti_join(
        jumps,
        _load_events(spark, data_dir, "ack"),
        ["sensor_id"],
        "ts",
        "event_ts",
        0,
        9,
    )


READINGS_WITH_SETPOINTS_SQL = f"""WITH {READINGS_SQL},
changes AS (SELECT sensor_id, ts, max(change_id) AS change_id, arg_max(setpoint, change_id) AS setpoint
            FROM setpoint_changes WHERE isfinite(setpoint) AND ts IS NOT NULL GROUP BY ALL)
SELECT seq, readings.sensor_id, temperature, change_id, setpoint, temperature - setpoint AS deviation
FROM readings ASOF LEFT JOIN changes ON readings.sensor_id = changes.sensor_id AND readings.ts >= changes.ts"""


def latest_setpoint_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with the setpoint as of its event time and its deviation from that setpoint."""
    changes = (
        valid_setpoints(SETPOINT_CHANGES.load(spark, data_dir))
        .where(col("ts").isNotNull())
        .drop("received_at")
    )
    enriched = as_of_join(
        load_readings(spark, data_dir), changes, ["sensor_id"], "ts", "seq", "change_id"
    )
    deviation = col("temperature") - col("setpoint")
    return enriched.select(
        "seq",
        "sensor_id",
        "temperature",
        "change_id",
        "setpoint",
        deviation.alias("deviation"),
    )


SETPOINT_DEVIATIONS_SQL = f"""WITH {READINGS_SQL},
changes AS (SELECT sensor_id, received_at, max(change_id) AS change_id, arg_max(setpoint, change_id) AS setpoint
            FROM setpoint_changes WHERE isfinite(setpoint) GROUP BY ALL)
SELECT seq, readings.sensor_id, temperature, change_id, setpoint
FROM readings ASOF LEFT JOIN changes
  ON readings.sensor_id = changes.sensor_id AND readings.received_at >= changes.received_at
WHERE abs(temperature - setpoint) > 10"""


def live_setpoint_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on readings more than 10 degrees from the sensor's latest setpoint received on a control stream."""
    feeds = (
        feed_by_clock(table, spark, data_dir)
        for table in (SENSOR_READINGS, SETPOINT_CHANGES)
    )
    return replay(spark, jobs.setpoint_alerts, *feeds, max_wait=None).read("alerts")


RULE_VIOLATIONS_SQL = f"""WITH {READINGS_SQL},
in_force AS (SELECT * FROM readings JOIN alert_rules ON effective_ts <= ts
             QUALIFY row_number() OVER (PARTITION BY seq, rule_name ORDER BY effective_ts DESC, version_id DESC) = 1)
SELECT seq, rule_name, version_id, sensor_id, temperature,
       CASE WHEN temperature > high_limit THEN 'high'
            WHEN temperature < low_limit AND NOT isnan(low_limit) THEN 'low' END AS side
FROM in_force WHERE enabled AND starts_with(sensor_id, coalesce(id_prefix, '')) AND side IS NOT NULL"""


def shared_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that violate a shared threshold rule, using the rule version in effect at their event time."""
    rules_path = ALERT_RULES.location(data_dir)
    return replay(
        spark, jobs.check_rules, SENSOR_READINGS.location(data_dir), rules=rules_path
    ).read("violations")
