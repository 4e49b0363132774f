"""Batch window, session and episode queries over stored readings, with no late data to handle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    min_by,
    percentile_approx,
    unix_seconds,
)

from emberline.operators.measures import (
    COUNTED_EXTREMES,
    count,
    count_if,
    highest,
    lowest,
)
from emberline.operators.readings import valid_events
from emberline.operators.routing import HIGH_ABOVE
from emberline.operators.sessions import (
    aggregate_within_sessions,
    aggregate_episodes,
    aggregate_sessions,
)
from emberline.operators.statistics import ranked_median, with_ranks, with_abs_diffs
from emberline.operators.timeline import Timeline
from emberline.operators.windows import Windows, aggregate_windows, top_n_per_group
from emberline.plans.common import (
    COUNTED_EXTREMES_SQL,
    EVENTS_SQL,
    READINGS_SQL,
    load_readings,
)
from emberline.sources.tables import DEVICE_EVENTS

SESSION_GAP = 10

TUMBLING_WINDOWS_SQL = f"""WITH {READINGS_SQL}
SELECT sensor_id, ts // 5 * 5 AS window_start, {COUNTED_EXTREMES_SQL} FROM readings GROUP BY ALL"""


def tumbling_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return max timestamp and min temperature per sensor and 5-second tumbling window."""
    return aggregate_windows(
        load_readings(spark, data_dir),
        ["sensor_id"],
        Windows.tumbling(5),
        COUNTED_EXTREMES,
    )


SLIDING_WINDOWS_SQL = f"""WITH {READINGS_SQL}
SELECT sensor_id, window_start, {COUNTED_EXTREMES_SQL}
FROM (SELECT *, ts // 5 * 5 - unnest([0, 5, 10]) AS window_start FROM readings) GROUP BY ALL"""


def sliding_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return max timestamp and min temperature per sensor over 15-second windows sliding every 5 seconds."""
    return aggregate_windows(
        load_readings(spark, data_dir), ["sensor_id"], Windows(15, 5), COUNTED_EXTREMES
    )


SESSIONS_SQL = f"""WITH {READINGS_SQL},
gaps AS (SELECT *, ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS gap FROM readings),
runs AS (SELECT *, count(*) FILTER (gap > 10) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS run FROM gaps)
SELECT sensor_id, min(ts) AS session_start, max(ts) + 10 AS session_end, count(*) AS n_readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM runs GROUP BY sensor_id, run"""


def session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's readings, splitting on inactivity gaps longer than 10 seconds."""
    measures = {
        "n_readings": count(),
        "min_temperature": lowest("temperature"),
        "max_temperature": highest("temperature"),
    }
    return aggregate_sessions(
        load_readings(spark, data_dir), ["sensor_id"], SESSION_GAP, measures
    )


SESSION_EVENTS_SQL = f"""WITH sessions AS ({SESSIONS_SQL}), {EVENTS_SQL}
SELECT sessions.* EXCLUDE (min_temperature), count(event_id) AS n_events,
       count(*) FILTER (event_name = 'warn') AS n_warns, count(*) FILTER (event_name = 'fault') AS n_faults
FROM sessions LEFT JOIN events
  ON events.sensor_id = sessions.sensor_id AND us >= session_start * 1000000 AND us < session_end * 1000000
GROUP BY ALL"""


def session_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session of readings with counts of the events, warnings and faults logged during it."""
    sessions = session_windows(spark, data_dir).drop("min_temperature")
    events = valid_events(DEVICE_EVENTS.load(spark, data_dir))
    events = events.select(
        "event_id", "sensor_id", "event_time", "event_name"
    ).distinct()
    event_name = col("event_name")
    counts = {
        "n_events": count(),
        "n_warns": count_if(event_name == "warn"),
        "n_faults": count_if(event_name == "fault"),
    }
    summaries = aggregate_within_sessions(
        sessions, events, ["sensor_id"], SESSION_GAP, counts, unix_seconds("event_time")
    )
    return summaries.fillna(0, list(counts))


HIGH_EPISODES_SQL = f"""WITH {READINGS_SQL},
marked AS (SELECT *, coalesce(lag(temperature) OVER in_time > 30 AND ts - lag(ts) OVER in_time <= 10, false) AS goes_on
           FROM readings WINDOW in_time AS (PARTITION BY sensor_id ORDER BY ts, seq)),
runs AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS run
         FROM marked WHERE temperature > 30)
SELECT first(seq ORDER BY ts, seq) AS first_seq, sensor_id, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS n_readings,
       max(temperature) AS max_temperature
FROM runs GROUP BY sensor_id, run"""


def high_temperature_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and peak temperature of each run of consecutive high readings."""
    measures = {
        "start_ts": lowest("ts"),
        "end_ts": highest("ts"),
        "n_readings": count(),
        "max_temperature": highest("temperature"),
    }
    return aggregate_episodes(
        load_readings(spark, data_dir),
        ["sensor_id"],
        col("temperature") > HIGH_ABOVE,
        SESSION_GAP,
        measures,
    )


MINUTE_MEDIANS_SQL = f"""WITH {READINGS_SQL},
steps AS (SELECT *, abs(temperature - lag(temperature) OVER in_minute) AS step
          FROM readings WINDOW in_minute AS (PARTITION BY sensor_id, ts // 60 ORDER BY ts, seq))
SELECT sensor_id, ts // 60 * 60 AS window_start, count(*) AS n_readings, median(temperature) AS median_temperature,
       max(step) AS max_step
FROM steps GROUP BY ALL"""


def window_median_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median temperature and largest change between consecutive readings per sensor and minute."""
    keys = ["sensor_id", "window_start"]
    timeline = Timeline.of(
        Windows.tumbling(60).assign(load_readings(spark, data_dir)), keys, ["ts", "seq"]
    )
    ranked = with_ranks(
        with_abs_diffs(timeline.select("temperature"), "temperature"), "temperature"
    )
    return ranked.rows.groupBy(*keys).agg(
        F.count("*").alias("n_readings"),
        ranked_median("temperature").alias("median_temperature"),
        F.max("step").alias("max_step"),
    )


FLEET_WINDOWS_SQL = f"""WITH {READINGS_SQL}
SELECT ts // 5 * 5 AS window_start, count(*) AS n_readings, count(DISTINCT sensor_id) AS n_sensors,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       first(sensor_id ORDER BY temperature, seq) AS coldest_sensor
FROM readings GROUP BY ALL"""


def all_sensor_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all sensors per 5-second window, pre-aggregating by sensor to get an exact distinct sensor count."""
    measures = {
        "n_readings": count(),
        "coldest": lowest("struct(temperature, seq)"),
        "max_temperature": highest("temperature"),
    }
    per_sensor = aggregate_windows(
        load_readings(spark, data_dir), ["sensor_id"], Windows.tumbling(5), measures
    )
    return per_sensor.groupBy("window_start").agg(
        F.sum("n_readings").alias("n_readings"),
        F.count("*").alias("n_sensors"),
        F.min("coldest.temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        min_by("sensor_id", "coldest").alias("coldest_sensor"),
    )


HOTTEST_SENSORS_SQL = f"""WITH {READINGS_SQL},
peaks AS (SELECT ts // 60 * 60 AS window_start, sensor_id, max(temperature) AS max_temperature FROM readings
          GROUP BY ALL)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY max_temperature DESC, sensor_id)::INT AS place,
       sensor_id, max_temperature
FROM peaks QUALIFY place <= 3"""


def hottest_sensors_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sensors by peak temperature in each minute."""
    measures = {"max_temperature": highest("temperature")}
    peaks = aggregate_windows(
        load_readings(spark, data_dir), ["sensor_id"], Windows.tumbling(60), measures
    )
    hottest = top_n_per_group(
        peaks, ["window_start"], [desc("max_temperature"), asc("sensor_id")], 3
    )
    return hottest.select("window_start", "place", "sensor_id", "max_temperature")


def approx_temperature_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Estimate hourly p50, p95 and p99 across all sensors, with a relative rank error of at most ``1 / accuracy``."""
    percentiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    hourly_groups = (
        Windows.tumbling(3600)
        .assign(load_readings(spark, data_dir))
        .groupBy("window_start")
    )
    estimates = hourly_groups.agg(
        F.count("*").alias("n_readings"),
        percentile_approx("temperature", list(percentiles.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantile_columns = (
        col("quantiles")[index].alias(name) for index, name in enumerate(percentiles)
    )
    return estimates.select("window_start", "n_readings", *quantile_columns)
