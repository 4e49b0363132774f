"""Queries that aggregate each sensor's readings in arrival order."""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.jobs import aggregates as jobs
from emberline.jobs.windows import reduced_windows
from emberline.operators.folds import Reducer, reduce_by_key
from emberline.operators.user_code import Record
from emberline.operators.windows import Windows
from emberline.plans.common import (
    CLOCKED_SQL,
    LINE_READINGS_SQL,
    READINGS_SQL,
    feed_by_arrival,
    feed_by_clock,
    load_readings,
)
from emberline.sinks.tables import UpsertTable
from emberline.sources.tables import SENSOR_LINES, SENSOR_READINGS
from emberline.storage import create_scratch_folder
from emberline.streaming.replay import CrashDrill, replay_feeds, replay

ROUTED_EXTREMES_SQL = f"""WITH {LINE_READINGS_SQL},
updates AS (SELECT seq, sensor_id, max(ts) OVER so_far AS max_ts, min(temperature) OVER so_far AS min_temperature
            FROM readings WINDOW so_far AS (PARTITION BY sensor_id ORDER BY seq))
SELECT *, if(min_temperature > 30, 'high', 'low') AS route,
       if(min_temperature > 30, 'high temperature warning', 'normal') AS message,
       if(min_temperature > 30, min_temperature, NULL) AS warning_temperature
FROM updates"""


def rolling_extremes_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a warning or a normal notice for each reading, based on its sensor's running minimum temperature."""
    return replay(
        spark,
        jobs.route_rolling_extremes,
        feed_by_arrival(SENSOR_LINES, spark, data_dir),
    ).read("notices")


RUNNING_SUMS_SQL = f"""WITH {READINGS_SQL}
SELECT seq, sensor_id, first_value(ts) OVER so_far AS first_ts, sum(temperature) OVER so_far AS running_sum
FROM readings WINDOW so_far AS (PARTITION BY sensor_id ORDER BY seq)"""


def rolling_temperature_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's running sum of temperatures after every reading."""
    return replay(
        spark, jobs.rolling_sums, feed_by_arrival(SENSOR_READINGS, spark, data_dir)
    ).read("sums")


SENSOR_TOTALS_SQL = f"""WITH {READINGS_SQL}
SELECT sensor_id, count(*) AS n_readings, sum(temperature) AS sum_temperature, max(ts) AS max_ts,
       min(temperature) AS min_temperature, arg_max(temperature, seq) AS last_temperature
FROM readings GROUP BY sensor_id"""


def checkpoint_resume_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sensor totals, exercising checkpoint recovery after a clean stop and an injected batch failure."""
    scratch_dir = create_scratch_folder(spark, "drill").path
    feed = feed_by_arrival(SENSOR_READINGS, spark, data_dir)
    totals = UpsertTable(spark, f"{scratch_dir}/totals", ["sensor_id"])
    failing_sink = CrashDrill(totals, batch_id=1)
    build_job = partial(
        jobs.sensor_totals,
        spark,
        feed.location,
        failing_sink,
        f"{scratch_dir}/checkpoint",
    )
    feed.deliver()
    build_job().run()
    if not feed.exhausted:
        feed.deliver()
        with suppress(StreamingQueryException):
            build_job().run()
        if not failing_sink.has_crashed:
            raise RuntimeError("the drill did not reach its planned crash")
        build_job().run()
    replay_feeds(build_job, feed)
    return totals.read()


SENSOR_PROFILES_SQL = f"""WITH {READINGS_SQL}
SELECT sensor_id, list_reverse(arg_max(temperature, seq, 5)) AS last_temperatures,
       count(*) FILTER (temperature > 30) AS n_high, count(*) FILTER (temperature <= 30) AS n_low,
       avg(temperature) AS mean_temperature
FROM readings GROUP BY sensor_id"""


def keyed_state_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's last five temperatures, reading counts by band and mean temperature."""
    return replay(
        spark, jobs.sensor_profiles, feed_by_arrival(SENSOR_READINGS, spark, data_dir)
    ).read("profiles")


NUMBERED_SQL = "numbered AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS number FROM readings)"

EVERY_FIVE_READINGS_SQL = f"""WITH {READINGS_SQL}, {NUMBERED_SQL}
SELECT sensor_id, (number + 4) // 5 AS window_no, max(seq) AS last_seq, max(ts) AS max_ts,
       min(temperature) AS min_temperature
FROM numbered GROUP BY ALL HAVING count(*) = 5"""


def count_tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sensor's readings in tumbling count windows of size 5."""
    job = replay(
        spark,
        jobs.count_window_summaries,
        feed_by_arrival(SENSOR_READINGS, spark, data_dir),
        size=5,
        slide=5,
    )
    return job.read("windows").select(
        "sensor_id", "window_no", "last_seq", "max_ts", "min_temperature"
    )


LAST_TEN_READINGS_SQL = f"""WITH {READINGS_SQL}, {NUMBERED_SQL}
SELECT seq, sensor_id, count(*) OVER recent AS n_readings, min(temperature) OVER recent AS min_temperature,
       avg(temperature) OVER recent AS mean_temperature
FROM numbered WINDOW recent AS (PARTITION BY sensor_id ORDER BY seq ROWS 9 PRECEDING) QUALIFY number % 3 = 0"""


def count_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sensor's readings in sliding count windows of size 10 with a slide of 3."""
    job = replay(
        spark,
        jobs.count_window_summaries,
        feed_by_arrival(SENSOR_READINGS, spark, data_dir),
        size=10,
        slide=3,
    )
    return job.read("windows").select(
        col("last_seq").alias("seq"),
        "sensor_id",
        "n_readings",
        "min_temperature",
        "mean_temperature",
    )


SMOOTHING = Reducer(lambda acc, temperature: 0.9 * acc + 0.1 * temperature)

SMOOTHING_SQL = """count(*) AS n_readings,
    list_reduce(list(temperature ORDER BY seq), lambda r, t: 0.9 * r + 0.1 * t) AS smoothed"""

SMOOTHED_PER_SENSOR_SQL = f"WITH {READINGS_SQL} SELECT sensor_id, {SMOOTHING_SQL} FROM readings GROUP BY sensor_id"


def user_fold_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's exponentially smoothed temperature with a user-defined Python reducer."""
    smoothed = reduce_by_key(
        load_readings(spark, data_dir), ["sensor_id"], ["seq"], "temperature", SMOOTHING
    )
    return smoothed.withColumnsRenamed({"n_rows": "n_readings", "reduced": "smoothed"})


SMOOTHED_PER_MINUTE_SQL = f"""WITH {READINGS_SQL}
SELECT sensor_id, ts // 60 * 60 AS window_start, {SMOOTHING_SQL} FROM readings GROUP BY sensor_id, window_start"""


def user_fold_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially smoothed temperature per sensor and one-minute tumbling event-time window."""
    windowed = Windows.tumbling(60).assign(load_readings(spark, data_dir))
    smoothed = reduce_by_key(
        windowed, ["sensor_id", "window_start"], ["seq"], "temperature", SMOOTHING
    )
    return smoothed.withColumnsRenamed({"n_rows": "n_readings", "reduced": "smoothed"})


SMOOTHED_AS_PUBLISHED_SQL = f"""WITH {READINGS_SQL}, {CLOCKED_SQL},
minutes AS (SELECT sensor_id, ts // 60 * 60 AS minute, {SMOOTHING_SQL} FROM clocked
            WHERE clock IS NULL OR clock - 20 < minute + 60 GROUP BY sensor_id, minute)
SELECT sensor_id, minute AS window_start, smoothed FROM minutes"""


def user_fold_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing per sensor and one-minute window to a stream with a 20-second watermark delay."""
    job = replay(
        spark,
        reduced_windows,
        feed_by_arrival(SENSOR_READINGS, spark, data_dir),
        reducer=SMOOTHING,
        size=60,
    )
    return job.read("windows").withColumnRenamed("reduced", "smoothed")


REDUCED_RECORDS_SQL = f"""WITH {LINE_READINGS_SQL}
SELECT seq, sensor_id, max(ts) OVER so_far AS ts, min(temperature) OVER so_far AS temperature
FROM readings WINDOW so_far AS (PARTITION BY sensor_id ORDER BY seq)"""


def rolling_user_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor's running max timestamp and min temperature after each line, using a Python record reducer."""

    def merge_extremes(acc: Record, record: Record) -> Record:
        return {
            "ts": max(acc["ts"], record["ts"]),
            "temperature": min(acc["temperature"], record["temperature"]),
        }

    feed = feed_by_arrival(SENSOR_LINES, spark, data_dir)
    reducer = Reducer(merge_extremes, associative=True)
    return replay(spark, jobs.reduce_readings, feed, reducer=reducer).read("results")


BAND_CHANGES_SQL = f"""WITH {READINGS_SQL},
banded AS (SELECT *, lag(band) OVER (PARTITION BY sensor_id ORDER BY seq) AS old_band
           FROM (SELECT seq, sensor_id, if(temperature > 30, 'high', 'low') AS band FROM readings))
SELECT *, (sum(delta) OVER (PARTITION BY band ORDER BY seq))::BIGINT AS n_sensors
FROM (SELECT seq, band, sensor_id, 1 AS delta FROM banded WHERE old_band IS DISTINCT FROM band
      UNION ALL SELECT seq, old_band, sensor_id, -1 FROM banded WHERE old_band <> band)"""


def band_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of sensor counts in the high and low temperature bands, including retractions."""
    return replay(
        spark, jobs.band_counts, feed_by_arrival(SENSOR_READINGS, spark, data_dir)
    ).read("changes")


SNAPSHOTS_SQL = f"""WITH {LINE_READINGS_SQL},
offers AS (SELECT *, epoch_us(received_at) // 5000000 * 5 + unnest(range(5, 65, 5)) AS tick FROM readings)
SELECT sensor_id, tick, seq, temperature, tick * 1000000 - epoch_us(received_at) > 5000000 AS held FROM offers
QUALIFY row_number() OVER (PARTITION BY sensor_id, tick ORDER BY received_at DESC, seq DESC) = 1"""


def clocked_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each sensor's latest temperature every 5 seconds of ingestion time, until it is a minute old."""
    feed = feed_by_clock(SENSOR_LINES, spark, data_dir)
    return replay(spark, jobs.clocked_snapshots, feed, clock_column="received_at").read(
        "snapshots"
    )
