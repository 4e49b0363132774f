"""Queries that analyze late and out-of-order readings and compare watermark settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.jobs.repair import merge_late_readings, publish_windows
from emberline.jobs.summaries import ingestion_lag
from emberline.operators.watermarks import (
    estimate_watermark_delays,
    classify_lateness,
    sweep_delays,
    with_disorder,
    with_watermark,
)
from emberline.operators.windows import Windows
from emberline.plans.common import (
    CLOCKED_SQL,
    COUNTED_EXTREMES_SQL,
    READINGS_SQL,
    load_readings,
)
from emberline.sources.tables import SENSOR_READINGS
from emberline.storage import create_scratch_folder
from emberline.streaming.replay import replay

LATENESS_SQL = f"""WITH {READINGS_SQL}, {CLOCKED_SQL}
SELECT seq, sensor_id, window_start, clock - 20 AS watermark,
       CASE WHEN watermark >= window_start + 6 THEN 'late' WHEN watermark >= window_start + 5 THEN 'refire'
            ELSE 'on_time' END AS status
FROM clocked"""


def bounded_watermark_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored reading as on time, within the grace period or late for its 5-second window."""
    windows = Windows.tumbling(5)
    windowed_df = windows.assign(
        with_watermark(load_readings(spark, data_dir), delay=20)
    )
    return windowed_df.select(
        "seq",
        "sensor_id",
        "window_start",
        "watermark",
        classify_lateness(windows.end, grace=1).alias("status"),
    )


ORDER_VIOLATIONS_SQL = f"""WITH {READINGS_SQL}, {CLOCKED_SQL}
SELECT seq, sensor_id, ts, clock * 1000 - 1 AS watermark_ms, clock - ts AS behind_seconds FROM clocked
WHERE ts < clock"""


def ascending_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings behind the ascending-timestamp watermark (the maximum event time so far minus 1 ms)."""
    lag_seconds = col("disorder")
    violations_df = with_disorder(load_readings(spark, data_dir)).where(lag_seconds > 0)
    watermark_ms = (col("ts") + lag_seconds) * 1000 - 1
    return violations_df.select(
        "seq",
        "sensor_id",
        "ts",
        watermark_ms.alias("watermark_ms"),
        lag_seconds.alias("behind_seconds"),
    )


DELAY_SWEEP_SQL = f"""WITH {READINGS_SQL}, {CLOCKED_SQL},
settings AS (SELECT * FROM unnest([1, 3, 4, 20]) AS delays(delay_seconds), unnest([0, 1, 60]) AS graces(grace_seconds)),
windows AS (
    SELECT delay_seconds, grace_seconds, count(*) AS n,
           count(*) FILTER (clock - delay_seconds >= window_start + 5) AS n_closed,
           count(*) FILTER (clock - delay_seconds >= window_start + 5 + grace_seconds) AS n_expired
    FROM clocked, settings GROUP BY delay_seconds, grace_seconds, sensor_id, window_start)
SELECT delay_seconds, grace_seconds, coalesce(sum(n - n_closed), 0)::BIGINT AS n_on_time,
       coalesce(sum(n_closed - n_expired), 0)::BIGINT AS n_refire, coalesce(sum(n_expired), 0)::BIGINT AS n_late,
       count(*) FILTER (n_expired = n) AS n_windows_lost
FROM settings LEFT JOIN windows USING (delay_seconds, grace_seconds) GROUP BY ALL"""


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and entire windows that each of 12 delay and grace period combinations would drop."""
    return sweep_delays(
        load_readings(spark, data_dir), delays=(1, 3, 4, 20), graces=(0, 1, 60), size=5
    )


def approx_watermark_delay_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the watermark delays needed to cover 50, 90, 95 and 99 percent of the readings."""
    estimates_df = estimate_watermark_delays(
        load_readings(spark, data_dir), (50, 90, 95, 99)
    )
    return estimates_df.select(
        "coverage_percent",
        col("n_rows").alias("n_readings"),
        "max_disorder",
        "delay_seconds",
    )


INGESTION_LAG_SQL = f"""WITH {READINGS_SQL},
stamped AS (SELECT ts, epoch_us(received_at) // 1000000 AS ingested FROM readings)
SELECT ingested // 60 * 60 AS minute_start, count(*) AS n_readings, min(ingested - ts) AS min_lag,
       max(ingested - ts) AS max_lag,
       count(*) FILTER (ingested // 5 <> ts // 5) AS n_shifted
FROM stamped GROUP BY ALL"""


def ingestion_time_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between event time and ingestion time for each minute."""
    source = SENSOR_READINGS.location(data_dir)
    return replay(spark, ingestion_lag, source, clock_column="received_at").read(
        "summaries"
    )


REPAIRED_WINDOWS_SQL = f"""WITH {READINGS_SQL}, {CLOCKED_SQL}
SELECT sensor_id, window_start, {COUNTED_EXTREMES_SQL}, count(*) FILTER (clock - 20 >= window_start + 6) AS n_late,
       CASE n_late WHEN 0 THEN 'unchanged' WHEN n_readings THEN 'inserted' ELSE 'updated' END AS outcome
FROM clocked GROUP BY sensor_id, window_start"""


def late_data_repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the window table, merge in the late readings and return the result."""
    output_path = create_scratch_folder(spark, "repair").path
    publish_windows(spark, SENSOR_READINGS.location(data_dir), output_path)
    return merge_late_readings(spark, output_path)
