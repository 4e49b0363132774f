"""Row-level queries built from column expressions or user-defined functions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from emberline.functions import text
from emberline.functions.times import infer_epoch_unit, to_event_time
from emberline.jobs.aggregates import route_readings
from emberline.operators.user_code import (
    Record,
    TaskMapper,
    apply_mapper,
    apply_stages,
    map_stage,
    flat_map_stage,
    filter_stage,
)
from emberline.plans.common import READINGS_SQL, load_readings
from emberline.sources.tables import SENSOR_READINGS
from emberline.streaming.replay import replay

SUFFIXED_IDS_SQL = (
    "SELECT seq, sensor_id || '_suffix' AS suffixed_id FROM sensor_readings"
)


def append_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a suffix to each row's sensor ID."""
    suffixed_id = text.append_suffix(col("sensor_id"), "_suffix")
    return SENSOR_READINGS.load(spark, data_dir).select(
        "seq", suffixed_id.alias("suffixed_id")
    )


ID_MATCHES_SQL = """
SELECT sensor_id, count(*) AS n_rows, sensor_id = 'sensor_1' AS equals_exactly,
       translate(sensor_id, 'SENOR', 'senor') = 'sensor1' AS equals_ignoring_case,
       regexp_full_match(sensor_id, 'sensor[0-9]+') AS matches_pattern
FROM sensor_readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id"""


def match_sensor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each sensor ID for an exact, case-insensitive and regex match to detect misspellings."""
    sensor_id = col("sensor_id")
    readings_df = SENSOR_READINGS.load(spark, data_dir).where(sensor_id.isNotNull())
    id_counts_df = readings_df.groupBy(sensor_id).agg(count("*").alias("n_rows"))
    return id_counts_df.withColumns(
        {
            "equals_exactly": sensor_id == "sensor_1",
            "equals_ignoring_case": text.equals_ignoring_ascii_case(
                sensor_id, "sensor1"
            ),
            "matches_pattern": text.is_full_match(sensor_id, "sensor[0-9]+"),
        }
    )


EVENT_TIMES_SQL = """
SELECT seq,
       CASE WHEN ts BETWEEN 0 AND 9999999999 THEN 'seconds'
            WHEN ts BETWEEN 0 AND 9999999999999 THEN 'milliseconds' END AS unit,
       CASE unit WHEN 'seconds' THEN make_timestamptz(ts * 1000000) WHEN 'milliseconds' THEN make_timestamptz(ts * 1000)
       END AS event_time
FROM sensor_readings"""


def epoch_to_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a mix of epoch seconds and milliseconds to event timestamps."""
    readings_df = SENSOR_READINGS.load(spark, data_dir).withColumn(
        "unit", infer_epoch_unit(col("ts"))
    )
    return readings_df.select(
        "seq", "unit", to_event_time(col("ts"), col("unit")).alias("event_time")
    )


ROUTED_READINGS_SQL = f"""WITH {READINGS_SQL}
SELECT unnest([if(temperature > 30, 'high', 'low'), 'all']) AS output_name, seq, sensor_id, ts, temperature
FROM readings"""


def route_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route readings to the ``high``, ``low`` and ``all`` outputs."""
    return replay(spark, route_readings, SENSOR_READINGS.location(data_dir)).read(
        "routes"
    )


EXCEEDED_LIMITS_SQL = f"""WITH {READINGS_SQL}
SELECT seq, exceeded_limit, sensor_id, temperature * 1.8 + 32 AS fahrenheit
FROM (SELECT *, unnest([30, 40, 50]) AS exceeded_limit FROM readings) WHERE temperature > exceeded_limit"""


def user_row_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the limits each high reading exceeds, using plain Python filter, flat-map and map functions."""

    def is_high(reading: Record) -> bool:
        return reading["temperature"] > 30

    def explode_exceeded_limits(reading: Record) -> Iterator[Record]:
        return (
            {**reading, "exceeded_limit": limit}
            for limit in (30, 40, 50)
            if reading["temperature"] > limit
        )

    def with_fahrenheit(reading: Record) -> Record:
        return {**reading, "fahrenheit": reading["temperature"] * 1.8 + 32}

    return apply_stages(
        load_readings(spark, data_dir).select("seq", "sensor_id", "temperature"),
        "seq bigint, exceeded_limit int, sensor_id string, fahrenheit double",
        filter_stage(is_high),
        flat_map_stage(explode_exceeded_limits),
        map_stage(with_fahrenheit),
    )


NARROWED_TIMES_SQL = """
SELECT seq, (xor(ts & 4294967295, 2147483648) - 2147483648)::INT AS narrow_ts FROM sensor_readings"""


class TimeNarrower(TaskMapper):
    """Truncates timestamps to their low 32 bits for consumers that only support 32-bit integers."""

    def set_up(self, task_index: int) -> None:
        self.schema = pa.schema({"seq": pa.int64(), "narrow_ts": pa.int32()})

    def map(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            [batch.column("seq"), batch.column("ts").cast(pa.int32(), safe=False)],
            schema=self.schema,
        )


def lifecycle_map_narrow_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast each timestamp to 32 bits using a mapper with per-task lifecycle hooks."""
    return apply_mapper(
        SENSOR_READINGS.load(spark, data_dir).select("seq", "ts"),
        "seq bigint, narrow_ts int",
        TimeNarrower(),
    )
