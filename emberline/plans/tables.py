"""Queries that use named tables and Spark SQL."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs import tables as jobs
from emberline.plans.common import (
    LINE_END,
    LINE_READINGS_SQL,
    READINGS_SQL,
    SENSOR_MESSAGES_SQL,
    as_text_files,
    load_readings,
    build_parse_sql,
)
from emberline.sources.tables import (
    SENSOR_LINES,
    SENSOR_READINGS,
    STORE_ENTRIES,
    TOPIC_MESSAGES,
)
from emberline.storage import create_scratch_folder
from emberline.streaming.replay import replay

CSV_ROWS_SQL = (
    f"WITH {LINE_READINGS_SQL} SELECT sensor_id, ts, temperature FROM readings"
)


def csv_table_append_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a table backed by headerless CSV files as an append-only stream."""
    with as_text_files(SENSOR_LINES, spark, data_dir) as files:
        return replay(spark, jobs.stream_csv_table, files, line_end=LINE_END).read(
            "rows"
        )


ONE_SENSOR_SQL = f"WITH {LINE_READINGS_SQL} SELECT sensor_id, temperature FROM readings WHERE sensor_id = 'sensor_1'"


def table_select_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one sensor's temperatures from the stream of raw lines using SQL expression strings."""
    source = SENSOR_LINES.location(data_dir)
    expressions = {
        "select": "sensor_id, temperature",
        "where": "sensor_id = 'sensor_1'",
    }
    return replay(spark, jobs.select_and_filter, source, **expressions).read("rows")


BAND_SUMMARY = """
SELECT sensor_id, band, count(*) AS n_readings, max(ts) AS max_ts, min(temperature) AS min_temperature,
       avg(temperature) AS mean_temperature
FROM banded_readings GROUP BY sensor_id, band"""

BAND_SUMMARY_SQL = f"""WITH {READINGS_SQL},
banded_readings AS (SELECT *, if(temperature > 30, 'high', 'low') AS band FROM readings) {BAND_SUMMARY}"""


def sql_view_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by sensor and band in streaming SQL, and reconcile the result with a batch run of the same query."""
    source = SENSOR_READINGS.location(data_dir)
    stream_result = replay(
        spark, jobs.sql_on_stream, source, sql=BAND_SUMMARY, keys=["sensor_id", "band"]
    ).read("result")
    batch_result = jobs.query_readings(load_readings(spark, data_dir), BAND_SUMMARY)
    # Exclude means from the comparison: floating-point rounding depends on summation order.
    combined = stream_result.unionByName(batch_result).drop("mean_temperature")
    if not combined.groupBy(*combined.columns).count().where("count <> 2").isEmpty():
        raise RuntimeError("the streaming and the batch summary differ")
    return stream_result


RECONCILIATION = """
WITH heard AS (
    SELECT sensor_id, count_if(in_file) AS n_file, count_if(NOT in_file) AS n_queue, max(ts) AS max_ts
    FROM (SELECT sensor_id, ts, true AS in_file FROM file_readings
          UNION ALL SELECT sensor_id, ts, false FROM queue_readings)
    GROUP BY sensor_id),
stored AS (SELECT field_name AS sensor_id, stored_value FROM store WHERE hash_name = 'sensor_temp')
SELECT sensor_id, coalesce(n_file, 0) AS n_file, coalesce(n_queue, 0) AS n_queue, max_ts, stored_value,
       CASE WHEN max_ts IS NULL THEN 'silent' WHEN stored_value IS NULL THEN 'unstored' ELSE 'known' END AS status
FROM heard FULL JOIN stored USING (sensor_id)"""

RECONCILED_SENSORS_SQL = f"""WITH {LINE_READINGS_SQL}, {SENSOR_MESSAGES_SQL},
files AS (SELECT sensor_id, count(*) AS n, max(ts) AS ts FROM readings GROUP BY ALL),
queue AS (SELECT sensor_id, count(*) AS n, max(ts) AS ts FROM ({build_parse_sql("messages")}) GROUP BY ALL),
store AS (SELECT field_name AS sensor_id, stored_value FROM store_entries WHERE hash_name = 'sensor_temp')
SELECT sensor_id, coalesce(files.n, 0) AS n_file, coalesce(queue.n, 0) AS n_queue,
       greatest(files.ts, queue.ts) AS max_ts, stored_value,
       CASE WHEN max_ts IS NULL THEN 'silent' WHEN stored_value IS NULL THEN 'unstored' ELSE 'known' END AS status
FROM files FULL JOIN queue USING (sensor_id) FULL JOIN store USING (sensor_id)"""


def catalog_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sensor in the files, topic or store as ``silent``, ``unstored`` or ``known`` in one SQL query."""
    sources = (
        table.location(data_dir)
        for table in (SENSOR_LINES, TOPIC_MESSAGES, STORE_ENTRIES)
    )
    output_path = create_scratch_folder(spark, "catalog").path
    database = f"fleet_{uuid.uuid4().hex}"
    return jobs.sql_on_catalog(
        spark, *sources, output_path, sql=RECONCILIATION, database=database
    )
