"""Queries that ingest, validate and store the sensor feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs import ingest as jobs
from emberline.operators.offsets import audit_offsets
from emberline.plans.common import (
    LINE_READINGS_SQL,
    READINGS_SQL,
    SENSOR_MESSAGES_SQL,
    feed_by_arrival,
    feed_by_clock,
    build_parse_sql,
)
from emberline.sinks.hash_store import TableHashStore
from emberline.sources.tables import (
    SENSOR_LINES,
    SENSOR_READINGS,
    STORE_ENTRIES,
    TOPIC_MESSAGES,
)
from emberline.storage import create_scratch_folder
from emberline.streaming.replay import replay


def _get_feed_locations(data_dir: str) -> list[str]:
    return [
        table.location(data_dir)
        for table in (SENSOR_LINES, TOPIC_MESSAGES, SENSOR_READINGS)
    ]


LABELLED_RECORDS_SQL = f"""WITH {SENSOR_MESSAGES_SQL}
SELECT 'stream2' AS label, 0::BIGINT AS partition_id, seq AS record_no, line AS content,
       NULL AS sensor_id, NULL AS ts, NULL AS temperature FROM sensor_lines
UNION ALL SELECT 'stream4', partition_id, msg_offset, line, NULL, NULL, NULL FROM messages
UNION ALL SELECT 'stream5', 0, seq, NULL, sensor_id, ts, temperature FROM sensor_readings"""


def multi_source_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all records from the line feed, the sensor topic and the typed source, labelled by source."""
    return replay(spark, jobs.archive_sources, *_get_feed_locations(data_dir)).read(
        "records"
    )


ALL_FEEDS_READINGS_SQL = f"""WITH {READINGS_SQL}, {SENSOR_MESSAGES_SQL}
SELECT 'typed' AS feed, sensor_id, ts, temperature FROM readings
UNION ALL SELECT 'text', sensor_id, ts, temperature FROM ({build_parse_sql("sensor_lines")})
UNION ALL SELECT 'topic', sensor_id, ts, temperature FROM ({build_parse_sql("messages")})"""


def union_reading_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the readings from all three feeds into one stream, keeping duplicates."""
    return replay(spark, jobs.merge_reading_feeds, *_get_feed_locations(data_dir)).read(
        "readings"
    )


TOPIC_READINGS_SQL = f"""WITH {SENSOR_MESSAGES_SQL}
SELECT partition_id, msg_offset, sensor_id, ts, temperature, appended_at FROM ({build_parse_sql("messages")})"""


def topic_reading_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each reading from the sensor topic exactly once across consumer restarts."""
    feed = feed_by_clock(TOPIC_MESSAGES, spark, data_dir, "appended_at")
    return replay(spark, jobs.ingest_topic, feed, start="earliest").read("readings")


OFFSET_AUDIT_SQL = """WITH offsets AS (
    SELECT topic, partition_id, msg_offset, count(*) AS n,
           msg_offset - lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS step
    FROM topic_messages GROUP BY topic, partition_id, msg_offset)
SELECT topic, partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS n_messages,
       sum(n - 1)::BIGINT AS n_redelivered, count(*) FILTER (step > 1) AS n_gaps,
       coalesce(sum(step - 1), 0)::BIGINT AS n_missing
FROM offsets GROUP BY ALL"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset ranges, redeliveries and gaps per topic partition."""
    return audit_offsets(
        TOPIC_MESSAGES.load(spark, data_dir), ["topic", "partition_id"]
    )


LINE_STATUS_SQL = rf"""WITH good AS ({build_parse_sql("sensor_lines", trim=True)})
SELECT seq,
       CASE WHEN good.ts IS NOT NULL THEN 'ok'
            WHEN NOT regexp_matches(line, ',[^,]*,') THEN 'too_few_fields'
            WHEN regexp_matches(line, '^[\x00-\x20]*,') THEN 'empty_id'
            WHEN NOT regexp_matches(line, '^[^,]*,[\x00-\x20]*[0-9]{{1,10}}[\x00-\x20]*,') THEN 'bad_ts'
            ELSE 'bad_temperature' END AS status,
       sensor_id, ts, temperature
FROM sensor_lines LEFT JOIN good USING (seq) WHERE line <> ''"""


def validate_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each non-empty line and return its typed reading or the reason it was quarantined."""
    validated = jobs.validate_lines(
        spark,
        SENSOR_LINES.location(data_dir),
        f"{create_scratch_folder(spark, 'lines').path}/judged",
    )
    return validated.select("seq", "status", "sensor_id", "ts", "temperature")


DEDUPLICATED_READINGS_SQL = f"WITH {READINGS_SQL} SELECT min(seq) AS seq, sensor_id, ts, temperature FROM readings GROUP BY ALL"


def resend_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the typed readings, keeping the first occurrence of any that a sensor resent."""
    feed = feed_by_arrival(SENSOR_READINGS, spark, data_dir)
    return replay(spark, jobs.drop_resends, feed).read("readings").drop("hour")


# Only valid for temperatures that are formatted without scientific notation.
UPDATED_STORE_SQL = f"""WITH {LINE_READINGS_SQL},
latest AS (SELECT 'sensor_temp' AS hash_name, sensor_id AS field_name,
                  arg_max(temperature, seq)::VARCHAR AS stored_value
           FROM readings GROUP BY sensor_id)
SELECT hash_name, field_name, coalesce(latest.stored_value, store_entries.stored_value) AS stored_value
FROM latest FULL JOIN store_entries USING (hash_name, field_name)"""


def latest_temperature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each sensor's latest temperature into a table-backed hash store and return the store's contents."""
    store = TableHashStore(spark, create_scratch_folder(spark, "store").path)
    store.write(STORE_ENTRIES.load(spark, data_dir), batch_id=0)
    replay(
        spark,
        jobs.publish_latest_temperatures,
        feed_by_arrival(SENSOR_LINES, spark, data_dir),
        store=store,
    )
    return store.read()
