"""Jobs that ingest text lines, topic messages and typed readings into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    min_by,
    timestamp_seconds,
    when,
    xxhash64,
)

from emberline.functions.numbers import is_cast_shortest, floor_to, shortest_text
from emberline.jobs.inputs import (
    REJECTED,
    SENSOR_KEYS,
    create_append_tables,
    line_job,
    reading_job,
)
from emberline.operators.joins import semi_join_null_safe
from emberline.operators.measures import last, summarize
from emberline.operators.readings import OK, READING_FIELDS, parse_lines, valid_readings
from emberline.operators.routing import union_feeds
from emberline.sinks.hash_store import open_hash_store
from emberline.sinks.tables import AppendTable, Sink
from emberline.sources.generator import (
    RANDOM_WALK_MEASURES,
    stream_ticks,
    with_random_steps,
)
from emberline.sources.tables import SENSOR_LINES, SENSOR_READINGS, TOPIC_MESSAGES
from emberline.sources.topics import is_kafka, stream_topic, decode_topic_lines
from emberline.storage import Location
from emberline.streaming.deduplication import deduplicate_messages, skip_archived
from emberline.streaming.job import StreamJob, build_sink_job
from emberline.streaming.micro_batch import MicroBatch, build_step_job
from emberline.streaming.numbering import number_text, stream_text_with_file_metadata
from emberline.streaming.rolling import with_rolling_aggregates

SECONDS_PER_HOUR = 3600


def collect_lines(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    number: str = "seq",
    line_end: str | None = None,
) -> StreamJob:
    """Ingest plain text files into ``lines`` with sequence numbers and timestamps, as a source for other jobs.

    The column named by ``number`` starts at 1 and is ordered by file (oldest first, then by name) and line position.
    """

    def step(batch: MicroBatch) -> None:
        batch.emit(
            "lines",
            number_text(batch).select(col("seq").alias(number), "line", "received_at"),
        )

    lines = stream_text_with_file_metadata(spark, source, line_end)
    return build_step_job(
        lines,
        step,
        create_append_tables(spark, output, "lines"),
        checkpoint,
        holds_back=False,
    )


def generate_readings(
    spark: SparkSession,
    output: str,
    checkpoint: str,
    *,
    start_ts: int,
    n_sensors: int = 10,
    ticks_per_batch: int = 1,
    seed: int = 0,
) -> StreamJob:
    """Continuously append synthetic ``readings`` for load tests, one per sensor per second starting at ``start_ts``."""

    def step(batch: MicroBatch) -> None:
        walks = with_rolling_aggregates(
            batch,
            "temperatures",
            batch.rows,
            SENSOR_KEYS,
            ["tick"],
            RANDOM_WALK_MEASURES,
        )
        walks = walks.withColumn("ts", col("tick") + start_ts)
        batch.emit(
            "readings",
            walks.select(
                "seq", *READING_FIELDS, timestamp_seconds("ts").alias("received_at")
            ),
        )

    random_steps = with_random_steps(
        stream_ticks(spark, n_sensors, ticks_per_batch), seed
    )
    return build_step_job(
        random_steps,
        step,
        create_append_tables(spark, output, "readings"),
        checkpoint,
        holds_back=False,
    )


def validate_lines(
    spark: SparkSession, source: str, output: str, *, on_malformed: str = "flag"
) -> DataFrame:
    """Parse stored lines into ``verdict=accepted``, and keep malformed ones verbatim in ``verdict=quarantined``.

    ``on_malformed`` may instead ``drop`` them or ``fail`` the job. Returns the rows of both folders.
    """
    parsed = parse_lines(
        SENSOR_LINES.read(spark, source), trim=True, on_malformed=on_malformed
    )
    is_valid = col("status") == OK
    validated = parsed.withColumns(
        {
            "line": when(~is_valid, col("line")),
            "verdict": when(is_valid, "accepted").otherwise("quarantined"),
        }
    )
    validated.write.partitionBy("verdict").parquet(output)
    return spark.read.schema(validated.schema).parquet(output)


def ingest_topic(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    topic: str = "sensor",
    start: str = "latest",
) -> StreamJob:
    """Ingest a topic's deduplicated messages into ``readings``, and quarantine malformed payloads in ``rejected``.

    Depending on ``start``, a new job begins at the ``earliest`` message or after the ``latest`` existing one.
    """
    messages = stream_topic(spark, source, topic, start, any_order=True)
    start_marker = Location(spark, checkpoint) / "start"
    if not start_marker.exists():
        start_marker.write_text(start)
    if start_marker.read_text() == "latest" and not is_kafka(source):
        archived = decode_topic_lines(TOPIC_MESSAGES.read(spark, source), topic)
        messages = skip_archived(messages, archived, f"{checkpoint}/skipped")
    sinks = create_append_tables(spark, output, "readings", REJECTED)
    is_valid = col("status") == OK
    offset_columns = ("partition_id", "msg_offset")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch_df).persist()
        try:
            sinks["readings"].write(
                parsed.where(is_valid).select(
                    *offset_columns, *READING_FIELDS, "appended_at"
                ),
                batch_id,
            )
            sinks[REJECTED].write(
                parsed.where(~is_valid).select(*offset_columns, "status", "line"),
                batch_id,
            )
        finally:
            parsed.unpersist()

    writer = (
        deduplicate_messages(messages)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    return StreamJob(spark, writer, sinks)


def _read_source_streams(
    spark: SparkSession, lines: str, messages: str, readings: str, topic: str
) -> dict[str, DataFrame]:
    return {
        "text": SENSOR_LINES.stream(spark, lines, any_order=True).select("seq", "line"),
        "topic": deduplicate_messages(
            stream_topic(spark, messages, topic, any_order=True).drop("appended_at")
        ),
        "typed": SENSOR_READINGS.stream(spark, readings, any_order=True).drop(
            "received_at"
        ),
    }


def archive_sources(
    spark: SparkSession,
    lines: str,
    messages: str,
    readings: str,
    output: str,
    checkpoint: str,
    *,
    topic: str = "sensor",
    lines_label: str = "stream2",
    messages_label: str = "stream4",
    readings_label: str = "stream5",
) -> StreamJob:
    """Archive all raw records from the text, topic and typed sources in ``records``, one subdirectory per label."""
    feed = col("feed")
    label = (
        when(feed == "text", lines_label)
        .when(feed == "topic", messages_label)
        .otherwise(readings_label)
    )
    records = union_feeds(
        _read_source_streams(spark, lines, messages, readings, topic), "feed"
    ).select(
        label.alias("label"),
        coalesce("partition_id", lit(0)).alias("partition_id"),
        coalesce("msg_offset", "seq").alias("record_no"),
        col("line").alias("content"),
        *READING_FIELDS,
    )
    return build_sink_job(
        records,
        "records",
        AppendTable(spark, f"{output}/records", label="label"),
        checkpoint,
    )


def merge_reading_feeds(
    spark: SparkSession,
    lines: str,
    messages: str,
    readings: str,
    output: str,
    checkpoint: str,
    *,
    topic: str = "sensor",
) -> StreamJob:
    """Union the readings from the text, topic and typed sources into ``readings``, keeping duplicate readings."""
    feeds = {
        name: (
            valid_readings(df)
            if name == "typed"
            else parse_lines(df, on_malformed="drop")
        )
        for name, df in _read_source_streams(
            spark, lines, messages, readings, topic
        ).items()
    }
    merged = union_feeds(feeds, "feed").select("feed", *READING_FIELDS)
    return build_sink_job(
        merged, "readings", AppendTable(spark, f"{output}/readings"), checkpoint
    )


def drop_resends(
    spark: SparkSession, source: str, output: str, checkpoint: str
) -> StreamJob:
    """Deduplicate on sensor, timestamp and temperature, appending only the first occurrence to ``readings``.

    Duplicates can arrive arbitrarily late, so the output table serves as the state. Its ``hour`` column lets each
    batch skip data from other hours, and a hash prefilter further limits the rows that reach the anti join.
    """
    table = AppendTable(spark, f"{output}/readings")
    reading_hash = xxhash64("sensor_id", "ts")

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        readings = readings.withColumns(
            {"hour": floor_to(col("ts"), SECONDS_PER_HOUR), "_hash": reading_hash}
        )
        original_temperature = min_by("temperature", "seq").alias("_as_sent")
        deduped_df = readings.groupBy(*READING_FIELDS, "hour").agg(
            F.min("seq").alias("seq"), original_temperature
        )
        if table.holds(0):
            hours = readings.agg(collect_set("hour")).first()[0]
            existing_df = (
                table.read()
                .where(col("hour").isin(hours))
                .withColumn("_hash", reading_hash)
            )
            deduped_df = deduped_df.join(
                semi_join_null_safe(existing_df, readings, ["_hash"]),
                list(READING_FIELDS),
                "left_anti",
            )
        new_df = deduped_df.select(
            "seq", "sensor_id", "ts", col("_as_sent").alias("temperature"), "hour"
        )
        batch.emit("readings", new_df.sortWithinPartitions("hour"))

    return reading_job(spark, source, checkpoint, step, {"readings": table})


def publish_latest_temperatures(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    store: str | Sink,
    hash_name: str = "sensor_temp",
) -> StreamJob:
    """Upsert each sensor's latest temperature into a hash in ``store`` (a Redis address, a table path or any sink)."""

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        latest = batch.cache(
            summarize(
                readings, SENSOR_KEYS, {"temperature": last("temperature")}, ["seq"]
            )
        )
        value = col("temperature")
        # Measured values have few digits, so most batches can skip the Python UDF.
        text = (
            shortest_text(value)
            if latest.where(~is_cast_shortest(value)).count()
            else value.cast("string")
        )
        entries = latest.select(lit(hash_name), "sensor_id", text).toDF(
            "hash_name", "field_name", "stored_value"
        )
        batch.emit("store", entries)

    sink = open_hash_store(spark, store) if isinstance(store, str) else store
    return line_job(spark, source, output, checkpoint, step, {"store": sink})
