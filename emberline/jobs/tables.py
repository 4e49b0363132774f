"""Jobs that register readings as tables and query them with user-supplied SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.jobs.inputs import (
    REJECTED,
    DeliveryOrder,
    create_append_tables,
    clear_valid_line_text,
    line_job,
    quarantine_malformed,
    stream_readings,
)
from emberline.operators.readings import parse_lines, valid_readings
from emberline.operators.routing import temperature_band
from emberline.sinks.tables import AppendTable, UpsertTable
from emberline.sources.tables import (
    SENSOR_LINES,
    SENSOR_READINGS,
    STORE_ENTRIES,
    TOPIC_MESSAGES,
)
from emberline.sources.text import parse_with_schema, register_csv_table, stream_text
from emberline.sources.topics import decode_topic_lines
from emberline.streaming.job import StreamJob, build_sink_job
from emberline.streaming.micro_batch import MicroBatch, build_step_job


def stream_csv_table(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    table: str = "csv_readings",
    line_end: str | None = None,
) -> StreamJob:
    """Register headerless CSV files as a table, and append its valid rows to ``rows`` as new files arrive."""

    def step(batch: MicroBatch) -> None:
        batch.emit("rows", quarantine_malformed(batch, batch.rows))

    register_csv_table(spark, table, source, line_end)
    return build_step_job(
        clear_valid_line_text(spark.table(table)),
        step,
        create_append_tables(spark, output, "rows", REJECTED),
        checkpoint,
        holds_back=False,
    )


def stream_declared_csv(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    table: str,
    schema: str,
) -> StreamJob:
    """Register headerless CSV files as a table with the given schema, and append conforming rows to ``rows``.

    The schema supports string, bigint and double columns, with required columns marked NOT NULL. Non-empty lines that
    fail validation go to ``rejected``; the registered table exposes their error in ``_fault`` and raw text in ``_line``.
    """
    parsed = parse_with_schema(stream_text(spark, source), schema)
    parsed.selectExpr(
        "row.*", "fault AS _fault", "nvl2(fault, line, NULL) AS _line"
    ).createOrReplaceTempView(table)

    def step(batch: MicroBatch) -> None:
        batch_df = batch.cache(batch.rows)
        batch.emit("rows", batch_df.where("_fault IS NULL").drop("_fault", "_line"))
        batch.emit(
            REJECTED,
            batch_df.where("_fault IS NOT NULL").selectExpr(
                "_fault AS status", "_line AS line"
            ),
        )

    return build_step_job(
        spark.table(table),
        step,
        create_append_tables(spark, output, "rows", REJECTED),
        checkpoint,
        holds_back=False,
    )


def select_and_filter(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    select: str,
    where: str = "true",
) -> StreamJob:
    """Project readings with the comma-separated ``select`` expressions, filter by ``where`` and append to ``rows``.

    The filter can reference both the selected aliases and the original reading columns.
    """

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        batch.emit(
            "rows",
            readings.selectExpr(f"struct({select}) AS selected")
            .select("selected.*")
            .where(where),
        )

    return line_job(
        spark,
        source,
        output,
        checkpoint,
        step,
        create_append_tables(spark, output, "rows"),
        order=DeliveryOrder.ANY,
    )


def query_readings(readings: DataFrame, sql: str) -> DataFrame:
    """Run SQL against the batch or streaming views ``readings`` and ``banded_readings``, which adds ``band``."""
    spark = readings.sparkSession
    readings.createOrReplaceTempView("readings")
    spark.table("readings").withColumn(
        "band", temperature_band(col("temperature"))
    ).createOrReplaceTempView("banded_readings")
    return spark.sql(sql)


def sql_on_table(
    spark: SparkSession, source: str, output: str, *, sql: str
) -> DataFrame:
    """Run SQL over stored ``readings`` or ``banded_readings``, and write the result to a new directory."""
    result = query_readings(valid_readings(SENSOR_READINGS.read(spark, source)), sql)
    result.write.parquet(output)
    return spark.read.schema(result.schema).parquet(output)


def sql_on_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    sql: str,
    keys: Sequence[str] = (),
) -> StreamJob:
    """Run SQL over streaming ``readings`` or ``banded_readings``, and write the output to ``result``.

    Aggregate queries must specify the ``keys`` to upsert on. Without ``keys``, results are appended.
    """
    result = query_readings(stream_readings(spark, source, any_order=True), sql)
    if keys:
        return build_sink_job(
            result,
            "result",
            UpsertTable(spark, f"{output}/result", keys),
            checkpoint,
            mode="update",
        )
    return build_sink_job(
        result, "result", AppendTable(spark, f"{output}/result"), checkpoint
    )


def sql_on_catalog(
    spark: SparkSession,
    lines: str,
    messages: str,
    store: str,
    output: str,
    *,
    sql: str,
    database: str = "fleet",
    topic: str = "sensor",
) -> DataFrame:
    """Register stored lines, messages and store entries in a new database, run SQL on them and save the result.

    The query can reference the tables ``lines``, ``messages`` and ``store``, and the views ``file_readings`` and
    ``queue_readings``, which parse the first two. Its output is saved as the table ``result`` in a new directory.
    """
    spark.sql(
        "CREATE DATABASE IDENTIFIER(:name) LOCATION :output",
        {"name": database, "output": output},
    )
    for name, table, location in (
        ("lines", SENSOR_LINES, lines),
        ("messages", TOPIC_MESSAGES, messages),
        ("store", STORE_ENTRIES, store),
    ):
        table.register(spark, f"{database}.{name}", location)
    topic_lines = decode_topic_lines(spark.table(f"{database}.messages"), topic)
    for name, readings in (
        (
            "file_readings",
            parse_lines(spark.table(f"{database}.lines"), on_malformed="drop").drop(
                "line", "status"
            ),
        ),
        (
            "queue_readings",
            parse_lines(topic_lines, on_malformed="drop")
            .drop("line", "status")
            .distinct(),
        ),
    ):
        readings.createOrReplaceTempView(name)

    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        spark.sql(sql).write.saveAsTable(f"{database}.result")
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
    return spark.table(f"{database}.result")
