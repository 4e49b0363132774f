"""Batch jobs that publish window aggregates without late readings and backfill those readings afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from emberline.jobs.inputs import SENSOR_KEYS
from emberline.jobs.windows import SENSOR_WINDOW_KEYS
from emberline.operators.measures import COUNTED_EXTREMES, count, highest, merge, seed
from emberline.operators.readings import READING_FIELDS, valid_readings
from emberline.operators.watermarks import with_watermark
from emberline.operators.windows import Windows, aggregate_windows
from emberline.sinks.tables import AppendTable, UpsertTable
from emberline.sources.tables import SENSOR_READINGS
from emberline.streaming.windows import accepted, get_late_rows


def publish_windows(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: int = 5,
    delay: int = 20,
    grace: int = 1,
) -> None:
    """Aggregate stored readings into ``windows`` as a streaming job would, and write late readings to ``late``."""
    windows = Windows.tumbling(size)
    watermarked = with_watermark(
        valid_readings(SENSOR_READINGS.read(spark, source)).select(
            "seq", *READING_FIELDS
        ),
        delay,
    )
    aggregates = aggregate_windows(
        accepted(watermarked, windows, grace), SENSOR_KEYS, windows, COUNTED_EXTREMES
    )
    late_column_defaults = {
        "n_late": lit(0).cast("bigint"),
        "last_late_seq": lit(None).cast("bigint"),
    }
    _window_table(spark, output).write(aggregates.withColumns(late_column_defaults), 0)
    AppendTable(spark, f"{output}/late").write(
        get_late_rows(watermarked, windows, grace), 0
    )


def merge_late_readings(
    spark: SparkSession, output: str, *, size: int = 5
) -> DataFrame:
    """Merge the stored ``late`` readings into the ``windows`` table, and return all windows with their ``outcome``.

    The table tracks a high-water mark of merged late readings, and each merge commits atomically. Since late readings
    come in arrival order, the merge is idempotent and can be rerun after more arrive without double counting.
    """
    table = _window_table(spark, output)
    last_merged_seq = table.versions().agg(F.max("last_late_seq")).first()[0]
    unmerged = Windows.tumbling(size).assign(
        AppendTable(spark, f"{output}/late").read()
    )
    if last_merged_seq is not None:
        unmerged = unmerged.where(col("seq") > last_merged_seq)

    measures = {**COUNTED_EXTREMES, "n_late": count(), "last_late_seq": highest("seq")}
    partial_aggregates = seed(unmerged, measures).select(*SENSOR_WINDOW_KEYS, *measures)
    merged = merge(
        partial_aggregates.unionByName(table.read(keys_of=partial_aggregates)),
        SENSOR_WINDOW_KEYS,
        measures,
    )
    table.write(merged, table.next_batch_id())

    n_late = col("n_late")
    outcome = (
        when(n_late == 0, "unchanged")
        .when(n_late == col("n_readings"), "inserted")
        .otherwise("updated")
    )
    return table.read().drop("last_late_seq").withColumn("outcome", outcome)


def _window_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, f"{output}/windows", SENSOR_WINDOW_KEYS)
