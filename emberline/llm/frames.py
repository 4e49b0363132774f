"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.functions.arrow import to_record_batch
from emberline.session import FILE_SETTINGS, default_settings
from emberline.storage import materialize, create_scratch_folder, scratch_scope

# A materialized table is never recomputed, so its upstream shuffle files can be cleaned up immediately.
_STAGE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_MAX_PARTITIONS = 1 << 16


def staged(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage, where it survives executor loss, and read it back."""
    with default_settings(df.sparkSession, _STAGE_SETTINGS):
        return materialize(df)


def materialize_step(
    df: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize ``step(df)`` and delete any intermediate tables that the step staged."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'table').path}/rows"
    with scratch_scope(), default_settings(spark, {**FILE_SETTINGS, **_STAGE_SETTINGS}):
        result = step(df)
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(spark: SparkSession, n_groups: int) -> int:
    """Return a partition count of one per group, capped to keep the shuffle manageable."""
    return min(n_groups, max(_MAX_PARTITIONS, get_shuffle_partitions(spark)))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a join key that distinguishes different texts with the same id. As a struct, it also matches null ids."""
    return struct(
        col(id_column).cast("long").alias("doc_id"),
        xxhash64(text_column).alias("digest"),
    )


def utf8_bytes(text_column: str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_column), lit("")).cast("binary")


def nest_columns(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the working ``columns``."""
    return input_df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unnest_columns(nested_df: DataFrame, **columns: Column) -> DataFrame:
    """Restore the original columns from the ``row`` struct and append ``columns``, replacing any of the same name."""
    original_names = [
        name
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in columns
    ]
    return nested_df.select(
        *(col("row")[name].alias(name) for name in original_names),
        *(column.alias(name) for name, column in columns.items()),
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so executors can read it without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_batches([to_record_batch(rows, to_arrow_schema(struct_type))]),
        struct_type,
    )


def with_offsets(
    df: DataFrame, order: Sequence[str], weight_column: str
) -> tuple[DataFrame, int]:
    """Add ``offset``, the exclusive prefix sum of ``weight_column`` sorted by ``order``, and also return the total.

    Each range partition is summed in its own task, and only one number per range is broadcast. Tied rows are ordered
    arbitrarily and are distributed across ranges by their source partition id.
    """
    partitioned_df = df.withColumn("origin", spark_partition_id()).repartitionByRange(
        *order, "origin"
    )
    staged_df = staged(
        partitioned_df.drop("origin").withColumn("range", spark_partition_id())
    )
    range_totals = staged(
        staged_df.groupBy("range").agg(F.sum(weight_column).alias("total"))
    )
    base_offsets = range_totals.select(
        "range",
        (F.sum("total").over(Window.orderBy("range")) - col("total")).alias("base"),
    )
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    result = (
        staged_df.join(broadcast(base_offsets), "range")
        .withColumn(
            "offset",
            col("base")
            + F.sum(weight_column).over(cumulative_window)
            - col(weight_column),
        )
        .drop("range", "base")
    )
    return result, range_totals.agg(F.sum("total")).first()[0] or 0
