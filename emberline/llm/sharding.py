"""Hilbert curve sharding, which clusters rows so each shard covers a narrow range of several metadata columns."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    lit,
    octet_length,
    posexplode,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import NumericType, TimestampType

from emberline.llm.frames import (
    nest_columns,
    row_key,
    staged,
    unnest_columns,
    with_offsets,
)


def stored_size(text_column: str = "text") -> Column:
    """Return a text's size in a shard: its UTF-8 byte length (0 for null) plus one separator byte."""
    return coalesce(octet_length(text_column), lit(0)).cast("long") + 1


def hilbert_index(cell: Column, n_dimensions: int, bits: int) -> Column:
    """Compute the Hilbert curve index of ``cell``, an array of coordinates below ``2 ** bits``.

    Uses Skilling's method ("Programming the Hilbert curve", 2004): undo the curve's reflections and swaps from the
    coarsest level down, then decode the interleaved bits as a Gray code.
    """
    steps = array(
        *(
            struct(lit(1 << level).alias("bit"), lit(axis).alias("axis"))
            for level in reversed(range(bits))
            for axis in range(n_dimensions)
        )
    )

    def is_bit_set(point: Column, step: Column) -> Column:
        return get(point, step.axis).bitwiseAND(step.bit) != 0

    def reflect_or_swap(point: Column, step: Column) -> Column:
        low_mask = step.bit - 1
        swap_mask = point[0].bitwiseXOR(get(point, step.axis)).bitwiseAND(low_mask)

        def update_coordinate(value: Column, axis: Column) -> Column:
            reflected = when(axis == 0, low_mask).otherwise(0)
            swapped = when((axis == 0) | (axis == step.axis), swap_mask).otherwise(0)
            return value.bitwiseXOR(
                when(is_bit_set(point, step), reflected).otherwise(swapped)
            )

        return transform(point, update_coordinate)

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return index * 2 + index.bitwiseAND(1).bitwiseXOR(
                is_bit_set(point, step).cast("long")
            )

        return aggregate(steps, lit(0).cast("long"), append_bit)

    return aggregate(steps, cell.cast("array<int>"), reflect_or_swap, decode_gray_code)


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str | Column],
    n_shards: int,
    *,
    balance: Literal["rows", "bytes"] = "rows",
    bits: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sort documents along a Hilbert curve over ``dimensions`` and split them into ``n_shards`` contiguous ranges.

    Each dimension is quantised into ``2 ** bits`` cells by its exact quantiles, so skewed and categorical columns
    use the grid well. When balancing by ``rows``, shard row counts differ by at most one; by ``bytes``, each shard's
    total :func:`stored_size` is within one document of the mean.

    Adds ``curve_index``, ``shard`` and ``slot`` (the 0-based position in the shard). Nulls sort first in each
    dimension. Rows in the same cell are ordered by id and then by text hash; duplicate rows get distinct slots. Null
    text is treated as empty, and texts are never split, regardless of length.
    """
    if n_shards < 1 or balance not in ("rows", "bytes"):
        raise ValueError(
            "there must be at least one shard, balanced by 'rows' or 'bytes'"
        )
    if not (1 <= bits <= 12 and 1 <= bits * len(dimensions) <= 62):
        raise ValueError(
            "a dimension takes 1 to 12 bits, and all of them together 1 to 62"
        )
    df = nest_columns(
        documents,
        point=array(
            *(_dimension_sort_key(documents, dimension) for dimension in dimensions)
        ),
        key=row_key(id_column, text_column),
        weight=lit(1) if balance == "rows" else stored_size(text_column),
    )
    curve_index = hilbert_index(
        zip_with("point", "grid", _grid_coordinate), len(dimensions), bits
    )
    indexed_df = df.withColumn(
        "grid", _build_grid(df, len(dimensions), bits)
    ).withColumn("curve_index", curve_index)
    sort_columns = ["curve_index", "key"]
    sharded_df, total = with_offsets(
        indexed_df.drop("point", "grid"), sort_columns, "weight"
    )
    sharded_df = sharded_df.withColumn(
        "shard", _multiply_divide(col("offset"), n_shards, total).cast("int")
    )
    if balance == "bytes":
        sharded_df, _ = with_offsets(
            sharded_df.drop("offset").withColumn("weight", lit(1)),
            sort_columns,
            "weight",
        )
        sharded_df = sharded_df.join(
            broadcast(sharded_df.groupBy("shard").agg(F.min("offset").alias("first"))),
            "shard",
        )
    else:
        sharded_df = sharded_df.withColumn(
            "first", total - _multiply_divide(n_shards - col("shard"), total, n_shards)
        )
    slot = col("offset") - col("first")
    return unnest_columns(
        sharded_df, curve_index=col("curve_index"), shard=col("shard"), slot=slot
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 250_000
) -> None:
    """Write Parquet partitioned by shard. Files cover contiguous curve ranges, so their stats allow data skipping."""
    file_index = floor(col("slot") / rows_per_file)
    sorted_df = sharded_df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def compute_shard_bounds(sharded_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each shard's row count and per-column ``low`` and ``high`` bounds, as a manifest for shard pruning."""
    bounds = (
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in columns
    )
    return sharded_df.groupBy("shard").agg(count("*").alias("n_rows"), *bounds)


def _dimension_sort_key(documents: DataFrame, dimension: str | Column) -> Column:
    """Convert any dimension to a common struct type that preserves its sort order."""
    value = col(dimension) if isinstance(dimension, str) else dimension
    is_numeric = isinstance(
        documents.select(value).schema[0].dataType, NumericType | TimestampType
    )
    number, label = (value, lit(None)) if is_numeric else (lit(None), value)
    return struct(
        number.cast("double").alias("number"), label.cast("string").alias("label")
    )


def _build_grid(df: DataFrame, n_dimensions: int, bits: int) -> Column:
    """Compute each axis's non-empty cells and their lower bounds: at most ``n_dimensions * 2 ** bits`` entries."""
    counts_df = (
        df.select(posexplode("point").alias("axis", "value"))
        .groupBy("axis", "value")
        .count()
    )
    ranked_df, total = with_offsets(counts_df, ["axis", "value"], "count")
    n_rows = total // n_dimensions
    midrank = col("offset") - col("axis").cast("long") * n_rows + shiftright("count", 1)
    cells_df = ranked_df.groupBy(
        "axis", _multiply_divide(midrank, 1 << bits, n_rows).alias("cell")
    ).agg(F.min("value").alias("low"))
    axes_df = cells_df.groupBy("axis").agg(
        collect_list(struct("low", "cell")).alias("cells")
    )
    return staged(
        axes_df.agg(
            sort_array(collect_list(struct("axis", "cells"))).cells.alias("grid")
        )
    ).scalar()


def _grid_coordinate(value: Column, cells: Column) -> Column:
    return array_max(F.filter(cells, lambda cell: cell.low <= value).cell)


def _multiply_divide(value: Column, numerator: int, denominator: int) -> Column:
    """Compute ``value * numerator / denominator``, rounded down, using decimals to avoid overflow."""
    return call_function(
        "div", value.cast("decimal(19, 0)") * numerator, lit(max(denominator, 1))
    )
