"""Mitigate data skew by splitting hot keys into ordered blocks of similar size.

A window partitioned by key sends all rows for a key to one task. To avoid that, a hash sample is used to detect keys
that exceed one task's share of the rows, choose their split points and estimate the number of tasks needed. Sampling
only affects how work is distributed, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType

from emberline.session import FILE_SETTINGS, default_settings, compute_task_count
from emberline.storage import checkpoint

BLOCK = "_block"
MIN_BLOCK_ROWS_SETTING = "spark.emberline.minBlockRows"
MIN_BLOCK_ROWS = 1 << 16
MAX_BLOCK_ROWS = 1 << 21
# Blocks may exceed MAX_BLOCK_ROWS to stay within this limit, which bounds the size of all per-block DataFrames.
MAX_BLOCKS = 1 << 18
MAX_BROADCAST_BYTES = 256 << 20
BLOCKS_PER_CORE = 4
SAMPLES_PER_BLOCK = 64
# Split a key only once it fills this many blocks, so sampling noise doesn't split keys that fit in one.
SPLIT_THRESHOLD_BLOCKS = 1.5
# Spark sizes tasks by compressed bytes, but a task holds an uncompressed copy of its rows for each sort.
TASK_ROWS = 1 << 19


@dataclass(frozen=True)
class SplitPoints:
    """Block boundaries for hot keys.

    ``frame`` has a single row. Its ``positions`` array holds each hot key's sorted split points (at most
    ``most_per_key`` per key), and ``ranges`` holds each key's start and end offsets into that array.
    """

    frame: DataFrame
    keys: Sequence[str]
    position: Column
    most_per_key: int

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``BLOCK``, a block index that increases within each split key and is null for unsplit keys."""
        positions = self.frame.select("positions").scalar()
        if not self.keys:
            return with_bucket_index(
                rows, positions, self.position, self.most_per_key, BLOCK
            )
        with_ranges = join_block_metadata(
            rows, self.frame.select(inline("ranges")), self.keys
        )
        search_bounds = {"at_least": col("_cuts_begin"), "at_most": col("_cuts_end")}
        indexed = with_bucket_index(
            with_ranges,
            positions,
            self.position,
            self.most_per_key,
            BLOCK,
            **search_bounds,
        )
        return indexed.drop("_cuts_begin", "_cuts_end")


@dataclass(frozen=True)
class BlockLayout:
    """Split points and task count for sorting a DataFrame.

    ``cuts`` is None if every key fits in one block. ``tasks`` is None if Spark's default partitioning is sufficient.
    """

    cuts: SplitPoints | None = None
    tasks: int | None = None


def plan_block_layout(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], max_block_rows: int
) -> BlockLayout:
    """Choose the number of sort tasks and the split points along ``order`` for hot keys."""
    spark = rows.sparkSession
    min_rows = int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(MIN_BLOCK_ROWS)))
    sample_modulus = max(1, min_rows // SAMPLES_PER_BLOCK)
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    sample = rows.where(xxhash64(*keys, *order) % sample_modulus == 0).select(
        *keys, sort_key.alias("_position")
    )
    key_sizes = sample.groupBy(*keys).agg((count("*") * sample_modulus).alias("_size"))
    with default_settings(spark, FILE_SETTINGS):
        n_rows, max_key_rows = key_sizes.agg(F.sum("_size"), F.max("_size")).first()
    if not n_rows:
        return BlockLayout()
    n_tasks = _choose_num_sort_tasks(spark, n_rows)
    target_rows = n_rows // (BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism)
    block_rows = max(
        min_rows, min(target_rows, max_block_rows), math.ceil(n_rows / MAX_BLOCKS)
    )
    if max_key_rows <= SPLIT_THRESHOLD_BLOCKS * block_rows:
        return BlockLayout(tasks=n_tasks)

    downsample_factor = max(1, block_rows // (sample_modulus * SAMPLES_PER_BLOCK))
    stride = math.ceil(block_rows / (sample_modulus * downsample_factor))
    max_splits = math.ceil(SPLIT_THRESHOLD_BLOCKS * max_key_rows / block_rows)
    split_points = checkpoint(
        _select_split_points(
            sample.where(F.hash("_position") % downsample_factor == 0),
            keys,
            stride,
            max_splits,
        )
    )
    return BlockLayout(SplitPoints(split_points, keys, sort_key, max_splits), n_tasks)


def _choose_num_sort_tasks(spark: SparkSession, n_rows: int) -> int | None:
    """Return an explicit task count for large inputs, or None to use Spark's default.

    Without an explicit count, adaptive query execution may coalesce a shuffle to one task per core.
    """
    min_tasks = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        compute_task_count(spark, n_rows, TASK_ROWS)
        if n_rows > min_tasks * TASK_ROWS
        else None
    )


def _select_split_points(
    sample: DataFrame, keys: Sequence[str], stride: int, max_splits: int
) -> DataFrame:
    """Select every ``stride``-th sampled position per key. The sample has a few dozen rows per block."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy("_position"))
    split_points = sample.withColumn("_rank", rank).where(
        f"_rank % {stride} = 0 AND _rank div {stride} <= {max_splits}"
    )
    per_key = split_points.groupBy(*keys).agg(
        sort_array(collect_list("_position")).alias("positions")
    )
    if not keys:
        return per_key
    end_offset = F.sum(size("positions")).over(Window.orderBy(*keys)).cast("int")
    with_ranges = per_key.withColumn("_cuts_end", end_offset).withColumn(
        "_cuts_begin", col("_cuts_end") - size("positions")
    )
    return with_ranges.agg(
        flatten(
            sort_array(collect_list(struct("_cuts_begin", "positions")))["positions"]
        ).alias("positions"),
        collect_list(struct(*keys, "_cuts_begin", "_cuts_end")).alias("ranges"),
    )


def with_bucket_index(
    rows: DataFrame,
    split_points: Column,
    sort_key: Column,
    max_splits: int,
    name: str,
    *,
    at_least: Column | int = 0,
    at_most: Column | None = None,
) -> DataFrame:
    """Add a bucket index: the number of elements in the ``split_points`` array at or below ``sort_key``.

    The first ``at_least`` elements are counted without comparison, and a null ``at_least`` yields null. They are
    followed by up to ``max_splits`` sorted elements, ending at offset ``at_most``. The binary search over these is
    unrolled into one projection per step to keep it in generated code. The array is a constant that is never
    materialized as a column, so it isn't copied for each row.
    """
    index = col("_passed")
    rows = rows.withColumns({"_position": sort_key, "_passed": lit(at_least)})
    for bit in reversed(range(max_splits.bit_length())):
        next_index = index + (1 << bit)
        can_advance = get(split_points, next_index - 1) <= col("_position")
        if at_most is not None:
            can_advance = (next_index <= at_most) & can_advance
        rows = rows.withColumn(
            "_passed", when(can_advance, next_index).otherwise(index)
        )
    # The explode blocks predicate pushdown into the search, where the predicate would double in size at each step.
    return rows.withColumn(name, explode(array(index))).drop("_position", "_passed")


def join_block_metadata(
    rows: DataFrame, metadata: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``rows`` to ``metadata``, which has at most one row per block (up to about ``MAX_BLOCKS`` rows).

    The metadata is broadcast unless its variable-width columns, such as strings and collections, are too large.
    """
    aliases = {name: f"_on_{name}" for name in on}
    condition = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    strategy = (
        "broadcast"
        if _estimate_variable_width_bytes(metadata) <= MAX_BROADCAST_BYTES
        else "merge"
    )
    return rows.join(
        metadata.withColumnsRenamed(aliases).hint(strategy), condition, how
    ).drop(*aliases.values())


def _estimate_variable_width_bytes(rows: DataFrame) -> int:
    """Return an upper bound on the size of variable-width columns: four times their size when cast to strings."""
    variable_width_cols = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]
    if not variable_width_cols:
        return 0
    return 4 * (
        rows.agg(
            F.sum(octet_length(struct(*variable_width_cols).cast("string")))
        ).first()[0]
        or 0
    )
