"""Compute the minimum clock across a topic's active (non-idle) partitions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, lead, lit, max_by, sequence, struct

from emberline.operators.blocks import BLOCK
from emberline.operators.timeline import Timeline


def with_min_active_clock(
    rows: DataFrame,
    partition_col: str,
    order: Sequence[str],
    clock_col: str,
    idle_timeout: int,
) -> DataFrame:
    """Add ``slowest``, the minimum clock across active partitions after each row is processed.

    A partition is active if its latest row is less than ``idle_timeout`` old. ``clock_col`` holds the partition's clock
    after the row, and the first ``order`` column must be an integer timestamp. Rows are split into blocks, each seeded
    with the latest preceding row from every partition.
    """
    if idle_timeout <= 0:
        raise ValueError("the idle time must be positive")
    timeline = Timeline.of(rows, [], order)
    blocks = (
        timeline.frame if timeline.is_cut else rows.withColumn(BLOCK, lit(0))
    ).withColumn("_own", lit(True))
    if timeline.is_cut:
        latest_row = max_by(struct(*rows.columns), struct(*order)).alias("_latest")
        latest_per_block = blocks.groupBy(partition_col, BLOCK).agg(latest_row)
        next_update_block = lead(BLOCK, 1, timeline.most_blocks).over(
            Window.partitionBy(partition_col).orderBy(BLOCK)
        )
        target_blocks = explode(sequence(col(BLOCK) + 1, "_until")).alias(BLOCK)
        seed_rows = latest_per_block.withColumn("_until", next_update_block).select(
            "_latest.*", target_blocks, lit(False).alias("_own")
        )
        blocks = blocks.unionByName(seed_rows)

    def compute_min_clock(block: pa.Table) -> pa.Table:
        block = block.sort_by([(name, "ascending") for name in order])
        times, partitions, clocks = (
            block[name].to_numpy() for name in (order[0], partition_col, clock_col)
        )
        # A row's clock is valid until the next row in its partition or the idle timeout, whichever comes first.
        ends = np.searchsorted(times, times + idle_timeout)
        by_partition = np.argsort(partitions, kind="stable")
        has_next = partitions[by_partition[:-1]] == partitions[by_partition[1:]]
        np.minimum.at(ends, by_partition[:-1][has_next], by_partition[1:][has_next])
        return block.append_column(
            "slowest", pa.array(_min_over_covering_ranges(ends, clocks))
        ).filter(block["_own"])

    result = blocks.groupBy(BLOCK).applyInArrow(
        compute_min_clock,
        blocks.withColumn("slowest", col(clock_col)).schema.toNullable(),
    )
    return result.drop(BLOCK, "_own")


def _min_over_covering_ranges(ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each index, the minimum value among the ranges ``[i, ends[i])`` that cover it.

    Uses a reverse sparse table: each range is split into two overlapping segments of power-of-two length, and each
    segment propagates its value down to its two halves.
    """
    starts = np.arange(len(ends))
    levels = np.frexp(ends - starts)[1] - 1
    minima = np.full_like(values, values.max())
    for level in reversed(range(levels.max() + 1)):
        length, level_mask = 1 << level, levels == level
        minima[length:] = np.minimum(minima[length:], minima[:-length])
        np.minimum.at(
            minima,
            np.concatenate([starts[level_mask], ends[level_mask] - length]),
            np.tile(values[level_mask], 2),
        )
    return minima
