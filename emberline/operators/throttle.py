"""Throttle each key's rows to enforce a minimum time gap between them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, struct, when

from emberline.operators.blocks import BLOCK, join_block_metadata
from emberline.operators.measures import first
from emberline.operators.timeline import Timeline
from emberline.operators.watermarks import MIN_TIME
from emberline.storage import checkpoint, materialize


def throttle(timeline: Timeline, gap: int) -> DataFrame:
    """Keep each key's first row, then each row that is at least ``gap`` after the last kept row.

    The timeline's first order column is the time and must be an integer. Each selection depends on the previous one,
    so for a key split into blocks, each block's entry point (the time of its first kept row) is resolved first.
    """
    if gap <= 0:
        raise ValueError("the gap must be positive")
    time_col = timeline.order[0]
    timeline = timeline.with_columns({"_due": col(time_col) + gap})
    if timeline.is_cut:
        timeline = replace(timeline, frame=materialize(timeline.frame))
        eligible_df = join_block_metadata(
            timeline.frame,
            _resolve_block_entries(_find_candidate_entries(timeline, gap), timeline),
            timeline.groups,
        )
        eligible_df = eligible_df.where(
            col(BLOCK).isNull() | (col(time_col) >= col("_entry"))
        ).drop("_entry")
        timeline = replace(timeline, frame=eligible_df)
    return _throttle_within_blocks(timeline).drop("_due")


def _throttle_within_blocks(timeline: Timeline) -> DataFrame:
    """Keep each block's first row, then each row at or after the last kept row's ``_due`` time."""
    time_col = timeline.order[0]
    group_cols = timeline.sorted_groups

    def throttle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        due_time = MIN_TIME
        for batch in batches:
            is_group_start, times, due_times = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("_opens", time_col, "_due")
            )
            indices = _select_throttled_indices(
                is_group_start, times, due_times, due_time
            )
            due_time = due_times[indices[-1]] if len(indices) else due_time
            yield batch.drop_columns("_opens").take(indices)

    is_first_row = (
        row_number().over(Window.partitionBy(*group_cols).orderBy(*timeline.order)) == 1
    )
    sorted_df = timeline.frame.withColumn("_opens", is_first_row).sortWithinPartitions(
        *group_cols, *timeline.order
    )
    return replace(
        timeline, frame=sorted_df.mapInArrow(throttle_partition, timeline.frame.schema)
    ).rows


def _select_throttled_indices(
    is_group_start: np.ndarray,
    times: np.ndarray,
    due_times: np.ndarray,
    prev_due_time: int,
) -> np.ndarray:
    """Return the indices of the rows to keep from a batch sorted by group and time.

    The first group may continue from the previous batch, in which case its rows before ``prev_due_time`` are skipped.
    Each row points to the first row of its group at or after its due time, or else to the next group. Pointer jumping
    resolves the whole chain in a logarithmic number of steps.
    """
    group_ids = np.cumsum(is_group_start)
    unique_times = np.unique(times)

    def encode_sort_key(
        group_id: np.ndarray | int, time: np.ndarray | int
    ) -> np.ndarray:
        return group_id * (len(unique_times) + 1) + np.searchsorted(unique_times, time)

    sort_keys = encode_sort_key(group_ids, times)
    n_rows = len(times)
    pointers = np.append(
        np.searchsorted(sort_keys, encode_sort_key(group_ids, due_times)), n_rows
    )
    indices = np.searchsorted(sort_keys, [encode_sort_key(0, prev_due_time)])
    while indices[-1] < n_rows:
        indices = np.concatenate([indices, pointers[indices]])
        pointers = pointers[pointers]
    return indices[indices < n_rows]


def _find_candidate_entries(timeline: Timeline, gap: int) -> DataFrame:
    """Return each block's candidate entry times, each with the ``_due`` time of the last row it would keep there."""

    def find_block_candidates(block: pa.Table) -> pa.Table:
        times = np.unique(block.column("_time").to_numpy())
        next_indices = np.searchsorted(times, times + gap)
        exit_indices = np.where(
            next_indices < len(times), next_indices, np.arange(len(times))
        )
        while not np.array_equal(
            jumped_indices := exit_indices[exit_indices], exit_indices
        ):
            exit_indices = jumped_indices
        n_candidates = min(next_indices[0] + 1, len(times))
        candidates = (
            block.slice(0, n_candidates)
            .drop_columns("_time")
            .append_column("_time", pa.array(times[:n_candidates]))
        )
        return candidates.append_column(
            "_due", pa.array(times[exit_indices[:n_candidates]] + gap)
        )

    times_df = timeline.cut_rows.select(
        *timeline.groups, col(timeline.order[0]).cast("bigint").alias("_time")
    )
    schema = times_df.withColumn("_due", col("_time")).schema
    return materialize(
        times_df.groupBy(*timeline.groups).applyInArrow(find_block_candidates, schema)
    )


def _resolve_block_entries(candidates_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Select the actual entry time, ``_entry``, from the candidates of each block that contains a kept row."""
    candidate_timeline = Timeline.of(
        candidates_df.withColumnRenamed(BLOCK, "_into"),
        timeline.keys,
        ["_time", "_into"],
    )
    if candidate_timeline.is_cut:
        return _resolve_entries_by_pointer_jumping(candidates_df, timeline)
    return checkpoint(
        _throttle_within_blocks(candidate_timeline)
        .drop("_due")
        .withColumnsRenamed({"_into": BLOCK, "_time": "_entry"})
    )


def _resolve_entries_by_pointer_jumping(
    candidates_df: DataFrame, timeline: Timeline
) -> DataFrame:
    """Resolve entry times when even a key's candidates exceed one block. Each iteration doubles the jump distance."""
    candidates_df = candidates_df.select(
        struct(lit(0), *timeline.keys).alias("_key"),
        "_due",
        struct("_time", BLOCK).alias("_door"),
    )
    exits_df = candidates_df.select(
        "_key", col("_due").alias("_time"), lit(False).alias("_arrives"), "_door"
    )
    entries_df = candidates_df.select(
        "_key", "_door._time", lit(True).alias("_arrives"), "_door"
    )
    pointers_df = (
        Timeline.of(
            exits_df.unionByName(entries_df), ["_key"], ["_time", "_arrives", "_door"]
        )
        .after(_next=first(when(col("_arrives"), col("_door"))))
        .rows.where(~col("_arrives") & col("_next").isNotNull())
        .select("_key", "_door", "_next")
    )
    selected_df = candidates_df.groupBy("_key").agg(F.min("_door").alias("_door"))
    for _ in range((timeline.most_blocks - 1).bit_length()):
        pointers_df = materialize(pointers_df)
        reachable_df = join_block_metadata(
            pointers_df, selected_df, ["_key", "_door"], "left_semi"
        ).select("_key", col("_next").alias("_door"))
        selected_df = checkpoint(selected_df.unionByName(reachable_df))
        successors_df = pointers_df.select(
            "_key", col("_door").alias("_next"), col("_next").alias("_further")
        )
        pointers_df = pointers_df.join(successors_df, ["_key", "_next"]).select(
            "_key", "_door", col("_further").alias("_next")
        )
    key_cols = [col("_key")[name].alias(name) for name in timeline.keys]
    return selected_df.select(
        *key_cols, f"_door.{BLOCK}", col("_door._time").alias("_entry")
    )
