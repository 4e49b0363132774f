"""Ordered, stateful folds that cannot be expressed with built-in aggregates."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lit, when

from emberline.functions.arrow import map_rows, python_values
from emberline.operators.blocks import BLOCK, join_block_metadata
from emberline.operators.measures import Measure, last, merge, total
from emberline.operators.timeline import Timeline
from emberline.storage import checkpoint, materialize

STATE = "_state"
# Number of passes that recompute all blocks with a stale start state before falling back to one block per key.
PARALLEL_PASSES = 4
# The pass that speculatively forward-fills each corrected state to the following blocks. Over a long run of equal
# values (e.g. a stuck sensor), even a fold with decaying memory preserves its state's least significant digits.
SPREADING_PASS = 1


@dataclass(frozen=True)
class Fold:
    """A fold definition. ``step(state, *values)`` returns the state after a row; each key's initial state is None."""

    step: Callable[..., Any]
    values: Sequence[str]
    state_type: str


@dataclass(frozen=True)
class Reducer:
    """A user-defined reduce function, ``combine(result, value)``, that starts from the first value and skips nulls.

    Results have the same type as the values, and structs are passed as dicts. The output matches a sequential reduce
    for any function. Setting ``associative`` lets hot keys finish in two passes even when the result depends on the
    entire history, as a sum does.
    """

    combine: Callable[[Any, Any], Any]
    associative: bool = False

    def step(self, result: Any, value: Any) -> Any:
        if result is None or value is None:
            return value if result is None else result
        return self.combine(result, value)


def fold_groups(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str], fold: Fold
) -> DataFrame:
    """Set ``STATE`` to the state after each row. An existing ``STATE`` column provides each group's initial state.

    Rows are streamed in Arrow batches to avoid holding an entire group in memory.
    """
    if STATE not in rows.columns:
        rows = rows.withColumn(STATE, lit(None).cast(fold.state_type))
    step, value_cols = fold.step, list(fold.values)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            start_states, states = batch.column(STATE), []
            start_flags = python_values(batch.column("_opens"))
            for index, row in enumerate(
                zip(*(python_values(batch.column(name)) for name in value_cols))
            ):
                state = step(
                    start_states[index].as_py() if start_flags[index] else state, *row
                )
                states.append(state)
            folded = batch.set_column(
                batch.schema.get_field_index(STATE),
                STATE,
                pa.array(states, start_states.type),
            )
            yield folded.drop_columns("_opens")

    is_group_start = (
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)) == 1
    )
    return (
        rows.withColumn("_opens", is_group_start)
        .sortWithinPartitions(*group_cols, *order)
        .mapInArrow(fold_partition, rows.schema)
    )


def fold_blocks(frame: DataFrame, timeline: Timeline, fold: Fold) -> DataFrame:
    """Apply :func:`fold_groups` independently to each block of a timeline's DataFrame."""
    return replace(
        timeline, frame=fold_groups(frame, timeline.sorted_groups, timeline.order, fold)
    ).rows


def fold_timeline(
    timeline: Timeline, fold: Fold, handover: Callable[[str], Measure] = last
) -> DataFrame:
    """Add ``STATE``, the state after each row, exactly matching a sequential fold over each key.

    Blocks are first folded independently, then recomputed with the state propagated from preceding blocks until the
    start states converge. A fold with decaying memory, such as smoothing, converges in two passes regardless of the
    number of blocks. In the worst case, one block per key converges in each pass.

    ``handover`` aggregates the end states of preceding blocks into a start state. A fold whose state never increases
    converges faster with ``lowest``.
    """
    rows = timeline.frame
    if timeline.is_cut:
        start_states = _resolve_block_states(timeline, fold, handover("_end")).select(
            *timeline.groups, STATE
        )
        rows = join_block_metadata(rows, start_states, timeline.groups)
    return fold_blocks(rows, timeline, fold)


def _compute_block_end_states(
    rows: DataFrame, timeline: Timeline, fold: Fold
) -> DataFrame:
    """Like :func:`fold_groups`, but return one row per block with ``n_rows`` and the end state ``_end``."""
    if STATE not in rows.columns:
        rows = rows.withColumn(STATE, lit(None).cast(fold.state_type))
    group_cols = timeline.groups
    step = fold.step
    n_values = len(fold.values)

    def fold_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        group_key, n_rows, state = [], 0, None
        for row in records:
            if row[n_values] == 1:
                if n_rows:
                    yield *group_key, n_rows, state
                _, state, *group_key = row[n_values:]
            state = step(state, *row[:n_values])
            n_rows = row[n_values]
        if n_rows:
            yield *group_key, n_rows, state

    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*timeline.order)
    )
    ordered = rows.withColumn("_place", row_number).sortWithinPartitions(
        *group_cols, *timeline.order
    )
    input_cols = (
        col(name).alias(f"_value_{index}") for index, name in enumerate(fold.values)
    )
    output_template = rows.select(
        *group_cols, lit(0).cast("bigint").alias("n_rows"), col(STATE).alias("_end")
    )
    return map_rows(
        ordered.select(*input_cols, "_place", STATE, *group_cols),
        fold_partition,
        output_template.schema.toNullable(),
    )


def _resolve_block_states(
    timeline: Timeline, fold: Fold, handover: Measure
) -> DataFrame:
    """Iterate to convergence and return each block's ``n_rows``, start state ``STATE`` and end state ``_end``."""
    keys, group_cols = timeline.keys, timeline.groups
    required_cols = dict.fromkeys([*group_cols, *timeline.order, *fold.values])
    rows = materialize(
        timeline.cut_rows.select(*required_cols).sortWithinPartitions(BLOCK)
    )
    blocks = _compute_block_end_states(rows, timeline, fold).withColumn(
        "_start", lit(None).cast(fold.state_type)
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_stale = ~col("_start").eqNullSafe(col(STATE))
    for n_passes in itertools.count():
        should_recompute = (
            is_stale
            if n_passes < PARALLEL_PASSES
            else is_stale & (count_if(is_stale).over(preceding_window) == 0)
        )
        propagated = blocks.withColumn(
            STATE, handover.framed("_end").over(preceding_window)
        )
        if n_passes == SPREADING_PASS:
            correction = when(is_stale, col(STATE))
            last_correction = F.last(correction, ignorenulls=True).over(
                preceding_window
            )
            propagated = propagated.withColumn(
                STATE, coalesce(correction, last_correction, STATE)
            )
        blocks = materialize(propagated.withColumn("_again", should_recompute))
        pending = blocks.where("_again").select(*group_cols, STATE)
        min_block, max_block = pending.agg(F.min(BLOCK), F.max(BLOCK)).first()
        if min_block is None:
            break
        end_states = _compute_block_end_states(
            join_block_metadata(
                rows.where(col(BLOCK).between(min_block, max_block)),
                pending,
                group_cols,
                "inner",
            ),
            timeline,
            fold,
        )
        recomputed = join_block_metadata(
            end_states, pending.withColumnRenamed(STATE, "_start"), group_cols
        )
        blocks = (
            blocks.where(~col("_again"))
            .select(*recomputed.columns)
            .unionByName(recomputed)
        )
    return blocks


def _prefix_fold_start_states(timeline: Timeline, fold: Fold) -> DataFrame:
    """Compute block start states for an associative fold with an exclusive prefix scan over the per-block results."""
    end_states = _compute_block_end_states(timeline.cut_rows, timeline, fold)
    cumulative_states = fold_groups(
        end_states, timeline.keys, [BLOCK], replace(fold, values=["_end"])
    )
    start_state = lag(STATE).over(Window.partitionBy(*timeline.keys).orderBy(BLOCK))
    return checkpoint(
        cumulative_states.select(*timeline.groups, start_state.alias(STATE))
    )


def rolling_reduce(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    reducer: Reducer,
) -> DataFrame:
    """Add ``reduced``, the cumulative reduction of each key's values up to and including the current row."""
    fold = Fold(
        reducer.step, [value_col], rows.schema[value_col].dataType.simpleString()
    )
    timeline = Timeline.of(rows, keys, order)
    if reducer.associative and timeline.is_cut:
        folded = fold_blocks(
            join_block_metadata(
                timeline.frame,
                _prefix_fold_start_states(timeline, fold),
                timeline.groups,
            ),
            timeline,
            fold,
        )
    else:
        folded = fold_timeline(timeline, fold)
    return folded.withColumnRenamed(STATE, "reduced")


def reduce_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    reducer: Reducer,
) -> DataFrame:
    """Reduce each key's values to a single row with the count ``n_rows`` and the result ``reduced``.

    To reduce per key and window, assign windows first and include ``window_start`` in ``keys``.
    """
    fold = Fold(
        reducer.step, [value_col], rows.schema[value_col].dataType.simpleString()
    )
    timeline = Timeline.of(
        rows.select(*dict.fromkeys([*keys, *order, value_col])), keys, order
    )
    if not timeline.is_cut:
        return _compute_block_end_states(
            timeline.frame, timeline, fold
        ).withColumnRenamed("_end", "reduced")
    if reducer.associative:
        end_states = _compute_block_end_states(timeline.cut_rows, timeline, fold)
        end_states = fold_groups(
            end_states, keys, [BLOCK], replace(fold, values=["_end"])
        ).withColumn("_end", col(STATE))
    else:
        end_states = _resolve_block_states(timeline, fold, last("_end"))
    unsplit_results = _compute_block_end_states(
        timeline.frame.where(col(BLOCK).isNull()), timeline, fold
    )
    split_results = merge(
        end_states, keys, {"n_rows": total("n_rows"), "_end": last("_end")}, [BLOCK]
    )
    return (
        unsplit_results.drop(BLOCK)
        .unionByName(split_results)
        .withColumnRenamed("_end", "reduced")
    )
