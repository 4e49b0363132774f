"""Per-key running aggregates and count windows across micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, collect_list, inline, lit, struct, when

from emberline.operators.measures import (
    Measures,
    count,
    highest,
    lowest,
    merge,
    to_merge_measures,
    seed,
)
from emberline.operators.timeline import Timeline
from emberline.operators.windows import (
    Windows,
    assign_count_windows,
    is_count_window_complete,
)
from emberline.streaming.micro_batch import MicroBatch


def with_rolling_aggregates(
    batch: MicroBatch,
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Measures,
    *,
    including_own_row: bool = True,
    only_while: Column | None = None,
) -> DataFrame:
    """Add per-key running aggregates since the start of the stream, with one result per row rather than per batch.

    One aggregate row per key is stored in state under ``name`` and prepended to any batch containing that key. A batch
    writes state only for its own keys. With ``only_while``, keys whose aggregate fails the condition are evicted, and
    the remaining state, which is expected to be small, is carried over in full.
    """
    partials = seed(rows, measures)
    state_template = partials.select(*keys, *order, *measures)
    state = (
        batch.recall(name, keys, state_template)
        if only_while is None
        else batch.carried(name, state_template)
    )
    combined = partials.withColumn("_new", lit(True)).unionByName(
        state, allowMissingColumns=True
    )
    state = merge(
        combined,
        keys,
        {**measures, **{column: lowest(column) for column in order}},
        order,
    )
    if only_while is None:
        batch.remember(name, keys, state)
    else:
        batch.carry(name, state.where(only_while))
    timeline = Timeline.of(combined, keys, order)
    scan = timeline.running if including_own_row else timeline.before
    return scan(**to_merge_measures(measures)).rows.where("_new").drop("_new")


def emit_count_windows(
    batch: MicroBatch,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    windows: Windows,
    measures: Measures,
) -> DataFrame:
    """Return the count windows completed by this batch, with ``window_no``. Open ones stay in state as aggregates."""
    numbered = with_rolling_aggregates(
        batch, "row_counts", rows, keys, order, {"row_no": count()}
    )
    measures = {**measures, "row_no": highest("row_no")}
    partials = seed(assign_count_windows(numbered, windows), measures).select(
        *keys, "window_no", *measures
    )
    window = struct("window_no", *measures)
    state = batch.recall(
        "count_windows",
        keys,
        like=partials.select(*keys, array(window).alias("windows")),
    )
    combined = partials.unionByName(state.select(*keys, inline("windows")))
    merged = batch.cache(merge(combined, [*keys, "window_no"], measures))
    open_windows = collect_list(when(~is_count_window_complete(windows), window)).alias(
        "windows"
    )
    batch.remember("count_windows", keys, merged.groupBy(*keys).agg(open_windows))
    return merged.where(is_count_window_complete(windows)).drop("row_no")
