"""Exact statistics that need all rows of a group, computed from ranks so that no group is held in memory."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from emberline.operators.measures import count_if, last
from emberline.operators.timeline import Timeline


def with_abs_diffs(timeline: Timeline, value_col: str) -> Timeline:
    """Add ``step``: the absolute difference from the key's previous value, or null for its first row."""
    return timeline.before(step=last(value_col)).with_columns(
        {"step": F.abs(col(value_col) - col("step"))}
    )


def with_ranks(timeline: Timeline, value_col: str) -> Timeline:
    """Sort each key's rows by ``value_col`` and add a 1-based ``rank`` and ``n_ranked``. Nulls are not ranked."""
    is_not_null = col(value_col).isNotNull()
    ranked = timeline.reordered([value_col, *timeline.order]).running(
        rank=count_if(is_not_null)
    )
    return ranked.overall(n_ranked=count_if(is_not_null)).with_columns(
        {"rank": when(is_not_null, col("rank"))}
    )


def ranked_median(value_col: str) -> Column:
    """Aggregate ranked rows to their median, averaging the two middle values if the count is even."""
    is_middle_rank = (2 * col("rank") - col("n_ranked")).between(0, 2)
    middle_value = when(is_middle_rank, col(value_col))
    return F.min(middle_value) / 2 + F.max(middle_value) / 2


def ranked_percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile on the row with that rank, and null on all other rows."""
    return when(
        col("rank") == expr(f"(n_ranked * {percent} + 99) div 100"), col(value_col)
    )
