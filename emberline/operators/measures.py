"""Mergeable aggregates whose partial results are combined the same way as their input values.

*Seeding* a row adds one column per measure, giving it the same shape as a partial aggregate. Raw rows, per-block
aggregates and state from earlier micro-batches can then be unioned and merged in a single step. To compute a mean,
divide a total by a count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    max_by,
    min_by,
    struct,
    when,
)

_ORDER_INDEPENDENT_AGGREGATES = {"total": F.sum, "lowest": F.min, "highest": F.max}


@dataclass(frozen=True, eq=False)
class Measure:
    """An aggregate over a column or an SQL expression. All kinds ignore nulls."""

    kind: Literal["total", "lowest", "highest", "first", "last"]
    value: Column | str

    def grouped(self, name: str, order: Sequence[str] = ()) -> Column:
        """Return the aggregate expression that merges the seeded column ``name`` within a group."""
        if self.kind in _ORDER_INDEPENDENT_AGGREGATES:
            return _ORDER_INDEPENDENT_AGGREGATES[self.kind](name)
        if not order:
            raise ValueError(
                f"{name} takes the {self.kind} value, which needs an order"
            )
        sort_key = struct(*order) if len(order) > 1 else col(order[0])
        agg_func = min_by if self.kind == "first" else max_by
        return agg_func(name, when(col(name).isNotNull(), sort_key))

    def framed(self, name: str, descending: bool = False) -> Column:
        """Return the window function that merges the seeded column ``name`` over an ordered window frame."""
        if self.kind in _ORDER_INDEPENDENT_AGGREGATES:
            return _ORDER_INDEPENDENT_AGGREGATES[self.kind](name)
        agg_func = F.first if (self.kind == "first") != descending else F.last
        return agg_func(name, ignorenulls=True)

    def paired(self, earlier: Column, later: Column) -> Column:
        """Merge two partial aggregates, either of which may be null."""
        if self.kind == "total":
            return coalesce(earlier + later, earlier, later)
        if self.kind == "last":
            return coalesce(later, earlier)
        return {"lowest": least, "highest": greatest, "first": coalesce}[self.kind](
            earlier, later
        )


Measures = Mapping[str, Measure]


def count() -> Measure:
    return Measure("total", "1L")


def count_if(condition: Column) -> Measure:
    return Measure("total", when(condition, 1).otherwise(0).cast("bigint"))


def total(value: Column | str) -> Measure:
    return Measure("total", value)


def lowest(value: Column | str) -> Measure:
    return Measure("lowest", value)


def highest(value: Column | str) -> Measure:
    return Measure("highest", value)


def first(value: Column | str) -> Measure:
    return Measure("first", value)


def last(value: Column | str) -> Measure:
    return Measure("last", value)


def to_merge_measures(measures: Measures) -> Measures:
    """Return equivalent measures that read partial aggregates from the column named after each measure."""
    return {name: Measure(measure.kind, name) for name, measure in measures.items()}


def seed(rows: DataFrame, measures: Measures) -> DataFrame:
    """Add one column per measure, initialized to the partial aggregate for that single row."""
    return rows.withColumns(
        {
            name: (
                expr(measure.value) if isinstance(measure.value, str) else measure.value
            )
            for name, measure in measures.items()
        }
    )


def merge(
    partials: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    order: Sequence[str] = (),
) -> DataFrame:
    """Merge seeded rows or partial aggregates into one row per key, using ``order`` for ``first`` and ``last``."""
    return partials.groupBy(*keys).agg(
        *(
            measure.grouped(name, order).alias(name)
            for name, measure in measures.items()
        )
    )


def summarize(
    rows: DataFrame, keys: Sequence[str], measures: Measures, order: Sequence[str] = ()
) -> DataFrame:
    """Aggregate raw rows by key using the given measures."""
    return merge(seed(rows, measures), keys, measures, order)


# Standard aggregates that most jobs report for a group of readings.
EXTREMES: Measures = {"max_ts": highest("ts"), "min_temperature": lowest("temperature")}
COUNTED_EXTREMES: Measures = {**EXTREMES, "n_readings": count()}
