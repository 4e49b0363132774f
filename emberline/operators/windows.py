"""Tumbling and sliding windows, either time-based or count-based."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
)

from emberline.functions.numbers import floor_to
from emberline.operators.measures import Measures, count, highest, summarize
from emberline.operators.timeline import Timeline


@dataclass(frozen=True)
class Windows:
    """Half-open windows of integer length ``size`` that start at every multiple of ``slide``."""

    size: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size:
            raise ValueError("the slide must be positive and no greater than the size")

    @classmethod
    def tumbling(cls, size: int) -> Windows:
        return cls(size, size)

    @property
    def end(self) -> Column:
        """The exclusive window end, computed from the ``window_start`` column."""
        return col("window_start") + self.size

    def last_end(self, time_col: Column) -> Column:
        """Return the end of the last window that contains ``time_col``."""
        return floor_to(time_col, self.slide) + self.size

    def assign(self, df: DataFrame, time_col: Column | str = "ts") -> DataFrame:
        """Add ``window_start``, emitting each input row once per window that contains it."""
        time_col = col(time_col) if isinstance(time_col, str) else time_col
        last_start = floor_to(time_col, self.slide)
        if self.slide == self.size:
            return df.withColumn("window_start", last_start)
        first_start = floor_to(time_col - self.size, self.slide) + self.slide
        return df.withColumn(
            "window_start", explode(sequence(first_start, last_start, lit(self.slide)))
        )


def aggregate_windows(
    df: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    measures: Measures,
    time_col: Column | str = "ts",
) -> DataFrame:
    """Aggregate by key and window. On a stream this is a running aggregate that never drops late rows."""
    return summarize(windows.assign(df, time_col), [*keys, "window_start"], measures)


def assign_rollup_windows(
    df: DataFrame, sizes: Sequence[int], time: Column
) -> DataFrame:
    """Add ``size_seconds`` and ``window_start``, emitting each input row once per window size."""
    levels = [
        struct(
            lit(size).alias("size_seconds"), floor_to(time, size).alias("window_start")
        )
        for size in sizes
    ]
    return df.select("*", inline(array(*levels)))


def assign_count_windows(
    numbered_df: DataFrame, windows: Windows, row_number_col: str = "row_no"
) -> DataFrame:
    """Add ``window_no``, where window k ends at row ``k * slide`` of each key and spans at most ``size`` rows."""
    windowed_df = windows.assign(numbered_df, col(row_number_col) + (windows.size - 1))
    return windowed_df.withColumn(
        "window_no", expr(f"window_start div {windows.slide}")
    ).drop("window_start")


def is_count_window_complete(
    windows: Windows, last_row_number_col: str = "row_no"
) -> Column:
    """Return whether a count window has received its final row."""
    return col(last_row_number_col) == col("window_no") * windows.slide


def aggregate_count_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    windows: Windows,
    measures: Measures,
) -> DataFrame:
    """Aggregate by key and count window, returning only complete windows."""
    numbered_df = Timeline.of(df, keys, order).running(row_no=count()).rows
    aggregated_df = summarize(
        assign_count_windows(numbered_df, windows),
        [*keys, "window_no"],
        {**measures, "row_no": highest("row_no")},
    )
    return aggregated_df.where(is_count_window_complete(windows)).drop("row_no")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number in ``place``.

    Spark applies the limit in every task before the shuffle, so a large group shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)
