"""Per-key running aggregates that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    lag,
    sort_array,
    struct,
    try_element_at,
    when,
)

from emberline.operators.blocks import (
    BLOCK,
    MAX_BLOCK_ROWS,
    join_block_metadata,
    plan_block_layout,
)
from emberline.operators.measures import Measure, Measures, merge, seed
from emberline.storage import checkpoint, materialize

# Sort by a hash of the group first, so that most comparisons avoid reading long, similar keys.
GROUP_HASH = "_group_hash"


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a key.

    Each scan is a window partitioned by (key, block). For skewed keys split into several blocks, each block is also
    aggregated, and each row merges its in-block result with the aggregates of the preceding or following blocks.
    Without skewed keys, a scan is a plain window. Scans of one timeline share a shuffle. While that shuffle is pending,
    ``tasks`` is its partition count, which scales with the row count to bound per-task sort size; None defers to Spark.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    most_blocks: int = 1
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        distinct: bool = False,
        max_block_rows: int = MAX_BLOCK_ROWS,
    ) -> Timeline:
        """Build a timeline from a batch DataFrame, deduplicating its rows if ``distinct`` is set.

        This samples the input eagerly. With no keys, all rows form a single sequence.
        """
        layout = plan_block_layout(
            df.distinct() if distinct else df, keys, order, max_block_rows
        )
        df = layout.cuts.assign(df) if layout.cuts else df
        df = df.distinct() if distinct else df
        max_blocks_per_key = layout.cuts.most_per_key + 1 if layout.cuts else 1
        return cls(
            df, tuple(keys), tuple(order), max_blocks_per_key, layout.tasks
        )._hashed()

    @property
    def is_cut(self) -> bool:
        return self.most_blocks > 1

    @property
    def groups(self) -> tuple[str, ...]:
        """The columns that partition the rows into groups of bounded size."""
        return (*self.keys, BLOCK) if self.is_cut else self.keys

    @property
    def sorted_groups(self) -> tuple[str, ...]:
        """The grouping columns, prefixed with the group hash for faster sorting when there are keys."""
        return (GROUP_HASH, *self.groups) if self.keys else self.groups

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(BLOCK, GROUP_HASH)

    @property
    def cut_rows(self) -> DataFrame:
        """The rows of keys that were split into blocks, including the block column."""
        return self.frame.where(col(BLOCK).isNotNull())

    def where(self, condition: Column) -> Timeline:
        return replace(self, frame=self.frame.where(condition))

    def select(self, *columns: str) -> Timeline:
        """Select ``columns`` along with the grouping and order columns."""
        return replace(
            self, frame=self.frame.select(*self.sorted_groups, *self.order, *columns)
        )

    def with_columns(self, columns: Mapping[str, Column]) -> Timeline:
        return replace(self, frame=self.frame.withColumns(dict(columns)))

    def reordered(self, order: Sequence[str], within: Sequence[str] = ()) -> Timeline:
        """Return a timeline with a new sort order, optionally adding the ``within`` columns to its keys."""
        keys = (*self.keys, *within)
        if self.is_cut:
            return Timeline.of(materialize(self.rows), keys, order)
        reordered = Timeline(self.frame, keys, tuple(order), tasks=self.tasks)
        return reordered if self.keys else reordered._hashed()

    def running(self, **measures: Measure) -> Timeline:
        """Add measures over the key's rows up to and including the current row."""
        return self._scan(measures, descending=False, last_row=Window.currentRow)

    def before(self, **measures: Measure) -> Timeline:
        """Add measures over the key's preceding rows; null where there are none."""
        return self._scan(measures, descending=False, last_row=-1)

    def after(self, **measures: Measure) -> Timeline:
        """Add measures over the key's following rows; null where there are none."""
        return self._scan(measures, descending=True, last_row=-1)

    def overall(self, **measures: Measure) -> Timeline:
        """Add measures over all rows of the key."""
        shuffled = self._shuffled()
        unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        windowed_df = _apply_window_frame(
            seed(shuffled.frame, measures),
            measures,
            self.sorted_groups,
            self.order,
            unbounded_frame,
        )
        if not self.is_cut:
            return replace(shuffled, frame=windowed_df)
        joined_df = self._with_other_blocks(windowed_df, measures, unbounded_frame)
        return shuffled._settled(
            joined_df, {name: coalesce(f"_others_{name}", name) for name in measures}
        )

    def lagged(self, value_col: str, lag_cols: Sequence[str]) -> Timeline:
        """Add per-key lags 1, 2, ... of ``value_col``, named by ``lag_cols``; null where there is no such row."""
        block_window = Window.partitionBy(*self.sorted_groups).orderBy(*self.order)
        lags = {
            name: lag(value_col, offset).over(block_window)
            for offset, name in enumerate(lag_cols, 1)
        }
        shuffled = self._shuffled()
        if not self.is_cut:
            return shuffled.with_columns(lags)
        reverse_row_number = F.row_number().over(
            Window.partitionBy(*self.groups).orderBy(*map(desc, self.order))
        )
        tails_df = (
            self.cut_rows.select(
                *self.groups, reverse_row_number.alias("_from_end"), value_col
            )
            .where(col("_from_end") <= len(lag_cols))
            .groupBy(*self.groups)
            .agg(
                sort_array(collect_list(struct("_from_end", value_col)), asc=False)[
                    value_col
                ].alias("_tail")
            )
        )
        preceding_blocks_window = (
            Window.partitionBy(*self.keys)
            .orderBy(BLOCK)
            .rowsBetween(-len(lag_cols), -1)
        )
        tails_df = tails_df.withColumn(
            "_tail", flatten(collect_list("_tail").over(preceding_blocks_window))
        )
        row_number = col("_row")
        numbered_df = shuffled.frame.withColumns(
            {**lags, "_row": F.row_number().over(block_window)}
        )
        joined_df = join_block_metadata(numbered_df, checkpoint(tails_df), self.groups)
        cross_block_lags = {
            name: when(row_number > offset, col(name)).otherwise(
                try_element_at("_tail", row_number - offset - 1)
            )
            for offset, name in enumerate(lag_cols, 1)
        }
        return replace(
            shuffled,
            frame=joined_df.withColumns(cross_block_lags).drop("_row", "_tail"),
        )

    def _hashed(self) -> Timeline:
        return (
            self.with_columns({GROUP_HASH: F.hash(*self.groups)}) if self.keys else self
        )

    def _shuffled(self) -> Timeline:
        if not (self.tasks and self.groups):
            return self
        return replace(
            self, frame=self.frame.repartition(self.tasks, *self.groups), tasks=None
        )

    def _scan(self, measures: Measures, descending: bool, last_row: int) -> Timeline:
        # Scan following rows in descending order, since Spark evaluates unbounded-following frames in quadratic time.
        if not measures:
            return self
        shuffled = self._shuffled()
        frame_bounds = (Window.unboundedPreceding, last_row)
        windowed_df = _apply_window_frame(
            seed(shuffled.frame, measures),
            measures,
            self.sorted_groups,
            self.order,
            frame_bounds,
            descending,
        )
        if not self.is_cut:
            return replace(shuffled, frame=windowed_df)
        joined_df = self._with_other_blocks(
            windowed_df, measures, (Window.unboundedPreceding, -1), descending
        )
        result_cols = {}
        for name, measure in measures.items():
            in_block = col(name)
            cross_block = col(f"_others_{name}")
            result_cols[name] = (
                measure.paired(in_block, cross_block)
                if descending
                else measure.paired(cross_block, in_block)
            )
        return shuffled._settled(joined_df, result_cols)

    def _with_other_blocks(
        self,
        windowed_df: DataFrame,
        measures: Measures,
        frame_bounds: tuple[int, int],
        descending: bool = False,
    ) -> DataFrame:
        """Join each row to the measures aggregated over the blocks within ``frame_bounds`` of its own block."""
        block_aggs_df = merge(
            seed(self.cut_rows, measures), self.groups, measures, self.order
        )
        cross_block_df = _apply_window_frame(
            block_aggs_df, measures, self.keys, [BLOCK], frame_bounds, descending
        )
        cross_block_df = cross_block_df.withColumnsRenamed(
            {name: f"_others_{name}" for name in measures}
        )
        return join_block_metadata(windowed_df, checkpoint(cross_block_df), self.groups)

    def _settled(
        self, joined_df: DataFrame, result_cols: dict[str, Column]
    ) -> Timeline:
        return replace(
            self,
            frame=joined_df.withColumns(result_cols).drop(
                *(f"_others_{name}" for name in result_cols)
            ),
        )


def _apply_window_frame(
    seeded_df: DataFrame,
    measures: Measures,
    partition_cols: Sequence[str],
    order: Sequence[str],
    frame_bounds: tuple[int, int],
    descending: bool = False,
) -> DataFrame:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*map(desc if descending else asc, order))
        .rowsBetween(*frame_bounds)
    )
    return seeded_df.withColumns(
        {
            name: measure.framed(name, descending).over(window)
            for name, measure in measures.items()
        }
    )
