"""Exact per-row watermarks that record event-time progress as of each row's arrival.

Spark's built-in watermark advances once per micro-batch and silently drops late rows. Here the watermark is a column,
so results don't depend on batch boundaries, and late rows can be kept, counted or routed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from emberline.functions.numbers import floor_to
from emberline.operators.measures import highest, lowest
from emberline.operators.timeline import Timeline
from emberline.storage import materialize

# Sentinels below and above every real timestamp, with headroom to add or subtract a duration without overflow.
MIN_TIME = -(1 << 62)
MAX_TIME = 1 << 62
# Maximum distinct timestamps whose first arrivals are broadcast: 24 days of seconds, at up to two rows each or 200 MB.
MAX_CLOCK_STEPS = 1 << 21
MAX_TIMES_PER_SLOT = 256
SMALL_JOIN_MAX_COMPARISONS = 1 << 28


@dataclass(frozen=True)
class Arrivals:
    """Arrival-order statistics. ``firsts`` holds the first ``arrival`` of each distinct ``time``.

    For empty input, ``n_times`` is 0 and the other numeric fields are None.
    """

    firsts: DataFrame
    n_rows: int | None
    n_times: int
    first: int | None
    last: int | None
    greatest_time: int | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        time: Column | str,
        order: str,
        persist: Callable[[DataFrame], DataFrame] = materialize,
    ) -> Arrivals:
        """Compute the statistics in one pass over ``df``, storing the result for reuse with ``persist``."""
        grouped_by_time = df.select(time, order).toDF("time", "arrival").groupBy("time")
        first_arrivals_df = persist(
            grouped_by_time.agg(
                *map(
                    expr,
                    (
                        "count(*) AS n",
                        "min(arrival) AS arrival",
                        "max(arrival) AS last",
                    ),
                )
            )
        )
        totals_df = first_arrivals_df.selectExpr(
            "sum(n)", "count(time)", "min(arrival)", "max(last)", "max(time)"
        )
        return cls(first_arrivals_df, *totals_df.first())

    @property
    def slot_bits(self) -> int:
        """The right shift that buckets arrival numbers into slots averaging one or two distinct timestamps."""
        return min(((self.last - self.first) // self.n_times).bit_length(), 63)

    def are_spread_out(self) -> bool:
        """Return whether it is cheap to compare each row with every timestamp that first arrives in its slot."""
        if not self.n_times or self.n_rows * self.n_times <= SMALL_JOIN_MAX_COMPARISONS:
            return True
        slot_counts_df = (
            self.firsts.coalesce(1)
            .groupBy(expr(f"arrival >> {self.slot_bits}"))
            .count()
        )
        max_slot_size = slot_counts_df.selectExpr("max(count)").first()[0]
        return (
            max_slot_size <= MAX_TIMES_PER_SLOT
            or self.n_rows * max_slot_size <= SMALL_JOIN_MAX_COMPARISONS
        )


def with_watermark(
    df: DataFrame,
    delay: int,
    *,
    time: Column | str = "ts",
    order: str = "seq",
    seen: int | None = None,
    max_steps: int = MAX_CLOCK_STEPS,
    arrivals: Arrivals | None = None,
) -> DataFrame:
    """Add ``watermark``: the maximum ``time`` of all preceding rows minus ``delay``, or null if there is none.

    Rows with a null ``time`` don't advance it, so ``when(is_marker, ts)`` gives a punctuated watermark. ``seen`` is the
    maximum event time observed before this DataFrame. Pass ``arrivals`` to reuse precomputed statistics.

    The running maximum can only change on a timestamp's first arrival. If there are at most ``max_steps`` distinct
    timestamps and their first arrivals aren't skewed, these are broadcast and the input rows aren't shuffled. Otherwise
    the rows are sorted in blocks.
    """
    if max_steps and not arrivals:
        arrivals = Arrivals.of(df, time, order)
    if arrivals and arrivals.n_times <= max_steps and arrivals.are_spread_out():
        running_max_df = _look_up_clock(df, order, arrivals)
    else:
        running_max_df = (
            Timeline.of(df, [], [order]).before(watermark=highest(time)).rows
        )
    return running_max_df.withColumn(
        "watermark", greatest("watermark", lit(seen).cast("bigint")) - delay
    )


def _look_up_clock(df: DataFrame, order: str, arrivals: Arrivals) -> DataFrame:
    """Look up the maximum event time before each row's arrival, using a broadcast range join bucketed by slot."""
    if not arrivals.n_times:
        return df.withColumn("watermark", lit(None).cast("bigint"))
    over_clause = "OVER (PARTITION BY time IS NULL ORDER BY arrival)"
    shift = arrivals.slot_bits
    new_maxima_df = (
        arrivals.firsts.coalesce(1)
        .selectExpr("*", f"max(time) {over_clause} AS greatest")
        .where("time = greatest")
    )
    intervals_df = new_maxima_df.selectExpr(
        "time AS watermark",
        "arrival AS _after",
        f"lead(arrival, 1, {arrivals.last}) {over_clause} AS _until",
    )
    slots_df = intervals_df.selectExpr(
        "*", f"explode(sequence(_after >> {shift}, _until >> {shift})) AS _slot"
    )
    join_condition = expr(
        f"`{order}` >> {shift} = _slot AND _after < `{order}` AND `{order}` <= _until"
    )
    return df.join(broadcast(slots_df), join_condition, "left").drop(
        "_after", "_until", "_slot"
    )


def with_min_partition_watermark(
    df: DataFrame, delay: int, *, clock: str, order: Sequence[str], slowest: int
) -> DataFrame:
    """Add ``watermark``: the minimum event-time clock across partitions just before each row, minus ``delay``.

    The ``clock`` column holds the clock of the row's own partition just before the row, or null if it has none.
    ``slowest`` is the minimum clock after the last row. A partition's clock stays at the value recorded on its next row
    until that row arrives, and clocks never decrease, so the minimum clock at any point is the minimum recorded on the
    current and following rows.
    """
    partition_clock = coalesce(clock, lit(MIN_TIME))
    following_min_df = (
        Timeline.of(df, [], order).after(watermark=lowest(partition_clock)).rows
    )
    min_clock = least("watermark", partition_clock, lit(slowest))
    return following_min_df.withColumn(
        "watermark", when(min_clock > MIN_TIME, min_clock - delay)
    )


def watermark_reached(time: Column) -> Column:
    """Return whether the row's watermark has reached ``time``; false if the watermark is null."""
    return coalesce(col("watermark") >= time, lit(False))


def classify_lateness(window_end: Column, grace: int) -> Column:
    """Classify a row as ``on_time`` while its window is open, ``refire`` during the grace period, or ``late`` after."""
    return (
        when(watermark_reached(window_end + grace), "late")
        .when(watermark_reached(window_end), "refire")
        .otherwise("on_time")
    )


def with_disorder(df: DataFrame, *, time: str = "ts", order: str = "seq") -> DataFrame:
    """Add ``disorder``: how far the row's event time lags the maximum of the preceding rows, or 0 if it is in order."""
    watermarked_df = with_watermark(df, 0, time=time, order=order)
    return watermarked_df.withColumn(
        "disorder", greatest(col("watermark") - col(time), lit(0))
    ).drop("watermark")


def sweep_delays(
    df: DataFrame,
    delays: Sequence[int],
    graces: Sequence[int],
    size: int,
    *,
    key: str = "sensor_id",
    time: str = "ts",
    order: str = "seq",
) -> DataFrame:
    """For each delay and grace period, count the on-time, refire and late rows, and the windows with only late rows.

    All combinations are evaluated in one pass, using how far the maximum event time was past each row's window end
    when the row arrived.
    """
    thresholds = sorted({delay + grace for delay in delays for grace in (0, *graces)})
    lateness = col("_overrun")
    watermarked_df = with_watermark(
        df.select(key, time, order), 0, time=time, order=order
    )
    watermarked_df = watermarked_df.withColumn("_end", floor_to(col(time), size) + size)
    per_window_df = (
        watermarked_df.withColumn(
            "_overrun", coalesce(col("watermark") - col("_end"), lit(MIN_TIME))
        )
        .groupBy(key, "_end")
        .agg(
            count("*").alias("_rows"),
            F.min(lateness).alias("_least"),
            *(
                count_if(lateness >= threshold).alias(f"_past_{threshold}")
                for threshold in thresholds
            ),
        )
    )
    totals_df = per_window_df.agg(
        coalesce(F.sum("_rows"), lit(0)).alias("_rows"),
        *(
            coalesce(F.sum(f"_past_{threshold}"), lit(0)).alias(f"_past_{threshold}")
            for threshold in thresholds
        ),
        *(
            count_if(col("_least") >= threshold).alias(f"_lost_{threshold}")
            for threshold in thresholds
        ),
    )
    result_structs = [
        struct(
            lit(delay).alias("delay_seconds"),
            lit(grace).alias("grace_seconds"),
            (col("_rows") - col(f"_past_{delay}")).alias("n_on_time"),
            (col(f"_past_{delay}") - col(f"_past_{delay + grace}")).alias("n_refire"),
            col(f"_past_{delay + grace}").alias("n_late"),
            col(f"_lost_{delay + grace}").alias("n_windows_lost"),
        )
        for delay in delays
        for grace in graces
    ]
    return totals_df.select(inline(array(*result_structs)))


def estimate_watermark_delays(
    df: DataFrame,
    coverage_percents: Sequence[int],
    *,
    time: str = "ts",
    order: str = "seq",
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate the watermark delay that covers each percentage of rows, with a relative rank error of ``1 / accuracy``."""
    quantiles = [percent / 100 for percent in coverage_percents]
    totals_df = with_disorder(df.select(time, order), time=time, order=order).agg(
        count("*").alias("n_rows"),
        F.max("disorder").alias("max_disorder"),
        percentile_approx("disorder", quantiles, accuracy).alias("delay_seconds"),
    )
    return (
        totals_df.where(col("n_rows") > 0)
        .withColumn("coverage_percent", lit(list(coverage_percents)))
        .select(
            "n_rows",
            "max_disorder",
            inline(arrays_zip("coverage_percent", "delay_seconds")),
        )
    )
