"""Stream-stream joins whose results don't depend on how the streams interleave."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from emberline.operators.joins import as_of_join, interval_join
from emberline.operators.watermarks import watermark_reached
from emberline.operators.windows import top_n_per_group
from emberline.streaming.micro_batch import MicroBatch
from emberline.streaming.watermarks import WatermarkedBatch, advance_clock


def incremental_interval_join(
    batch: MicroBatch,
    left: WatermarkedBatch,
    right: WatermarkedBatch,
    join_keys: Sequence[str],
    left_time: str,
    right_time: str,
    lower_bound: int,
    upper_bound: int,
) -> DataFrame:
    """Return the interval join matches that are new in this batch. Rows behind their stream's watermark are dropped.

    Each row is buffered until the other stream's watermark has passed every timestamp it could match.
    """
    join_inputs = []
    for name, side, time_column, can_still_match in (
        ("left_rows", left, left_time, col(left_time) + upper_bound >= right.after),
        ("right_rows", right, right_time, col(right_time) - lower_bound >= left.after),
    ):
        new_df = (
            side.rows.where(~watermark_reached(col(time_column) + 1))
            .drop("watermark")
            .withColumn(f"_new_{name}", lit(True))
        )
        combined_df = batch.cache(batch.with_carried(name, new_df))
        batch.carry(
            name,
            combined_df.where(can_still_match).withColumn(f"_new_{name}", lit(False)),
        )
        join_inputs.append(combined_df)
    joined_df = interval_join(
        *join_inputs, join_keys, left_time, right_time, lower_bound, upper_bound
    )
    return joined_df.where(col("_new_left_rows") | col("_new_right_rows")).drop(
        "_new_left_rows", "_new_right_rows"
    )


def with_latest_control(
    batch: MicroBatch,
    data_df: DataFrame,
    control_df: DataFrame,
    join_keys: Sequence[str],
    clock_column: str,
    row_id: str,
    control_id: str,
    max_wait: int | None = None,
    order_check_names: tuple[str | None, str | None] = (None, None),
) -> DataFrame:
    """As-of join a data stream with a control stream. Both must arrive ordered by the integer ``clock_column``.

    A data row is buffered until the control stream has advanced past it, since an earlier control row may still arrive.
    ``max_wait`` bounds that delay for control streams that may go idle. It is measured on the data stream's clock and,
    in a job with a heartbeat, on the wall clock while no data arrives. Each key's latest control row never expires.
    ``order_check_names`` identifies the batch's ordering checks for the data and control streams, if any.
    """
    data_check, control_check = order_check_names
    previous_data_clock = batch.marks.get("rows_clock")
    data_clock = advance_clock(batch, "rows_clock", data_df, clock_column, data_check)
    control_clock = advance_clock(
        batch, "controls_clock", control_df, clock_column, control_check
    )
    if max_wait is not None:
        if data_clock != previous_data_clock or not batch.marks.get("rows_heard_at"):
            batch.marks["rows_heard_at"] = batch.wall_clock
        idle_duration = (
            batch.wall_clock - batch.marks["rows_heard_at"] if batch.wall_clock else 0
        )
        control_clock = max(control_clock, data_clock + idle_duration - max_wait)
    data_df = batch.with_carried("waiting_rows", data_df)
    control_df = batch.with_carried("controls", control_df)

    is_ready = col(clock_column) < control_clock
    batch.carry("waiting_rows", data_df.where(~is_ready))
    is_past = col(clock_column) <= min(data_clock, control_clock)
    latest_df = top_n_per_group(
        control_df.where(is_past), join_keys, [desc(clock_column), desc(control_id)], 1
    ).drop("place")
    batch.carry("controls", latest_df.unionByName(control_df.where(~is_past)))
    return as_of_join(
        data_df.where(is_ready), control_df, join_keys, clock_column, row_id, control_id
    )
