"""User-defined reductions across micro-batches. Each key's partial result is its first value in the next batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from emberline.operators.folds import Reducer, reduce_by_key, rolling_reduce
from emberline.operators.measures import highest, last, summarize
from emberline.operators.windows import Windows
from emberline.streaming.micro_batch import MicroBatch

MIN_SEQ = -(1 << 63)


def rolling_fold(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    reducer: Reducer,
) -> DataFrame:
    """Compute a running reduction per key in ``seq`` order, returning each row's result in the ``reduced`` column."""
    new_df = df.select(*keys, "seq", value_column, lit(True).alias("_new"))
    combined_df = new_df.unionByName(batch.recall("results", keys, like=new_df))
    reduced_df = batch.cache(
        rolling_reduce(combined_df, keys, ["seq"], value_column, reducer).drop(
            value_column
        )
    )
    latest_df = summarize(
        reduced_df,
        keys,
        {"seq": highest("seq"), value_column: last("reduced")},
        ["seq"],
    )
    batch.remember("results", keys, latest_df.withColumn("_new", lit(False)))
    return reduced_df.where("_new").drop("_new")


def fold_closed_windows(
    batch: MicroBatch,
    windowed_df: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    value_column: str,
    reducer: Reducer,
    watermark: int,
) -> DataFrame:
    """Return the windows closed by the watermark, with their values folded in ``seq`` order into ``reduced``."""
    window_keys = [*keys, "window_start"]
    combined_df = batch.with_carried(
        "open_windows", windowed_df.select(*window_keys, "seq", value_column)
    )
    reduced_df = batch.cache(
        reduce_by_key(combined_df, window_keys, ["seq"], value_column, reducer).drop(
            "n_rows"
        )
    )
    open_windows_df = reduced_df.where(windows.end > watermark).withColumnRenamed(
        "reduced", value_column
    )
    batch.carry("open_windows", open_windows_df.withColumn("seq", lit(MIN_SEQ)))
    return reduced_df.where(windows.end <= watermark)
