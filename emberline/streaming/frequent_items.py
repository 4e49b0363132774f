"""Approximate frequent items (heavy hitters) in a stream, using a fixed number of counters.

This is the Misra-Gries summary in its mergeable form (Agarwal et al., "Mergeable Summaries", PODS 2012).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from emberline.operators.measures import count, merge, seed
from emberline.streaming.micro_batch import MicroBatch


def frequent_items(
    batch: MicroBatch, df: DataFrame, item_column: str, support: float, error: float
) -> DataFrame:
    """Return the items whose relative frequency so far may be at least ``support``, with their ``approx_total``.

    There are no false negatives, and counts are underestimated by at most ``error`` times the total row count. State
    is limited to ``1 / error`` counters: on overflow, every counter is decremented by the largest evicted count.
    """
    if not 0 < error < support <= 1:
        raise ValueError("the error must be positive and below the support")
    max_counters = math.ceil(1 / error)
    measures = {"approx_total": count()}
    new_counts_df = seed(df.select(item_column), measures)
    counters_df = batch.cache(
        merge(batch.with_carried("counters", new_counts_df), [item_column], measures)
    )
    n_new_rows = (
        counters_df.agg(F.sum("approx_total")).first()[0] or 0
    ) - batch.marks.get("n_carried", 0)
    n_rows = batch.marks["n_rows"] = batch.marks.get("n_rows", 0) + n_new_rows
    max_undercount = batch.marks.get("given_up", 0)

    top_df = counters_df.orderBy(desc("approx_total")).limit(max_counters + 1)
    n_top, top_min, top_sum = top_df.agg(
        F.count("*"), F.min("approx_total"), F.sum("approx_total")
    ).first()
    decrement = top_min if n_top > max_counters else 0
    batch.marks.update(
        given_up=max_undercount + decrement,
        n_carried=(top_sum or 0) - decrement * n_top,
    )
    decremented_df = counters_df.withColumn(
        "approx_total", col("approx_total") - decrement
    )
    batch.carry("counters", decremented_df.where(col("approx_total") > 0))
    return counters_df.where(
        col("approx_total") + max_undercount >= support * n_rows * (1 - 1e-9)
    )
