"""Per-sensor jump thresholds learned from historical readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from emberline.operators.alerts import JUMP_THRESHOLD
from emberline.operators.measures import count, highest
from emberline.operators.statistics import ranked_percentile, with_ranks, with_abs_diffs
from emberline.operators.timeline import Timeline


def learn_jump_thresholds(
    readings: DataFrame,
    *,
    percent: int = 95,
    factor: float = 3.0,
    min_threshold: float = 1.0,
    min_steps: int = 20,
    fallback: float = JUMP_THRESHOLD,
) -> DataFrame:
    """Learn a ``threshold`` from the first half of each sensor's steps and count the alerts on the second half.

    A step is the absolute difference between consecutive temperatures. The threshold is ``factor`` times an exact
    percentile of the training steps, floored at ``min_threshold``. Sensors with fewer than ``min_steps`` training steps
    use ``fallback``.
    """
    step = col("step")
    is_train = 2 * (col("number") - 1) < col("n")
    numbered = (
        Timeline.of(readings, ["sensor_id"], ["seq"])
        .running(number=count())
        .overall(n=count())
    )
    steps = (
        with_abs_diffs(numbered, "temperature")
        .with_columns({"early": when(is_train, step), "later": when(~is_train, step)})
        .select("early", "later")
    )
    ranked = with_ranks(steps, "early").overall(
        usual=highest(ranked_percentile("early", percent))
    )
    learned_threshold = greatest(lit(min_threshold), factor * col("usual"))
    threshold = when(col("n_ranked") >= min_steps, learned_threshold).otherwise(
        fallback
    )
    return ranked.rows.groupBy("sensor_id").agg(
        F.count("early").alias("n_train"),
        F.count("later").alias("n_test"),
        F.max(threshold).alias("threshold"),
        count_if(col("later") > threshold).alias("n_alerts"),
    )
