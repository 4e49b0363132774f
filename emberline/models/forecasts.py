"""Forecast each sensor's next temperature and its risk of exceeding the high-temperature limit.

Both models are linear in features derived from the sensor's own history. They are fitted with MLlib and then applied as
plain column expressions. The last 20% of each sensor's readings are held out from training and scored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    when,
)

from emberline.operators.measures import count, count_if, first, total
from emberline.operators.routing import HIGH_ABOVE
from emberline.operators.timeline import Timeline
from emberline.session import compute_task_count
from emberline.storage import materialize

HOLDOUT_DIVISOR = 5
LAG_COLUMNS = ("previous_temperature", "lag_2", "lag_3", "lag_4", "lag_5")
# Difference features are clipped at several scales (in degrees) so that drift and spikes get different weights.
DIFFERENCE_SCALES = (1.0, 4.0, 16.0)
HEADROOM_SCALES = (0.5, 1.5, 4.0, 12.0, 40.0)
MAX_TRAINING_CHANGE = 64.0
RIDGE_PENALTY = 1e-4
# Cached feature vectors are much larger than their materialized rows; this many take about 50 MB.
EXAMPLES_PER_TASK = 1 << 18
# Each of the many scans buffers a hot sensor's block again, so keep blocks small regardless of input size.
BLOCK_ROWS = 1 << 17


def _build_lagged_timeline(readings: DataFrame) -> Timeline:
    """Order readings by (ts, seq) and add lag columns, the row ``number`` and the per-sensor row count ``n``."""
    timeline = Timeline.of(
        readings, ["sensor_id"], ["ts", "seq"], max_block_rows=BLOCK_ROWS
    ).select("temperature")
    return (
        timeline.running(number=count())
        .overall(n=count())
        .lagged("temperature", LAG_COLUMNS)
    )


def _training_row_count() -> Column:
    return expr(f"n - n div {HOLDOUT_DIVISOR}")


def _clip_symmetric(value: Column, bound: float) -> Column:
    return greatest(lit(-bound), least(lit(bound), value))


def _median_of_three(a: Column, b: Column, c: Column) -> Column:
    return greatest(least(a, b), least(greatest(a, b), c))


def _with_rolling_medians(rows: DataFrame, recent_cols: Sequence[str]) -> DataFrame:
    """Add ``level_3`` and ``level_5``, the medians of the last three and five temperatures.

    Missing lags are filled with the oldest available value.
    """
    a, b, c, d, e = map(col, recent_cols)
    filled = rows.withColumns(
        {
            name: coalesce(*reversed(recent_cols[: index + 1]))
            for index, name in enumerate(recent_cols)
        }
    )
    middle_low = greatest(least(a, b), least(c, d))
    middle_high = least(greatest(a, b), greatest(c, d))
    return filled.withColumns(
        {
            "level_3": _median_of_three(a, b, c),
            "level_5": _median_of_three(middle_low, middle_high, e),
        }
    )


def _fit_linear_predictor(
    train_df: DataFrame, label: Column, features: Sequence[Column], family: str
) -> Column:
    """Fit a generalised linear model on materialized rows and return its linear predictor as a column expression.

    Constant labels produce a constant predictor. Least squares needs a single pass, so its feature vectors are built
    on the fly. Other families are iterative and cache the vectors, with a partition count that scales with the input.
    """
    label = label.cast("double")
    n_examples, min_label, max_label = train_df.agg(
        F.count("*"), F.min(label), F.max(label)
    ).first()
    if not n_examples:
        return lit(0.0)
    if min_label == max_label:
        return lit(
            min_label
            if family == "gaussian"
            else math.copysign(math.log(n_examples + 1), min_label - 0.5)
        )
    example_cols = [
        label.alias("label"),
        array_to_vector(array(*features)).alias("features"),
    ]
    if family == "gaussian":
        examples = train_df.select(*example_cols)
    else:
        n_tasks = compute_task_count(
            train_df.sparkSession, n_examples, EXAMPLES_PER_TASK
        )
        examples = train_df.repartition(n_tasks, "seq").select(*example_cols).persist()
    try:
        model = GeneralizedLinearRegression(
            family=family, regParam=RIDGE_PENALTY, tol=1e-2
        ).fit(examples)
    finally:
        examples.unpersist()
    return sum(
        (
            weight * feature
            for weight, feature in zip(model.coefficients.toArray().tolist(), features)
        ),
        lit(model.intercept),
    )


def forecast_next_temperature(readings: DataFrame) -> DataFrame:
    """Return the holdout readings with their ``previous_temperature`` and ``predicted`` temperature.

    The model predicts a residual from the median of the last five temperatures, making it robust to a single spike.
    """
    rows = _build_lagged_timeline(readings).rows.where(col("number") > 1)
    rows = materialize(
        rows.select(
            "seq",
            "sensor_id",
            "temperature",
            *LAG_COLUMNS,
            (col("number") > _training_row_count()).alias("held_out"),
        )
    )
    rows = _with_rolling_medians(rows, LAG_COLUMNS)
    baseline = col("level_5")
    features = [
        _clip_symmetric(col(name) - baseline, scale)
        for name in (*LAG_COLUMNS[:3], "level_3")
        for scale in DIFFERENCE_SCALES
    ]
    residual = _clip_symmetric(col("temperature") - baseline, MAX_TRAINING_CHANGE)
    predicted = baseline + _fit_linear_predictor(
        rows.where(~col("held_out")), residual, features, "gaussian"
    )
    return rows.where("held_out").select(
        "seq",
        "sensor_id",
        "temperature",
        "previous_temperature",
        predicted.alias("predicted"),
    )


def score_high_risk(
    readings: DataFrame, limit: float = HIGH_ABOVE, horizon: int = 5
) -> DataFrame:
    """Estimate the probability that one of the next ``horizon`` readings exceeds ``limit``.

    Returns the predicted ``risk`` and the observed label ``went_high`` for holdout readings at or below the limit.
    Training uses only examples whose entire horizon precedes the holdout set.
    """
    temperature = col("temperature")
    row_number = col("number")
    abs_diff = _clip_symmetric(
        F.abs(temperature - col("previous_temperature")), DIFFERENCE_SCALES[1]
    )
    examples = (
        _build_lagged_timeline(readings)
        .running(n_high=count_if(temperature > limit), travelled=total(abs_diff))
        .after(next_high=first(when(temperature > limit, row_number)))
        .rows.where((temperature <= limit) & (row_number + horizon <= col("n")))
        .select(
            "seq",
            "sensor_id",
            "temperature",
            *LAG_COLUMNS[:4],
            (col("n_high") / row_number).alias("share_high"),
            ((coalesce("travelled", lit(0.0)) + 0.5) / row_number).alias("usual_step"),
            coalesce(col("next_high") <= row_number + horizon, lit(False)).alias(
                "went_high"
            ),
            (row_number + horizon <= _training_row_count()).alias("trains"),
            (row_number > _training_row_count()).alias("held_out"),
        )
    )
    examples = _with_rolling_medians(
        materialize(examples), ("temperature", *LAG_COLUMNS[:4])
    )
    levels = (temperature, col("level_3"), col("level_5"))
    features = [
        _clip_symmetric(limit - level, scale)
        for level in levels
        for scale in HEADROOM_SCALES
    ]
    features += [
        col("share_high"),
        col("usual_step"),
        _clip_symmetric((limit - temperature) / col("usual_step"), 8.0),
    ]
    logit = _fit_linear_predictor(
        examples.where("trains"), col("went_high"), features, "binomial"
    )
    return examples.where("held_out").select(
        "seq", "sensor_id", "went_high", (1 / (1 + exp(-logit))).alias("risk")
    )
