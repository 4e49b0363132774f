"""Tag rows, route them to outputs by tag, and union multiple inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrays_overlap, col, explode, lit, when

HIGH_ABOVE = 30.0
# Maps each output name to the tags routed to it.
HIGH_LOW_OUTPUTS = {"high": ["high"], "low": ["low"], "all": ["high", "low"]}


def temperature_band(temperature: Column, threshold: float = HIGH_ABOVE) -> Column:
    """Classify a temperature as ``high`` if it exceeds the threshold, otherwise ``low``."""
    return when(temperature > threshold, "high").otherwise("low")


def label_by_conditions(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in ``label_col``."""
    labels = array(*(when(condition, name) for name, condition in conditions.items()))
    return df.select(explode(labels).alias(label_col), "*").where(
        col(label_col).isNotNull()
    )


def route_by_tags(
    df: DataFrame,
    tags: Column,
    outputs: Mapping[str, Sequence[str]],
    label_col: str = "output_name",
) -> DataFrame:
    """Emit each row once per output that matches any of its ``tags``, an array of strings."""
    conditions = {
        name: arrays_overlap(tags, lit(list(output_tags)))
        for name, output_tags in outputs.items()
    }
    return label_by_conditions(df, conditions, label_col)


def union_feeds(feeds: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union all feeds, keeping duplicates, with the feed's name in ``label_col``. Missing columns are null."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in feeds.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
