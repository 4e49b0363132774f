"""Check readings against versioned limit rules shared by all sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    isnan,
    lead,
    lit,
    octet_length,
    substring,
    when,
)

from emberline.operators.measures import first
from emberline.operators.timeline import Timeline

# Broadcast threshold for the rules, estimated as string bytes plus per-version overhead. Larger sets are shuffled.
MAX_BROADCAST_BYTES = 32 << 20
BYTES_PER_VERSION = 96


def rule_violations(
    readings_df: DataFrame,
    rules_df: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per reading and violated rule, with ``rule_name``, ``version_id`` and the violated ``side``.

    A rule version is effective from its ``effective_ts`` until the next version's; the higher ``version_id`` wins
    ties. It applies if it is enabled and the sensor ID starts with its ``id_prefix``; a null prefix matches all sensors.
    A null or NaN limit is never violated. Readings are exploded by ID prefix so that the join is an equi-join.
    """
    rules_df = rules_df.withColumn("id_prefix", coalesce("id_prefix", lit("")))
    estimated_bytes, prefix_lengths = rules_df.agg(
        coalesce(
            F.sum(
                octet_length("rule_name")
                + octet_length("id_prefix")
                + BYTES_PER_VERSION
            ),
            lit(0),
        ),
        collect_set(F.length("id_prefix")),
    ).first()
    order_cols = ["effective_ts", "version_id"]
    if estimated_bytes <= max_broadcast_bytes:
        replaced_at = lead("effective_ts").over(
            Window.partitionBy("rule_name").orderBy(*order_cols)
        )
        versions_df = broadcast(
            rules_df.withColumn("_replaced_at", replaced_at).where("enabled")
        )
    else:
        rule_timeline = Timeline.of(rules_df, ["rule_name"], order_cols)
        versions_df = rule_timeline.after(
            _replaced_at=first("effective_ts")
        ).rows.where("enabled")

    prefixes = array_distinct(
        array(*(substring("sensor_id", 1, length) for length in prefix_lengths or [0]))
    )
    ts = col("ts")
    temperature = col("temperature")
    is_effective = (ts >= col("effective_ts")) & (
        col("_replaced_at").isNull() | (ts < col("_replaced_at"))
    )
    violated_side = when(temperature > col("high_limit"), "high").when(
        (temperature < col("low_limit")) & ~isnan("low_limit"), "low"
    )
    return (
        readings_df.withColumn("id_prefix", explode(prefixes))
        .join(versions_df, "id_prefix")
        .where(is_effective & violated_side.isNotNull())
        .select(
            *readings_df.columns, "rule_name", "version_id", violated_side.alias("side")
        )
    )
