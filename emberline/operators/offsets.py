"""Audit consumed offsets for gaps and duplicate deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    explode,
    expr,
    lit,
    shiftleft,
    shiftright,
    when,
)


def audit_offsets(
    messages: DataFrame, log_keys: Sequence[str], offset_col: str = "msg_offset"
) -> DataFrame:
    """Return each log's offset range, gap count, and counts of received, redelivered and missing messages.

    Offsets are packed into 64-bit bitmap words before the shuffle, and no sort is needed. Gaps are counted from runs of
    consecutive offsets: a run starts at each offset whose predecessor is missing. The predecessor's bit is either in
    the same word or carried over from the previous word.
    """
    bitmaps = messages.groupBy(*log_keys, shiftright(offset_col, 6).alias("_word")).agg(
        bit_or(expr(f"shiftleft(1L, int(`{offset_col}` & 63))")).alias("_bits"),
        count("*").alias("_rows"),
        F.min(offset_col).alias("first_offset"),
        F.max(offset_col).alias("last_offset"),
    )
    bits = col("_bits")
    carry_flags = when(bits < 0, array(lit(0), lit(1))).otherwise(array(lit(0)))
    is_original = col("_spill") == 0
    with_carry = (
        bitmaps.withColumn("_spill", explode(carry_flags))
        .groupBy(*log_keys, col("_word") + col("_spill"))
        .agg(
            *(
                F.max(when(is_original, col(name))).alias(name)
                for name in ("_bits", "_rows", "first_offset", "last_offset")
            ),
            F.max("_spill").alias("_spill"),
        )
    )
    predecessor_bits = shiftleft(bits, 1).bitwiseOR(col("_spill"))
    totals = with_carry.groupBy(*log_keys).agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum(bit_count(bits)).alias("n_messages"),
        F.sum(col("_rows") - bit_count(bits)).alias("n_redelivered"),
        (F.sum(bit_count(bits.bitwiseAND(bitwise_not(predecessor_bits)))) - 1).alias(
            "n_gaps"
        ),
    )
    return totals.withColumn(
        "n_missing", col("last_offset") - col("first_offset") - (col("n_messages") - 1)
    )
