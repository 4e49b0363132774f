"""Salted joins for skewed join keys.

Adaptive query execution only splits skewed partitions above hundreds of megabytes, and not at all if one side is
aggregated by the join key. Hot keys are therefore detected up front and salted. This affects only partitioning, never
the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from emberline.llm.frames import get_shuffle_partitions, staged
from emberline.operators.blocks import (
    MIN_BLOCK_ROWS,
    MIN_BLOCK_ROWS_SETTING,
    SAMPLES_PER_BLOCK,
)

# Caps the broadcast, which takes 16 bytes per salted key. Any key beyond the cap has under 1/_MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 1 << 18
_SALTS_PER_PARTITION = 8


@dataclass(frozen=True)
class HotKeys:
    """Values of ``key`` with too many rows for one task. The ``member`` column distinguishes rows within a key.

    ``salts`` holds each hot key's hash (``_crowd``) and salt count (``_n_salts``), or is None if there are no hot keys.
    """

    key: str
    member: str
    salts: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, key: str, member: str, *, row_cost: int = 1) -> HotKeys:
        """Eagerly detect hot keys from a hash sample. ``row_cost`` is a row's cost relative to a narrow numeric row."""
        spark = df.sparkSession
        rows_per_salt = max(
            int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(MIN_BLOCK_ROWS)))
            // row_cost,
            1,
        )
        sample_interval = max(rows_per_salt // SAMPLES_PER_BLOCK, 1)
        sample_df = df.where(xxhash64(key, member) % sample_interval == 0)
        estimated_counts = sample_df.groupBy(xxhash64(key).alias("_crowd")).agg(
            (count("*") * sample_interval).alias("size")
        )
        hot_keys = estimated_counts.where(col("size") > rows_per_salt)
        if not hot_keys.count():
            return cls(key, member, None)
        n_salts = least(
            ceil(col("size") / rows_per_salt),
            lit(_SALTS_PER_PARTITION * get_shuffle_partitions(spark)),
        )
        top_keys = hot_keys.orderBy(desc("size"), "_crowd").limit(_MAX_HOT_KEYS)
        return cls(
            key, member, staged(top_keys.select("_crowd", n_salts.alias("_n_salts")))
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join on the key, salting hot keys in ``df`` and replicating ``lookup_df`` rows to each salt."""
        if df.select(self.key).dtypes != lookup_df.select(self.key).dtypes:
            raise TypeError(
                f"{self.key} must have the same type on both sides, or its hashes would differ"
            )
        if self.salts is None:
            return df.join(lookup_df, self.key, how)
        n_salts = coalesce("_n_salts", lit(1))
        salted_df = self._sized(df).withColumn(
            "_salt", pmod(xxhash64(self.member), n_salts)
        )
        replicated_df = self._sized(lookup_df).withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return (
            salted_df.drop("_n_salts")
            .join(replicated_df.drop("_n_salts"), [self.key, "_salt"], how)
            .drop("_salt")
        )

    def _sized(self, df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_crowd", xxhash64(self.key))
        return hashed_df.join(broadcast(self.salts), "_crowd", "left").drop("_crowd")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, member: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with few rows per key, salting hot keys. ``df`` is read twice."""
    return HotKeys.of(df, key, member).join(df, lookup_df, how)
