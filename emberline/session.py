"""Spark session creation and configuration."""

from __future__ import annotations

import math
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

# Spread small-file reads across all cores, skip the sort when writing few partitions, and store timestamps as INT64.
FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Static settings that must be configured before the session starts.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each micro-batch compiles more classes than the default codegen cache holds, and rebuilds its query plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCK = threading.Lock()
_SETTING_REF_COUNTS: WeakKeyDictionary[SparkSession, Counter[str]] = WeakKeyDictionary()


def build_session(
    app_name: str = "emberline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, defer to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_default_settings(
        spark, {**FILE_SETTINGS, "spark.sql.session.timeZone": "UTC"}
    )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def compute_task_count(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return the smallest multiple of the core count for which tasks average at most ``rows_per_task`` rows."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * math.ceil(n_rows / (n_cores * rows_per_task))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Contexts may overlap across threads. Each setting is reference-counted and unset when its last context exits.
    """
    with _LOCK:
        ref_counts = _SETTING_REF_COUNTS.setdefault(spark, Counter())
        acquired_keys = {
            *_apply_default_settings(spark, settings),
            *(key for key in settings if ref_counts[key]),
        }
        ref_counts.update(acquired_keys)
    try:
        yield
    finally:
        with _LOCK:
            ref_counts.subtract(acquired_keys)
            for key in acquired_keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
