"""Jobs that compute running per-sensor aggregates over a stream and route the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from emberline.functions.numbers import split_fixed_point
from emberline.functions.times import MICROS_PER_SECOND
from emberline.jobs.inputs import (
    SENSOR_KEYS,
    DeliveryOrder,
    create_append_tables,
    line_job,
    reading_job,
    stream_readings,
)
from emberline.operators.folds import Reducer
from emberline.operators.measures import (
    EXTREMES,
    count,
    count_if,
    first,
    highest,
    last,
    merge,
    seed,
    summarize,
    total,
)
from emberline.operators.readings import READING_FIELDS
from emberline.operators.routing import (
    HIGH_ABOVE,
    HIGH_LOW_OUTPUTS,
    temperature_band,
    route_by_tags,
)
from emberline.operators.windows import Windows, top_n_per_group
from emberline.sinks.tables import AppendTable, UpsertTable, Sink
from emberline.streaming.folds import rolling_fold
from emberline.streaming.job import StreamJob, build_sink_job
from emberline.streaming.micro_batch import MicroBatch
from emberline.streaming.rolling import emit_count_windows, with_rolling_aggregates
from emberline.streaming.windows import emit_due_snapshots


def route_readings(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    limit: float = HIGH_ABOVE,
) -> StreamJob:
    """Route each reading to the ``high`` or ``low`` subdirectory of ``routes``, and also to ``all``."""
    readings = stream_readings(spark, source, any_order=True).select(
        "seq", *READING_FIELDS
    )
    routed = route_by_tags(
        readings, array(temperature_band(col("temperature"), limit)), HIGH_LOW_OUTPUTS
    )
    return build_sink_job(
        routed,
        "routes",
        AppendTable(spark, f"{output}/routes", label="output_name"),
        checkpoint,
    )


def route_rolling_extremes(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    limit: float = HIGH_ABOVE,
    warning: str = "high temperature warning",
) -> StreamJob:
    """Track each sensor's latest timestamp and minimum temperature, and route each update by that minimum.

    Writes the updates to ``rolling``, the labeled high, low and all routes to ``routes``, the union of high and low
    to ``union``, and a warning or normal notice per update to ``notices``.
    """

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        updates = with_rolling_aggregates(
            batch, "extremes", readings, SENSOR_KEYS, ["seq"], EXTREMES
        ).select("seq", "sensor_id", *EXTREMES)
        updates = batch.cache(updates)
        batch.emit("rolling", updates)
        tagged = updates.withColumn(
            "route", temperature_band(col("min_temperature"), limit)
        )
        batch.emit("routes", route_by_tags(tagged, array("route"), HIGH_LOW_OUTPUTS))
        high_df, low_df = (tagged.where(col("route") == tag) for tag in ("high", "low"))
        batch.emit("union", high_df.unionByName(low_df))
        warnings = high_df.withColumns(
            {"message": lit(warning), "warning_temperature": col("min_temperature")}
        )
        batch.emit(
            "notices",
            warnings.unionByName(
                low_df.withColumn("message", lit("normal")), allowMissingColumns=True
            ),
        )

    sinks = create_append_tables(spark, output, "rolling", "union", "notices")
    sinks["routes"] = AppendTable(spark, f"{output}/routes", label="output_name")
    return line_job(spark, source, output, checkpoint, step, sinks)


def rolling_sums(
    spark: SparkSession, source: str, output: str, checkpoint: str
) -> StreamJob:
    """For each reading, append the sensor's running sum and first reading timestamp to ``sums``.

    The sum is stored exactly and rounded only on output, so it is independent of batch and block boundaries.
    """
    part_sums = {
        f"_part_{index}": total(part)
        for index, part in enumerate(split_fixed_point(col("temperature")))
    }

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        sums = with_rolling_aggregates(
            batch,
            "sums",
            readings,
            SENSOR_KEYS,
            ["seq"],
            {"first_ts": first("ts"), **part_sums},
        )
        batch.emit(
            "sums",
            sums.select(
                "seq",
                "sensor_id",
                "first_ts",
                sum(map(col, part_sums)).alias("running_sum"),
            ),
        )

    return reading_job(
        spark, source, checkpoint, step, create_append_tables(spark, output, "sums")
    )


def reduce_readings(
    spark: SparkSession, source: str, output: str, checkpoint: str, *, reducer: Reducer
) -> StreamJob:
    """For each line, append the running reduction of the sensor's ``ts`` and ``temperature`` records to ``results``."""

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        records = readings.withColumn("record", struct("ts", "temperature"))
        results = rolling_fold(batch, records, SENSOR_KEYS, "record", reducer)
        batch.emit("results", results.select("seq", "sensor_id", "reduced.*"))

    return line_job(
        spark,
        source,
        output,
        checkpoint,
        step,
        create_append_tables(spark, output, "results"),
    )


def sensor_totals(
    spark: SparkSession, source: str, output: str | Sink, checkpoint: str
) -> StreamJob:
    """Maintain each sensor's count, sum, extremes and last temperature in ``totals`` across restarts and failures."""
    measures = {
        "n_readings": count(),
        "sum_temperature": total("temperature"),
        **EXTREMES,
        "last_temperature": last("temperature"),
    }
    totals = summarize(
        stream_readings(spark, source, any_order=True), SENSOR_KEYS, measures, ["seq"]
    )
    sink = (
        UpsertTable(spark, f"{output}/totals", SENSOR_KEYS)
        if isinstance(output, str)
        else output
    )
    return build_sink_job(totals, "totals", sink, checkpoint, mode="update")


def sensor_profiles(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    n_recent: int = 5,
    limit: float = HIGH_ABOVE,
) -> StreamJob:
    """Upsert each sensor's most recent temperatures, counts per band and mean temperature into ``profiles``."""
    is_high = col("temperature") > limit
    measures = {
        "n_high": count_if(is_high),
        "n_low": count_if(~is_high),
        "_sum": total("temperature"),
    }
    reading_struct = struct("seq", "temperature")

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        new_df = seed(readings, measures).select(
            "sensor_id", *measures, array(reading_struct).alias("_recent")
        )
        combined_df = new_df.unionByName(
            batch.recall("profiles", SENSOR_KEYS, like=new_df)
        )
        recent_df = top_n_per_group(
            combined_df.select("sensor_id", inline("_recent")),
            SENSOR_KEYS,
            [desc("seq")],
            n_recent,
        )
        recent_by_sensor = recent_df.groupBy("sensor_id").agg(
            sort_array(collect_list(reading_struct)).alias("_recent")
        )
        profiles = batch.cache(
            merge(combined_df, SENSOR_KEYS, measures).join(
                recent_by_sensor, "sensor_id"
            )
        )
        batch.remember("profiles", SENSOR_KEYS, profiles)
        temperatures = col("_recent.temperature").alias("last_temperatures")
        mean = (col("_sum") / (col("n_high") + col("n_low"))).alias("mean_temperature")
        batch.emit(
            "profiles",
            profiles.select("sensor_id", temperatures, "n_high", "n_low", mean),
        )

    return reading_job(
        spark,
        source,
        checkpoint,
        step,
        {"profiles": UpsertTable(spark, f"{output}/profiles", SENSOR_KEYS)},
    )


def count_window_summaries(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    size: int = 5,
    slide: int = 5,
) -> StreamJob:
    """After every ``slide`` readings of a sensor, append a summary of its last ``size`` readings to ``windows``."""
    windows = Windows(size, slide)
    measures = {
        "last_seq": highest("seq"),
        "n_readings": count(),
        **EXTREMES,
        "_sum": total("temperature"),
    }

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        summaries = emit_count_windows(
            batch, readings, SENSOR_KEYS, ["seq"], windows, measures
        )
        batch.emit(
            "windows",
            summaries.withColumn(
                "mean_temperature", col("_sum") / col("n_readings")
            ).drop("_sum"),
        )

    return reading_job(
        spark, source, checkpoint, step, create_append_tables(spark, output, "windows")
    )


def band_counts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    limit: float = HIGH_ABOVE,
) -> StreamJob:
    """Maintain ``counts`` of sensors whose latest reading is high or low, and append the changelog to ``changes``.

    A sensor that changes band is retracted from the old band with a ``delta`` of -1 and added to the new one.
    """
    exploded_deltas = inline(
        expr("array(struct(band, 1 AS delta), struct(_old_band AS band, -1 AS delta))")
    )
    measures = {"n_sensors": total("bigint(delta)")}

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        banded = readings.withColumn(
            "band", temperature_band(col("temperature"), limit)
        )
        banded = with_rolling_aggregates(
            batch,
            "bands",
            banded,
            SENSOR_KEYS,
            ["seq"],
            {"_old_band": last("band")},
            including_own_row=False,
        )
        deltas = (
            banded.where(~col("band").eqNullSafe(col("_old_band")))
            .select("seq", "sensor_id", exploded_deltas)
            .dropna()
        )
        changes = with_rolling_aggregates(
            batch, "counts", batch.cache(deltas), ["band"], ["seq"], measures
        )
        changes = batch.cache(
            changes.select("seq", "band", "sensor_id", "delta", "n_sensors")
        )
        batch.emit("changes", changes)
        batch.emit(
            "counts",
            summarize(changes, ["band"], {"n_sensors": last("n_sensors")}, ["seq"]),
        )

    sinks = {
        **create_append_tables(spark, output, "changes"),
        "counts": UpsertTable(spark, f"{output}/counts", ["band"]),
    }
    return reading_job(spark, source, checkpoint, step, sinks)


def clocked_snapshots(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    every: int = 5,
    max_age: int = 60,
    clock_column: str | None = None,
) -> StreamJob:
    """Append each sensor's last temperature to ``snapshots`` at intervals of ``every`` seconds.

    Values expire after ``max_age`` seconds. Time comes from ``clock_column`` if set, otherwise from the wall clock,
    which ticks even without input. Values carried forward from the previous snapshot are flagged as ``held``.
    """
    interval_micros = every * MICROS_PER_SECOND

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        snapshots = emit_due_snapshots(
            batch,
            readings.drop("ts"),
            SENSOR_KEYS,
            interval_micros,
            max_age * MICROS_PER_SECOND,
        )
        tick = expr(f"tick div {MICROS_PER_SECOND}")
        is_held = col("tick") - col("clock") > interval_micros
        batch.emit(
            "snapshots",
            snapshots.select(
                "sensor_id",
                tick.alias("tick"),
                "seq",
                "temperature",
                is_held.alias("held"),
            ),
        )

    sinks = create_append_tables(spark, output, "snapshots")
    return line_job(
        spark,
        source,
        output,
        checkpoint,
        step,
        sinks,
        order=DeliveryOrder.CLOCK,
        clock_column=clock_column,
    )
