"""Window aggregation jobs that close windows by watermark or processing time. All durations are in seconds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    window,
)

from emberline.functions.text import equals_ignoring_ascii_case
from emberline.functions.times import MICROS_PER_SECOND
from emberline.jobs.inputs import (
    SENSOR_KEYS,
    TEXT_SCHEME,
    DeliveryOrder,
    create_append_tables,
    line_job,
    reading_job,
    stream_readings,
    topic_job,
)
from emberline.operators.folds import Reducer
from emberline.operators.measures import (
    COUNTED_EXTREMES,
    EXTREMES,
    count,
    highest,
    lowest,
    to_merge_measures,
    summarize,
)
from emberline.operators.readings import READING_FIELDS
from emberline.operators.routing import HIGH_ABOVE
from emberline.operators.watermarks import MIN_TIME, MAX_TIME
from emberline.operators.window_functions import WindowFunction, apply_to_windows
from emberline.operators.windows import Windows
from emberline.sinks.tables import AppendTable, UpsertTable, Sink
from emberline.streaming.deduplication import TOPIC_ORDER
from emberline.streaming.folds import fold_closed_windows
from emberline.streaming.job import EndOfInputSignal, StreamJob, build_sink_job
from emberline.streaming.micro_batch import MicroBatch
from emberline.streaming.watermarks import (
    WatermarkedBatch,
    assign_watermarks,
    assign_min_partition_watermarks,
    assign_min_active_partition_watermarks,
)
from emberline.streaming.windows import (
    accepted,
    emit_closed_sessions,
    emit_closed_window_rows,
    emit_closed_windows,
    get_late_rows,
    emit_windows_with_late_updates,
)

SENSOR_WINDOW_KEYS = ("sensor_id", "window_start")

_watermarked_line_job = partial(line_job, order=DeliveryOrder.SEQ_WITH_WATERMARK)
_watermarked_reading_job = partial(reading_job, order=DeliveryOrder.SEQ_WITH_WATERMARK)


def _finalize_windows(
    batch: MicroBatch, watermarked: WatermarkedBatch, windows: Windows, grace: int = 0
) -> DataFrame:
    """Return the max timestamp, min temperature and count of accepted readings for newly closed or revised windows."""
    windowed = accepted(watermarked.rows, windows, grace)
    return emit_closed_windows(
        batch,
        windowed,
        SENSOR_KEYS,
        windows,
        COUNTED_EXTREMES,
        watermarked.after,
        grace=grace,
    )


def _watermark_and_route_late(
    batch: MicroBatch, readings: DataFrame, windows: Windows, delay: int, grace: int
) -> WatermarkedBatch:
    watermarked = assign_watermarks(
        batch, readings.select("seq", *READING_FIELDS), delay
    )
    batch.emit("late", get_late_rows(watermarked.rows, windows, grace))
    return watermarked


def _create_window_and_late_sinks(spark: SparkSession, output: str) -> dict[str, Sink]:
    return {
        "windows": UpsertTable(spark, f"{output}/windows", SENSOR_WINDOW_KEYS),
        **create_append_tables(spark, output, "late"),
    }


def event_time_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    size: int = 5,
    delay: int = 20,
    grace: int = 1,
) -> StreamJob:
    """Upsert event-time ``windows`` as they close or change during the grace period; later readings go to ``late``."""
    windows = Windows.tumbling(size)

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        batch.emit(
            "windows",
            _finalize_windows(
                batch,
                _watermark_and_route_late(batch, readings, windows, delay, grace),
                windows,
                grace,
            ),
        )

    return _watermarked_line_job(
        spark,
        source,
        output,
        checkpoint,
        step,
        _create_window_and_late_sinks(spark, output),
    )


def sliding_windows_with_grace(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    size: int = 15,
    slide: int = 5,
    delay: int = 20,
    grace: int = 60,
) -> StreamJob:
    """Upsert sliding ``windows`` of typed readings. Only readings too late for all their windows go to ``late``."""
    windows = Windows(size, slide)

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        batch.emit(
            "windows",
            _finalize_windows(
                batch,
                _watermark_and_route_late(batch, readings, windows, delay, grace),
                windows,
                grace,
            ),
        )

    return _watermarked_reading_job(
        spark, source, checkpoint, step, _create_window_and_late_sinks(spark, output)
    )


def processing_time_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    size: int = 5,
    clock_column: str | None = None,
) -> StreamJob:
    """Append per-sensor processing-time ``windows``, using ``clock_column`` if set and otherwise the wall clock.

    With the wall clock, windows close on time even while the source is idle.
    """
    windows = Windows.tumbling(size)

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        windowed = windows.assign(readings, unix_seconds("received_at"))
        windowed = batch.in_order("processing window", windowed, "window_start")
        if batch.is_last or batch.wall_clock:
            now = MAX_TIME if batch.is_last else batch.wall_clock // MICROS_PER_SECOND
        else:
            now = batch.reached("processing window") or MIN_TIME
        batch.emit(
            "windows",
            emit_closed_windows(
                batch, windowed, SENSOR_KEYS, windows, COUNTED_EXTREMES, now
            ),
        )

    sinks = create_append_tables(spark, output, "windows")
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


def punctuated_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    marker: str = "sensor1",
    size: int = 5,
    delay: int = 1,
) -> StreamJob:
    """Append event-time ``windows``. Only the ``marker`` sensor (ASCII case-insensitive) advances the watermark."""
    windows = Windows.tumbling(size)
    marker_time = when(equals_ignoring_ascii_case(col("sensor_id"), marker), col("ts"))

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        batch.emit(
            "windows",
            _finalize_windows(
                batch,
                assign_watermarks(batch, readings, delay, time=marker_time),
                windows,
            ),
        )

    return _watermarked_line_job(
        spark,
        source,
        output,
        checkpoint,
        step,
        create_append_tables(spark, output, "windows"),
    )


def sliding_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    size: int = 10,
    slide: int = 3,
    delay: int = 1,
) -> StreamJob:
    """Parse lines, trimming padded fields, and append each sensor's sliding ``windows`` as they close."""
    windows = Windows(size, slide)

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        batch.emit(
            "windows",
            _finalize_windows(
                batch, assign_watermarks(batch, readings, delay), windows
            ),
        )

    return _watermarked_line_job(
        spark,
        source,
        output,
        checkpoint,
        step,
        create_append_tables(spark, output, "windows"),
        trim=True,
    )


def chained_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    first_size: int = 5,
    size: int = 15,
    slide: int = 5,
    delay: int = 20,
    grace: int = 1,
) -> StreamJob:
    """Aggregate readings into short tumbling windows, then roll those up into longer sliding ``windows``.

    A short window reaches the second stage only after its grace period ends, so its final result is counted exactly
    once. Late readings go to ``late``.
    """
    if size % first_size or slide % first_size:
        raise ValueError(
            "the second stage's size and slide must be multiples of the first stage's size"
        )
    short_windows = Windows.tumbling(first_size)
    long_windows = Windows(size, slide)
    measures = {**to_merge_measures(EXTREMES), "n_windows": count()}

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        watermarked = _watermark_and_route_late(
            batch, readings, short_windows, delay, grace
        )
        output_watermark = watermarked.after - grace
        short_aggregates = emit_closed_windows(
            batch,
            accepted(watermarked.rows, short_windows, grace),
            SENSOR_KEYS,
            short_windows,
            EXTREMES,
            output_watermark,
            name="short",
        )
        windowed = long_windows.assign(
            short_aggregates.withColumnRenamed("window_start", "ts")
        )
        batch.emit(
            "windows",
            emit_closed_windows(
                batch,
                windowed,
                SENSOR_KEYS,
                long_windows,
                measures,
                output_watermark,
                name="long",
            ),
        )

    return _watermarked_line_job(
        spark,
        source,
        output,
        checkpoint,
        step,
        create_append_tables(spark, output, "windows", "late"),
    )


def window_update_log(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    size: int = 5,
    delay: int = 20,
    grace: int = 60,
) -> StreamJob:
    """Append each window's initial result to ``emissions``, plus an update per late reading in the grace period."""
    windows = Windows.tumbling(size)

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        watermarked = assign_watermarks(batch, readings, delay)
        batch.emit(
            "emissions",
            emit_windows_with_late_updates(
                batch, watermarked, SENSOR_KEYS, windows, COUNTED_EXTREMES, grace
            ),
        )

    return _watermarked_reading_job(
        spark,
        source,
        checkpoint,
        step,
        create_append_tables(spark, output, "emissions"),
    )


def reduced_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    reducer: Reducer,
    size: int = 5,
    delay: int = 20,
) -> StreamJob:
    """Append event-time ``windows`` as they close. ``reducer`` folds temperatures into ``reduced`` in arrival order."""
    windows = Windows.tumbling(size)

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        watermarked = assign_watermarks(batch, readings, delay)
        windowed = accepted(watermarked.rows, windows)
        closed_windows = fold_closed_windows(
            batch,
            windowed,
            SENSOR_KEYS,
            windows,
            "temperature",
            reducer,
            watermarked.after,
        )
        batch.emit("windows", closed_windows)

    return _watermarked_reading_job(
        spark, source, checkpoint, step, create_append_tables(spark, output, "windows")
    )


def processed_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    function: WindowFunction,
    keys: Sequence[str] = SENSOR_KEYS,
    size: int = 60,
    delay: int = 20,
) -> StreamJob:
    """Apply ``function`` once to each event-time window when it closes, and append the output to ``results``.

    The function receives a window's readings in (ts, seq) order. If ``keys`` is empty, each window covers all sensors.
    """
    windows = Windows.tumbling(size)

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        watermarked = assign_watermarks(batch, readings, delay)
        closed_window_rows = emit_closed_window_rows(
            batch,
            accepted(watermarked.rows, windows).drop("watermark"),
            windows,
            watermarked.after,
        )
        batch.emit(
            "results",
            apply_to_windows(
                closed_window_rows, keys, windows, ["ts", "seq"], function
            ),
        )

    return _watermarked_reading_job(
        spark, source, checkpoint, step, create_append_tables(spark, output, "results")
    )


def hot_window_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    limit: float = HIGH_ABOVE,
    size: int = 5,
    delay: int = 20,
    grace: int = 1,
) -> StreamJob:
    """Append ``alerts`` for windows in which a sensor's minimum temperature exceeds ``limit``.

    ``source`` is a directory of plain text files. Each alert includes its first and last line numbers, counted across
    files, and is written once, when its window's grace period ends. Later readings go to ``late``.
    """
    windows = Windows.tumbling(size)
    measures = {
        "min_temperature": lowest("temperature"),
        "n_readings": count(),
        "first_line": lowest("seq"),
        "last_line": highest("seq"),
    }

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        watermarked = _watermark_and_route_late(batch, readings, windows, delay, grace)
        windowed = accepted(watermarked.rows, windows, grace)
        closed_windows = emit_closed_windows(
            batch, windowed, SENSOR_KEYS, windows, measures, watermarked.after - grace
        )
        batch.emit("alerts", closed_windows.where(col("min_temperature") > limit))

    sinks = create_append_tables(spark, output, "alerts", "late")
    return _watermarked_line_job(
        spark, TEXT_SCHEME + source, output, checkpoint, step, sinks
    )


def periodic_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    size: int = 5,
    delay: int = 3,
) -> StreamJob:
    """Append event-time ``windows`` using Spark's built-in watermark.

    That watermark advances only between micro-batches, so some readings behind the exact per-row watermark are still
    included. This is the cheapest window job because it needs no arrival order and shuffles only partial aggregates.
    """
    end_signal = EndOfInputSignal(spark, checkpoint)
    readings = end_signal.with_watermark(
        stream_readings(spark, source),
        "event_time",
        timestamp_seconds("ts"),
        f"{delay} seconds",
    )
    aggregates = summarize(
        readings.withColumn("window", window("event_time", f"{size} seconds")),
        [*SENSOR_KEYS, "window"],
        COUNTED_EXTREMES,
    )
    results = aggregates.select(
        "sensor_id",
        unix_seconds("window.start").alias("window_start"),
        *COUNTED_EXTREMES,
    )
    return build_sink_job(
        results,
        "windows",
        AppendTable(spark, f"{output}/windows"),
        checkpoint,
        end=end_signal,
    )


def topic_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    n_partitions: int,
    topic: str = "sensor",
    size: int = 5,
    delay: int = 20,
) -> StreamJob:
    """Append a topic's event-time ``windows``, closed by the minimum watermark across its partitions.

    ``n_partitions`` is the number of partitions that carry readings.
    """

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        watermarked = assign_min_partition_watermarks(
            batch, readings, delay, "partition_id", n_partitions, TOPIC_ORDER
        )
        batch.emit(
            "windows", _finalize_windows(batch, watermarked, Windows.tumbling(size))
        )

    return topic_job(spark, source, topic, output, checkpoint, step, "windows")


def active_topic_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    idle: int = 10,
    topic: str = "sensor",
    size: int = 5,
    delay: int = 20,
) -> StreamJob:
    """Append a topic's event-time ``windows``, closed by the minimum watermark across its active partitions.

    A partition becomes inactive after the ``idle`` timeout, measured in message append time. Idle partitions therefore
    don't hold windows open, and the set of partitions doesn't need to be known in advance.
    """
    order_columns = ["appended_micros", *TOPIC_ORDER[1:]]

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        timestamped = readings.withColumn(
            "appended_micros", unix_micros("appended_at")
        ).drop("appended_at")
        watermarked = assign_min_active_partition_watermarks(
            batch,
            timestamped,
            delay,
            "partition_id",
            order_columns,
            idle * MICROS_PER_SECOND,
        )
        batch.emit(
            "windows", _finalize_windows(batch, watermarked, Windows.tumbling(size))
        )

    return topic_job(spark, source, topic, output, checkpoint, step, "windows")


def stream_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    gap: int = 10,
    delay: int = 20,
) -> StreamJob:
    """Append each sensor's ``sessions`` as the watermark closes them. Late readings may extend or merge open ones."""
    measures = {"n_readings": count(), "min_temperature": lowest("temperature")}

    def step(batch: MicroBatch, readings: DataFrame) -> None:
        sessions = emit_closed_sessions(
            batch, assign_watermarks(batch, readings, delay), SENSOR_KEYS, gap, measures
        )
        batch.emit(
            "sessions",
            sessions.select(
                "first_seq", "sensor_id", "session_start", "session_end", *measures
            ),
        )

    return _watermarked_reading_job(
        spark, source, checkpoint, step, create_append_tables(spark, output, "sessions")
    )
