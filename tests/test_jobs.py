"""Tests for job output timing, state eviction and failure recovery."""

from __future__ import annotations

import math
import os
import time
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.functions import col, get_json_object, unix_seconds

from emberline.cli import JOBS, build_parser, main
from emberline.jobs import (
    aggregates,
    alerts,
    ingest,
    joins,
    repair,
    summaries,
    tables,
    windows,
    words,
)
from emberline.plans import ingest as ingest_plans
from emberline.plans import stream_windows
from emberline.plans import words as word_plans
from emberline.plans.aggregates import checkpoint_resume_totals
from emberline.plans.common import feed_by_arrival
from emberline.session import default_settings
from emberline.sinks.tables import AppendTable
from emberline.sources.generator import generate_random_walks
from emberline.sources.tables import (
    ALERT_RULES,
    BYTES_PER_BATCH_SETTING,
    DEVICE_EVENTS,
    SENSOR_LINES,
    SENSOR_READINGS,
    SETPOINT_CHANGES,
    TEXT_LINES,
    TOPIC_MESSAGES,
)
from emberline.sources.topics import (
    from_kafka_records,
    kafka_options,
    decode_topic_lines,
)
from emberline.streaming.job import STREAM_SETTINGS
from emberline.streaming.replay import CrashDrill, replay
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.site import MICROS_PER_SECOND, make_message, collect_sorted_rows


def test_window_is_emitted_at_end_updated_in_grace_period_then_evicted(site):
    def process_lines(*lines):
        site.land(SENSOR_LINES, *lines)
        job = site.run(windows.event_time_windows, SENSOR_LINES)
        return job, collect_sorted_rows(
            job.read("windows"), "window_start", "min_temperature", "n_readings"
        )

    assert (
        process_lines((1, "a,101,5"), (2, ""), (3, "a;101;5"), (4, "b,124,0"))[1] == []
    )
    assert process_lines((5, "b,125,0"))[1] == [(100, 5.0, 1)]
    job, results = process_lines((6, "a,102,4"), (7, "b,126,0"), (8, "a,103,3"))
    assert results == [(100, 4.0, 2)]
    assert collect_rows(job.read("late")) == [(8, "a", 103, 3.0, 106)]
    assert collect_rows(job.read("rejected")) == [(3, "too_few_fields", "a;101;5")]
    assert collect_sorted_rows(site.carried("open_windows"), "window_start") == [
        (120,),
        (125,),
    ]

    job = site.run(windows.event_time_windows, SENSOR_LINES, end=True)
    assert collect_sorted_rows(job.read("windows"), "window_start", "n_readings") == [
        (100, 2),
        (120, 1),
        (125, 2),
    ]
    with pytest.raises(StreamingQueryException, match="after the end of input"):
        process_lines((9, "a,200,1"))


@pytest.mark.parametrize("end", [False, True])
def test_alerts_are_exactly_once_after_crash_between_write_and_commit(site, end):
    site.land(SENSOR_LINES, (1, "a,1,20"))
    site.run(alerts.jump_alerts, SENSOR_LINES)
    site.land(SENSOR_LINES, (2, "a,2,30"), (3, "a,3,41"))
    failing_job = site.define(alerts.jump_alerts, SENSOR_LINES)
    failing_job.outputs["alerts"] = CrashDrill(
        failing_job.outputs["alerts"], batch_id=1
    )
    with pytest.raises(StreamingQueryException, match="planned crash"):
        failing_job.run()
    site.land(SENSOR_LINES, (4, "a,4,45"), (5, "a,5,0"))
    job = site.run(alerts.jump_alerts, SENSOR_LINES, end=end)
    assert collect_sorted_rows(job.read("alerts"), "seq", "previous_temperature") == [
        (1, 0.0),
        (3, 30.0),
        (5, 45.0),
    ]


def test_out_of_order_input_fails_job_before_writing(site):
    site.land(SENSOR_READINGS, (5, "a", 1, 1.0))
    job = site.run(aggregates.rolling_sums, SENSOR_READINGS)
    site.land(SENSOR_READINGS, (4, "a", 1, 1.0))
    with pytest.raises(StreamingQueryException, match="seq 4 arrived after 5"):
        job.run()
    assert job.read("sums").count() == 1

    site.land(SENSOR_READINGS, (3, "a", 1, 9.0), (6, "a", 1, 2.0))
    job.set_aside_out_of_order(f"{site.folder}/aside")
    job.run()
    assert collect_sorted_rows(job.read("sums"), "seq", "running_sum") == [
        (5, 1.0),
        (6, 3.0),
    ]
    assert collect_sorted_rows(
        job.read("out_of_order"), "order", get_json_object("row", "$.seq")
    ) == [("seq", "3"), ("seq", "4")]


def test_batch_writes_state_only_for_updated_keys_across_restarts(site):
    site.land(TEXT_LINES, *((line_no, f"w{line_no}") for line_no in range(100_000)))
    site.run(words.running_word_counts, TEXT_LINES)
    for restart in range(5):
        site.land(
            TEXT_LINES,
            *((100_000 + 10 * restart + index, f"w{index}") for index in range(10)),
        )
        job = site.run(words.running_word_counts, TEXT_LINES)
    state_counts_df = (
        site.spark.read.parquet(f"{site.folder}/state/remembered/totals/changes")
        .groupBy("batch_id")
        .count()
    )
    assert sorted(collect_rows(state_counts_df)) == list(
        enumerate([100_000, 10, 10, 10, 10, 10])
    )
    assert not list((site.folder / "state" / "carried").rglob("*.parquet"))
    assert collect_sorted_rows(
        job.read("updates").where("word = 'w3'"), "running_count"
    ) == [(count,) for count in range(1, 7)]


def test_running_sums_are_exact_across_blocks_and_batches(site, tiny_blocks):
    temperatures = [(-1) ** seq * (seq % 97) * 1.1 + 0.3 for seq in range(300)]
    for batch_seqs in (range(100), range(100, 300)):
        site.land(
            SENSOR_READINGS, *((seq, "a", 1, temperatures[seq]) for seq in batch_seqs)
        )
        job = site.run(aggregates.rolling_sums, SENSOR_READINGS)
    expected = [(seq, math.fsum(temperatures[: seq + 1])) for seq in range(300)]
    assert collect_sorted_rows(job.read("sums"), "seq", "running_sum") == expected


def test_late_reading_updates_sliding_windows_still_in_grace_period(site):
    site.land(
        SENSOR_READINGS,
        (1, "a", 11, 5.0),
        (2, "b", 100, 0.0),
        (3, "a", 12, 4.0),
        (4, "a", 9, 3.0),
    )
    job = site.run(windows.sliding_windows_with_grace, SENSOR_READINGS)
    expected = [(0, 11, 5.0, 1), (5, 11, 5.0, 1), (10, 12, 4.0, 2)]
    assert (
        collect_sorted_rows(
            job.read("windows"),
            "window_start",
            "max_ts",
            "min_temperature",
            "n_readings",
        )
        == expected
    )
    assert collect_sorted_rows(job.read("late"), "seq") == [(4,)]


def test_chained_windows_route_late_readings_to_side_output(site):
    site.land(
        SENSOR_LINES,
        (1, "a,1,5"),
        (2, "a,6,6"),
        (3, "b,36,0"),
        (4, "a,14,4"),
        (5, "a,15,3"),
    )
    job = site.run(windows.chained_windows, SENSOR_LINES)
    assert collect_rows(job.read("late")) == [(4, "a", 14, 4.0, 16)]
    assert collect_sorted_rows(job.read("windows"), "window_start", "n_windows") == [
        (-10, 1),
        (-5, 2),
        (0, 2),
    ]


def test_update_log_evicts_window_after_grace_period(site):
    site.land(SENSOR_READINGS, (1, "a", 1, 5.0), (2, "a", 6, 5.0), (3, "a", 85, 5.0))
    job = site.run(windows.window_update_log, SENSOR_READINGS)
    assert collect_sorted_rows(
        job.read("emissions"), "window_start", "emission_no"
    ) == [(0, 1), (5, 1)]
    assert collect_sorted_rows(site.carried("open_windows"), "window_start") == [
        (5,),
        (85,),
    ]


def test_closed_periodic_windows_are_evicted_from_state_store(site):
    site.land(SENSOR_READINGS, (1, "a", 101, 5.0), (2, "a", 108, 5.0))
    assert collect_sorted_rows(
        site.run(windows.periodic_windows, SENSOR_READINGS).read("windows"),
        "window_start",
    ) == [(100,)]
    with default_settings(site.spark, STREAM_SETTINGS):
        state_df = site.spark.read.format("statestore").load(f"{site.folder}/state")
        assert collect_sorted_rows(state_df, unix_seconds("key.window.start")) == [
            (105,)
        ]


def test_word_counts_of_expired_windows_are_evicted(site):
    site.land(
        TEXT_LINES,
        (1, "a b a", 600 * MICROS_PER_SECOND),
        (2, "c", 1300 * MICROS_PER_SECOND),
    )
    job = site.run(words.top_words, TEXT_LINES, keep_open=60)
    ranking = collect_sorted_rows(job.read("ranking"), "window_start", "word", "total")
    assert ranking == [(600, "a", 2), (600, "b", 1), (1200, "c", 1)]
    with default_settings(site.spark, STREAM_SETTINGS):
        assert collect_sorted_rows(
            site.spark.read.format("statestore").load(f"{site.folder}/state"),
            "key.word",
        ) == [("c",)]


def test_malformed_lines_are_quarantined_verbatim(site):
    # Synthetic, deliberately malformed lines.
    malformed_lines = [(2, ' "a" ;1;\t2\x00 '), (3, "a, 1 ,NaN,é")]
    site.land(SENSOR_LINES, (1, "a,1,2"), *malformed_lines)
    ingest.validate_lines(site.spark, site.source(SENSOR_LINES), f"{site.folder}/out")
    assert (
        collect_sorted_rows(
            site.spark.read.parquet(f"{site.folder}/out/verdict=quarantined"),
            "seq",
            "line",
        )
        == malformed_lines
    )


def test_checkpoint_resume_totals_injects_failure_and_retries_batch(
    spark, fleet, monkeypatch
):
    write_spy = Mock(wraps=CrashDrill.write)
    monkeypatch.setattr(CrashDrill, "write", lambda *args: write_spy(*args))
    checkpoint_resume_totals(spark, fleet)
    assert [call.args[2] for call in write_spy.call_args_list][:3] == [
        0,
        1,
        1,
    ] and write_spy.call_args.args[0].has_crashed


def test_band_counts_emit_retraction_when_sensor_changes_band(site):
    site.land(SENSOR_READINGS, (1, "a", 0, 31.0), (2, "b", 0, 40.0), (3, "a", 0, 35.0))
    site.run(aggregates.band_counts, SENSOR_READINGS)
    site.land(SENSOR_READINGS, (4, "a", 0, 30.0))
    job = site.run(aggregates.band_counts, SENSOR_READINGS)
    expected_changes = [
        (1, "high", 1, 1),
        (2, "high", 1, 2),
        (4, "high", -1, 1),
        (4, "low", 1, 1),
    ]
    assert (
        collect_sorted_rows(job.read("changes"), "seq", "band", "delta", "n_sensors")
        == expected_changes
    )
    assert collect_sorted_rows(job.read("counts"), "band", "n_sensors") == [
        ("high", 1),
        ("low", 1),
    ]


def test_snapshots_forward_fill_until_max_age_then_evict_state(site):
    site.land(
        SENSOR_LINES,
        (1, "a,0,1", 5 * MICROS_PER_SECOND),
        (2, "b,0,2", 16 * MICROS_PER_SECOND),
    )
    job = site.run(
        aggregates.clocked_snapshots,
        SENSOR_LINES,
        max_age=10,
        clock_column="received_at",
    )
    assert collect_sorted_rows(job.read("snapshots"), "sensor_id", "tick", "held") == [
        ("a", 10, False),
        ("a", 15, True),
    ]
    assert collect_sorted_rows(site.carried("last_rows"), "sensor_id") == [("b",)]


def test_idle_sensor_timer_fires_when_other_sensors_advance_clock(site):
    site.land(
        SENSOR_LINES,
        (1, "quiet,0,5", 100 * MICROS_PER_SECOND),
        (2, "other,0,-1", 110 * MICROS_PER_SECOND - 1),
    )
    assert site.run(alerts.rise_alerts, SENSOR_LINES).read("alerts").isEmpty()
    site.land(SENSOR_LINES, (3, "other,0,-1", 110 * MICROS_PER_SECOND))
    alerts_df = site.run(alerts.rise_alerts, SENSOR_LINES).read("alerts")
    assert collect_rows(alerts_df) == [
        (1, "quiet", 100 * MICROS_PER_SECOND, 110 * MICROS_PER_SECOND)
    ]
    assert site.carried("pending_timers").isEmpty()


def test_idle_sensor_state_expires(site):
    site.land(
        SENSOR_READINGS,
        (1, "idle", 0, 1.0, 0),
        (2, "recent", 0, 1.0, 1),
        (3, "new", 0, 1.0, 60 * MICROS_PER_SECOND),
    )
    site.run(alerts.expiring_jump_alerts, SENSOR_READINGS)
    assert collect_sorted_rows(site.carried("last_temperatures"), "sensor_id") == [
        ("new",),
        ("recent",),
    ]


def test_stream_stream_join_buffers_rows_then_evicts_them(site):
    inputs = (DEVICE_EVENTS, SENSOR_READINGS)
    site.land(
        SENSOR_READINGS, (1, "a", 100, 1.0), (2, "a", 969, 1.0), (3, "a", 970, 1.0)
    )
    site.run(joins.readings_before_faults, *inputs)
    fault_event = (1, "a", 110 * MICROS_PER_SECOND, 0, "fault")
    site.land(DEVICE_EVENTS, fault_event)
    site.run(joins.readings_before_faults, *inputs)
    site.land(
        DEVICE_EVENTS, fault_event, (2, "b", 1000 * MICROS_PER_SECOND, 0, "probe")
    )
    assert collect_sorted_rows(
        site.run(joins.readings_before_faults, *inputs).read("pairs"), "event_id", "seq"
    ) == [(1, 1)]
    assert site.carried("left_rows").isEmpty() and collect_sorted_rows(
        site.carried("right_rows"), "seq"
    ) == [(3,)]


def test_readings_are_buffered_up_to_max_wait_when_setpoint_stream_is_idle(site):
    site.land(SETPOINT_CHANGES, (1, "a", None, 0.0, 0))
    site.land(
        SENSOR_READINGS,
        (1, "a", 0, 50.0, MICROS_PER_SECOND),
        (2, "a", 0, 50.0, 100 * MICROS_PER_SECOND),
    )
    job = site.run(
        joins.setpoint_alerts, SENSOR_READINGS, SETPOINT_CHANGES, max_wait=30
    )
    assert collect_sorted_rows(job.read("alerts"), "seq") == [
        (1,)
    ] and collect_sorted_rows(site.carried("waiting_rows"), "seq") == [(2,)]


def test_running_stream_picks_up_new_rule_versions(site):
    site.land(ALERT_RULES, (1, "hot", 0, None, None, 50.0, True))
    site.land(SENSOR_READINGS, (1, "a", 10, 60.0), (2, "a", 10, 40.0))
    job = site.define(
        joins.check_rules, SENSOR_READINGS, rules=site.source(ALERT_RULES)
    )
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        site.land(ALERT_RULES, (2, "hot", 5, None, None, 30.0, True))
        site.land(SENSOR_READINGS, (3, "a", 10, 40.0))
        # The first call may return based on a file listing that started before the new files were written.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.read("violations"), "seq", "version_id") == [
        (1, 1),
        (3, 2),
    ]


def test_new_consumer_starts_after_latest_offset_and_ignores_redeliveries(site):
    site.land(TOPIC_MESSAGES, make_message(0, 7))
    assert site.run(ingest.ingest_topic, TOPIC_MESSAGES).read("readings").isEmpty()
    site.land(
        TOPIC_MESSAGES,
        make_message(0, 7),
        make_message(0, 8),
        make_message(1, 2),
        make_message(1, 3, b"a,1"),
        make_message(1, 4, None),
    )
    site.run(ingest.ingest_topic, TOPIC_MESSAGES)
    site.land(TOPIC_MESSAGES, make_message(0, 8), make_message(1, 3, b"a,1"))
    job = site.run(ingest.ingest_topic, TOPIC_MESSAGES)
    assert collect_sorted_rows(job.read("readings"), "partition_id", "msg_offset") == [
        (0, 8),
        (1, 2),
    ]
    assert collect_rows(job.read("rejected")) == [(1, 3, "too_few_fields", "a,1")]


def test_kafka_records_are_decoded_to_lines(spark):
    # The broker address is a placeholder.
    expected_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "sensor",
        "startingOffsets": "latest",
    }
    assert (
        kafka_options("kafka://broker.invalid:9092", "sensor", "latest")
        == expected_options
    )
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = spark.createDataFrame(
        [(None, b"a,1,2", "sensor", 3, 9, None), (None, b"", "Sensor", 0, 0, None)],
        schema,
    )
    assert collect_rows(
        decode_topic_lines(from_kafka_records(records_df), "sensor")
    ) == [(3, 9, None, "a,1,2")]


def test_resent_readings_are_deduplicated_regardless_of_delay(site):
    site.land(SENSOR_READINGS, (1, "a", 5, 0.0), (2, "a", 10**9, 1.0))
    site.run(ingest.drop_resends, SENSOR_READINGS)
    site.land(SENSOR_READINGS, (3, "a", 5, -0.0), (4, "a", 5, 2.0))
    assert collect_sorted_rows(
        site.run(ingest.drop_resends, SENSOR_READINGS).read("readings"), "seq"
    ) == [(1,), (2,), (4,)]


def test_rolling_extremes_are_routed_to_all_outputs(site):
    site.land(SENSOR_LINES, (1, "a,9,31"), (2, "a,5,30"), (3, "a,6,99"))
    job = site.run(aggregates.route_rolling_extremes, SENSOR_LINES)
    assert collect_sorted_rows(
        job.read("rolling"), "seq", "max_ts", "min_temperature"
    ) == [(1, 9, 31.0), (2, 9, 30.0), (3, 9, 30.0)]
    assert collect_sorted_rows(job.read("union"), "seq", "route") == [
        (1, "high"),
        (2, "low"),
        (3, "low"),
    ]
    for name, expected in (
        ("high", [(1,)]),
        ("low", [(2,), (3,)]),
        ("all", [(1,), (2,), (3,)]),
    ):
        assert (
            collect_sorted_rows(
                site.spark.read.parquet(f"{site.folder}/out/routes/output_name={name}"),
                "seq",
            )
            == expected
        )


def test_windows_use_wall_clock_without_clock_column(site):
    site.land(SENSOR_LINES, (1, "a,9,31", 0))
    start_time = time.time()
    job = site.run(windows.processing_time_windows, SENSOR_LINES, end=True)
    [(window_start,)] = collect_sorted_rows(job.read("windows"), "window_start")
    assert start_time - 5 <= window_start <= time.time()


def test_merge_late_readings_is_idempotent(site):
    site.land(
        SENSOR_READINGS,
        (1, "a", 1, 5.0),
        (2, "a", 100, 5.0),
        (3, "a", 2, 4.0),
        (4, "a", 7, 3.0),
    )
    spark = site.spark
    output_path = f"{site.folder}/out"
    repair.publish_windows(spark, site.source(SENSOR_READINGS), output_path)
    columns = ("window_start", "n_readings", "n_late", "outcome")
    expected = [(0, 2, 1, "updated"), (5, 1, 1, "inserted"), (100, 1, 0, "unchanged")]
    assert (
        collect_sorted_rows(repair.merge_late_readings(spark, output_path), *columns)
        == expected
    )
    assert (
        collect_sorted_rows(repair.merge_late_readings(spark, output_path), *columns)
        == expected
    )
    late_table = AppendTable(spark, f"{output_path}/late")
    late_table.write(
        late_table.read().where("seq = 3").withColumn("seq", col("seq") + 10), 1
    )
    assert collect_sorted_rows(
        repair.merge_late_readings(spark, output_path), *columns
    ) == [(0, 3, 2, "updated"), *expected[1:]]


def test_lines_are_numbered_oldest_file_first_across_batches(site):
    input_dir = site.folder / "text"
    input_dir.mkdir()

    def ingest_files(**files):
        for age, (name, content) in enumerate(reversed(files.items())):
            (input_dir / name).write_text(content)
            os.utime(input_dir / name, (time.time() - age,) * 2)
        job = ingest.collect_lines(
            site.spark, str(input_dir), f"{site.folder}/out", f"{site.folder}/state"
        )
        job.run()
        return collect_sorted_rows(job.read("lines"), "seq", "line")

    ingest_files(z="c\r\n\nb\n", a="a")
    assert ingest_files(m="d\n") == list(enumerate(["c", "", "b", "a", "d"], 1))


def test_streaming_generator_matches_batch_random_walks(site):
    job = site.define(
        ingest.generate_readings, start_ts=1000, n_sensors=3, ticks_per_batch=4, seed=7
    )
    query = job.start("0 seconds")
    try:
        while len(job.outputs["readings"].batch_ids()) < 2:
            assert not query.awaitTermination(1)
    finally:
        query.stop()
    sensors_df = site.spark.range(1, 4).selectExpr(
        "concat('sensor', id) AS sensor_id", "1000L AS start_ts"
    )
    streamed_df = (
        job.read("readings").where("ts < 1008").select("sensor_id", "ts", "temperature")
    )
    assert_same_rows(
        collect_rows(streamed_df),
        collect_rows(generate_random_walks(sensors_df, 8, seed=7)),
    )


def test_non_aggregate_sql_returns_same_rows_in_batch_and_streaming(site):
    site.land(SENSOR_READINGS, (1, "a", 1, 30.0), (2, "a", 1, 31.0), (3, None, 1, 31.0))
    sql = "SELECT seq FROM banded_readings WHERE band = 'high'"
    batch_df = tables.sql_on_table(
        site.spark, site.source(SENSOR_READINGS), f"{site.folder}/batch", sql=sql
    )
    streamed_df = site.run(tables.sql_on_stream, SENSOR_READINGS, sql=sql).read(
        "result"
    )
    assert collect_rows(batch_df) == collect_rows(streamed_df) == [(2,)]


@pytest.mark.parametrize(
    ("job", "inputs", "output", "sql"),
    [
        (
            partial(words.top_words, keep_open=None),
            [TEXT_LINES],
            "ranking",
            word_plans.TOP_WORDS_SQL,
        ),
        (summaries.rollups, [SENSOR_READINGS], "summaries", stream_windows.ROLLUPS_SQL),
        (
            ingest.archive_sources,
            [SENSOR_LINES, TOPIC_MESSAGES, SENSOR_READINGS],
            "records",
            ingest_plans.LABELLED_RECORDS_SQL,
        ),
    ],
    ids=["top words", "rollups", "three sources"],
)
def test_order_independent_jobs_match_reference_sql_across_many_batches(
    spark, fleet, many_deliveries, job, inputs, output, sql
):
    feeds = [feed_by_arrival(table, spark, fleet) for table in inputs]
    assert_matches_sql(replay(spark, job, *feeds).read(output), sql, fleet)


def test_reusing_output_with_different_checkpoint_fails(site):
    site.land(SENSOR_READINGS, (1, "a", 10, 60.0))
    site.run(aggregates.route_readings, SENSOR_READINGS)
    source = site.source(SENSOR_READINGS)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        aggregates.route_readings(
            site.spark, source, f"{site.folder}/out", f"{site.folder}/other"
        ).run()


def test_hash_store_accepts_upserts_from_successive_jobs(site):
    for line in ((1, "a,9,1e7"), (2, "a,5,6")):
        site.land(SENSOR_LINES, line)
        source = site.source(SENSOR_LINES)
        store_path = f"{site.folder}/store"
        job = replay(
            site.spark, ingest.publish_latest_temperatures, source, store=store_path
        )
    assert collect_rows(job.read("store")) == [("sensor_temp", "a", "6.0")]


def test_backlog_is_processed_in_size_limited_batches(site):
    for seq in range(3):
        site.land(SENSOR_READINGS, (seq, "a", 10, 60.0))
    site.land(ALERT_RULES, (1, "hot", 0, None, None, 50.0, True))
    with default_settings(site.spark, {BYTES_PER_BATCH_SETTING: "1"}):
        job = site.run(
            joins.check_rules, SENSOR_READINGS, end=True, rules=site.source(ALERT_RULES)
        )
    assert (
        job.outputs["violations"].batch_ids() == [0, 1, 2]
        and job.read("violations").count() == 3
    )


def test_cli_resumes_word_count_from_checkpoint(site):
    args = [
        "word-totals",
        "--source",
        site.source(TEXT_LINES),
        "--output",
        f"{site.folder}/out",
    ]
    with pytest.raises(SystemExit):
        main(args)
    for line in ((1, "b a b"), (2, "b")):
        site.land(TEXT_LINES, line)
        main([*args, "--checkpoint", f"{site.folder}/state"])
    assert collect_sorted_rows(
        site.define(words.word_totals, TEXT_LINES).read("totals"), "word", "total"
    ) == [("a", 1), ("b", 3)]


def test_cli_prints_help_for_every_job(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
        assert "--output" in capsys.readouterr().out


def test_batch_job_fails_if_output_exists(site):
    (site.folder / "in.txt").write_text("a")
    with pytest.raises(AnalysisException, match="already exists"):
        words.count_words_in_files(
            site.spark, f"{site.folder}/in.txt", str(site.folder)
        )
