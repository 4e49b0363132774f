"""Tests for job sources: topics, text files and tables with a declared schema."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from emberline.jobs import aggregates, alerts, ingest, tables, windows
from emberline.plans import ingest as plans
from emberline.plans.stream_windows import ACCEPTED_WINDOWS_SQL, event_time_window_job
from emberline.session import default_settings
from emberline.sources.tables import (
    BYTES_PER_BATCH_SETTING,
    FILES_IN_ORDER_SETTING,
    SENSOR_LINES,
    SENSOR_READINGS,
    TOPIC_MESSAGES,
)
from emberline.streaming import replay
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.site import MICROS_PER_SECOND, make_message, collect_sorted_rows


def run_job_on_source(site, job_factory, source, end=False, **options):
    streaming_job = job_factory(
        site.spark, source, f"{site.folder}/out", f"{site.folder}/state", **options
    )
    streaming_job.run(end)
    return streaming_job


def write_text_files(site, **files):
    (site.folder / "text").mkdir(exist_ok=True)
    for name, lines in files.items():
        (site.folder / "text" / name).write_text("\n".join(lines))
    return str(site.folder / "text")


@pytest.mark.parametrize(
    ("job", "output", "sql"),
    [
        (ingest.ingest_topic, "readings", plans.TOPIC_READINGS_SQL),
        (ingest.archive_sources, "records", plans.LABELLED_RECORDS_SQL),
        (ingest.merge_reading_feeds, "readings", plans.ALL_FEEDS_READINGS_SQL),
    ],
    ids=["one topic", "archive", "merge"],
)
def test_unordered_messages_are_deduplicated_across_restart(
    site, fleet, job, output, sql
):
    messages = pq.read_table(TOPIC_MESSAGES.location(fleet))
    topic_path = site.source(TOPIC_MESSAGES)
    is_single_source = job is ingest.ingest_topic
    sources = (
        [topic_path]
        if is_single_source
        else [SENSOR_LINES.location(fleet), topic_path, SENSOR_READINGS.location(fleet)]
    )
    for index, half in enumerate(
        (messages[: len(messages) // 2], messages[len(messages) // 2 :])
    ):
        pq.write_table(half, f"{topic_path}/{index}.parquet")
        options = {"start": "earliest"} if is_single_source else {}
        streaming_job = job(
            site.spark,
            *sources,
            f"{site.folder}/out",
            f"{site.folder}/state",
            **options,
        )
        streaming_job.run()
    assert_matches_sql(streaming_job.read(output), sql, fleet)


def test_state_store_tracks_seen_offsets_when_batch_is_retried(site):
    site.land(
        TOPIC_MESSAGES, make_message(0, 7), make_message(0, 7), make_message(1, 7, b"a")
    )
    site.run(ingest.ingest_topic, TOPIC_MESSAGES, start="earliest")
    # Simulate a failure after the outputs are written but before the batch is committed.
    for commit_file in (site.folder / "state" / "commits").iterdir():
        commit_file.unlink()
    site.land(
        TOPIC_MESSAGES, make_message(0, 7), make_message(0, 3), make_message(1, 7, b"a")
    )
    job = site.run(ingest.ingest_topic, TOPIC_MESSAGES)
    assert collect_sorted_rows(job.read("readings"), "partition_id", "msg_offset") == [
        (0, 3),
        (0, 7),
    ]
    assert collect_sorted_rows(job.read("rejected"), "partition_id", "msg_offset") == [
        (1, 7)
    ]
    assert site.state_keys() == [(0, 3), (0, 7), (1, 7)]


def test_topic_alerts_process_unseen_lower_offsets_and_skip_redeliveries(site):
    site.land(
        TOPIC_MESSAGES,
        make_message(0, 7, b"a,1,5", 1),
        make_message(0, 9, b"a,2,20", 2),
    )
    site.run(alerts.topic_jump_alerts, TOPIC_MESSAGES)
    site.land(
        TOPIC_MESSAGES,
        make_message(0, 7, b"a,1,5", 1),
        make_message(0, 8, b"a,3,40", 3),
        make_message(1, 0, b"a", 3),
    )
    job = site.run(alerts.topic_jump_alerts, TOPIC_MESSAGES)
    assert collect_sorted_rows(
        job.read("alerts"), "msg_offset", "previous_temperature"
    ) == [(8, 20.0), (9, 5.0)]
    assert collect_sorted_rows(job.read("rejected"), "partition_id", "msg_offset") == [
        (1, 0)
    ]


def test_idle_partition_stops_holding_back_watermark(site):
    site.land(
        TOPIC_MESSAGES,
        make_message(0, 1, b"a,1,5", 0),
        make_message(1, 1, b"b,50,5", 10 * MICROS_PER_SECOND - 1),
    )
    assert (
        site.run(windows.active_topic_windows, TOPIC_MESSAGES).read("windows").isEmpty()
    )
    site.land(
        TOPIC_MESSAGES,
        make_message(1, 2, b"b,40,5", 10 * MICROS_PER_SECOND),
        make_message(0, 2, b"a,2,4", 11 * MICROS_PER_SECOND),
    )
    job = site.run(windows.active_topic_windows, TOPIC_MESSAGES)
    assert collect_rows(job.read("windows")) == [("a", 0, 1, 5.0, 1)]


def test_line_based_job_accepts_topic_source(site):
    site.land(
        TOPIC_MESSAGES,
        make_message(1, 4, b"a,1,5", 1),
        make_message(0, 9, b"a,2,20", 2),
        make_message(0, 9, b"a,2,20", 2),
    )
    job = run_job_on_source(
        site,
        alerts.rise_alerts,
        f"topic:sensor@{site.source(TOPIC_MESSAGES)}",
        end=True,
    )
    assert collect_sorted_rows(job.read("alerts"), "seq", "armed_at") == [(1, 1)]


def test_text_file_alert_is_emitted_with_line_numbers_after_grace_period(site):
    job = run_job_on_source(
        site,
        windows.hot_window_alerts,
        write_text_files(site, first=["a,1,31", "", "b,2,30", "?", "c,25,0"]),
    )
    assert job.read("alerts").isEmpty()
    job = run_job_on_source(
        site,
        windows.hot_window_alerts,
        write_text_files(site, second=["a,4,35", "c,26,0", "a,3,0"]),
    )
    assert collect_rows(job.read("alerts")) == [("a", 0, 31.0, 2, 1, 6)]
    assert collect_sorted_rows(job.read("late"), "seq") == [
        (8,)
    ] and collect_sorted_rows(job.read("rejected"), "seq", "line") == [(4, "?")]


def test_csv_rows_are_validated_against_declared_schema(site):
    # Synthetic lines, some deliberately malformed.
    lines = [
        '1e2, " x ,+7 ,more',
        "-.5",
        ",x,1",
        "NaN,x,1",
        f"1,x,{2**63}",
        "1,x,1.0",
        "",
        "1e999",
    ]
    schema = "level double NOT NULL, `a note` string, row bigint"
    job = run_job_on_source(
        site,
        tables.stream_declared_csv,
        write_text_files(site, rows=lines),
        table="declared",
        schema=schema,
    )
    assert (
        job.read("rows").columns == ["level", "a note", "row"]
        and site.spark.table("declared").isStreaming
    )
    assert_same_rows(
        collect_rows(job.read("rows")), [(100.0, ' " x ', 7), (-0.5, None, None)]
    )
    expected_statuses = ["bad_level"] * 2 + ["bad_row"] * 2 + ["missing_level"]
    assert [
        status for (status,) in collect_sorted_rows(job.read("rejected"), "status")
    ] == expected_statuses


def test_filter_can_reference_alias_and_unselected_column(site):
    site.land(SENSOR_LINES, (1, "a,1,5"), (2, "a,2,6"), (3, "b,2,7"))
    options = {"select": "sensor_id AS id, temperature", "where": "id = 'a' AND ts > 1"}
    assert collect_rows(
        site.run(tables.select_and_filter, SENSOR_LINES, **options).read("rows")
    ) == [("a", 6.0)]


def test_order_dependent_job_limits_batch_size_when_files_are_in_order(site):
    for seq in range(3):
        site.land(SENSOR_READINGS, (seq, "a", 10, 1.0))
    with default_settings(
        site.spark, {BYTES_PER_BATCH_SETTING: "1", FILES_IN_ORDER_SETTING: "true"}
    ):
        job = site.run(aggregates.rolling_sums, SENSOR_READINGS, end=True)
    assert collect_sorted_rows(
        job.outputs["sums"].read_batches(), "batch_id", "running_sum"
    ) == [(0, 1.0), (1, 2.0), (2, 3.0)]


@pytest.mark.parametrize(
    ("megabytes", "tasks"),
    [(0, None), (0.2, None), (1, 4), (256, 4), (257, None), (10**8, None)],
)
def test_only_replay_batches_of_a_few_row_groups_are_repartitioned(megabytes, tasks):
    assert replay._choose_partition_count(megabytes * 2**20, cores=8) == tasks


def test_repartitioning_replay_batches_preserves_results(spark, fleet, monkeypatch):
    monkeypatch.setattr(replay, "MIN_TASK_BYTES", 1)
    assert_matches_sql(event_time_window_job(spark, fleet), ACCEPTED_WINDOWS_SQL, fleet)
