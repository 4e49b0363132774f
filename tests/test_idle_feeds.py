"""Tests that processing time advances in a running job while its sources are idle."""

from __future__ import annotations

import time

from emberline.jobs import aggregates, alerts, joins, windows
from emberline.sources.tables import SENSOR_LINES, SENSOR_READINGS, SETPOINT_CHANGES
from tests.site import MICROS_PER_SECOND, collect_sorted_rows

TIMEOUT_SECONDS = 120


def run_until_row_count(job, output_name, min_rows):
    """Run the job until the named output has at least ``min_rows`` rows, then return that output."""
    query = job.start("500 milliseconds")
    deadline = time.monotonic() + TIMEOUT_SECONDS
    try:
        while not (
            job.outputs[output_name].exists()
            and job.read(output_name).count() >= min_rows
        ):
            assert not query.awaitTermination(0.5) and time.monotonic() < deadline
    finally:
        query.stop()
    return job.read(output_name)


def test_processing_time_window_closes_while_source_is_idle(site):
    site.land(SENSOR_LINES, (1, "a,9,31"))
    job = site.define(windows.processing_time_windows, SENSOR_LINES, size=1)
    assert collect_sorted_rows(
        run_until_row_count(job, "windows", 1), "sensor_id", "n_readings"
    ) == [("a", 1)]


def test_rise_timer_fires_after_restart(site):
    site.land(SENSOR_LINES, (1, "a,9,31"))
    job = site.run(alerts.rise_alerts, SENSOR_LINES, hold=1, clock_column=None)
    assert job.read("alerts").isEmpty()
    [(seq, armed_at, fired_at)] = collect_sorted_rows(
        run_until_row_count(job, "alerts", 1), "seq", "armed_at", "fired_at"
    )
    assert (seq, fired_at - armed_at) == (1, MICROS_PER_SECOND)


def test_offline_notice_is_emitted_when_all_sensors_are_idle(site):
    site.land(SENSOR_READINGS, (1, "a", 0, 0.0))
    job = site.define(
        alerts.silence_notices, SENSOR_READINGS, silence=1, clock_column=None
    )
    assert collect_sorted_rows(
        run_until_row_count(job, "notices", 2), "seq", "notice"
    ) == [(1, "offline"), (1, "online")]


def test_setpoint_join_flushes_buffered_readings_after_max_wait(site):
    site.land(SETPOINT_CHANGES, (1, "a", None, 0.0, 0))
    site.land(SENSOR_READINGS, (1, "a", 0, 50.0, MICROS_PER_SECOND))
    job = site.define(
        joins.setpoint_alerts, SENSOR_READINGS, SETPOINT_CHANGES, max_wait=1
    )
    assert collect_sorted_rows(
        run_until_row_count(job, "alerts", 1), "seq", "change_id"
    ) == [(1, 1)]


def test_snapshots_are_emitted_while_source_is_idle(site):
    site.land(SENSOR_LINES, (1, "a,9,31"))
    job = site.define(aggregates.clocked_snapshots, SENSOR_LINES, every=1, max_age=2)
    assert collect_sorted_rows(run_until_row_count(job, "snapshots", 2), "held") == [
        (False,),
        (True,),
    ]
