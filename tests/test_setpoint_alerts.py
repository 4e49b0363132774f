"""Test joining sensor readings with a setpoint control stream, one batch at a time."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from emberline.jobs import joins
from emberline.sources.tables import SENSOR_READINGS, SETPOINT_CHANGES
from tests.site import collect_sorted_rows


def run(site, end=False):
    return site.run(
        joins.setpoint_alerts, SENSOR_READINGS, SETPOINT_CHANGES, end=end, max_wait=None
    )


def test_clock_lookup_scans_each_source_once_without_cache_race(site, lookups):
    site.land(SETPOINT_CHANGES, (1, "a", None, 0.0, 0), (2, "a", None, 50.0, 5))
    site.land(SENSOR_READINGS, (1, "a", 0, 50.0, 1), (2, "a", 0, 0.0, 5))
    assert collect_sorted_rows(run(site).read("alerts"), "seq", "change_id") == [(1, 1)]
    assert [
        n_other_scans for columns, n_other_scans in lookups if "clock" in columns
    ] == [0, 0]


def test_handles_null_duplicate_and_missing_rows(site, any_blocks):
    # The invalid rows are synthetic test data.
    site.land(
        SENSOR_READINGS,
        (1, "a", 0, 50.0, 1),
        (2, "a", 0, 50.0, 2),
        (2, "a", 0, 50.0, 2),
    )
    site.land(SENSOR_READINGS, (3, None, 0, 50.0, 2), (4, "a", 0, 50.0, None))
    assert run(site).read("alerts").isEmpty()
    site.land(
        SETPOINT_CHANGES, (1, "a", 0, 50.0, 2), (2, "a", 0, 0.0, 2), (2, "a", 0, 0.0, 2)
    )
    site.land(SETPOINT_CHANGES, (3, None, 0, 0.0, 9), (4, "b", 0, 0.0, 3))
    assert collect_sorted_rows(run(site).read("alerts"), "seq", "change_id") == [
        (2, 2),
        (2, 2),
    ]
    site.land(SETPOINT_CHANGES)
    site.land(
        SENSOR_READINGS,
        (5, "a", 0, 50.0, 4),
        (6, "b", 0, None, 4),
        (7, "c", 0, 50.0, 4),
    )
    assert collect_sorted_rows(
        run(site, end=True).read("alerts"), "seq", "change_id"
    ) == [(2, 2), (2, 2), (5, 2)]


def test_out_of_order_setpoints_fail_job_unless_quarantined(site):
    site.land(SETPOINT_CHANGES, (1, "a", None, 0.0, 5))
    job = run(site)
    site.land(SETPOINT_CHANGES, (2, "a", None, 50.0, 4), (3, "a", None, 50.0, 9))
    site.land(SENSOR_READINGS, (1, "a", 0, 50.0, 6))
    with pytest.raises(
        StreamingQueryException, match="setpoint receipt 4 arrived after 5"
    ):
        job.run()
    job.set_aside_out_of_order(f"{site.folder}/aside")
    job.run()
    assert collect_sorted_rows(job.read("alerts"), "seq", "change_id") == [(1, 1)]
    assert collect_sorted_rows(job.read("out_of_order"), "order") == [
        ("setpoint receipt",)
    ]
