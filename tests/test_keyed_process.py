"""Tests for user-defined keyed processing with state and timers."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from emberline.jobs import alerts
from emberline.sinks.tables import AppendTable
from emberline.sources.tables import SENSOR_READINGS
from emberline.streaming.keyed_process import (
    PAGE_ROWS,
    KeyedLogic,
    build_keyed_process_job,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.site import MICROS_PER_SECOND, collect_sorted_rows


def running(logic):
    def build_job(spark, source, output, checkpoint):
        readings_df = SENSOR_READINGS.stream(spark, source)
        return build_keyed_process_job(
            readings_df,
            "sensor_id",
            logic,
            "results",
            AppendTable(spark, output),
            checkpoint,
        )

    return build_job


def test_keyed_logic_supports_multiple_timers_per_key(site):
    class DelayedCountEmitter(KeyedLogic):
        schema = "sensor_id string, due bigint, n_seen int"
        state_schema = "n_seen int"

        def on_row(self, row, context):
            context.state["n_seen"] = context.state.get("n_seen", 0) + 1
            context.timers.add(row.clock + 5 * MICROS_PER_SECOND)

        def on_timer(self, due, context):
            context.emit(context.key, due // MICROS_PER_SECOND, context.state["n_seen"])

    site.land(
        SENSOR_READINGS,
        (1, "a", 0, 0.0, MICROS_PER_SECOND),
        (2, "a", 0, 0.0, 3 * MICROS_PER_SECOND),
        (3, "b", 0, 0.0, 7 * MICROS_PER_SECOND),
    )
    assert collect_rows(
        site.run(running(DelayedCountEmitter()), SENSOR_READINGS).read("results")
    ) == [("a", 6, 2)]
    site.land(
        SENSOR_READINGS,
        (4, "a", 0, 0.0, 7 * MICROS_PER_SECOND),
        (5, "a", 0, 0.0, 8 * MICROS_PER_SECOND),
    )
    expected = [("a", 6, 2), ("a", 8, 3), ("a", 12, 4), ("a", 13, 4), ("b", 12, 1)]
    assert_same_rows(
        collect_rows(
            site.run(running(DelayedCountEmitter()), SENSOR_READINGS, end=True).read(
                "results"
            )
        ),
        expected,
    )


def test_skewed_key_is_processed_in_order_in_bounded_pages(site):
    class RowNumberAssigner(KeyedLogic):
        schema = "seq bigint, number bigint"
        state_schema = "number bigint"

        def on_row(self, row, context):
            context.state["number"] = context.state.get("number", 0) + 1
            context.emit(row.seq, context.state["number"])

    rows = [
        (seq, f"s{seq % 30}" if seq % 3 else "busy", 0, 0.0, seq // 500)
        for seq in range(3000)
    ]
    for file_rows in (rows[1::2], rows[::2]):
        site.land(SENSOR_READINGS, *reversed(file_rows))
    job = site.run(running(RowNumberAssigner()), SENSOR_READINGS)
    expected = [(seq, seq // (30 if seq % 3 else 3) + 1) for seq in range(3000)]
    assert collect_sorted_rows(job.read("results"), "seq", "number") == expected
    assert job.read("_pages").selectExpr("max(size(rows))").first()[0] == PAGE_ROWS


def test_ids_differing_after_nul_byte_are_distinct_and_order_is_validated(site):
    sensor_ids = ["a\0x", "a\0y", "a\0z"]
    site.land(
        SENSOR_READINGS,
        *(
            (seq, sensor_id, 0, 0.0, 1000 * MICROS_PER_SECOND)
            for seq, sensor_id in enumerate(sensor_ids)
        ),
    )
    job = site.run(alerts.silence_notices, SENSOR_READINGS)
    assert collect_sorted_rows(job.read("notices"), "sensor_id", "notice") == [
        (sensor_id, "online") for sensor_id in sensor_ids
    ]
    site.land(SENSOR_READINGS, (9, sensor_ids[0], 0, 0.0, 100 * MICROS_PER_SECOND))
    with pytest.raises(StreamingQueryException, match="arrived after"):
        job.run()


def test_timers_support_pre_epoch_and_far_future_timestamps(site):
    pre_epoch = -(10**9) * MICROS_PER_SECOND
    far_future = 250 * 10**9 * MICROS_PER_SECOND
    site.land(SENSOR_READINGS, (1, "a", 0, 0.0, pre_epoch))
    site.run(alerts.silence_notices, SENSOR_READINGS)
    site.land(
        SENSOR_READINGS,
        (2, "a", 0, 0.0, pre_epoch + MICROS_PER_SECOND),
        (3, "a", 0, 0.0, far_future),
    )
    notices_df = site.run(alerts.silence_notices, SENSOR_READINGS, end=True).read(
        "notices"
    )
    expected = [
        (pre_epoch, "online"),
        (pre_epoch + 61 * MICROS_PER_SECOND, "offline"),
        (far_future, "online"),
        (far_future + 60 * MICROS_PER_SECOND, "offline"),
    ]
    assert collect_sorted_rows(notices_df, "noticed_at", "notice") == expected


def test_key_is_not_stored_when_its_timers_fire_in_same_batch(site):
    last_seen = {
        "gone": 0,
        "just_due": 40 * MICROS_PER_SECOND,
        "not_yet": 40 * MICROS_PER_SECOND + 1,
        "latest": 100 * MICROS_PER_SECOND,
    }
    site.land(
        SENSOR_READINGS,
        *(
            (seq, sensor_id, 0, 0.0, last_seen[sensor_id])
            for seq, sensor_id in enumerate(last_seen)
        ),
    )
    offline_df = (
        site.run(alerts.silence_notices, SENSOR_READINGS)
        .read("notices")
        .where("notice = 'offline'")
    )
    assert collect_sorted_rows(offline_df, "sensor_id", "noticed_at") == [
        ("gone", 60 * MICROS_PER_SECOND),
        ("just_due", 100 * MICROS_PER_SECOND),
    ]
    assert site.state_keys("state/logic", stateVarName="state", batchId=0) == [
        ("latest",),
        ("not_yet",),
    ]


def test_paging_shuffles_once_and_no_scans_race_to_populate_cache(site, lookups):
    class UnfilteredInactivityMonitor(alerts.InactivityMonitor):
        thin = KeyedLogic.thin

    site.land(SENSOR_READINGS, (1, "a", 0, 0.0, 0))
    paging_job = site.define(
        running(UnfilteredInactivityMonitor(MICROS_PER_SECOND)), SENSOR_READINGS
    ).upstream
    plans = []
    paging_job.outputs["_pages"] = Mock(
        write=lambda df, _: plans.append(df._jdf.queryExecution().executedPlan())
    )
    paging_job.finish()
    assert [plan.toString().count("Exchange") for plan in plans] == [1]
    assert [others for _, others in lookups] == [0, 0]


def test_inactivity_detection_handles_null_duplicate_and_missing_rows(site, any_blocks):
    # Synthetic invalid readings with null fields.
    site.land(
        SENSOR_READINGS,
        (0, None, 0, 0.0, 0),
        (0, "a", None, 0.0, 0),
        (0, "a", 0, None, 0),
    )
    site.define(alerts.silence_notices, SENSOR_READINGS).upstream.run()
    # The keyed logic receives two batches of pages at once. The timer must not fire between them.
    for batch_seqs in (range(1, 9), range(9, 11)):
        site.land(
            SENSOR_READINGS,
            *[(seq, "", 0, 0.0, 50 * seq * MICROS_PER_SECOND) for seq in batch_seqs]
            * 2,
        )
        site.define(alerts.silence_notices, SENSOR_READINGS).upstream.run()
    site.land(SENSOR_READINGS, (11, "b", 0, 0.0, 560 * MICROS_PER_SECOND))
    notices_df = site.run(alerts.silence_notices, SENSOR_READINGS).read("notices")
    assert collect_sorted_rows(notices_df, "seq", "notice") == [
        (1, "online"),
        (10, "offline"),
        (11, "online"),
    ]
