"""Row-by-row reference implementations used to verify the distributed operators."""

from __future__ import annotations

import math
from collections import defaultdict, namedtuple
from collections.abc import Iterable, Iterator

from emberline.plans.common import LINE_READINGS_SQL, READINGS_SQL
from tests.comparison import collect_rows, run_sql

Reading = namedtuple("Reading", "seq sensor_id ts temperature received_at")


def load_readings(data_dir: str, from_lines: bool = False) -> list[Reading]:
    """Load the valid readings in arrival order."""
    source_cte = LINE_READINGS_SQL if from_lines else READINGS_SQL
    table = run_sql(
        f"WITH {source_cte} SELECT {', '.join(Reading._fields)} FROM readings ORDER BY seq",
        data_dir,
    )
    return [Reading(*row) for row in collect_rows(table)]


def group_by_sensor(
    readings: Iterable[Reading], sort_field: str = "seq"
) -> dict[str, list[Reading]]:
    by_sensor = defaultdict(list)
    for reading in sorted(
        readings, key=lambda reading: (getattr(reading, sort_field), reading.seq)
    ):
        by_sensor[reading.sensor_id].append(reading)
    return by_sensor


def with_watermarks(
    readings: Iterable[Reading], delay: int
) -> Iterator[tuple[Reading, float]]:
    max_ts = -math.inf
    for reading in readings:
        yield reading, max_ts - delay
        max_ts = max(max_ts, reading.ts)


def compute_rise_alerts(
    readings: list[Reading], time_field: str, duration: int, cancel_on_drop: bool = True
) -> Iterator[tuple]:
    for sensor_id, sensor_readings in group_by_sensor(readings, time_field).items():
        prev_temperature, timer = 0.0, None
        for reading in sensor_readings:
            now = getattr(reading, time_field)
            if timer and timer[-1] <= now:
                yield timer
                timer = None
            if reading.temperature > prev_temperature and not timer:
                timer = (reading.seq, sensor_id, now, now + duration)
            if reading.temperature < prev_temperature and cancel_on_drop:
                timer = None
            prev_temperature = reading.temperature
        if timer:
            yield timer


def sessionize_out_of_order(
    readings: list[Reading], gap: int, delay: int
) -> list[tuple]:
    closed_sessions = []
    open_sessions = defaultdict(list)
    for reading, watermark in with_watermarks(readings, delay):
        sensor_id, ts = reading.sensor_id, reading.ts
        overlapping, disjoint = [], []
        for session in open_sessions[sensor_id]:
            start, end = session[2:4]
            (
                closed_sessions
                if end <= watermark
                else overlapping if start <= ts + gap and ts <= end else disjoint
            ).append(session)
        if overlapping or ts + gap > watermark:
            seqs, _, starts, ends, counts, min_temperatures = zip(
                *overlapping,
                (reading.seq, sensor_id, ts, ts + gap, 1, reading.temperature),
            )
            disjoint.append(
                (
                    min(seqs),
                    sensor_id,
                    min(starts),
                    max(ends),
                    sum(counts),
                    min(min_temperatures),
                )
            )
        open_sessions[sensor_id] = disjoint
    return closed_sessions + [
        session for sessions in open_sessions.values() for session in sessions
    ]


def compute_clipped_baselines(readings: list[Reading]) -> Iterator[tuple]:
    for sensor_id, sensor_readings in group_by_sensor(readings).items():
        values, n_passes = [reading.temperature for reading in sensor_readings], 0
        while True:
            mean = math.fsum(values) / len(values)
            stddev = math.sqrt(
                math.fsum((value - mean) ** 2 for value in values) / len(values)
            )
            inliers = [
                value for value in values if abs(value - mean) <= 3 * stddev + 1e-6
            ]
            if len(inliers) == len(values):
                break
            values, n_passes = inliers, n_passes + 1
        yield sensor_id, len(sensor_readings), len(values), n_passes, mean, min(
            values
        ), max(values)
