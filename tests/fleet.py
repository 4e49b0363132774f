"""Synthetic test data for a few sensors, dense enough that ties and exact boundary values are common."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Synthetic rows come after the sample tables' rows, in both arrival order and time.
BASE_SEQ = 10**13
BASE_EPOCH_SECONDS = 1_750_000_000

SENSORS = ["sensor1"] * 6 + [
    "SENSOR1",
    "ſensor1",
    "sensor_1",
    "sensor12 ",
    "kiln-7",
    "kiln-7",
    "kühl-\U0001f321",
]
TEMPERATURES = [
    -0.0,
    0.0,
    10.0,
    20.0,
    20.0,
    29.5,
    30.0,
    30.0,
    30.5,
    40.0,
    40.25,
    50.0,
    50.5,
]
EDGE_CASE_TEMPERATURES = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_TIMESTAMPS = [None, -1, 0, 3, 10**10, 10**13 - 1, 10**13, 2**63 - 1, -(2**63)]
DELAYS = [0] * 8 + [
    1,
    2,
    4,
    9,
    10,
    19,
    20,
    21,
    24,
    25,
    26,
    30,
    31,
    38,
    45,
    79,
    80,
    85,
    92,
    95,
    400,
]
ARRIVAL_GAPS = [0] * 30 + [1] * 20 + [2, 2, 3, 5, 9, 10, 11, 59, 60]
EVENT_NAMES = [
    "start",
    "warn",
    "warn",
    "warn",
    "fault",
    "ack",
    "reset",
    "end",
    "food_door",
    "WARN",
    " ack",
    None,
]

# Deliberately malformed synthetic lines; {t} is a timestamp placeholder.
EDGE_CASE_LINES = [
    *(
        "",
        " ",
        ",",
        ",,",
        "sensor_id,ts,temperature",
        "a,{t}",
        "a,{t},",
        ",{t},1",
        " ,{t},1",
        "a,,1",
        "a;{t};1",
    ),
    *(
        "a,{t},NaN",
        "a,{t},Infinity",
        "a,{t},1e999",
        "a,{t},1d",
        "a,{t},0x1p3",
        "a,{t},.",
        "a,{t},1.2.3",
        "a,{t},1e",
    ),
    *(
        "a,{t},.5",
        "a,{t},5.",
        "a,{t},+3.65E+01",
        "a,{t},\t7 ",
        "a,{t},7\u00a0",
        "a,{t},7,extra,,",
        '"a,b",{t},1',
    ),
    *(
        "a,-5,1",
        "a,+5,1",
        "a,{t}000,1",
        "a,{t}.5,1",
        "a, {t},1",
        " a\t,{t},1",
        "a,0000000007,1",
        "a,١,1",
    ),
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "   ",
    " a",
    "a  b ",
    "a\tb",
    "a\u00a0b",
    "straße \ufb01n",
    "\u00e9 e\u0301 \U0001f525 \uff5e",
    "A a, h",
]


def generate_arrivals(
    count: int, seed: int
) -> list[tuple[random.Random, int, int, int]]:
    """Generate one (RNG, sequence number, event time, ingestion time in microseconds) tuple per row."""
    rng = random.Random(seed)
    now = BASE_EPOCH_SECONDS
    rows = []
    for index in range(count):
        now += rng.choice(ARRIVAL_GAPS)
        received_at = now * 1_000_000 + rng.choice([0, 0, 0, 1, 999_999])
        rows.append((rng, BASE_SEQ + 3 * index, now - rng.choice(DELAYS), received_at))
    return rows


def _maybe_edge_case(rng: random.Random, edge_cases: list, default: object) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.03 else default


def _generate_line(rng: random.Random, index: int, ts: int) -> str:
    if index % 10 == 0:
        return EDGE_CASE_LINES[index // 10 % len(EDGE_CASE_LINES)].format(t=ts)
    return f"{rng.choice(SENSORS)},{ts},{rng.choice(TEMPERATURES)}"


def generate_table_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every table, with values in schema order."""

    def draw_sensor_id(rng: random.Random) -> object:
        return _maybe_edge_case(rng, [None, "", "sensor7\n"], rng.choice(SENSORS))

    def draw_temperature(rng: random.Random) -> object:
        return _maybe_edge_case(rng, EDGE_CASE_TEMPERATURES, rng.choice(TEMPERATURES))

    def generate_readings(count: int, step: int, seed_offset: int) -> list[tuple]:
        arrivals = generate_arrivals(count, seed + seed_offset)[::step]
        return [
            (
                seq,
                draw_sensor_id(rng),
                _maybe_edge_case(rng, EDGE_CASE_TIMESTAMPS, ts),
                draw_temperature(rng),
                received_at,
            )
            for rng, seq, ts, received_at in arrivals
        ]

    messages = [
        (
            seq // 3,
            _maybe_edge_case(rng, ["Sensor"], "sensor"),
            rng.choice([0, 0, 0, 1, 2, 3, 4, 5]),
            None,
            payload,
            received_at,
        )
        for index, (rng, seq, ts, received_at) in enumerate(
            generate_arrivals(1500, seed + 3)
        )
        for payload in [
            _maybe_edge_case(
                rng,
                [None, b"a\xffb,%d,1" % ts],
                _generate_line(rng, index, ts).encode(),
            )
        ]
    ]
    events = [
        (
            seq,
            draw_sensor_id(rng),
            event_time,
            rng.choice([42, 7, None]),
            rng.choice(EVENT_NAMES),
            kind,
            draw_temperature(rng),
            None,
        )
        for rng, seq, ts, _ in generate_arrivals(2500, seed + 4)
        for event_time in [
            _maybe_edge_case(
                rng, [None], ts * 1_000_000 + rng.choice([0, 0, 1, 999_999])
            )
        ]
        for kind in [rng.choice(["thermal", "thermal", "plain", None])]
    ]
    thresholds = [None, math.nan, 20.0, 30.0, 40.0]
    rules = [
        (
            seq,
            f"rule{seq % 4}",
            ts // 200 * 200,
            prefix,
            rng.choice(thresholds),
            rng.choice(thresholds),
            rng.random() < 0.8,
        )
        for rng, seq, ts, _ in generate_arrivals(3000, seed + 5)[::60]
        for prefix in [
            rng.choice([None, "", "sensor", "sensor_", "k", "kühl-\U0001f321", "%"])
        ]
    ]
    return {
        "sensor_readings": generate_readings(6000, 1, 0),
        "setpoint_changes": generate_readings(6000, 7, 0),
        "sensor_lines": [
            (seq, _generate_line(rng, index, ts), received_at)
            for index, (rng, seq, ts, received_at) in enumerate(
                generate_arrivals(4000, seed + 2)
            )
        ],
        "topic_messages": messages + messages[::9] * 2,
        "device_events": events + events[::9] * 2,
        "alert_rules": rules,
        "text_lines": [
            (seq, rng.choice(EDGE_CASE_TEXTS), received_at)
            for rng, seq, _, received_at in generate_arrivals(600, seed + 6)
        ],
        "store_entries": [
            ("a", "sensor_temp", ""),
            ("a", "other", "1.0"),
            ("retired", "sensor_temp", "n/a"),
        ],
    }


def write_fleet(output_dir: Path, sample_dir: str, seed: int = 0) -> None:
    """Write each sample table with the synthetic rows added, in random order and split across two files."""
    for name, rows in generate_table_rows(seed).items():
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")
        table = pa.concat_tables(
            [sample, pa.table(list(map(list, zip(*rows))), schema=sample.schema)]
        )
        table = table.take(random.Random(seed).sample(range(len(table)), len(table)))
        (output_dir / f"{name}.parquet").mkdir()
        midpoint = len(table) // 2
        for index, part in enumerate((table.slice(0, midpoint), table.slice(midpoint))):
            pq.write_table(
                part, output_dir / f"{name}.parquet" / f"part-{index}.parquet"
            )
