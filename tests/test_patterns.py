"""Tests that compare pattern matching against a brute-force reference matcher."""

from __future__ import annotations

import math
import random
from collections import namedtuple
from dataclasses import dataclass
from itertools import groupby

import pytest
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, try_element_at

from emberline.jobs.patterns import match_stream
from emberline.patterns import (
    EventColumns,
    InvalidPattern,
    Pattern,
    match_pattern,
    matched_events,
)
from emberline.patterns.events import MarkedEvents, flag_events
from emberline.plans.common import EVENTS_SQL
from emberline.plans.patterns import (
    ON_TIME_EVENTS_SQL,
    pattern_open_repeat_events,
    pattern_partial_timeouts,
    pattern_user_defined,
)
from emberline.sinks.tables import AppendTable
from emberline.sources.tables import DEVICE_EVENTS
from emberline.streaming.replay import ReplayFeed, replay
from tests.comparison import assert_same_rows, collect_rows, run_sql

MICROS_PER_SECOND = 1_000_000
Event = namedtuple("Event", "sensor time id name value")
# Sentinel for lead_in (normally the number of steps that begin an attempt): report every attempt, regardless of outcome.
ALL_ATTEMPTS = -1


@dataclass(frozen=True)
class StepSpec:
    """A step that matches events by name. With ``rising``, a value must exceed the step's previous value (initially 1)."""

    how: str
    names: str | tuple
    least: int = 1
    most: float = 1
    optional: bool = False
    greedy: bool = False
    until: str | tuple = ()
    rising: bool = False

    def fits(self, event):
        return event.name in tuple(self.names) and not self.stops(event)

    def stops(self, event):
        return event.name in tuple(self.until)

    def accepts(self, event, matched):
        return self.fits(event) and (
            not self.rising or event.value > (matched[-1].value if matched else 1)
        )


def build_pattern(steps, timeout_seconds, lead_in, favours=None):
    def is_increasing(event, matched):
        return event["temperature"] > coalesce(
            try_element_at(matched, lit(-1))["temperature"], lit(1.0)
        )

    pattern = Pattern
    for index, step in enumerate(steps):
        pattern = getattr(pattern, step.how)(
            f"s{index}", col("event_name").isin(*step.names)
        )
        pattern = (
            pattern.times_or_more(step.least)
            if step.most == math.inf
            else pattern.times(step.least, step.most)
        )
        pattern = pattern.optional() if step.optional else pattern
        pattern = pattern.greedy() if step.greedy else pattern
        pattern = (
            pattern.until(col("event_name").isin(*step.until))
            if step.until
            else pattern
        )
        pattern = pattern.given(is_increasing, favours) if step.rising else pattern
        pattern = pattern.begins_attempt() if index + 1 == lead_in else pattern
    pattern = pattern.reporting_all_attempts() if lead_in == ALL_ATTEMPTS else pattern
    return pattern.within(timeout_seconds) if timeout_seconds else pattern


class BruteForceMatcher:
    def __init__(self, events, steps, timeout_seconds, lead_in):
        self.events = sorted(events)
        self.steps = steps
        self.lead_in = lead_in
        self.limit = (
            timeout_seconds * MICROS_PER_SECOND if timeout_seconds else math.inf
        )
        self.taking = [
            index for index, step in enumerate(steps) if not step.how.startswith("not")
        ]
        is_contiguous = all(
            step.how in ("begin", "next") and step == StepSpec(step.how, step.names)
            for step in steps[:lead_in]
        )
        self.untimed = lead_in if is_contiguous else 0

    def results(self):
        for index in self.upcoming(0):
            for position, event in enumerate(self.events):
                if self.steps[index].accepts(event, []):
                    yield from self.repeat(index, position, {}, event.time + self.limit)

    def upcoming(self, start):
        for index in (index for index in self.taking if index >= start):
            yield index
            if not self.steps[index].optional:
                break

    def gives_way(self, index, event):
        step = self.steps[index]
        return (
            step.greedy
            and not step.fits(event)
            and any(self.steps[i].fits(event) for i in self.upcoming(index + 1))
        )

    def report(self, status, matched, *ended_by):
        event_lists = [matched.get(index, []) for index in self.taking] + [ended_by] * (
            self.lead_in == ALL_ATTEMPTS
        )
        return (
            self.events[0].sensor,
            status,
            *([event.id for event in events] for events in event_lists),
        )

    def fail(self, index, matched, termination):
        should_report = self.lead_in == ALL_ATTEMPTS or (
            0 < self.lead_in <= index and not termination
        )
        if should_report and not self.steps[index].optional:
            yield (
                self.report(termination[0], matched, termination[1])
                if termination
                else self.report("timed_out", matched)
            )

    def run_from(self, index, position, deadline):
        step, positions = self.steps[index], [position]
        for next_position in range(position + 1, len(self.events)):
            event = self.events[next_position]
            if event.time >= deadline or len(positions) == step.most:
                break
            if step.stops(event) or self.gives_way(index, event):
                return positions, ("broken", event)
            if step.accepts(event, [self.events[positions[-1]]]):
                positions.append(next_position)
        return positions, None

    def repeat(self, index, position, matched, deadline):
        step = self.steps[index]
        positions, termination = self.run_from(index, position, deadline)
        run = [self.events[i] for i in positions]
        if len(run) < step.least:
            yield from self.fail(index, {**matched, index: run}, termination)
            return
        for length in [len(run)] if step.greedy else range(step.least, len(run) + 1):
            yield from self.go_on(
                index + 1,
                positions[length - 1],
                {**matched, index: run[:length]},
                deadline,
                [],
            )

    def go_on(self, index, position, matched, deadline, negations):
        if index == len(self.steps):
            yield self.report("matched", matched)
            return
        step = self.steps[index]
        if index not in self.taking:
            yield from self.go_on(
                index + 1, position, matched, deadline, [*negations, step]
            )
            return
        start_positions, termination = [], None
        for next_position in range(position + 1, len(self.events)):
            event = self.events[next_position]
            if event.time >= deadline and index >= self.untimed:
                break
            if next_position == position + 1 and any(
                neg.how == "not_next" and neg.fits(event) for neg in negations
            ):
                termination = "negated", event
                break
            if step.accepts(event, []):
                start_positions.append(next_position)
            is_negated = any(
                neg.how == "not_followed_by" and neg.fits(event) for neg in negations
            )
            if (
                is_negated
                or step.how == "next"
                or (step.optional and self.gives_way(index, event))
            ):
                termination = "negated" if is_negated else "broken", event
            if termination or (start_positions and step.how != "followed_by_any"):
                break
        for start in start_positions:
            yield from self.repeat(index, start, matched, deadline)
        has_min_repeats = any(
            len(self.run_from(index, start, deadline)[0]) >= step.least
            for start in start_positions
        )
        if step.optional and not (step.greedy and has_min_repeats):
            yield from self.go_on(index + 1, position, matched, deadline, negations)
        if not start_positions:
            yield from self.fail(index, matched, termination)


def compute_expected_matches(events, steps, timeout_seconds, lead_in):
    for sensor in {event.sensor for event in events}:
        yield from BruteForceMatcher(
            {event for event in events if event.sensor == sensor},
            steps,
            timeout_seconds,
            lead_in,
        ).results()


def collect_match_ids(results_df):
    def get_event_ids(step):
        if step is None or "count" not in step:
            return [step.event_id] if step else []
        assert (len(step.events), step.events[0], step.events[-1]) == (
            step["count"],
            step.first,
            step.last,
        )
        return [event.event_id for event in step.events]

    step_columns = [
        name for name in results_df.columns if name not in ("sensor_id", "status")
    ]
    return [
        (
            row.sensor_id,
            row.status,
            *(get_event_ids(row[name]) for name in step_columns),
        )
        for row in results_df.collect()
    ]


def generate_events(count=400, seed=0):
    rng, now, events = random.Random(seed), 100, []
    for event_id in range(count):
        now += rng.choice([0, 0, 0, 1, 1, 2])
        event_time = (now - rng.choice([0, 0, 0, 0, 2, 5, 6])) * MICROS_PER_SECOND
        events.append(
            Event(
                rng.choice("xxxxy"),
                event_time,
                event_id,
                rng.choice([*"aabbbcd", None]),
                float(rng.randrange(6)),
            )
        )
    return events + events[::7]


def create_events_df(spark, events):
    df = spark.createDataFrame(
        events,
        "sensor_id string, time bigint, event_id bigint, event_name string, temperature double",
    )
    return (
        df.withColumn("event_time", timestamp_micros("time")).drop("time").coalesce(2)
    )


UNBOUNDED = math.inf
PATTERNS = {
    "plain steps": (
        [
            StepSpec("begin", "a"),
            StepSpec("next", "ab"),
            StepSpec("not_next", "d"),
            StepSpec("not_followed_by", "ac"),
            StepSpec("followed_by", "c"),
        ],
        9,
        2,
    ),
    "any twice": (
        [
            StepSpec("begin", "a"),
            StepSpec("followed_by_any", "b"),
            StepSpec("not_followed_by", "d"),
            StepSpec("followed_by_any", "ac"),
        ],
        6,
        1,
    ),
    "any without a limit": (
        [
            StepSpec("begin", "d"),
            StepSpec("not_followed_by", "c"),
            StepSpec("followed_by_any", "b", 1, 2),
        ],
        None,
        0,
    ),
    "range until": (
        [
            StepSpec("begin", "a"),
            StepSpec("followed_by", "bd", 2, 3, until="cd"),
            StepSpec("next", "a"),
        ],
        8,
        1,
    ),
    "open range": (
        [
            StepSpec("begin", "c"),
            StepSpec("next", "b", 2, UNBOUNDED, until="d"),
            StepSpec("followed_by", "a"),
        ],
        7,
        1,
    ),
    "greedy": (
        [
            StepSpec("begin", "a", 1, UNBOUNDED, greedy=True),
            StepSpec("followed_by", "b", 2, 4, True, True),
            StepSpec("followed_by", "ac"),
        ],
        12,
        0,
    ),
    "optional ends": (
        [
            StepSpec("begin", "a", 2, 2, True),
            StepSpec("not_next", "d"),
            StepSpec("next", "b"),
            StepSpec("followed_by", "c", optional=True),
        ],
        5,
        0,
    ),
    "iterative": (
        [
            StepSpec("begin", "d"),
            StepSpec("followed_by", "ab", 2, 3, rising=True),
            StepSpec("followed_by_any", "c", rising=True),
        ],
        10,
        1,
    ),
    "greedy optional start": (
        [
            StepSpec("begin", "a", 2, UNBOUNDED, optional=True, greedy=True),
            StepSpec("followed_by", "c"),
        ],
        4,
        0,
    ),
    "long iterative search": (
        [
            StepSpec("begin", "ab", 3, 3, rising=True),
            StepSpec("next", "abcd", rising=True),
        ],
        None,
        0,
    ),
    "open iterative": (
        [
            StepSpec("begin", "d"),
            StepSpec("followed_by", "ab", 1, UNBOUNDED, rising=True),
            StepSpec("followed_by", "c"),
        ],
        9,
        0,
    ),
    "repeat begins an attempt": (
        [
            StepSpec("begin", "a", 2, 2),
            StepSpec("followed_by", "d"),
            StepSpec("followed_by", "c"),
        ],
        4,
        2,
    ),
    "all attempts": (
        [
            StepSpec("begin", "b", 2, 2, until="d"),
            StepSpec("next", "ab"),
            StepSpec("not_followed_by", "a"),
            StepSpec("followed_by", "c"),
        ],
        3,
        ALL_ATTEMPTS,
    ),
}


@pytest.mark.parametrize("name", PATTERNS)
def test_pattern_on_a_table(spark, name):
    events = generate_events()
    expected = list(compute_expected_matches(events, *PATTERNS[name]))
    assert expected
    results_df = match_pattern(
        create_events_df(spark, events),
        build_pattern(*PATTERNS[name]),
        EventColumns(reported=["temperature"]),
    )
    assert_same_rows(collect_match_ids(results_df), expected)


@pytest.mark.parametrize("limit", [None, 1500])
def test_search_with_range_pruning_matches_reference(spark, limit):
    rng = random.Random(5)
    values = [
        2.0 + (rng.randrange(9) if rng.random() < 0.004 else 0) for _ in range(2600)
    ]
    events = [
        Event("x", i * MICROS_PER_SECOND, i, "a", value)
        for i, value in enumerate(values)
    ]
    steps = [StepSpec("begin", "a", 1, 3, greedy=True, rising=True)]
    pattern = build_pattern(steps, limit, 0, favours="temperature")
    results_df = match_pattern(
        create_events_df(spark, events), pattern, EventColumns(reported=["temperature"])
    )
    assert_same_rows(
        collect_match_ids(results_df),
        list(compute_expected_matches(events, steps, limit, 0)),
    )


@pytest.mark.parametrize("name", ["plain steps", "open range", "greedy"])
def test_pattern_matches_across_block_boundaries(spark, tiny_blocks, name):
    test_pattern_on_a_table(spark, name)


@pytest.mark.parametrize("name", ["plain steps", "optional ends", "all attempts"])
def test_stream_drops_only_late_events(spark, many_deliveries, name):
    events = generate_events()
    on_time_events = [
        event
        for event in events
        if all(
            event.time >= earlier.time - 5 * MICROS_PER_SECOND
            for earlier in events[: event.id]
        )
    ]
    job = replay(
        spark,
        match_stream,
        ReplayFeed(create_events_df(spark, events), "event_id"),
        pattern=build_pattern(*PATTERNS[name]),
        delay=5,
    )
    assert_same_rows(
        collect_match_ids(job.read("results")),
        list(compute_expected_matches(on_time_events, *PATTERNS[name])),
    )


def test_stream_collects_repeated_step_events_without_recomputing_matches(
    spark, monkeypatch
):
    original_write = AppendTable.write
    scan_counts = []

    def spy_write(self, rows, batch_id):
        scan_counts.append(
            rows._jdf.queryExecution().optimizedPlan().collectLeaves().size()
        )
        original_write(self, rows, batch_id)

    monkeypatch.setattr(AppendTable, "write", spy_write)
    names = "".join(f"a{'b' * length}c" for length in range(6))
    events = [
        Event("x", i * MICROS_PER_SECOND, i, name, 0.0) for i, name in enumerate(names)
    ]
    steps = [
        StepSpec("begin", "a"),
        StepSpec("followed_by", "b", 1, UNBOUNDED, optional=True, greedy=True),
        StepSpec("followed_by", "c"),
    ]
    job = replay(
        spark,
        match_stream,
        ReplayFeed(create_events_df(spark, events), "event_id", 1),
        pattern=build_pattern(steps, 9, 0),
    )
    assert_same_rows(
        collect_match_ids(job.read("results")),
        list(compute_expected_matches(events, steps, 9, 0)),
    )
    # Expect three scans: the results, their ranges and the repeated step's events.
    assert scan_counts == [3]


def test_mark_populates_boundaries_only_for_subsequent_steps(spark):
    events = [Event("x", i, i, name, 0.0) for i, name in enumerate("abcd")]
    pattern = build_pattern(
        [
            StepSpec("begin", "a"),
            StepSpec("not_followed_by", "d"),
            StepSpec("followed_by_any", "b"),
        ],
        9,
        0,
    ).validated()
    marked = MarkedEvents(
        flag_events(create_events_df(spark, events), pattern, EventColumns()),
        pattern,
        EventColumns(),
        False,
    )
    assert [
        collect_rows(marked.fitting(step).select("_mark.fence_s1.id"))
        for step in marked.taking
    ] == [[(3,)], [(None,)]]


def test_user_defined_pattern_matches_reference(spark, fleet):
    steps = [
        StepSpec("begin", ("start",)),
        StepSpec("not_next", ("reset",)),
        StepSpec(
            "followed_by",
            ("warn",),
            1,
            UNBOUNDED,
            optional=True,
            greedy=True,
            until=("reset",),
        ),
        StepSpec("followed_by", ("fault",)),
        StepSpec("not_followed_by", ("ack",)),
        StepSpec("followed_by", ("end",)),
    ]
    on_time_events = run_sql(
        f"WITH {ON_TIME_EVENTS_SQL} SELECT sensor_id, us, event_id, event_name, 0 FROM events",
        fleet,
    )
    expected = [
        (start[0], sensor, len(warns), *(fault or [None]), *(end or [None]), status)
        for sensor, status, start, warns, fault, end in compute_expected_matches(
            [Event(*row) for row in collect_rows(on_time_events)], steps, 30, 1
        )
    ]
    assert {row[-1] for row in expected} == {"matched", "timed_out"}
    assert_same_rows(collect_rows(pattern_user_defined(spark, fleet)), expected)


@pytest.mark.parametrize("rising", [False, True])
def test_unbounded_quantifier_returns_all_events_of_long_match(spark, rising):
    events = [
        Event("x", i, i, name, i + 2.0) for i, name in enumerate("a" + "b" * 200 + "c")
    ]
    steps = [
        StepSpec("begin", "a"),
        StepSpec("next", "b", 1, UNBOUNDED, greedy=True, rising=rising),
        StepSpec("followed_by", "c"),
    ]
    match_args = (
        create_events_df(spark, events),
        build_pattern(steps, None, 0),
        EventColumns(reported=["temperature"]),
    )
    assert collect_match_ids(match_pattern(*match_args)) == [
        ("x", "matched", [0], list(range(1, 201)), [201])
    ]
    rows = collect_rows(
        matched_events(*match_args).select("step", "place", "event.event_id")
    )
    assert sorted(rows) == [
        ("s0", 1, 0),
        *(("s1", position, position) for position in range(1, 201)),
        ("s2", 1, 201),
    ]


def load_events(data_dir):
    table = run_sql(
        f"WITH {EVENTS_SQL} SELECT sensor_id, us, event_id, event_name, temperature FROM events",
        data_dir,
    )
    return sorted(
        (Event(*row) for row in collect_rows(table)), key=lambda event: event[:3]
    )


def test_reports_every_escalation_with_completed_step_count(spark, fleet):
    steps = [
        StepSpec("begin", ("warn",), 2, 2),
        StepSpec("followed_by", ("fault",)),
        StepSpec("not_followed_by", ("ack",)),
        StepSpec("followed_by", ("end",)),
    ]
    events = load_events(fleet)
    time_by_id = {event.id: event.time for event in events}
    expected = []
    for sensor, status, warns, fault, end, ack in compute_expected_matches(
        events, steps, 10, ALL_ATTEMPTS
    ):
        completed_steps = len(warns) // 2 + len(fault) + len(end)
        decided_at = (
            time_by_id[(ack + end)[0]]
            if ack + end
            else time_by_id[warns[0]] + 10 * MICROS_PER_SECOND
        )
        expected.append(
            (
                warns[0],
                sensor,
                status,
                completed_steps,
                warns + fault + end,
                *(ack or [None]),
                decided_at,
            )
        )
    assert {row[2] for row in expected} == {"matched", "negated", "timed_out"}
    assert_same_rows(collect_rows(pattern_partial_timeouts(spark, fleet)), expected)


def test_fault_to_reset_sequences_match_reference(spark, fleet):
    def match_fault_to_reset(fault, subsequent_events):
        matched, total, valid_count = [], 0.0, 0
        for event in subsequent_events:
            if event.name == "reset":
                return (
                    {"fault": [fault], "trail": matched, "reset": [event]}
                    if matched
                    else {}
                )
            is_valid = event.value is not None and math.isfinite(event.value)
            if not (
                is_valid and valid_count and abs(event.value - total / valid_count) > 10
            ):
                matched.append(event)
                total, valid_count = (
                    (total + event.value, valid_count + 1)
                    if is_valid
                    else (total, valid_count)
                )
        return {}

    expected = [
        (fault.id, step, position, event.sensor, event.id, event.name)
        for sensor_events in (
            list(events)
            for _, events in groupby(load_events(fleet), lambda event: event.sensor)
        )
        for index, fault in enumerate(sensor_events)
        if fault.name == "fault"
        for step, step_events in match_fault_to_reset(
            fault, sensor_events[index + 1 :]
        ).items()
        for position, event in enumerate(step_events, 1)
    ]
    assert expected
    assert_same_rows(collect_rows(pattern_open_repeat_events(spark, fleet)), expected)


def test_strict_relaxed_and_nondeterministic_contiguity(spark):
    events_df = create_events_df(
        spark,
        [
            Event("x", i * MICROS_PER_SECOND, i, name, 0.0)
            for i, name in enumerate("acbb")
        ],
    )
    for contiguity, expected in (
        ("next", []),
        ("followed_by", [(0, 2)]),
        ("followed_by_any", [(0, 2), (0, 3)]),
    ):
        results_df = match_pattern(
            events_df,
            build_pattern([StepSpec("begin", "a"), StepSpec(contiguity, "b")], None, 0),
        )
        assert_same_rows(
            collect_rows(results_df.select("s0.event_id", "s1.event_id")), expected
        )


@pytest.mark.parametrize(
    ("complaint", "build"),
    [
        (
            "needs a required step after",
            lambda pattern, condition: pattern.not_followed_by("b", condition),
        ),
        (
            "needs a required step after",
            lambda pattern, condition: pattern.not_next("b", condition)
            .next("c", condition)
            .optional(),
        ),
        (
            "can't be optional",
            lambda pattern, condition: pattern.not_next("b", condition).optional(),
        ),
        (
            "can't be optional",
            lambda pattern, condition: pattern.not_followed_by("b", condition)
            .times(2)
            .next("c", condition),
        ),
        ("must differ", lambda pattern, condition: pattern.next("A", condition)),
        ("usable step name", lambda pattern, condition: pattern.next("b c", condition)),
        ("empty range", lambda pattern, condition: pattern.times(3, 2)),
        ("doesn't repeat", lambda pattern, condition: pattern.until(condition)),
        ("no choice", lambda pattern, condition: pattern.greedy()),
        ("must be positive", lambda pattern, condition: pattern.within(0)),
        (
            "has a time limit",
            lambda pattern, condition: pattern.begins_attempt().next("b", condition),
        ),
        (
            "has a time limit",
            lambda pattern, condition: pattern.next(
                "b", condition
            ).reporting_all_attempts(),
        ),
    ],
)
def test_rejects_invalid_patterns(spark, complaint, build):
    with pytest.raises(InvalidPattern, match=complaint):
        build(Pattern.begin("a", lit(True)), lit(True)).validated()


def test_stream_requires_time_limit(spark, fleet, tmp_path):
    with pytest.raises(InvalidPattern, match="time limit"):
        source = DEVICE_EVENTS.location(fleet)
        match_stream(
            spark,
            source,
            f"{tmp_path}/out",
            f"{tmp_path}/state",
            pattern=Pattern.begin("a", lit(True)),
        )
