"""Queries that match event patterns in each sensor's event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    lit,
    make_dt_interval,
    size,
    try_divide,
    unix_micros,
    when,
)

from emberline.functions.numbers import is_finite
from emberline.jobs import patterns as jobs
from emberline.jobs.patterns import (
    START_CODE,
    is_warm,
    has_event_name,
    warm_start_pattern,
)
from emberline.patterns import EventColumns, Pattern, match_pattern, matched_events
from emberline.plans.common import EVENTS_SQL, feed_by_arrival
from emberline.sources.tables import DEVICE_EVENTS
from emberline.storage import create_scratch_folder
from emberline.streaming.replay import replay

LIMIT_SECONDS = 10
WITH_TEMPERATURE = EventColumns(reported=["temperature"])


def _match_device_events(
    spark: SparkSession,
    data_dir: str,
    pattern: Pattern,
    columns: EventColumns = EventColumns(),
) -> DataFrame:
    return match_pattern(DEVICE_EVENTS.load(spark, data_dir), pattern, columns)


def _step_event_id(step: str) -> Column:
    return col(step)["event_id"].alias(f"{step}_id")


def _micros_between(start_step: str, end_step: str) -> Column:
    return unix_micros(col(end_step)["event_time"]) - unix_micros(
        col(start_step)["event_time"]
    )


def _join_next_event_sql(
    alias: str, condition: str, prev_alias: str, how: str = ""
) -> str:
    """Build an ASOF join to the first event after ``prev_alias`` that satisfies ``condition``, aliased as ``alias``."""
    return f"""ASOF {how} JOIN (FROM events WHERE {condition}) {alias}
        ON {alias}.sensor_id = {prev_alias}.sensor_id AND {prev_alias}.place < {alias}.place"""


WARM_SQL = "kind = 'thermal' AND temperature >= 10 AND NOT isnan(temperature)"

# Events that are not late under a 20-second watermark delay.
ON_TIME_EVENTS_SQL = f"""events AS (
    SELECT * REPLACE (row_number() OVER (PARTITION BY sensor_id ORDER BY place) AS place)
    FROM (WITH {EVENTS_SQL} FROM events QUALIFY us >= max(us) OVER (ORDER BY event_id) - 20000000))"""

WARM_RUNS_SQL = f"""WITH {EVENTS_SQL}
SELECT s.event_id AS start_id, s.sensor_id, m.event_id AS middle_id, e.event_id AS end_id,
       m.temperature AS middle_temperature
FROM events s JOIN (FROM events WHERE {WARM_SQL}) m ON m.sensor_id = s.sensor_id AND m.place = s.place + 1
{_join_next_event_sql("e", "event_name = 'end'", "m")} WHERE s.code = 42"""


def pattern_three_step_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match a start code immediately followed by a warm thermal event, then a later end event."""
    matches = _match_device_events(
        spark,
        data_dir,
        warm_start_pattern().followed_by("end", has_event_name("end")),
        WITH_TEMPERATURE,
    )
    temperature = col("middle.temperature").alias("middle_temperature")
    return matches.select(
        _step_event_id("start"),
        "sensor_id",
        _step_event_id("middle"),
        _step_event_id("end"),
        temperature,
    )


WARM_RUN_ATTEMPTS_SQL = f"""WITH {ON_TIME_EVENTS_SQL}
SELECT s.event_id AS start_id, s.sensor_id, m.event_id AS middle_id,
       if(e.us - s.us < 10000000, e.event_id, NULL) AS end_id,
       if(end_id IS NULL, 'timed_out', 'matched') AS status
FROM events s JOIN (FROM events WHERE {WARM_SQL}) m ON m.sensor_id = s.sensor_id AND m.place = s.place + 1
{_join_next_event_sql("e", "event_name = 'end'", "m", "LEFT")} WHERE s.code = 42"""


def pattern_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each warm start in the out-of-order event stream ended within 10 seconds or timed out."""
    results = replay(
        spark, jobs.warm_run_alerts, feed_by_arrival(DEVICE_EVENTS, spark, data_dir)
    ).read("results")
    return results.select(
        _step_event_id("start"),
        "sensor_id",
        _step_event_id("middle"),
        _step_event_id("end"),
        "status",
    )


WARM_WARNINGS_SQL = f"""WITH {EVENTS_SQL}
SELECT a.event_id AS first_id, a.sensor_id, b.event_id AS second_id, b.temperature AS second_temperature
FROM events a {_join_next_event_sql("b", f"event_name = 'warn' AND {WARM_SQL}", "a")}
WHERE starts_with(a.event_name, 'foo') OR a.code = 42"""


def pattern_combined_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match an event with a ``foo`` name prefix or a start code, followed by a warning that is also warm."""
    first_step = Pattern.begin("first", col("event_name").startswith("foo")).or_where(
        col("code") == START_CODE
    )
    matches = _match_device_events(
        spark,
        data_dir,
        first_step.followed_by("second", is_warm()).where(has_event_name("warn")),
        WITH_TEMPERATURE,
    )
    return matches.select(
        _step_event_id("first"),
        "sensor_id",
        _step_event_id("second"),
        col("second.temperature").alias("second_temperature"),
    )


def _match_warning_fault_pairs(
    spark: SparkSession, data_dir: str, pattern: Pattern
) -> DataFrame:
    gap = _micros_between("warn", "fault").alias("gap_us")
    return _match_device_events(spark, data_dir, pattern).select(
        _step_event_id("warn"), "sensor_id", _step_event_id("fault"), gap
    )


IMMEDIATE_FAULTS_SQL = f"""WITH {EVENTS_SQL}
SELECT w.event_id AS warn_id, w.sensor_id, f.event_id AS fault_id, f.us - w.us AS gap_us
FROM events w JOIN events f ON f.sensor_id = w.sensor_id AND f.place = w.place + 1
WHERE w.event_name = 'warn' AND f.event_name = 'fault'"""


def pattern_strict_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match warnings immediately followed by a fault (strict contiguity)."""
    return _match_warning_fault_pairs(
        spark,
        data_dir,
        Pattern.begin("warn", has_event_name("warn")).next(
            "fault", has_event_name("fault")
        ),
    )


FIRST_LATER_FAULTS_SQL = f"""WITH {EVENTS_SQL}
SELECT w.event_id AS warn_id, w.sensor_id, f.event_id AS fault_id, f.us - w.us AS gap_us
FROM events w {_join_next_event_sql("f", "event_name = 'fault'", "w")} WHERE w.event_name = 'warn'"""


def pattern_followed_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each warning with the first subsequent fault (relaxed contiguity)."""
    return _match_warning_fault_pairs(
        spark,
        data_dir,
        Pattern.begin("warn", has_event_name("warn")).followed_by(
            "fault", has_event_name("fault")
        ),
    )


ALL_NEARBY_FAULTS_SQL = f"""WITH {EVENTS_SQL}
SELECT w.event_id AS warn_id, f.event_id AS fault_id, w.sensor_id, f.us - w.us AS gap_us
FROM events w JOIN events f ON f.sensor_id = w.sensor_id AND f.place > w.place
WHERE w.event_name = 'warn' AND f.event_name = 'fault' AND gap_us < 10000000"""


def pattern_followed_by_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each warning with every fault in the following 10 seconds."""
    pattern = (
        Pattern.begin("warn", has_event_name("warn"))
        .followed_by_any("fault", has_event_name("fault"))
        .within(LIMIT_SECONDS)
    )
    return _match_warning_fault_pairs(spark, data_dir, pattern).select(
        "warn_id", "fault_id", "sensor_id", "gap_us"
    )


NOT_IMMEDIATELY_ACKNOWLEDGED_SQL = f"""WITH {EVENTS_SQL}
SELECT f.event_id AS fault_id, f.sensor_id, n.event_id AS next_id, n.event_name AS next_name
FROM events f JOIN events n ON n.sensor_id = f.sensor_id AND n.place = f.place + 1
WHERE f.event_name = 'fault' AND n.event_name IS DISTINCT FROM 'ack'"""


def pattern_not_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match faults immediately followed by an event other than an acknowledgement."""
    pattern = Pattern.begin("fault", has_event_name("fault")).not_next(
        "next", has_event_name("ack")
    )
    matches = _match_device_events(
        spark, data_dir, pattern, EventColumns(reported=["event_name"])
    )
    return matches.select(
        _step_event_id("fault"),
        "sensor_id",
        _step_event_id("next"),
        col("next.event_name").alias("next_name"),
    )


ENDED_UNACKNOWLEDGED_SQL = f"""WITH {EVENTS_SQL}
SELECT f.event_id AS fault_id, f.sensor_id, e.event_id AS end_id, e.place - f.place - 1 AS n_between
FROM events f {_join_next_event_sql("e", "event_name = 'end'", "f")}
{_join_next_event_sql("a", "event_name = 'ack'", "f", "LEFT")}
WHERE f.event_name = 'fault' AND (a.place IS NULL OR a.place > e.place)"""


def pattern_not_followed_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match faults followed by an end event with no acknowledgement in between."""
    unacknowledged = Pattern.begin("fault", has_event_name("fault")).not_followed_by(
        "ack", has_event_name("ack")
    )
    pattern = unacknowledged.followed_by("end", has_event_name("end"))
    n_between = (col("end.position") - col("fault.position") - 1).alias("n_between")
    return _match_device_events(
        spark, data_dir, pattern, EventColumns(numbered=True)
    ).select(_step_event_id("fault"), "sensor_id", _step_event_id("end"), n_between)


SHORT_FAULTY_RUNS_SQL = f"""WITH {EVENTS_SQL}
SELECT s.event_id AS start_id, s.sensor_id, f.event_id AS fault_id, e.event_id AS end_id, e.us - s.us AS duration_us
FROM events s {_join_next_event_sql("f", "event_name = 'fault'", "s")}
{_join_next_event_sql("e", "event_name = 'end'", "f", "LEFT")}
WHERE s.event_name = 'start' AND duration_us < 10000000"""


def pattern_within_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match a start, fault and end sequence that completes within 10 seconds."""
    fault_pattern = Pattern.begin("start", has_event_name("start")).followed_by(
        "fault", has_event_name("fault")
    )
    pattern = fault_pattern.followed_by("end", has_event_name("end"))
    duration = _micros_between("start", "end").alias("duration_us")
    matches = _match_device_events(spark, data_dir, pattern.within(LIMIT_SECONDS))
    return matches.select(
        _step_event_id("start"),
        "sensor_id",
        _step_event_id("fault"),
        _step_event_id("end"),
        duration,
    )


ACKNOWLEDGEMENTS_SQL = f"""WITH {EVENTS_SQL}
SELECT f.event_id AS fault_id, f.sensor_id, if(a.us - f.us < 10000000, 'matched', 'timed_out') AS status,
       if(status = 'matched', a.event_id, NULL) AS ack_id,
       if(status = 'matched', a.event_time, f.event_time + INTERVAL 10 SECONDS) AS decided_at
FROM events f {_join_next_event_sql("a", "event_name = 'ack'", "f", "LEFT")} WHERE f.event_name = 'fault'"""


def pattern_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each fault was acknowledged within 10 seconds or timed out."""
    return jobs.audit_acknowledgements(
        spark,
        DEVICE_EVENTS.location(data_dir),
        f"{create_scratch_folder(spark, 'audit').path}/faults",
    )


NEXT_WARNINGS_SQL = """ahead AS (
    SELECT *, list(event_id) OVER four AS ids, list(us) OVER four AS times FROM events WHERE event_name = 'warn'
    WINDOW four AS (PARTITION BY sensor_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING))"""

WARNING_RUNS_SQL = f"""WITH {EVENTS_SQL}, {NEXT_WARNINGS_SQL}
SELECT event_id AS first_id, n_events, sensor_id, ids[:n_events] AS event_ids
FROM (SELECT *, unnest([2, 3, 4]) AS n_events FROM ahead) WHERE n_events <= len(ids)"""


def _match_warning_runs(
    spark: SparkSession, data_dir: str, pattern: Pattern
) -> DataFrame:
    return _match_device_events(spark, data_dir, pattern).select(
        col("warns.first.event_id").alias("first_id"),
        col("warns.count").cast("int").alias("n_events"),
        "sensor_id",
        col("warns.events.event_id").alias("event_ids"),
    )


def pattern_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every run of two to four successive warnings."""
    return _match_warning_runs(
        spark, data_dir, Pattern.begin("warns", has_event_name("warn")).times(2, 4)
    )


LONGEST_WARNING_RUNS_SQL = f"""WITH {EVENTS_SQL}, {NEXT_WARNINGS_SQL}
SELECT event_id AS first_id, sensor_id, len(list_filter(times, lambda later: later - us < 10000000))::INT AS n_events,
       ids[:n_events] AS event_ids
FROM ahead WHERE n_events >= 2"""


def pattern_repeat_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the longest run of two to four warnings within 10 seconds, starting from each warning."""
    pattern = (
        Pattern.begin("warns", has_event_name("warn"))
        .times(2, 4)
        .greedy()
        .within(LIMIT_SECONDS)
    )
    return _match_warning_runs(spark, data_dir, pattern).select(
        "first_id", "sensor_id", "n_events", "event_ids"
    )


RUNS_WITH_FOUR_OR_NO_WARNINGS_SQL = f"""WITH {EVENTS_SQL}, starts AS (FROM events WHERE event_name = 'start')
SELECT s.event_id AS start_id, 0 AS n_warns, s.sensor_id, []::BIGINT[] AS warn_ids, e.event_id AS end_id
FROM starts s {_join_next_event_sql("e", "event_name = 'end'", "s", "LEFT")} WHERE e.us - s.us < 10000000
UNION ALL
SELECT s.event_id, 4, s.sensor_id, [a.event_id, b.event_id, c.event_id, d.event_id], e.event_id
FROM starts s {_join_next_event_sql("a", "event_name = 'warn'", "s")} {_join_next_event_sql("b", "event_name = 'warn'", "a")}
{_join_next_event_sql("c", "event_name = 'warn'", "b")} {_join_next_event_sql("d", "event_name = 'warn'", "c")}
{_join_next_event_sql("e", "event_name = 'end'", "d", "LEFT")} WHERE e.us - s.us < 10000000"""


def pattern_optional_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match a start and an end within 10 seconds, both with and without an optional step of exactly four warnings."""
    warning_pattern = (
        Pattern.begin("start", has_event_name("start"))
        .followed_by("warns", has_event_name("warn"))
        .times(4)
        .optional()
    )
    matches = _match_device_events(
        spark,
        data_dir,
        warning_pattern.followed_by("end", has_event_name("end")).within(LIMIT_SECONDS),
    )
    warn_ids = coalesce("warns.events.event_id", array())
    return matches.select(
        _step_event_id("start"),
        size(warn_ids).alias("n_warns"),
        "sensor_id",
        warn_ids.alias("warn_ids"),
        _step_event_id("end"),
    )


RUNS_WITH_ALL_WARNINGS_SQL = f"""WITH {EVENTS_SQL}
SELECT s.event_id AS start_id, s.sensor_id, if(count(w.place) > 1, count(w.place), 0) AS n_warns,
       if(n_warns > 0, arg_min(w.event_id, w.place), NULL) AS first_warn_id,
       if(n_warns > 0, arg_max(w.event_id, w.place), NULL) AS last_warn_id, e.event_id AS end_id
FROM (FROM events WHERE event_name = 'start') s {_join_next_event_sql("e", "event_name = 'end'", "s")}
LEFT JOIN (FROM events WHERE event_name = 'warn') w ON w.sensor_id = s.sensor_id AND w.place > s.place
  AND w.place < e.place
GROUP BY s.event_id, s.sensor_id, e.event_id"""


def pattern_optional_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match a start and the next end, including all warnings between them if there are at least two."""
    first_step = Pattern.begin("start", has_event_name("start"))
    warning_pattern = (
        first_step.followed_by("warns", has_event_name("warn"))
        .times_or_more(2)
        .optional()
        .greedy()
    )
    return _match_device_events(
        spark, data_dir, warning_pattern.followed_by("end", has_event_name("end"))
    ).select(
        _step_event_id("start"),
        "sensor_id",
        coalesce("warns.count", lit(0)).alias("n_warns"),
        col("warns.first.event_id").alias("first_warn_id"),
        col("warns.last.event_id").alias("last_warn_id"),
        _step_event_id("end"),
    )


WARNINGS_UNTIL_RESET_SQL = f"""WITH {EVENTS_SQL},
warns AS (SELECT *, count(*) FILTER (event_name = 'warn') OVER so_far AS n_warns,
                 count(*) FILTER (event_name = 'reset') OVER so_far AS n_resets
          FROM events WINDOW so_far AS (PARTITION BY sensor_id ORDER BY place) QUALIFY event_name = 'warn')
SELECT a.event_id AS first_id, b.event_id AS last_id, sensor_id, b.n_warns - a.n_warns + 1 AS n_events
FROM warns a JOIN warns b USING (sensor_id, n_resets) WHERE n_events >= 1 AND b.us - a.us < 10000000"""


def pattern_repeat_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every run of one or more warnings within 10 seconds with no reset in between."""
    pattern = (
        Pattern.begin("warns", has_event_name("warn"))
        .one_or_more()
        .until(has_event_name("reset"))
        .within(LIMIT_SECONDS)
    )
    runs = _match_device_events(spark, data_dir, pattern).select("sensor_id", "warns.*")
    return runs.select(
        _step_event_id("first"),
        _step_event_id("last"),
        "sensor_id",
        col("count").alias("n_events"),
    )


ABOVE_RUNNING_MEAN_SQL = f"""WITH RECURSIVE {EVENTS_SQL},
thermal AS (FROM events WHERE kind = 'thermal' AND isfinite(temperature)),
attempts AS (
    SELECT sensor_id, us AS began, place, [event_id] AS event_ids, temperature AS total, temperature FROM thermal
    UNION ALL
    SELECT a.sensor_id, began, min(e.place), list_append(event_ids, arg_min(e.event_id, e.place)),
           total + arg_min(e.temperature, e.place), arg_min(e.temperature, e.place)
    FROM attempts a JOIN thermal e ON e.sensor_id = a.sensor_id AND e.place > a.place
    WHERE len(event_ids) < 4 AND e.us - began < 10000000 AND e.temperature > total / len(event_ids)
    GROUP BY a.sensor_id, began, event_ids, total)
SELECT event_ids[1] AS first_id, sensor_id, event_ids, temperature AS last_temperature FROM attempts
WHERE len(event_ids) = 4"""


def pattern_iterative_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match four thermal events within 10 seconds, each above the mean temperature of those already matched."""

    def is_above_running_mean(event: Column, prior_events: Column) -> Column:
        total = aggregate(
            prior_events["temperature"],
            lit(0.0),
            lambda acc, temperature: acc + temperature,
        )
        return when(size(prior_events) == 0, True).otherwise(
            event["temperature"] > total / size(prior_events)
        )

    is_valid_thermal = (col("kind") == "thermal") & is_finite(col("temperature"))
    pattern = (
        Pattern.begin("rise", is_valid_thermal)
        .times(4)
        .given(is_above_running_mean, favours="temperature")
    )
    return _match_device_events(
        spark, data_dir, pattern.within(LIMIT_SECONDS), WITH_TEMPERATURE
    ).select(
        col("rise.first.event_id").alias("first_id"),
        "sensor_id",
        col("rise.events.event_id").alias("event_ids"),
        col("rise.last.temperature").alias("last_temperature"),
    )


def build_faulty_run_pattern() -> Pattern:
    """Build a pattern: a start with no immediate reset, optional warnings, a fault, and an end before any ack."""
    return (
        Pattern.begin("start", has_event_name("start"))
        .begins_attempt()
        .not_next("reset", has_event_name("reset"))
        .followed_by("warns", has_event_name("warn"))
        .one_or_more()
        .until(has_event_name("reset"))
        .optional()
        .greedy()
        .followed_by("fault", has_event_name("fault"))
        .not_followed_by("ack", has_event_name("ack"))
        .followed_by("end", has_event_name("end"))
        .within(30)
    )


def pattern_user_defined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stream matches and timeouts for a pattern with negation, repetition, a stop condition and a time limit."""
    feed = feed_by_arrival(DEVICE_EVENTS, spark, data_dir)
    results = replay(
        spark, jobs.match_stream, feed, pattern=build_faulty_run_pattern()
    ).read("results")
    n_warns = coalesce("warns.count", lit(0)).alias("n_warns")
    return results.select(
        _step_event_id("start"),
        "sensor_id",
        n_warns,
        _step_event_id("fault"),
        _step_event_id("end"),
        "status",
    )


def pattern_open_repeat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events from a fault to its reset, except those over 10 degrees from the ``trail`` running mean."""

    def is_near_running_mean(event: Column, prior_events: Column) -> Column:
        finite_values = F.filter(prior_events["temperature"], is_finite)
        mean = try_divide(
            aggregate(
                finite_values, lit(0.0), lambda acc, temperature: acc + temperature
            ),
            size(finite_values),
        )
        is_outlier = when(
            is_finite(event["temperature"]), F.abs(event["temperature"] - mean) > 10
        )
        return ~coalesce(is_outlier, lit(False))

    pattern = (
        Pattern.begin("fault", has_event_name("fault"))
        .next("trail", lit(True))
        .one_or_more()
        .given(is_near_running_mean)
        .until(has_event_name("reset"))
        .greedy()
        .followed_by("reset", has_event_name("reset"))
    )
    columns = EventColumns(reported=["event_name", "temperature"])
    events = matched_events(DEVICE_EVENTS.load(spark, data_dir), pattern, columns)
    return events.selectExpr(
        "first_id AS fault_id",
        "step",
        "place",
        "sensor_id",
        "event.event_id",
        "event.event_name",
    )


def build_unacknowledged_escalation_pattern() -> Pattern:
    """Build a pattern: two warnings, a fault, and an end before any ack. Every warning starts a match attempt."""
    return (
        Pattern.begin("warns", has_event_name("warn"))
        .times(2)
        .followed_by("fault", has_event_name("fault"))
        .not_followed_by("ack", has_event_name("ack"))
        .followed_by("end", has_event_name("end"))
        .within(LIMIT_SECONDS)
        .reporting_all_attempts()
    )


def pattern_partial_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the escalation steps matched within 10 seconds of each warning, and whether an ack ended the attempt."""
    event_ids = concat(
        "warns.events.event_id", array_compact(array("fault.event_id", "end.event_id"))
    )
    expires_at = col("warns.first.event_time") + make_dt_interval(
        secs=lit(LIMIT_SECONDS)
    )
    return _match_device_events(
        spark, data_dir, build_unacknowledged_escalation_pattern()
    ).select(
        col("warns.first.event_id").alias("first_id"),
        "sensor_id",
        "status",
        (size(event_ids) - 1).alias("steps_done"),
        event_ids.alias("event_ids"),
        col("ended_by.event_id").alias("ack_id"),
        coalesce("ended_by.event_time", "end.event_time", expires_at).alias(
            "decided_at"
        ),
    )
