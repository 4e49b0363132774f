"""Pattern matching by extending a DataFrame of partial matches one step at a time.

A partial match has a column for each step processed so far, plus:

* ``_at``: the mark of its last consumed event (see :class:`MarkedEvents`), and ``_id``: the id of its first event;
* ``_deadline``: the exclusive upper bound on the time of its events;
* ``_fence``: the upper bound on the position of its next event, set by negations since the last consumed event;
* ``_failure``: null while the attempt is active. Otherwise it records how the attempt failed, and the row just passes
  through the remaining steps.

A repetition without an iterative condition is represented as a rank range, regardless of its length. Its events are
only joined in at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    signum,
    size,
    struct,
    timestamp_micros,
    when,
    xxhash64,
)

from emberline.patterns.definition import Contiguity, InvalidPattern, Pattern, Step
from emberline.patterns.events import (
    EventColumns,
    MarkedEvents,
    flag_events,
    is_relevant_event,
)
from emberline.patterns.search import search_candidates
from emberline.storage import materialize

MATCHED = "matched"
TIMED_OUT = "timed_out"
NEGATED = "negated"
BROKEN = "broken"
RANGE_CHUNK = 4096

_FAILURE_TYPE = "struct<status:string,time:bigint,id:bigint>"


def match_pattern(
    events_df: DataFrame, pattern: Pattern, columns: EventColumns = EventColumns()
) -> DataFrame:
    """Return one row per match, and per failed attempt if the pattern reports them.

    Each row has the key, ``status`` and a column per step. A single step's column holds its event. A repeated step's
    column is a struct of ``count``, ``first``, ``last`` and ``events``; the ``events`` array is only computed if it is
    selected. Skipped or unreached steps are null. A pattern that reports all attempts also outputs ``ended_by``, the id
    and time of the event that negated or broke the attempt.
    """
    pattern = pattern.validated()
    flagged_df = flag_events(
        events_df.where(is_relevant_event(pattern, columns)), pattern, columns
    )
    return match_flagged(flagged_df, pattern, columns, has_copies=True).drop("_id")


def matched_events(
    events_df: DataFrame, pattern: Pattern, columns: EventColumns = EventColumns()
) -> DataFrame:
    """Return the results of :func:`match_pattern` with one row per event, for repetitions too long for a single row.

    Each row has the key, ``status``, ``match`` (an arbitrary id for the result), ``first_id`` (the id of its first
    event), ``step``, ``place`` (the 1-based position within the step) and ``event``.
    """
    pattern = pattern.validated()
    flagged_df = flag_events(
        events_df.where(is_relevant_event(pattern, columns)), pattern, columns
    )
    events = MarkedEvents(flagged_df, pattern, columns, has_copies=True)
    results_df = materialize(
        _results(events, columns).withColumn("_match", monotonically_increasing_id())
    )
    meta = [
        col("_key").alias(columns.key),
        "status",
        col("_match").alias("match"),
        col("_id").alias("first_id"),
    ]

    def explode_step_events(step: Step) -> DataFrame:
        step_col = col(step.name)
        matched_df = results_df.where(step_col.isNotNull())
        if step.takes_range:
            df = _with_range_events(_with_rank_range(matched_df, step), events, step)
        else:
            step_events = step_col["events"] if step.repeats else array(step_col)
            df = matched_df.select(
                "*", posexplode(step_events).alias("_index", "_event")
            )
        position = col("_index").cast("bigint") + 1
        return df.select(
            *meta,
            lit(step.name).alias("step"),
            position.alias("place"),
            col("_event").alias("event"),
        )

    return reduce(DataFrame.union, map(explode_step_events, events.taking))


def match_flagged(
    df: DataFrame,
    pattern: Pattern,
    columns: EventColumns,
    has_copies: bool = False,
    *,
    used_whole: bool = False,
) -> DataFrame:
    """Match a validated pattern against flagged events. Results also include ``_id``, the id of their first event.

    Collecting a repetition's events reads the results again. Set ``used_whole`` if the full output will be used,
    including the event arrays: the results are then materialized first so the steps are matched only once.
    """
    events = MarkedEvents(df, pattern, columns, has_copies)
    range_steps = [step for step in events.taking if step.takes_range]
    results_df = _results(events, columns)
    out_df = results_df = (
        materialize(results_df) if used_whole and range_steps else results_df
    )
    keys = ["_key", "_low", "_top"]
    for step in range_steps:
        # Each result already has the repetition's first and last events, so only look up those between them.
        step_col = col(step.name)
        ranges_df = (
            _with_rank_range(results_df.where(step_col["count"] > 2), step, margin=1)
            .select(*keys)
            .distinct()
        )
        sorted_events = array_sort(
            collect_list(struct("_index", "_event")), _compare_by_index
        )["_event"]
        between_df = (
            _with_range_events(ranges_df, events, step)
            .groupBy(*keys)
            .agg(sorted_events.alias("_between"))
        )
        step_events = (
            when(step_col["count"] == 1, array(step_col["first"]))
            .when(step_col["count"] == 2, array(step_col["first"], step_col["last"]))
            .otherwise(
                concat(array(step_col["first"]), "_between", array(step_col["last"]))
            )
        )
        repetition = step_col.withField("events", step_events).dropFields("rank")
        out_df = (
            _with_rank_range(out_df, step, margin=1)
            .join(between_df, keys, "left")
            .withColumn(step.name, repetition)
        )
        out_df = out_df.select(*results_df.columns)
    return out_df.withColumnRenamed("_key", columns.key)


def _compare_by_index(one: Column, other: Column) -> Column:
    return signum(one["_index"] - other["_index"]).cast("int")


def _with_rank_range(results_df: DataFrame, step: Step, margin: int = 0) -> DataFrame:
    """Add a repetition's rank bounds as ``_low`` and ``_top``, excluding ``margin`` ranks at each end.

    Results without the repetition each get their own empty range.
    """
    step_col = col(step.name)
    low = step_col["rank"] + margin
    high = step_col["rank"] + step_col["count"] - 1 - margin
    return results_df.withColumns(
        {"_low": coalesce(low, xxhash64("_id")), "_top": coalesce(high, lit(0))}
    )


def _with_range_events(
    ranges_df: DataFrame, events: MarkedEvents, step: Step
) -> DataFrame:
    """Explode each rank range into one row per ``_event``, with its 0-based ``_index``."""
    ranks_df = _explode_range(ranges_df, col("_low"), col("_top"), "_rank")
    marks_df = _with_mark_at_rank(ranks_df, events, step, col("_rank"), "_mark")
    return marks_df.withColumns(
        {"_index": col("_rank") - col("_low"), "_event": col("_mark.event")}
    )


def _results(events: MarkedEvents, columns: EventColumns) -> DataFrame:
    """Like :func:`match_flagged`, but rank-range repetitions hold their first ``rank`` instead of their events."""
    pattern = events.pattern
    if {step.name.lower() for step in pattern.steps} & {
        columns.key.lower(),
        "status",
        "ended_by",
    }:
        raise InvalidPattern(f"no step may be named status, ended_by or {columns.key}")
    df = None
    can_start = True
    for index, step in enumerate(pattern.steps):
        if step.negated:
            df = _with_negation(df, step)
            continue
        if df is not None:
            df = _find_first(df, events, step, timed=index >= pattern.untimed_steps)
        if can_start:
            started_df = _start_partial_matches(events, step)
            df = (
                started_df
                if df is None
                else df.unionByName(started_df, allowMissingColumns=True)
            )
        report_failures = (
            pattern.reports_all or 0 < pattern.lead_in <= index
        ) and step.is_required
        df = _resolve_partial_matches(
            _expand_repetitions(df, events, step),
            step,
            report_failures,
            pattern.reports_all,
        )
        can_start = can_start and step.optional
    failure = col("_failure")
    end_event = struct(
        failure["id"].alias(columns.id),
        timestamp_micros(failure["time"]).alias(columns.time),
    )
    ended_by = (
        [when(failure["status"] != TIMED_OUT, end_event).alias("ended_by")]
        if pattern.reports_all
        else []
    )
    status = coalesce(failure["status"], lit(MATCHED)).alias("status")
    return df.select(
        "_key", status, *(step.name for step in events.taking), *ended_by, "_id"
    )


def _start_partial_matches(events: MarkedEvents, step: Step) -> DataFrame:
    """Start a partial match at every event that the step can consume first."""
    mark = col("_mark")
    null_position = when(lit(False), mark["stamp"])
    initial_state = {
        "_at": mark,
        "_found": mark,
        "_fence": null_position,
        "_own_fence": null_position,
    }
    initial_state |= {"_failure": lit(None).cast(_FAILURE_TYPE), "_tries": lit(True)}
    started_df = events.beginning(step).withColumns(initial_state)
    return (
        started_df.where(_accepts_as_first(step)) if step.accepts else started_df
    ).drop("_mark")


def _empty_marks_array() -> Column:
    return F.slice(array("_at"), 1, 0)


def _accepts_as_first(step: Step) -> Column:
    return step.accepts(col("_found.event"), _empty_marks_array()["event"])


def _with_negation(df: DataFrame, step: Step) -> DataFrame:
    upper_bound = col("_at")[f"fence_{step.name}"]
    if step.contiguity is Contiguity.NEXT:
        upper_bound = when(upper_bound["edge"] < 0, upper_bound)
    return df.withColumn("_fence", least("_fence", upper_bound))


def _find_first(
    df: DataFrame, events: MarkedEvents, step: Step, timed: bool
) -> DataFrame:
    """Set ``_found`` to the mark of the step's first event, or null. ``_tries`` is false where the step is skipped."""
    is_active = col("_failure").isNull()
    if step.optional and not step.greedy:
        df = df.withColumn(
            "_tries", explode(array_distinct(array(lit(False), is_active)))
        )
    else:
        df = df.withColumn("_tries", is_active)
    has_step_bound = step.contiguity is Contiguity.NEXT or (
        step.greedy and step.optional
    )
    upper_bound = (
        least("_fence", col("_at")[f"fence_{step.name}"])
        if has_step_bound
        else col("_fence")
    )
    df = df.withColumn("_own_fence", upper_bound)

    rank_field = f"rank_{step.name}"
    next_rank = col("_at")[rank_field] + 1
    is_allowed = col("_tries") & (
        col("_own_fence").isNull() | (col("_found.stamp") <= col("_own_fence"))
    )
    if timed:
        is_allowed &= col("_found.stamp.time") < col("_deadline")
    if step.accepts:
        search_state = {
            "_looking": col("_tries"),
            "_taken": _empty_marks_array(),
            "_from_rank": next_rank,
        }
        to_rank = (
            next_rank
            if step.contiguity is Contiguity.NEXT
            else lit(None).cast("bigint")
        )
        df = search_candidates(
            df.withColumns({**search_state, "_to_rank": to_rank}),
            events.fitting(step),
            step,
            1,
        )
        df = df.withColumn("_found", get("_taken", 0))

    if step.contiguity is Contiguity.ANY_LATER:
        low = next_rank
        high = when(col("_tries"), col(f"_last_rank_{step.name}"))
        if step.accepts:
            low = coalesce(col("_found")[rank_field], low)
            high = when(col("_found").isNotNull(), high)
            is_allowed &= _accepts_as_first(step)
        df = _explode_range(
            df.withColumn("_low", low), col("_low"), greatest("_low", high), "_rank"
        )
        df = _with_mark_at_rank(df.drop("_found"), events, step, col("_rank"), "_found")
        df = df.where(is_allowed | (col("_rank") == col("_low")))
    elif events.is_linked:
        df = df.withColumn("_found", col("_at.link"))
    elif not step.accepts:
        df = _with_mark_at_rank(df.drop("_found"), events, step, next_rank, "_found")
    return df.withColumn("_found", when(is_allowed, col("_found")))


def _expand_repetitions(df: DataFrame, events: MarkedEvents, step: Step) -> DataFrame:
    """Expand ``_found`` to every allowed repetition length. Set ``_count``, ``_last``, ``_stop`` and the step column."""
    first_mark = col("_found")
    has_stop = step.repeats and (step.greedy or step.stop is not None)
    stop = (
        first_mark[f"stop_{step.name}"]
        if has_stop
        else lit(None).cast("struct<time:bigint,id:bigint,rank:bigint>")
    )
    if not step.repeats:
        single_event_state = {
            "_count": first_mark.isNotNull().cast("int"),
            "_last": first_mark,
            "_stop": stop,
        }
        return df.withColumns({**single_event_state, step.name: first_mark["event"]})

    # Rows without a first event join on their current rank to avoid skew on a null join key.
    first_rank = coalesce(first_mark, col("_at"))[f"rank_{step.name}"]
    df = df.withColumn("_stop", stop)
    if step.accepts:
        search_state = {
            "_looking": _should_search(df, events.pattern, step),
            "_taken": array(first_mark),
            "_from_rank": first_rank + 1,
            "_to_rank": stop["rank"],
        }
        df = search_candidates(
            df.withColumns(search_state), events.fitting(step), step, step.most
        )
        max_count = size("_taken").cast("bigint")
    else:
        last_rank = least(f"_last_rank_{step.name}", stop["rank"])
        max_count = least(last_rank - first_rank + 1, lit(step.most).cast("bigint"))

    df = df.withColumn("_count", when(first_mark.isNotNull(), max_count).otherwise(0))
    if not step.greedy and step.least != step.most:
        df = _explode_range(
            df, least("_count", lit(step.least)), col("_count"), "_count"
        )
    fields = [
        col("_count").alias("count"),
        first_mark["event"].alias("first"),
        col("_last.event").alias("last"),
    ]
    if step.accepts:
        length = col("_count").cast("int")
        df = df.withColumn("_last", get("_taken", length - 1))
        fields.append(F.slice(col("_taken.event"), 1, length).alias("events"))
    else:
        df = _with_mark_at_rank(
            df.drop("_last"), events, step, first_rank + col("_count") - 1, "_last"
        )
        fields.append(first_rank.alias("rank"))
    return df.withColumn(step.name, when(first_mark.isNotNull(), struct(*fields)))


def _should_search(df: DataFrame, pattern: Pattern, step: Step) -> Column:
    """Return whether to scan the key's remaining events. Attempts that can neither match nor be reported skip it."""
    if (
        pattern.lead_in
        or pattern.reports_all
        or f"ends_{step.name}" not in df.schema["_found"].dataType.names
    ):
        return col("_found").isNotNull()
    return col("_found")[f"ends_{step.name}"].isNotNull()


def _failure_outcome() -> Column:
    """Build the ``_failure`` struct for an attempt whose current step consumed too few events."""
    started = col("_count") > 0
    time, event_id = (
        when(started, col("_stop")[f]).otherwise(col("_own_fence")[f])
        for f in ("time", "id")
    )
    status = when(~started & (col("_own_fence") == col("_fence")), NEGATED).otherwise(
        BROKEN
    )
    return struct(
        when(time < col("_deadline"), status).otherwise(TIMED_OUT), time, event_id
    ).cast(_FAILURE_TYPE)


def _resolve_partial_matches(
    df: DataFrame, step: Step, report_failures: bool, report_all: bool
) -> DataFrame:
    """Advance the partial matches that consumed enough events, and drop, pass through or report the rest."""
    matched = col("_count") >= step.least
    failed = col("_tries") & ~matched
    if report_failures:
        df = df.withColumn(
            "_failure", when(failed, _failure_outcome()).otherwise(col("_failure"))
        )
        if not report_all:
            df = df.where(~failed | (col("_failure.status") == TIMED_OUT))
    elif step.optional and step.greedy:
        starts_attempt = col("_found.stamp.id").eqNullSafe(col("_id"))
        df = df.where(matched | ~starts_attempt).withColumn(
            step.name, when(matched, col(step.name))
        )
    else:
        df = df.where(~failed)
    is_linked = "link" in df.schema["_at"].dataType.names
    last_mark = (
        col("_last") if is_linked else when(matched, col("_last")).otherwise(col("_at"))
    )
    # Use a generator (F.inline) to stop the optimizer from inlining each step's expressions into all later steps.
    state = struct(
        last_mark.alias("_at"),
        when(~matched, col("_fence")).alias("_fence"),
        "_failure",
    )
    passthrough_cols = [
        name
        for name in df.columns
        if not name.startswith("_") or name.startswith("_last_rank_")
    ]
    return df.select(
        "_key", "_id", "_deadline", *passthrough_cols, inline(array(state))
    )


def _with_mark_at_rank(
    df: DataFrame, events: MarkedEvents, step: Step, rank: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the mark at ``rank`` among the key's events that match the step, or null if none."""
    mark = col("_mark")
    lookup_df = events.fitting(step).select(
        "_key", mark[f"rank_{step.name}"].alias("_wanted"), mark.alias(output_col)
    )
    # Put a hash first in the join keys so most sort comparisons finish without reading long, similar keys.
    hash_col = {"_hash": F.hash("_key", "_wanted")}
    left_df = df.withColumn("_wanted", rank).withColumns(hash_col)
    return left_df.join(
        lookup_df.withColumns(hash_col), ["_hash", "_key", "_wanted"], "left"
    ).drop("_hash", "_wanted")


def _explode_range(
    df: DataFrame, low: Column, high: Column, output_col: str
) -> DataFrame:
    """Emit one row per integer from ``low`` to ``high`` inclusive, in chunks to avoid building large arrays."""
    chunk_starts = sequence(low, "_high", lit(RANGE_CHUNK))
    chunks_df = df.withColumn("_high", high).withColumn("_chunk", explode(chunk_starts))
    chunk_values = sequence(
        "_chunk", least(col("_chunk") + (RANGE_CHUNK - 1), col("_high"))
    )
    return chunks_df.withColumn(output_col, explode(chunk_values)).drop(
        "_high", "_chunk"
    )
