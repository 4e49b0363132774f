"""Event preprocessing for matching: evaluate conditions into flags and compute lookahead columns with ordered scans."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from emberline.operators.measures import Measure, count_if, first
from emberline.operators.timeline import Timeline
from emberline.operators.watermarks import MAX_TIME
from emberline.patterns.definition import Contiguity, Pattern, Step
from emberline.storage import materialize


@dataclass(frozen=True)
class EventColumns:
    """Column mapping for events, which are matched per ``key`` in (``time``, ``id``) order.

    Rows with the same id are duplicates of one event. A matched event is reported as a struct of its id, its time and
    the ``reported`` columns. If ``numbered`` is set, the struct also includes its ``position`` among all events of the
    key.
    """

    key: str = "sensor_id"
    time: str = "event_time"
    id: str = "event_id"
    reported: Sequence[str] = ()
    numbered: bool = False


def fits(step: Step) -> Column:
    return col(f"_fits_{step.name}")


def flag_events(
    events_df: DataFrame, pattern: Pattern, columns: EventColumns, *extra_cols: Column
) -> DataFrame:
    """Evaluate step conditions up front so only flags and reported columns are shuffled. Does not deduplicate."""
    flags = {}
    for step in pattern.steps:
        should_stop = (
            lit(False) if step.stop is None else coalesce(step.stop, lit(False))
        )
        flags[f"_fits_{step.name}"] = (
            coalesce(step.condition, lit(False)) & ~should_stop
        )
        if step.stop is not None:
            flags[f"_stops_{step.name}"] = should_stop
    return events_df.where(
        col(columns.key).isNotNull() & col(columns.time).isNotNull()
    ).select(
        col(columns.key).alias("_key"),
        unix_micros(columns.time).alias("_time"),
        col(columns.id).alias("_id"),
        *columns.reported,
        *(flag.alias(name) for name, flag in flags.items()),
        *extra_cols,
    )


def is_relevant_event(pattern: Pattern, columns: EventColumns) -> Column:
    """Return whether an event can affect a match.

    With numbering or strict contiguity every event is relevant. Otherwise it must satisfy a step or stop condition.
    """
    if columns.numbered or any(
        step.contiguity is Contiguity.NEXT for step in pattern.steps
    ):
        return lit(True)
    return reduce(
        or_,
        (
            cond
            for step in pattern.steps
            for cond in (step.condition, step.stop)
            if cond is not None
        ),
    )


def _get_flag_columns(flagged_df: DataFrame) -> list[str]:
    return [
        name for name in flagged_df.columns if name.startswith(("_fits_", "_stops_"))
    ]


def match_deadline(pattern: Pattern) -> Column:
    """Return the exclusive deadline of a match attempt that starts at this event."""
    return (
        col("_time") + pattern.limit_micros if pattern.limit_micros else lit(MAX_TIME)
    )


def event_position(edge: Column | int = 0) -> Column:
    """Return an event's sort position within its key. An ``edge`` of -1 sorts immediately before the event."""
    return struct(
        col("_time").alias("time"), col("_id").alias("id"), lit(edge).alias("edge")
    )


def _strip_underscore_prefix(names: Sequence[str]) -> list[Column]:
    return [col(name).alias(name.removeprefix("_")) for name in names]


class MarkedEvents:
    """Deduplicated flagged events, each with a ``_mark`` struct of the metadata needed to extend a partial match.

    * ``stamp`` and ``event``: the event's sort position and its output fields.
    * ``rank_<step>``: the per-key running count of events that match the step. The next matching event has the next
      rank, so it can be looked up with an equi-join that has one distinct join key per event.
    * ``fence_<step>``: the upper bound that a strict, negated or greedy optional step puts on the next event's position.
    * ``stop_<step>``: the time and id of the event that stops a repetition containing this event, and the last rank
      before it.
    * ``ends_<step>``: for an iterative repetition, whether any later event matches the next required step.
    * ``link``: the mark of the event that the next step consumes. It replaces the ranks when all steps are plain (see
      :attr:`Step.is_plain`), so such patterns need no joins.

    A joined mark only populates the fence, stop and ends fields that its consuming step needs; the others are null.
    """

    def __init__(
        self, df: DataFrame, pattern: Pattern, columns: EventColumns, has_copies: bool
    ):
        self.pattern = pattern
        self.taking = [step for step in pattern.steps if not step.negated]
        self.is_linked = all(step.is_plain for step in pattern.steps)
        self.spanning = [
            step
            for step in self.taking
            if step.contiguity is Contiguity.ANY_LATER or step.takes_range
        ]

        if self.spanning:
            timeline = Timeline.of(
                self._with_probes(df),
                ["_key"],
                ["_time", "_real", "_id"],
                distinct=has_copies,
            )
        else:
            timeline = Timeline.of(df, ["_key"], ["_time", "_id"], distinct=has_copies)
        fields = [
            col("_id").alias(columns.id),
            timestamp_micros("_time").alias(columns.time),
            *columns.reported,
        ]
        counts = (
            {}
            if self.is_linked
            else {f"_rank_{step.name}": count_if(fits(step)) for step in self.taking}
        )
        if columns.numbered:
            counts["_position"] = count_if(self._real)
            fields.append(col("_position").alias("position"))
        self._own = [event_position().alias("stamp"), struct(*fields).alias("event")]
        self._outlook = self._find_outlook()
        self._rows = (self._link if self.is_linked else self._index)(
            timeline.running(**counts)
        )

    def fitting(self, step: Step) -> DataFrame:
        """Return ``_key`` and ``_mark`` for the events that match a step."""
        return self._marked(step).select("_key", "_mark")

    def beginning(self, step: Step) -> DataFrame:
        """Like :meth:`fitting`, but add each attempt's ``_deadline`` and the ``_last_rank_<step>`` before it."""
        events_df = self._marked(step).select(
            "_key", "_id", "_mark", match_deadline(self.pattern).alias("_deadline")
        )
        if not self.spanning:
            return events_df
        last_ranks = (
            col(f"_rank_{s.name}").alias(f"_last_rank_{s.name}") for s in self.spanning
        )
        return events_df.join(
            self._rows.where(~col("_real")).select("_key", "_id", *last_ranks),
            ["_id", "_key"],
        )

    @property
    def _real(self) -> Column:
        return col("_real") if self.spanning else lit(True)

    def _marked(self, step: Step) -> DataFrame:
        df = self._rows.where(fits(step))
        if self.is_linked:
            return df
        ranks = _strip_underscore_prefix([f"_rank_{s.name}" for s in self.taking])
        needed = self._needed_by(step)
        lookahead = (
            when(lit(name in needed), col(name)).alias(name.removeprefix("_"))
            for name in self._outlook
        )
        return df.withColumn("_mark", struct(*self._own, *ranks, *lookahead))

    def _needed_by(self, step: Step) -> set[str]:
        """Return the lookahead columns a step needs: its own stop and ends, and fences up to the next required step."""
        next_steps = self._through_required(
            self.pattern.steps[self.pattern.steps.index(step) + 1 :]
        )
        return {
            f"_stop_{step.name}",
            f"_ends_{step.name}",
            *(f"_fence_{s.name}" for s in next_steps),
        }

    def _link(self, timeline: Timeline) -> DataFrame:
        """Build the marks in reverse step order, nesting the fences and the next step's mark in each one."""
        steps = self.pattern.steps
        base_fields = self._own
        lookahead = self._outlook
        mark = struct(*base_fields)
        for prev_step, step in reversed(list(pairwise(self.taking))):
            link = {"_link": first(when(fits(step), mark))}
            timeline = timeline.after(
                **link, **(lookahead if step is self.taking[-1] else {})
            )
            fences = (
                f"_fence_{s.name}"
                for s in steps[steps.index(prev_step) + 1 : steps.index(step) + 1]
            )
            mark = struct(
                *base_fields,
                *_strip_underscore_prefix(
                    [*(c for c in fences if c in lookahead), "_link"]
                ),
            )
        return timeline.rows.withColumn("_mark", mark)

    def _index(self, timeline: Timeline) -> DataFrame:
        """Materialize the candidate events and their mark fields as a lookup table for the steps to join against."""
        lookahead = {}
        for name in self._outlook:
            step_flags = (
                fits(step) for step in self.taking if name in self._needed_by(step)
            )
            lookahead[name] = when(reduce(or_, step_flags, lit(False)), col(name))
        eligible = reduce(or_, map(fits, self.taking))
        return materialize(
            timeline.after(**self._outlook)
            .rows.where(eligible | ~self._real)
            .withColumns(lookahead)
        )

    def _with_probes(self, flagged_df: DataFrame) -> DataFrame:
        """Add a probe row at each deadline to capture the ranks at that time, for steps that consume rank ranges."""
        starts_attempt = reduce(or_, map(fits, self._through_required(self.taking)))
        real_flags = when(starts_attempt, lit([True, False])).otherwise(lit([True]))
        is_real = col("_real")
        probe_overrides = {
            name: is_real & col(name) for name in _get_flag_columns(flagged_df)
        }
        probe_overrides["_time"] = when(is_real, col("_time")).otherwise(
            match_deadline(self.pattern)
        )
        return flagged_df.withColumn("_real", explode(real_flags)).withColumns(
            probe_overrides
        )

    def _find_outlook(self) -> dict[str, Measure]:
        lookahead = {}
        for step in self.pattern.steps:
            ends_greedy = self._yields(step)
            if step.contiguity is Contiguity.NEXT:
                edge = when(fits(step), -1).otherwise(0) if step.negated else 0
                lookahead[f"_fence_{step.name}"] = first(
                    when(self._real, event_position(edge))
                )
            elif step.negated:
                lookahead[f"_fence_{step.name}"] = first(
                    when(fits(step), event_position())
                )
            elif step.greedy and step.optional:
                lookahead[f"_fence_{step.name}"] = first(
                    when(ends_greedy, event_position())
                )
            if step.repeats and (step.greedy or step.stop is not None):
                should_stop = (
                    ends_greedy
                    if step.stop is None
                    else ends_greedy | col(f"_stops_{step.name}")
                )
                stop = struct(
                    *_strip_underscore_prefix(["_time", "_id"]),
                    col(f"_rank_{step.name}").alias("rank"),
                )
                lookahead[f"_stop_{step.name}"] = first(when(should_stop, stop))
            if (
                step.repeats
                and step.accepts
                and (required_step := self._required_after(step))
            ):
                lookahead[f"_ends_{step.name}"] = first(when(fits(required_step), True))
        return lookahead

    def _required_after(self, step: Step) -> Step | None:
        return next(
            (s for s in self.taking[self.taking.index(step) + 1 :] if s.is_required),
            None,
        )

    def _yields(self, step: Step) -> Column:
        """Return whether this event ends a greedy step by matching a possible next step but not the step itself."""
        if not step.greedy or step is self.taking[-1]:
            return lit(False)
        next_steps = self._through_required(self.taking[self.taking.index(step) + 1 :])
        return reduce(or_, map(fits, next_steps)) & ~fits(step)

    @staticmethod
    def _through_required(steps: Sequence[Step]) -> Sequence[Step]:
        """Return the steps that may consume the next event, up to and including the first required step."""
        n_optional = next(
            (index for index, step in enumerate(steps) if step.is_required), len(steps)
        )
        return steps[: n_optional + 1]
