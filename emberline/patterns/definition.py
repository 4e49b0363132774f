"""Pattern definition and validation."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from emberline.functions.times import MICROS_PER_SECOND


class InvalidPattern(ValueError):
    """Raised when a pattern definition is invalid."""


class Contiguity(Enum):
    """Determines which subsequent events are candidates for a step."""

    NEXT = auto()
    FIRST_LATER = auto()
    ANY_LATER = auto()


@dataclass(frozen=True, eq=False)
class Step:
    name: str
    condition: Column
    contiguity: Contiguity
    negated: bool = False
    least: int = 1
    most: int | None = 1
    optional: bool = False
    greedy: bool = False
    stop: Column | None = None
    accepts: Callable[[Column, Column], Column] | None = None
    favours: str | None = None

    @property
    def repeats(self) -> bool:
        return self.most != 1

    @property
    def takes_range(self) -> bool:
        """Whether the step consumes consecutive matching events, which can be represented as a rank range."""
        return self.repeats and not self.accepts

    @property
    def is_required(self) -> bool:
        return not (self.negated or self.optional)

    @property
    def is_plain(self) -> bool:
        """Whether the event this step consumes is determined solely by the previous event in the match."""
        return not (
            self.repeats
            or self.optional
            or self.accepts
            or self.contiguity is Contiguity.ANY_LATER
        )


@dataclass(frozen=True)
class Pattern:
    """A sequence of named steps that a key's events must match in order. Every method returns a new pattern.

    Conditions are column expressions over a single event, with null treated as false. Any event that matches the first
    step starts a match attempt, so matches may overlap and share events.

    >>> Pattern.begin("fault", is_fault).not_followed_by("ack", is_ack).followed_by("end", is_end).within(10)
    """

    steps: tuple[Step, ...]
    limit_micros: int | None = None
    lead_in: int = 0
    reports_all: bool = False

    @classmethod
    def begin(cls, name: str, condition: Column) -> Pattern:
        return cls((Step(name, condition, Contiguity.FIRST_LATER),))

    def next(self, name: str, condition: Column) -> Pattern:
        """Require the immediately following event to match (strict contiguity)."""
        return self._then(Step(name, condition, Contiguity.NEXT))

    def followed_by(self, name: str, condition: Column) -> Pattern:
        """Consume the next matching event, skipping non-matching events (relaxed contiguity)."""
        return self._then(Step(name, condition, Contiguity.FIRST_LATER))

    def followed_by_any(self, name: str, condition: Column) -> Pattern:
        """Branch on every subsequent matching event (non-deterministic relaxed contiguity)."""
        return self._then(Step(name, condition, Contiguity.ANY_LATER))

    def not_next(self, name: str, condition: Column) -> Pattern:
        """Require the immediately following event not to match.

        If this is the last step, that event must exist and is reported under ``name``.
        """
        return self._then(Step(name, condition, Contiguity.NEXT, negated=True))

    def not_followed_by(self, name: str, condition: Column) -> Pattern:
        """Require that no matching event occurs before the next consumed event."""
        return self._then(Step(name, condition, Contiguity.FIRST_LATER, negated=True))

    def where(self, condition: Column) -> Pattern:
        """Add an AND condition to the last step. To match a subtype, filter on the event type column."""
        return self._amend(condition=self.steps[-1].condition & condition)

    def or_where(self, condition: Column) -> Pattern:
        """Add an OR condition to the last step."""
        return self._amend(condition=self.steps[-1].condition | condition)

    def given(
        self, predicate: Callable[[Column, Column], Column], favours: str | None = None
    ) -> Pattern:
        """Add an iterative condition, which depends on the partial match.

        ``predicate(event, consumed)`` receives the candidate event as a struct and an array of the events this step has
        already consumed. Earlier steps are available as columns named after them.

        ``favours`` names a reported column in which the predicate must be monotonic: if a candidate is rejected, so is
        every candidate with an equal or lower value. This lets the search prune whole ranges of candidates.
        """
        return self._amend(accepts=predicate, favours=favours)

    def times(self, min_times: int, max_times: int | None = None) -> Pattern:
        """Repeat the last step exactly ``min_times`` times, or from ``min_times`` to ``max_times`` times.

        Non-matching events are skipped; matching events never are.
        """
        return self._amend(
            least=min_times, most=min_times if max_times is None else max_times
        )

    def times_or_more(self, min_times: int) -> Pattern:
        return self._amend(least=min_times, most=None)

    def one_or_more(self) -> Pattern:
        return self.times_or_more(1)

    def optional(self) -> Pattern:
        """Report matches both with and without the last step."""
        return self._amend(optional=True)

    def greedy(self) -> Pattern:
        """Report only the longest repetition, which ends at the first event matching the next step but not this one.

        Once a match has started, a greedy optional step is skipped only if it matches too few events.
        """
        return self._amend(greedy=True)

    def until(self, condition: Column) -> Pattern:
        """Stop a repetition before the first event that matches ``condition``."""
        return self._amend(stop=condition)

    def within(self, seconds: float) -> Pattern:
        """Require every event in a match to occur less than ``seconds`` after the first."""
        return replace(self, limit_micros=int(seconds * MICROS_PER_SECOND))

    def begins_attempt(self) -> Pattern:
        """Report attempts that reach their deadline or the end of the input after this point as timed out.

        The steps so far form the prefix that starts an attempt. If they match single, strictly contiguous events, the
        time limit doesn't apply to them. An attempt that is ended before its deadline by a negation, a strict step or a
        stop condition is not reported.
        """
        return replace(self, lead_in=len(self.steps))

    def reporting_all_attempts(self) -> Pattern:
        """Report an outcome for every event that matches the first step, with the events its attempt consumed.

        A failed attempt is ``negated`` by a negation, ``broken`` by a strict step or a stop condition, or
        ``timed_out``.
        """
        return replace(self, reports_all=True)

    @property
    def untimed_steps(self) -> int:
        """The number of leading steps that are exempt from the time limit."""
        prefix = self.steps[: self.lead_in]
        is_contiguous = all(step.contiguity is Contiguity.NEXT for step in prefix[1:])
        return (
            self.lead_in
            if is_contiguous
            and all(step.is_plain and step.is_required for step in prefix)
            else 0
        )

    def validated(self) -> Pattern:
        """Return the pattern normalized for matching, or raise :class:`InvalidPattern` if it is invalid."""
        steps = list(self.steps)
        if steps[-1].negated and steps[-1].contiguity is Contiguity.NEXT:
            _validate_step(steps[-1])
            steps[-1] = replace(
                steps[-1],
                negated=False,
                condition=~coalesce(steps[-1].condition, lit(False)),
            )
        names = [step.name.lower() for step in steps]
        _require(len(set(names)) == len(names), "step names must differ")
        for index, step in enumerate(steps):
            _validate_step(step)
            precedes_required = any(
                later_step.is_required for later_step in steps[index + 1 :]
            )
            _require(
                precedes_required or not step.negated,
                f"the negation {step.name} needs a required step after it",
            )
        _require(
            self.limit_micros is None or self.limit_micros > 0,
            "the time limit must be positive",
        )
        if self.lead_in or self.reports_all:
            _require(
                self.limit_micros is not None,
                "attempts can only time out if the pattern has a time limit",
            )
            has_required_step = any(step.is_required for step in steps[self.lead_in :])
            _require(has_required_step, "an attempt needs a required step to wait for")
        return replace(self, steps=tuple(steps))

    def _then(self, step: Step) -> Pattern:
        return replace(self, steps=(*self.steps, step))

    def _amend(self, **changes: object) -> Pattern:
        return replace(
            self, steps=(*self.steps[:-1], replace(self.steps[-1], **changes))
        )


def _validate_step(step: Step) -> None:
    name = step.name
    _require(
        name.isidentifier() and not name.startswith("_"),
        f"{name!r} is not a usable step name",
    )
    _require(
        1 <= step.least and (step.most is None or step.least <= step.most),
        f"{name} has an empty range of repeats",
    )
    _require(
        step.is_plain or not step.negated,
        f"the negation {name} can't be optional, repeated or iterative",
    )
    _require(
        step.repeats or step.stop is None,
        f"{name} has a stop condition but doesn't repeat",
    )
    _require(
        step.repeats or step.optional or not step.greedy,
        f"{name} is greedy but has no choice to make",
    )
    has_conflict = (
        step.greedy and step.optional and step.contiguity is Contiguity.ANY_LATER
    )
    _require(
        not has_conflict,
        f"{name} can't both skip fitting events and be left out only for lack of them",
    )


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise InvalidPattern(message)
