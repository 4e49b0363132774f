"""Per-key event sequence pattern matching, implemented with ordered scans and equi-joins."""

from emberline.patterns.definition import InvalidPattern, Pattern
from emberline.patterns.events import EventColumns
from emberline.patterns.matching import (
    BROKEN,
    MATCHED,
    NEGATED,
    TIMED_OUT,
    match_pattern,
    matched_events,
)

__all__ = [
    "BROKEN",
    "MATCHED",
    "NEGATED",
    "TIMED_OUT",
    "EventColumns",
    "InvalidPattern",
    "Pattern",
    "match_pattern",
    "matched_events",
]
