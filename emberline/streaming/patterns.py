"""Event pattern matching on an out-of-order stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from emberline.functions.times import MICROS_PER_SECOND
from emberline.operators.watermarks import watermark_reached
from emberline.operators.windows import top_n_per_group
from emberline.patterns.definition import InvalidPattern, Pattern
from emberline.patterns.events import (
    EventColumns,
    match_deadline,
    flag_events,
    is_relevant_event,
)
from emberline.patterns.matching import match_flagged
from emberline.storage import materialize
from emberline.streaming.deduplication import deduplicate_events
from emberline.streaming.micro_batch import MicroBatch
from emberline.streaming.watermarks import assign_watermarks


class StreamMatcher:
    """Matches events arriving in id order, dropping those more than ``delay_seconds`` behind the max event time.

    A match attempt is finalized and its results are emitted once the watermark passes its deadline. Until then its
    events are buffered in state, which is why streaming patterns require a time limit.
    """

    def __init__(self, pattern: Pattern, columns: EventColumns, delay_seconds: int):
        self.pattern = pattern.validated()
        if self.pattern.limit_micros is None:
            raise InvalidPattern("on a stream, a pattern needs a time limit")
        if columns.numbered:
            raise ValueError("events can only be numbered in a table")
        self.columns = columns
        self.delay = delay_seconds * MICROS_PER_SECOND

    def prepare(self, events: DataFrame) -> DataFrame:
        """Project the stream to the columns and flags that :meth:`decide` needs."""
        return flag_events(
            events,
            self.pattern,
            self.columns,
            is_relevant_event(self.pattern, self.columns).alias("_involved"),
        )

    def decide(self, batch: MicroBatch) -> DataFrame:
        """Return the results of the match attempts finalized by this batch, in the format of ``match_pattern``."""
        deduplicated = deduplicate_events(batch, batch.rows, "_id")
        # Microsecond timestamps are nearly unique, so the event-time clock has too many steps to broadcast.
        watermarked = assign_watermarks(
            batch, deduplicated, self.delay, time="_time", order="_id", max_steps=0
        )
        on_time = watermarked.rows.where(~watermark_reached(col("_time") + 1)).drop(
            "watermark"
        )
        events = batch.cache(
            batch.with_carried("events", on_time.where("_involved").drop("_involved"))
        )

        ready = events.where(col("_time") <= watermarked.after)
        results = match_flagged(ready, self.pattern, self.columns, used_whole=True)
        if batch.is_last:
            return results.drop("_id")
        is_expired = match_deadline(self.pattern) <= watermarked.after
        pending = events.where(~is_expired)
        if self.pattern.untimed_steps > 1:
            # An attempt's leading steps have no deadline, so retain each key's latest events to match with later ones.
            latest = top_n_per_group(
                ready,
                ["_key"],
                [desc("_time"), desc("_id")],
                self.pattern.untimed_steps - 1,
            )
            pending = pending.unionByName(latest.where(is_expired).drop("place"))
        # Materialize for accurate size statistics, so joining to a few pending events doesn't reshuffle the results.
        pending = materialize(pending)
        batch.carry("events", pending)
        return results.join(pending.select("_id"), "_id", "left_anti").drop("_id")
