"""User-defined streaming aggregations with accumulators kept in Spark's state store."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.stateful_processor import (
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import StructType

from emberline.functions.arrow import make_map_converter, python_values, to_record_batch
from emberline.operators.window_functions import (
    ACCUMULATOR,
    Aggregate,
    partial_aggregate,
    build_keyed_schema,
)


class _AccumulatorMerger(StatefulProcessor):
    """Merge partial accumulators per key. State is serialized with Arrow so maps and structs deserialize as dicts."""

    def __init__(
        self, aggregate: Aggregate, accumulator: StructType, results: StructType
    ):
        self.aggregate = aggregate
        self.stored = to_arrow_schema(accumulator)
        self.as_accumulator = make_map_converter(self.stored[0].type)
        self.as_result = Row(*results.names)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState(ACCUMULATOR, f"{ACCUMULATOR} binary")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        merged = reduce(self.aggregate.merge, self._accumulators(rows))
        self.state.update(
            (to_record_batch([(merged,)], self.stored).serialize().to_pybytes(),)
        )
        yield self.as_result(*key, *self.aggregate.result(merged))

    def _accumulators(self, rows: Iterator[Row]) -> Iterator[Any]:
        if previous_state := self.state.get():
            yield from python_values(
                pa.ipc.read_record_batch(pa.py_buffer(previous_state[0]), self.stored)[
                    0
                ]
            )
        for row in rows:
            yield self.as_accumulator(row[ACCUMULATOR])


def running_aggregates(
    stream: DataFrame, keys: Sequence[str], aggregate: Aggregate
) -> DataFrame:
    """Return the keys and aggregate result of each group updated by a batch, for a query in ``update`` mode.

    Each task pre-aggregates its rows, so a hot key shuffles only partial accumulators to the task holding its state.
    """
    partial_df = partial_aggregate(stream, keys, aggregate)
    schema = build_keyed_schema(stream, keys, aggregate.schema)
    merger = _AccumulatorMerger(
        aggregate, partial_df.select(ACCUMULATOR).schema, schema
    )
    return partial_df.groupBy(*keys).transformWithState(
        merger, schema, "update", "None"
    )
