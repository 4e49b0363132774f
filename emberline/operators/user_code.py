"""Run user-defined Python code on batch and streaming DataFrames. Rows are passed to Python in Arrow batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, islice
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.functions.arrow import python_values

Record = dict[str, Any]
Stage = Callable[[Iterable[Record]], Iterable[Record]]
OUTPUT_BATCH_ROWS = 10_000


def filter_stage(predicate: Callable[[Record], bool]) -> Stage:
    """Return a stage that keeps the records matching ``predicate``."""
    return partial(filter, predicate)


def flat_map_stage(function: Callable[[Record], Iterable[Record]]) -> Stage:
    """Return a stage that maps each record to zero or more records."""
    return lambda records: chain.from_iterable(map(function, records))


def map_stage(function: Callable[[Record], Record]) -> Stage:
    """Return a stage that maps each record to exactly one record."""
    return partial(map, function)


def apply_stages(df: DataFrame, schema: str, *stages: Stage) -> DataFrame:
    """Pass each row, as a dict, through the stages in order. Rows are serialized to Python once for all stages."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(
            python_values(batch.to_struct_array()) for batch in batches
        )
        for stage in stages:
            records = iter(stage(records))
        while chunk := list(islice(records, OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(process_partition, schema)


class TaskMapper(ABC):
    """A map function that manages a task-scoped resource, such as a connection or a model."""

    def set_up(self, task_index: int) -> None:
        """Called once per task, before its first row."""

    @abstractmethod
    def map(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Transform a batch of input rows into output rows."""

    def tear_down(self) -> None:
        """Called once per task if ``set_up`` succeeded, even if the task later fails."""


def apply_mapper(df: DataFrame, schema: str, mapper: TaskMapper) -> DataFrame:
    """Apply ``mapper`` to all rows. Each task uses its own copy of the mapper."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        mapper.set_up(TaskContext.get().partitionId())
        try:
            yield from map(mapper.map, batches)
        finally:
            mapper.tear_down()

    return df.mapInArrow(process_partition, schema)
