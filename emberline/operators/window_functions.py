"""User-defined window operations: full-window functions and incremental aggregates with custom accumulators."""

from __future__ import annotations

from collections import defaultdict, namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.types import StructType

from emberline.functions.arrow import map_rows
from emberline.operators.windows import Windows

ACCUMULATOR = "accumulator"
# A task flushes its accumulators whenever it holds this many.
MAX_OPEN_ACCUMULATORS = 100_000


@dataclass(frozen=True)
class WindowContents:
    """The contents of one key's window over [start, end). Non-keyed windows have an empty ``key``."""

    key: tuple
    start: int
    end: int
    passes: Iterator[Iterator[Any]]

    def rows(self) -> Iterator[Any]:
        """Start the next pass and return an iterator over the window's rows, in order, as named tuples."""
        if (rows := next(self.passes, None)) is None:
            raise ValueError(
                "the function reads the window more often than it has declared"
            )
        return rows


@dataclass(frozen=True)
class WindowFunction:
    """A user-defined function over all rows of a window.

    ``apply(window)`` returns zero or more tuples matching ``schema`` and may read the rows up to ``passes`` times.
    """

    apply: Callable[[WindowContents], Iterable[tuple]]
    schema: str
    passes: int = 1


@dataclass(frozen=True)
class Aggregate:
    """A user-defined incremental aggregate.

    ``add(accumulator, row)`` and ``merge(accumulator, other)`` return the accumulator and may mutate it in place.
    A row is a named tuple, an accumulator is a value of ``accumulator_type`` (maps and structs are dicts), and
    ``result(accumulator)`` returns a tuple matching ``schema``.
    """

    create: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], tuple]
    accumulator_type: str
    schema: str


def apply_to_windows(
    windowed_df: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    order: Sequence[str],
    function: WindowFunction,
) -> DataFrame:
    """Apply ``function`` to the rows of each key and ``window_start``.

    Spark sorts the rows and streams them to the function once per pass, so memory use depends only on the state the
    function retains, regardless of window size.
    """
    group_cols = [*keys, "window_start"]
    fields = [name for name in windowed_df.columns if name != "window_start"]
    n_group_cols = len(group_cols)

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        make_row = namedtuple("WindowRow", fields)._make
        for (*key, start), window_rows in groupby(rows, lambda row: row[:n_group_cols]):
            passes = (
                (make_row(row[n_group_cols + 1 :]) for row in pass_rows)
                for _, pass_rows in groupby(window_rows, itemgetter(n_group_cols))
            )
            yield from function.apply(
                WindowContents(tuple(key), start, start + windows.size, passes)
            )

    pass_number = explode(sequence(lit(1), lit(function.passes)))
    replicated_df = windowed_df.repartition(*group_cols).withColumn(
        "_pass", pass_number
    )
    sorted_df = replicated_df.sortWithinPartitions(*group_cols, "_pass", *order)
    aliased_group_cols = (col(name).alias(f"_of_{name}") for name in group_cols)
    return map_rows(
        sorted_df.select(*aliased_group_cols, "_pass", *fields),
        process_partition,
        function.schema,
    )


def partial_aggregate(
    df: DataFrame, keys: Sequence[str], aggregate: Aggregate
) -> DataFrame:
    """Pre-aggregate each partition without a shuffle, returning the keys and their partial ``accumulator`` values."""
    fields = df.columns
    key_indices = [fields.index(key) for key in keys]
    # itemgetter returns a tuple only when given two or more indices.
    get_key = (
        itemgetter(*key_indices)
        if len(key_indices) > 1
        else lambda row: tuple(row[index] for index in key_indices)
    )

    def aggregate_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        # Equivalent to ``_make``, but avoids a Python-level function call per row.
        make_row = partial(tuple.__new__, namedtuple("AddedRow", fields))
        accumulators: dict[tuple, Any] = defaultdict(aggregate.create)
        for row in map(make_row, rows):
            key = get_key(row)
            accumulators[key] = aggregate.add(accumulators[key], row)
            if len(accumulators) >= MAX_OPEN_ACCUMULATORS:
                yield from (
                    (*key, accumulator) for key, accumulator in accumulators.items()
                )
                accumulators.clear()
        yield from ((*key, accumulator) for key, accumulator in accumulators.items())

    return map_rows(
        df,
        aggregate_partition,
        build_keyed_schema(df, keys, f"{ACCUMULATOR} {aggregate.accumulator_type}"),
    )


def build_keyed_schema(
    df: DataFrame, keys: Sequence[str], value_ddl: str
) -> StructType:
    """Build a schema of the key columns, made nullable, followed by the columns declared in ``value_ddl``."""
    return StructType(
        [*df.select(*keys).schema.toNullable(), *StructType.fromDDL(value_ddl)]
    )
