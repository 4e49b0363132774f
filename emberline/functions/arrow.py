"""Passing rows to and from Python workers in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, batched, pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 1024


def python_values(column: pa.Array) -> list:
    """The values as Python objects. Going through NumPy is several times faster, for the types that survive it."""
    numeric = pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
    if (
        (numeric and not column.null_count)
        or pa.types.is_string(column.type)
        or pa.types.is_boolean(column.type)
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_struct(column.type) and not column.null_count:
        names = [field.name for field in column.type]
        return [
            dict(zip(names, fields))
            for fields in zip(*map(python_values, column.flatten()))
        ]
    if pa.types.is_list(column.type) and not column.null_count:
        values = python_values(column.flatten())
        bounds = accumulate(python_values(column.value_lengths()), initial=0)
        return [values[start:end] for start, end in pairwise(bounds)]
    return column.to_pylist(maps_as_pydicts="strict")


def make_map_converter(kind: pa.DataType) -> Callable[[Any], Any]:
    """Converts a value of this type whose maps are lists of pairs to the form that :func:`python_values` gives."""
    if pa.types.is_map(kind):
        as_item = make_map_converter(kind.item_type)
        return lambda pairs: None if pairs is None else _to_strict_dict(pairs, as_item)
    if pa.types.is_struct(kind):
        fields = {field.name: make_map_converter(field.type) for field in kind}
        return lambda struct: struct and {
            name: as_field(struct[name]) for name, as_field in fields.items()
        }
    if pa.types.is_list(kind):
        as_element = make_map_converter(kind.value_type)
        return lambda elements: elements and list(map(as_element, elements))
    return lambda value: value


def _to_strict_dict(pairs: Sequence[tuple], as_item: Callable[[Any], Any]) -> dict:
    entries = {key: as_item(item) for key, item in pairs}
    if len(entries) < len(pairs):
        raise KeyError("a map holds the same key twice")
    return entries


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )


def map_rows(
    rows: DataFrame,
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str | StructType,
) -> DataFrame:
    """Stream each partition through ``function`` as plain tuples, which travel in Arrow batches both ways."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(struct)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tuples = (
            row for batch in batches for row in zip(*map(python_values, batch.columns))
        )
        for results in batched(function(tuples), ROWS_PER_BATCH):
            yield to_record_batch(results, arrow_schema)

    return rows.mapInArrow(mapped, struct)
