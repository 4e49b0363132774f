"""Readers for plain text and headerless CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    lit,
    nullif,
    nvl2,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from emberline.functions.numbers import is_finite, parse_decimal, parse_integer
from emberline.functions.text import trim_padding
from emberline.operators.readings import READING_FIELDS, drop_empty_lines, parse_lines
from emberline.sources.tables import bytes_per_batch


def read_text(
    spark: SparkSession, location: str, line_end: str | None = None
) -> DataFrame:
    """Read text files into a ``line`` column. If ``line_end`` is omitted, split on CR, LF or CRLF."""
    return spark.read.text(location, lineSep=line_end, recursiveFileLookup=True).toDF(
        "line"
    )


def stream_text(
    spark: SparkSession, location: str, line_end: str | None = None
) -> DataFrame:
    """Stream lines from existing and new files, in the same format as :func:`read_text`."""
    reader = spark.readStream.option("maxBytesPerTrigger", bytes_per_batch(spark))
    return reader.text(
        location, lineSep=line_end, recursiveFileLookup=True
    ).withColumnRenamed("value", "line")


def register_csv_table(
    spark: SparkSession, name: str, location: str, line_end: str | None = None
) -> None:
    """Register a streaming table ``(sensor_id string, ts bigint, temperature double)`` over headerless CSV files.

    As in the permissive mode of Spark's CSV reader, a malformed line is a row of nulls; the further columns ``status``
    and ``line`` say what was wrong. That reader isn't used, as it takes ``NaN``, ``1d`` and signed times as numbers.
    """
    parsed_df = parse_lines(stream_text(spark, location, line_end))
    parsed_df.select(*READING_FIELDS, "status", "line").createOrReplaceTempView(name)


def parse_with_schema(lines_df: DataFrame, schema: str) -> DataFrame:
    """Parse each non-empty ``line`` into a ``row`` struct, reporting the first validation error in ``fault``.

    ``schema`` declares string, bigint and double columns, with required ones marked ``NOT NULL``. Fields are mapped by
    position, extra fields are ignored, and quotes are treated as literal characters. Numbers may be padded and must be
    finite. Missing or empty fields are null.
    """
    fields = StructType.fromDDL(schema).fields
    if unsupported_cols := [
        field.name
        for field in fields
        if field.dataType.simpleString() not in _FIELD_PARSERS
    ]:
        raise ValueError(
            f"only {', '.join(_FIELD_PARSERS)} columns can be declared, which {unsupported_cols[0]} is not"
        )
    value_cols, error_cols = [], []
    for index, field in enumerate(fields):
        type_name = field.dataType.simpleString()
        text = get("fields", index)
        text = nullif(text if type_name == "string" else trim_padding(text), lit(""))
        value_cols.append(_FIELD_PARSERS[type_name](text).alias(field.name))
        missing_error = lit(None if field.nullable else f"missing_{field.name}")
        error_cols.append(
            when(
                col("row")[field.name].isNull(),
                nvl2(text, lit(f"bad_{field.name}"), missing_error),
            )
        )
    split_df = drop_empty_lines(lines_df).select(
        "line", split("line", ",", len(fields) + 1).alias("fields")
    )
    # Use explode to block predicate pushdown; otherwise each downstream filter would reparse the line.
    parsed_df = split_df.withColumn("row", explode(array(struct(*value_cols))))
    return parsed_df.select("line", "row", coalesce(*error_cols).alias("fault"))


def _parse_finite_decimal(text: Column) -> Column:
    return when(is_finite(text.try_cast("double")), parse_decimal(text))


_FIELD_PARSERS = {
    "string": lambda text: text,
    "bigint": parse_integer,
    "double": _parse_finite_decimal,
}
