"""Tests for column functions and the line parser."""

from __future__ import annotations

import random
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from emberline.functions import numbers, text
from emberline.functions.arrow import make_map_converter, python_values
from emberline.operators.readings import parse_lines


def apply_column_function(spark, function, data_type, values):
    return [
        row[0]
        for row in spark.createDataFrame(zip(values), f"x {data_type}")
        .select(function(col("x")))
        .collect()
    ]


@pytest.mark.parametrize(
    "lists",
    [[[1], [2, None], [], [3]], [[], [True], None], [[], [{"a": ["x"]}, {"a": []}]]],
)
def test_python_values_preserves_lists_in_sliced_array(lists):
    assert python_values(pa.array(lists)[1:]) == lists[1:]


def test_nested_maps_convert_to_dicts_preserving_null_and_empty_values():
    counts_type = pa.map_(pa.float64(), pa.int64())
    struct_type = pa.struct(
        {"lists": pa.list_(counts_type), "maps": pa.map_(pa.string(), counts_type)}
    )
    values = [
        None,
        {"lists": None, "maps": {}},
        {"lists": [{1.0: None}, {}, None], "maps": {"a": {2.0: 3}, "": None}},
    ]
    column = pa.array([*values, {"lists": [], "maps": None}], struct_type)
    assert list(
        map(make_map_converter(struct_type), column.to_pylist())
    ) == python_values(column)
    with pytest.raises(KeyError, match="same key twice"):
        make_map_converter(counts_type)([(1.0, 1), (1.0, 2)])


def test_split_fields_keeps_leading_and_inner_empty_fields(spark):
    cases = {
        "": [""],
        "||": [],
        "|a": ["", "a"],
        "a||b||": ["a", "", "b"],
        "a b": ["a b"],
        None: None,
    }
    assert apply_column_function(
        spark, lambda x: text.split_fields(x, "|"), "string", cases
    ) == list(cases.values())


def test_decode_utf8_replaces_malformed_bytes(spark):
    # Synthetic, deliberately corrupted byte strings.
    rng = random.Random(0)
    alphabet = b"a,\x80\x82\x90\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf4\xff"
    payloads = [bytes(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(2000)]
    assert apply_column_function(spark, text.decode_utf8, "binary", payloads) == [
        payload.decode(errors="replace") for payload in payloads
    ]


def test_case_insensitive_equality_is_ascii_only_and_matches_literally(spark):
    cases = {
        "k.1": True,
        "K.1": True,
        "kx1": False,
        "\N{KELVIN SIGN}.1": False,
        "k.1\n": False,
        " k.1": False,
    }
    assert apply_column_function(
        spark, lambda x: text.equals_ignoring_ascii_case(x, "k.1"), "string", cases
    ) == [*cases.values()]


def test_doubles_are_formatted_with_shortest_representation(spark):
    cases = {
        6.0: "6.0",
        -0.0: "-0.0",
        0.001: "0.001",
        0.00099: "9.9E-4",
        9999999.5: "9999999.5",
        1e7: "1.0E7",
    }
    cases |= {2e23: "2.0E23", -1.25e-300: "-1.25E-300", None: None}
    assert apply_column_function(spark, numbers.shortest_text, "double", cases) == list(
        cases.values()
    )
    rng = random.Random(0)
    values = [rng.random() * 10.0 ** rng.randrange(-30, 30) for _ in range(2000)]
    formatted = apply_column_function(spark, numbers.shortest_text, "double", values)
    assert [Decimal(s) for s in formatted] == [Decimal(repr(value)) for value in values]


# Synthetic lines, most deliberately malformed, mapped to their expected status without and with trimming.
EXPECTED_PARSE_STATUSES = {
    "a,1,2": ("ok", "ok"),
    "a,1, -.5e+1\t,more,fields": ("ok", "ok"),
    " ": ("too_few_fields", "too_few_fields"),
    ",x": ("too_few_fields", "too_few_fields"),
    ",x,x": ("empty_id", "empty_id"),
    "\t,1,2": ("ok", "empty_id"),
    "a, 1,2": ("bad_ts", "ok"),
    "a,12345678901,x": ("bad_ts", "bad_ts"),
    "a,1,NaN": ("bad_temperature", "bad_temperature"),
    "a,1,1e400": ("bad_temperature", "bad_temperature"),
    "a,1," + "1" * 100_000 + "x": ("bad_temperature", "bad_temperature"),
}


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(
        zip([*EXPECTED_PARSE_STATUSES, "", None]), "line string"
    )


@pytest.mark.parametrize("trim", [False, True])
def test_parse_lines_reports_first_validation_error(lines, trim):
    rows = parse_lines(lines, trim=trim).collect()
    assert {row.line: row.status for row in rows} == {
        line: statuses[trim] for line, statuses in EXPECTED_PARSE_STATUSES.items()
    }
    assert all(
        (row.status == "ok") == (value is not None) for row in rows for value in row[2:]
    )


def test_malformed_lines_can_be_dropped_or_fail_the_query(lines):
    assert [
        row.temperature for row in parse_lines(lines, on_malformed="drop").collect()
    ] == [2.0, -5.0, 2.0]
    assert parse_lines(lines.where("line = 'a,1,2'"), on_malformed="fail").count() == 1
    with pytest.raises(
        SparkRuntimeException, match=r"malformed line \(empty_id\): ,x,x"
    ):
        parse_lines(lines.where("line = ',x,x'"), on_malformed="fail").count()
