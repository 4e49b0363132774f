"""Small synthetic corpora, including the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from emberline.llm.frames import create_local_dataframe
from tests.comparison import assert_same_rows, collect_rows

# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "digest",
    "start",
    "end",
    "offset",
    "range",
    "count",
    "first",
    "lot",
    "words",
    "a.b",
)


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def add_edge_case_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Add null, empty and blank texts, a null id, extreme ids, a duplicate row and two texts sharing an id."""
    (first_id, first_text), (second_id, second_text), (_, third_text) = rows[:3]
    edge_cases = [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, None),
        (None, second_text),
        (None, None),
    ]
    return [
        *rows,
        *edge_cases,
        (first_id, first_text),
        (second_id, third_text),
        (2**63 - 1, first_text),
        (-(2**63), "é\x00😀 x"),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    df = create_local_dataframe(spark, rows, schema)
    return df.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    ).coalesce(2)


def assert_columns_pass_through(result: Sequence) -> None:
    assert result and all(
        row[name] == name for row in result for name in CONFLICTING_COLUMN_NAMES
    )


def assert_columns_match_sql(sql: str, result: DataFrame, data_dir: str) -> None:
    """Assert that the result has the same rows as the reference query, comparing only the query's columns."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "conversations"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    assert expected.num_rows
    assert_same_rows(
        collect_rows(result.select(*expected.column_names)), collect_rows(expected)
    )


def positions_to_ranges(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(position for position in positions if position - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(
                position + 1 for position in positions if position + 1 not in positions
            ),
        )
    )
