"""Tokenization, word counts and character sets. Case, punctuation and Unicode form are not normalized."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, count, explode, posexplode, upper

from emberline.functions.text import code_points, split_fields


def tokenize(lines_df: DataFrame, column: str = "line") -> DataFrame:
    """Split each line on spaces into one row per token, with ``token_no`` (1-based) and ``word``.

    Leading and consecutive spaces produce empty tokens; trailing spaces are ignored.
    """
    tokens_df = lines_df.select(
        "*", posexplode(split_fields(col(column), " ")).alias("token_no", "word")
    )
    return tokens_df.withColumn("token_no", col("token_no") + 1).drop(column)


def extract_words(lines_df: DataFrame, column: str = "line") -> DataFrame:
    """Return the non-empty tokens."""
    return tokenize(lines_df, column).where(col("word") != "")


def count_words(lines_df: DataFrame, column: str = "line") -> DataFrame:
    """Return each distinct token as ``word``, with its count as ``total``. On a stream this is a running count."""
    return tokenize(lines_df, column).groupBy("word").agg(count("*").alias("total"))


def extract_distinct_upper_chars(
    lines_df: DataFrame, column: str = "line"
) -> DataFrame:
    """Return the distinct code points of the upper-cased text as ``symbol``, excluding the space character.

    Upper-casing doesn't depend on neighbouring characters, so the characters are deduplicated first.
    """
    chars_df = lines_df.select(
        explode(array_distinct(code_points(col(column)))).alias("symbol")
    ).distinct()
    upper_df = chars_df.select(explode(code_points(upper("symbol"))).alias("symbol"))
    return upper_df.where(col("symbol") != " ").distinct()
