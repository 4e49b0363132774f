"""Queries over free text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.jobs import words as jobs
from emberline.jobs.ingest import collect_lines
from emberline.operators.words import extract_distinct_upper_chars
from emberline.plans.common import LINE_END, as_text_files, feed_by_arrival
from emberline.sources.tables import TEXT_LINES
from emberline.storage import create_scratch_folder
from emberline.streaming.replay import replay

TOKENS_SQL = """tokens AS (
    SELECT line_no, received_at, unnest(pieces) AS word, generate_subscripts(pieces, 1)::INT AS token_no
    FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS pieces FROM text_lines
          WHERE line = '' OR rtrim(line, ' ') <> ''))"""

WORD_TOTALS_SQL = (
    f"WITH {TOKENS_SQL} SELECT word, count(*) AS total FROM tokens GROUP BY word"
)


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in a folder of text files."""
    output_path = f"{create_scratch_folder(spark, 'counts').path}/words"
    with as_text_files(TEXT_LINES, spark, data_dir) as input_path:
        return jobs.count_words_in_files(
            spark, input_path, output_path, line_end=LINE_END
        )


def deployed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming word count totals after a mid-stream stop and restart."""
    return replay(
        spark, jobs.word_totals, feed_by_arrival(TEXT_LINES, spark, data_dir)
    ).read("totals")


RUNNING_WORD_COUNTS_SQL = f"""WITH {TOKENS_SQL}
SELECT line_no, token_no, word, row_number() OVER (PARTITION BY word ORDER BY line_no, token_no) AS running_count
FROM tokens"""


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token in a stream of lines with the running count for that word."""
    return replay(
        spark, jobs.running_word_counts, feed_by_arrival(TEXT_LINES, spark, data_dir)
    ).read("updates")


TOP_WORDS_SQL = f"""WITH {TOKENS_SQL},
counts AS (SELECT epoch_us(received_at) // 600000000 * 600 AS window_start, word, count(*) AS total
           FROM tokens WHERE word <> '' GROUP BY ALL)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY total DESC, word)::INT AS place, word, total
FROM counts QUALIFY place <= 10"""


def top_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each 10-minute window."""
    return replay(
        spark, jobs.top_words, TEXT_LINES.location(data_dir), keep_open=None
    ).read("ranking")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words make up at least 0.1% of the text, using a fixed number of counters."""
    return replay(
        spark, jobs.frequent_words, feed_by_arrival(TEXT_LINES, spark, data_dir)
    ).read("frequent")


def distinct_upper_chars(
    spark: SparkSession, data_dir: str, selected_char: str = "H"
) -> DataFrame:
    """Return the distinct characters of the uppercased text, flagging the one equal to ``selected_char``."""
    return extract_distinct_upper_chars(TEXT_LINES.load(spark, data_dir)).withColumn(
        "selected", col("symbol") == selected_char
    )


def collected_text_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain two jobs: ingest text files into a feed of numbered lines, then count its words."""
    with as_text_files(TEXT_LINES, spark, data_dir) as input_path:
        ingest_job = replay(
            spark, collect_lines, input_path, number="line_no", line_end=LINE_END
        )
    return replay(
        spark, jobs.word_totals, ingest_job.outputs["lines"].folder.path
    ).read("totals")
