"""Word counts over text files and streams of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, unix_seconds, window

from emberline.jobs.inputs import create_append_tables
from emberline.operators.measures import count
from emberline.operators.windows import top_n_per_group
from emberline.operators.words import count_words, tokenize, extract_words
from emberline.sinks.tables import UpsertTable, SnapshotTable
from emberline.sources.tables import TEXT_LINES
from emberline.sources.text import read_text
from emberline.streaming.frequent_items import frequent_items
from emberline.streaming.job import StreamJob, build_sink_job
from emberline.streaming.micro_batch import MicroBatch, build_step_job
from emberline.streaming.rolling import with_rolling_aggregates


def count_words_in_files(
    spark: SparkSession, source: str, output: str, *, line_end: str | None = None
) -> DataFrame:
    """Count every word in a directory of text files, and write the counts to a new directory."""
    counts = count_words(read_text(spark, source, line_end))
    counts.write.parquet(output)
    return spark.read.schema(counts.schema).parquet(output)


def running_word_counts(
    spark: SparkSession, source: str, output: str, checkpoint: str
) -> StreamJob:
    """Append a word's running count to ``updates`` each time it occurs."""

    def step(batch: MicroBatch) -> None:
        tokens = batch.cache(tokenize(batch.in_order("line_no", batch.rows, "line_no")))
        running_counts = with_rolling_aggregates(
            batch,
            "totals",
            tokens,
            ["word"],
            ["line_no", "token_no"],
            {"running_count": count()},
        )
        batch.emit("updates", running_counts)

    lines = TEXT_LINES.stream(spark, source).select("line_no", "line")
    return build_step_job(
        lines, step, create_append_tables(spark, output, "updates"), checkpoint
    )


def word_totals(
    spark: SparkSession, source: str, output: str, checkpoint: str
) -> StreamJob:
    """Upsert word counts from a stream of lines into ``totals``, keyed by word."""
    counts = count_words(TEXT_LINES.stream(spark, source, any_order=True))
    return build_sink_job(
        counts,
        "totals",
        UpsertTable(spark, f"{output}/totals", ["word"]),
        checkpoint,
        mode="update",
    )


class WordRanking(UpsertTable):
    """A sink that incrementally maintains the top N words per window from each batch's updated counts.

    Counts never decrease, so a word can enter the top N only in a batch that updates its count.
    """

    def __init__(self, spark: SparkSession, path: str, n_places: int):
        super().__init__(spark, path, ["window_start", "place"])
        self.n_places = n_places

    def write(self, df: DataFrame, batch_id: int) -> None:
        ranking = self._rank(df)
        if batch_id == 0:
            super().write(ranking, batch_id)
            return
        candidates = ranking.persist()
        try:
            previous_ranking = self.read(as_of=batch_id - 1).join(
                candidates, "window_start", "left_semi"
            )
            latest_counts = (
                candidates.unionByName(previous_ranking)
                .groupBy("window_start", "word")
                .agg(F.max("total").alias("total"))
            )
            super().write(self._rank(latest_counts), batch_id)
        finally:
            candidates.unpersist()

    def _rank(self, counts: DataFrame) -> DataFrame:
        ranked = top_n_per_group(
            counts, ["window_start"], [desc("total"), asc("word")], self.n_places
        )
        return ranked.select("window_start", "place", "word", "total")


def top_words(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    size: int = 600,
    n_places: int = 10,
    keep_open: int | None = 86_400,
) -> StreamJob:
    """Upsert the most frequent words per receipt-time window into ``ranking``.

    Once receipt time is ``keep_open`` seconds past a window's end, its state is evicted and further lines for it are
    dropped. With ``keep_open=None``, lines may arrive in any order, as in a backfill, and all state is retained.
    """
    words = extract_words(TEXT_LINES.stream(spark, source, any_order=keep_open is None))
    if keep_open is not None:
        words = words.withWatermark("received_at", f"{keep_open} seconds")
    counts = words.groupBy(window("received_at", f"{size} seconds"), "word").agg(
        F.count("*").alias("total")
    )
    counts = counts.select(
        unix_seconds("window.start").alias("window_start"), "word", "total"
    )
    return build_sink_job(
        counts,
        "ranking",
        WordRanking(spark, f"{output}/ranking", n_places),
        checkpoint,
        mode="update",
    )


def frequent_words(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    support: float = 1 / 1000,
    error: float = 1 / 4000,
) -> StreamJob:
    """Track words with relative frequency at least ``support`` in ``frequent``, without counting the full vocabulary."""

    def step(batch: MicroBatch) -> None:
        batch.emit(
            "frequent",
            frequent_items(batch, extract_words(batch.rows), "word", support, error),
        )

    lines = TEXT_LINES.stream(spark, source, any_order=True).select("line")
    return build_step_job(
        lines,
        step,
        {"frequent": SnapshotTable(spark, f"{output}/frequent")},
        checkpoint,
        holds_back=False,
    )
