"""Word-level substring deduplication by streaming texts through suffix automata of reference shards."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, struct

from emberline.functions.arrow import map_rows
from emberline.llm.frames import create_local_dataframe, staged, unnest_columns
from emberline.llm.passages import (
    PASSAGE_SCHEMA,
    AnchorConfig,
    Passage,
    remove_duplicate_spans,
    find_duplicate_spans,
    judge_homes,
)
from emberline.llm.suffix_automaton import SuffixAutomaton
from emberline.llm.tokens import split_words

_MAX_BROADCAST_SHARDS = 4096


def remove_repeated_words(
    documents: DataFrame,
    *,
    min_words: int = 13,
    broadcast_bytes: int = 1 << 19,
    crowd: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every maximal run of at least ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. The corpus is its own reference, partitioned into shards
    of candidate duplicate passages (see :mod:`emberline.llm.passages`). Automata for the most duplicated shards, up to
    ``broadcast_bytes`` of text, are broadcast so their copies can be matched without a shuffle. Unresolved spans and
    all other passages are shuffled by shard, with up to about ``crowd`` copies per group. Both paths find duplicates
    from matching statistics against the original text of earlier documents.

    Adds ``removed_spans`` (zero-based UTF-8 byte offsets, end exclusive) and ``kept_text``, which preserves the
    whitespace around each span. Null text is treated as empty. Rows with the same id are not deduplicated against each
    other, and rows with a null id are excluded from matching.
    """

    def find_matches(passages: DataFrame) -> DataFrame:
        prematched = staged(_match_hot_shards(passages, min_words, broadcast_bytes))
        unresolved = prematched.where(col("text").isNotNull())
        return prematched.where(col("text").isNull()).union(
            judge_homes(unresolved, partial(_match_passages, window=min_words))
        )

    anchor_config = AnchorConfig(split_words, min_words, min_words // 2 + 1, crowd)
    duplicate_spans = find_duplicate_spans(
        documents, anchor_config, find_matches, id_column, text_column
    )
    deduplicated = remove_duplicate_spans(
        documents, duplicate_spans, id_column, text_column
    )
    return unnest_columns(
        deduplicated, removed_spans=col("spans"), kept_text=col("kept").cast("string")
    )


def _match_hot_shards(passages: DataFrame, window: int, max_bytes: int) -> DataFrame:
    """Split passages in hot shards into duplicate and unresolved spans, passing all others through unchanged."""
    automata: dict[int, SuffixAutomaton] = defaultdict(SuffixAutomaton)
    for doc_id, shard, text in sorted(
        _select_hot_shard_passages(passages, max_bytes)
        .select("doc_id", "home", "text")
        .collect()
    ):
        automata[shard].add(bytes(text).split(), doc_id)
    broadcast_tables = passages.sparkSession.sparkContext.broadcast(
        {shard: vars(automaton) for shard, automaton in automata.items()}
    )

    def match_partition(rows: Iterator[tuple]) -> Iterator[Passage]:
        local_automata = {
            shard: SuffixAutomaton(**tables)
            for shard, tables in broadcast_tables.value.items()
        }
        for passage in map(Passage._make, rows):
            if passage.home in local_automata:
                match_lengths = local_automata[passage.home].matching_statistics(
                    passage.text.split(), passage.doc_id
                )
                yield from _split_by_matches(
                    passage, match_lengths, window, keep_open=True
                )
            else:
                yield passage

    return map_rows(passages, match_partition, PASSAGE_SCHEMA)


def _select_hot_shard_passages(passages: DataFrame, max_bytes: int) -> DataFrame:
    """Select up to ``max_bytes`` of passages from the shards that benefit most from broadcasting.

    Each shard contributes the longest passage of its earliest document.
    """
    size = col("end") - col("start")
    first_passage = F.min(
        struct("doc_id", (-size).alias("shortness"), "digest", "start", "end", "salt")
    )
    shard_stats = (
        passages.groupBy("home")
        .agg(first_passage.alias("first"), F.sum(size).alias("load"))
        .select("*", "first.*")
    )
    ranked = (
        shard_stats.where(size <= max_bytes)
        .orderBy(desc(col("load") / size), "home")
        .limit(_MAX_BROADCAST_SHARDS)
    )
    join_keys = ["doc_id", "digest", "start", "end", "home", "salt"]
    rows = ranked.select(*join_keys).collect()
    selected = [
        row
        for row, total in zip(rows, accumulate(row.end - row.start for row in rows))
        if total <= max_bytes
    ]
    keys_df = create_local_dataframe(
        passages.sparkSession, selected, ", ".join(f"{key} long" for key in join_keys)
    )
    return passages.join(broadcast(keys_df), join_keys)


def _match_passages(homes: Iterator[list[Passage]], window: int) -> Iterator[Passage]:
    """Match each passage against earlier ones in its shard, adding it to the automaton if it has an unseen window."""
    for shard in homes:
        automaton = SuffixAutomaton()
        for passage in shard:
            words = passage.text.split()
            match_lengths = automaton.matching_statistics(words, passage.doc_id)
            yield from _split_by_matches(
                passage, match_lengths, window, keep_open=passage.salt > 0
            )
            if (
                passage.doc_id < shard[-1].doc_id
                and min(match_lengths[window - 1 :]) < window
            ):
                automaton.add(words, passage.doc_id)


def _split_by_matches(
    passage: Passage, match_lengths: Sequence[int], window: int, keep_open: bool
) -> Iterator[Passage]:
    """Yield maximal runs of matched windows as duplicates and, if ``keep_open``, unmatched runs as unresolved spans."""
    matched = bytes([length >= window for length in match_lengths[window - 1 :]])
    run_start, remaining = 0, passage.text
    while run_start < len(matched):
        run_end = matched.find(not matched[run_start], run_start)
        run_length = (len(matched) if run_end < 0 else run_end) - run_start
        start = len(passage.text) - len(remaining)
        # With maxsplit, the remainder begins at the next word, so its length gives that word's byte offset.
        remaining = b"".join(remaining.split(None, run_length)[run_length:])
        after_span = b"".join(remaining.split(None, window - 1)[window - 1 :])
        end = len(passage.text[: len(passage.text) - len(after_span)].rstrip())
        if matched[run_start]:
            yield passage.repeat(start, end)
        elif keep_open:
            yield passage.part(start, end)
        run_start += run_length
