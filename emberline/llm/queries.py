"""Predefined corpus queries ``(spark, data_dir) -> DataFrame``, each summarising one operator run on a full table.

Large outputs, such as texts and spans, are reported as counts and digests, so two runs are cheap to compare. Where a
result can be expressed in SQL, the DuckDB reference SQL is defined next to the query.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import add, itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from emberline.functions.arrow import map_rows
from emberline.llm.chat import ChatFormat, format_conversations, decode_conversations
from emberline.llm.decontamination import find_contamination
from emberline.llm.frames import utf8_bytes
from emberline.llm.language import fit_language_model, identify_languages
from emberline.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from emberline.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from emberline.llm.pii import detect_pii, fit_tagger
from emberline.llm.pii_examples import generate_synthetic_examples
from emberline.llm.pii_patterns import PATTERN_KINDS
from emberline.llm.search import build_index, search
from emberline.llm.sharding import assign_shards, stored_size
from emberline.llm.substring_dedup import remove_repeated_words
from emberline.llm.suffix_dedup import remove_repeated_bytes

SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 25% of documents held out from language model training. Returns null if the id is null."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


SOURCE_SIZES_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
)
SELECT doc_id, size, CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size FROM sized
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, with source weights cycling over 1, 2, 3."""
    documents = read_table(spark, data_dir, "documents")
    sizes_df = documents.select(
        "doc_id", "source", xxhash64("text").alias("text"), word_count().alias("words")
    )
    mix_df = mix_sources(
        sizes_df, assign_cyclic_weights(documents, SOURCE_WEIGHTS), size=col("words")
    )
    return mix_df.select("doc_id", "size", "source_size", "target", "taken", "source")


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (s)
          GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
), reached AS (
    SELECT doc_id, doc_id AS member FROM sizes
    UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n AS n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 4-word shingles and a Jaccard threshold of 0.8."""
    clusters_df = find_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=4, threshold=0.8)
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id", "kept")


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by row count and clustered by language, source and size."""
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        stored_size().alias("size"),
        crc32(utf8_bytes("text")).alias("text_crc32"),
    )
    sharded_df = assign_shards(
        metadata_df,
        ["lang", "source", "size"],
        SHARDS,
        balance="rows",
        text_column="text_crc32",
    )
    balance_mode = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_mode,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS w
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(w), 13) AS n FROM texts WHERE is_item AND len(w) > 0
), windows AS (
    SELECT is_item, id, n, unnest(range(1, len(w) - n + 2)) AS start,
        unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS phrase
    FROM texts JOIN lengths ON NOT is_item OR n = least(len(w), 13)
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(CAST(item AS VARCHAR)))) AS items
    FROM (SELECT d.id, b.id AS item, unnest(range(d.start, d.start + d.n)) AS word
          FROM windows d JOIN windows b USING (phrase) WHERE b.is_item AND NOT d.is_item)
    GROUP BY id
)
SELECT id AS doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(w), false) AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarise the matching benchmark items."""
    contamination_df = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


CONVERSATION_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS FIRST, role, text) AS transcript,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS FIRST, role, text) AS answers
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(transcript) AS turns_sha256, length(answers) AS loss_chars,
    sha256(answers) AS loss_sha256
FROM joined
"""


def conversation_digests(turns: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Format conversations, decode their tokens and loss masks, and hash the resulting transcript and loss text.

    Single-row conversations are hashed before the shuffle. Only multi-part conversations are shuffled as text; their
    parts are hashed incrementally in order, so a long conversation is never held in memory in full.
    """

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            transcript_hasher = hashlib.sha256()
            loss_hasher = hashlib.sha256()
            totals = [0, 0, 0]
            for _, is_single_part, transcript_value, loss_value, *counts in parts:
                transcript_hasher.update(transcript_value.encode())
                loss_hasher.update(loss_value.encode())
                totals = list(map(add, totals, counts))
            if not is_single_part:
                transcript_value = transcript_hasher.hexdigest()
                loss_value = loss_hasher.hexdigest()
            n_turns, loss_chars, formatted_chars = totals
            yield conv_id, n_turns, transcript_value, loss_chars, loss_value, formatted_chars

    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    texts = {"said": array_join(lines, ""), "learnt": col("loss_text")}
    decoded_df = decode_conversations(
        format_conversations(turns, chat_format), chat_format
    ).select(
        "conv_id",
        "part",
        "whole",
        *(
            when(col("whole"), sha2(text, 256)).otherwise(text).alias(name)
            for name, text in texts.items()
        ),
        size("turns").alias("n_turns"),
        length("loss_text").alias("loss_chars"),
        "n_chars",
    )
    return map_rows(
        decoded_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .drop("part"),
        compute_digests,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


BEST_MATCHES_SQL = r"""
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(text), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term FROM documents
), postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS length,
        count(*) OVER (PARTITION BY term) AS df, sum(count(*)) OVER () AS total, (SELECT count(*) FROM documents) AS n
    FROM terms GROUP BY doc_id, term
), scores AS (
    SELECT q.doc_id AS query_id, d.doc_id, sum(ceil(
        2 ** 32 * ln(1 + (d.n - d.df + 0.5) / (d.df + 0.5)) * d.tf * 2.2
        / (d.tf + 1.2 * (0.25 + 0.75 * d.length / (d.total / d.n)))
    )) / 2 ** 32 AS score
    FROM postings q JOIN postings d USING (term) WHERE q.doc_id % 100 = 0 GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores QUALIFY rank <= 10
"""


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches, querying with the full text of each document whose id is divisible by 100."""
    documents = _read_texts(spark, data_dir)
    return search(
        build_index(documents),
        documents.where(col("doc_id") % 100 == 0),
        k=10,
        id_column="doc_id",
    )


REPEATED_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 11)) AS start,
        unnest([array_to_string(w[i:i + 12], ' ') FOR i IN range(1, len(w) - 11)]) AS phrase
    FROM texts
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 13)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase))
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(w) AS word, unnest(range(1, len(w) + 1)) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n_kept, 0) AS n_removed, sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing sequences of 13 or more words that appear in an earlier document."""
    deduplicated_df = remove_repeated_words(_read_texts(spark, data_dir), min_words=13)
    kept_words = regexp_extract_all("kept_text", lit(r"[^\x20\x09-\x0D]+"), 0)
    words_df = deduplicated_df.select(
        "doc_id", word_count().alias("n_words"), kept_words.alias("kept")
    )
    return words_df.select(
        "doc_id",
        "n_words",
        (col("n_words") - size("kept")).alias("n_removed"),
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing substrings of 50 or more bytes that appear in an earlier document."""
    deduplicated_df = remove_repeated_bytes(_read_texts(spark, data_dir), min_length=50)
    n_bytes = length(utf8_bytes("text")).cast("long")
    return deduplicated_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 75% of documents that aren't held out."""
    documents = read_table(spark, data_dir, "documents")
    predicted_df = identify_languages(
        _read_texts(spark, data_dir),
        fit_language_model(documents.where(~is_held_out())),
    )
    return predicted_df.select(
        "doc_id",
        coalesce(is_held_out(), lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the regex matches, plus all detected spans."""
    documents = _read_texts(spark, data_dir)
    pii_df = detect_pii(documents, fit_tagger(generate_synthetic_examples(documents)))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
