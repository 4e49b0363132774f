"""Corpus pipeline: language filtering, near-deduplication, decontamination, source mixing and sharding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes the full output of
the previous stage. All but the last preserve the input schema, including extra columns. Texts are never truncated,
and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.llm.decontamination import find_contamination
from emberline.llm.frames import nest_columns, materialize_step, unnest_columns
from emberline.llm.language import fit_language_model, identify_languages, is_accepted
from emberline.llm.mixing import assign_cyclic_weights, mix_sources, explode_epochs
from emberline.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from emberline.llm.queries import SHARDS, SOURCE_WEIGHTS, is_held_out, read_table
from emberline.llm.sharding import assign_shards, stored_size

# Stages nest each document in a struct so that columns added by operators cannot overwrite its own columns.
_NESTED_COLUMNS = {"id_column": "row.doc_id", "text_column": "row.text"}


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose most likely language has a probability below 0.5.

    Null and empty texts count as having no letters; other nulls and duplicate rows have no effect. The model is
    trained on the language labels in ``docs``. If there are no labels, all documents are kept.
    """
    model = fit_language_model(docs.where(~is_held_out()))
    if not model.languages:
        return docs
    return unnest_columns(
        identify_languages(nest_columns(docs), model, text_column="row.text").where(
            is_accepted()
        )
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles and keep the lowest-id row of each cluster.

    Duplicate rows are kept once. Null texts and texts without words match nothing, and null ids sort last.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from the ``benchmark`` table.

    Each row is scored on its own text, regardless of id. Null and empty texts count as uncontaminated.
    """
    scored_df = find_contamination(
        nest_columns(docs), read_table(spark, sf_dir, "benchmark"), **_NESTED_COLUMNS
    )
    return unnest_columns(scored_df.where(~col("contaminated")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents, up to three times each, so word counts per source follow the weights 1, 2, 3, 1, ...

    The null source sorts last. Texts without words are dropped, and duplicate rows count as separate documents.
    """
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return unnest_columns(
        explode_epochs(
            mix_sources(
                nest_columns(docs),
                weights,
                source_column="row.source",
                **_NESTED_COLUMNS,
            )
        )
    )


def shard_along_curve(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` for 16 shards clustered by language, source and size.

    Shards have equal row counts. Nulls sort first in each dimension, and duplicate rows get separate slots.
    """
    return assign_shards(docs, ["lang", "source", stored_size()], SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_to_weights),
    ("sharding", shard_along_curve),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(docs, partial(stage, spark, sf_dir=sf_dir))
    return docs
