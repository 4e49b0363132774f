"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from emberline.llm.frames import staged
from tests.llm.corpus import (
    assert_columns_pass_through,
    documents,
    apply_random_edits,
    generate_text,
)

SCHEMA = (
    "doc_id long, text string, lang string, source string, score string, size string"
)


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    benchmark_text = generate_text(rng, 30)
    texts = [generate_text(rng, 200) for _ in range(60)]
    clean = [
        (doc_id, text, "en", "web" if doc_id >= 6 else "wiki")
        for doc_id, text in enumerate(texts)
    ]
    clean += [
        (60, generate_text(rng, 20_000), None, None),
        (None, generate_text(rng, 50), "en", "web"),
    ]
    no_letters = [
        (70, None, "en", "web"),
        (71, "", None, "web"),
        (72, "1 2 3", "en", None),
    ]
    duplicates = [
        (80, texts[0], "en", "web"),
        (81, apply_random_edits(rng, texts[1], 2), "en", "web"),
        clean[2],
    ]
    contaminated = [(90, f"{generate_text(rng, 100)} {benchmark_text}", "en", "web")]
    documents(spark, [(1, benchmark_text)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    docs_df = documents(
        spark,
        [
            (*row, "own", "own")
            for row in clean + no_letters + duplicates + contaminated
        ],
        SCHEMA,
    )
    columns, stage_outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = staged(stage(spark, docs_df, str(tmp_path)))
        stage_outputs[name] = Counter(row[:4] for row in docs_df.collect())

    assert stage_outputs["language_id"] == Counter(clean + duplicates + contaminated)
    assert stage_outputs["near_dedup"] == Counter(clean + contaminated)
    assert stage_outputs["decontamination"] == Counter(clean)
    assert stage_outputs["source_mix"].keys() < set(clean) and all(
        stage_outputs["source_mix"][row] == 3 for row in clean[:6]
    )
    assert stage_outputs["sharding"] == stage_outputs["source_mix"]
    result = docs_df.collect()
    assert {(row.shard, row.score, row.size) for row in result} == {
        (shard, "own", "own") for shard in range(16)
    }
    assert_columns_pass_through(result)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    documents(spark, [], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
