from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from claimlake.llm import bpe
from claimlake.operators.shaping import create_literal_df
from tests.llm.corpus import (
    replace_random_words,
    build_near_duplicate_report,
    generate_text,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def run_stages(spark, docs, data_dir) -> list[list]:
    """Run the pipeline and return the input rows followed by each stage's output rows."""
    results = [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == results[0][0].__fields__
        stage(spark, docs, str(data_dir)).write.parquet(str(data_dir / name))
        docs = spark.read.parquet(str(data_dir / name))
        results.append(docs.collect())
    return results


def test_each_stage_processes_previous_stage_output(spark, docs_of, tmp_path):
    rng = Random(1)
    clean = [generate_text(rng, 150) for _ in range(200)] + [generate_text(rng, 20_000)]
    clean += clean[:20] + [replace_random_words(rng, text, 2) for text in clean[10:40]]
    # Synthetic, deliberately corrupted text.
    low_quality = [
        generate_text(rng, 150).upper().replace(" ", "!! ") for _ in range(60)
    ] + [None, ""]
    sources = ["a", "a", "b", None]
    rows = [
        (i, text, sources[i % 4], "x", None)
        for i, text in enumerate(clean + low_quality)
    ]
    labels = [(i, int(i < len(clean))) for i in range(0, len(rows), 2)]
    create_literal_df(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = docs_of([*rows, rows[50]], "source", "kept", "row")

    _, filtered, exact_deduped, near_deduped, mixed, encoded = run_stages(
        spark, docs, tmp_path
    )
    assert sorted(row.doc_id for row in filtered) == sorted([*range(len(clean)), 50])
    max_id_by_text = {text: i for i, text in enumerate(clean)}
    assert sorted(row.doc_id for row in exact_deduped) == sorted(
        max_id_by_text.values()
    )
    groups = build_near_duplicate_report(
        {row.doc_id: row.text for row in exact_deduped}, "0.8"
    )
    assert sorted(row.doc_id for row in near_deduped) == sorted(
        i for i, *_, is_kept in groups if is_kept
    )
    assert (
        len(near_deduped) == 201
        and set(mixed) <= set(near_deduped)
        and max(Counter(mixed).values()) == 2
    )
    input_words, output_words = (
        sum(len(split_words(row.text)) for row in stage_rows)
        for stage_rows in (near_deduped, mixed)
    )
    assert output_words == pytest.approx(1.5 * input_words, abs=(20_000 + 2 * 150) / 2)
    tokenizer = bpe.load_tokenizer()
    expected = [(row.doc_id, tokenizer.encode(row.text).ids) for row in mixed]
    assert sorted((row.doc_id, row.token_ids) for row in encoded) == sorted(expected)


def test_pipeline_handles_empty_corpus(spark, docs_of, tmp_path):
    docs_of([], "source").write.parquet(f"{tmp_path}/documents.parquet")
    create_literal_df(spark, [], LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        tokens.columns == ["doc_id", "token_ids", "n_tokens"] and tokens.collect() == []
    )
