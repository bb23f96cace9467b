import math
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from claimlake.llm import queries
from claimlake.llm.batches import BATCH_BYTES_SETTING
from claimlake.llm.quality import (
    classify_quality,
    drop_low_quality,
    gumbel_top_k,
    hash_ngrams,
)
from claimlake.operators.shaping import create_literal_df
from tests.llm.corpus import generate_text, generate_words
from tests.support import assert_same_rows, get_final_plan, settings

# Generators of synthetic, deliberately corrupted text.
LOW_QUALITY_GENERATORS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:8] for _ in range(10)),
]


@pytest.fixture
def labels_of(spark):
    return lambda rows: create_literal_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(params=["broadcast", "weighed again"])
def either_way(request):
    if request.param != "broadcast":
        request.getfixturevalue("no_broadcasts")


def test_classifier_predicts_held_out_labels(spark, sample, sample_labels):
    docs, labels = (
        spark.read.parquet(f"{sample}/{t}.parquet") for t in ("documents", "labels")
    )
    predictions = classify_quality(docs, labels.filter("doc_id % 3 != 0"))
    selected = dict(predictions.select("doc_id", "selected").collect())
    held_out = [row for row in sample_labels if row["doc_id"] % 3 == 0]
    n_correct = sum(selected[row["doc_id"]] == row["quality"] for row in held_out)
    assert n_correct >= 0.97 * len(held_out)


def test_query_ranks_all_documents_and_selects_top_ranked(spark, sample, sample_texts):
    rows = sorted(
        queries.quality_selection(spark, sample).collect(), key=lambda row: row.rank
    )
    assert [row.rank for row in rows] == list(range(1, len(sample_texts) + 1))
    for column in ("gumbel_key", "selected"):
        assert [row[column] for row in rows] == sorted(
            (row[column] for row in rows), reverse=True
        )


def test_drops_low_quality_and_blank_texts_and_preserves_edge_case_rows(
    docs_of, labels_of, either_way
):
    rng = Random(1)
    high_quality = [(i, generate_text(rng, 300), "a", None) for i in range(300)]
    high_quality += [
        high_quality[1],
        (None, generate_text(rng, 80), "b", "c"),
        (300, generate_text(rng, 200_000), "", ""),
    ]
    low_quality = [
        (1000 + i, LOW_QUALITY_GENERATORS[i % 3](generate_words(rng, 300)), "d", "e")
        for i in range(150)
    ]
    low_quality += [
        (2, LOW_QUALITY_GENERATORS[0](generate_words(rng, 80)), "shares an id", "")
    ]
    blank = [(2000, None, "", ""), (2001, "", "", ""), (None, " \n", "", "")]
    labels = [(i, 1) for i in range(10, 301, 2)] + [
        (i, 0) for i in range(1000, 1150, 2)
    ]
    labels += [(10, 1), (11, None), (None, 0), (5000, 1)]
    docs = docs_of(high_quality + low_quality + blank, "selected", "row")
    filtered_df = drop_low_quality(docs, labels_of(labels))
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.collect(), high_quality)


@pytest.mark.parametrize("k", [None, 333])
def test_filter_matches_classifier_selection_without_shuffling_text(
    spark, sample, either_way, k
):
    docs, labels = (
        spark.read.parquet(f"{sample}/{t}.parquet") for t in ("documents", "labels")
    )
    selected_df = (
        classify_quality(docs, labels, k, seed=3).filter("selected").select("doc_id")
    )
    filtered_df = drop_low_quality(docs, labels, k, seed=3)
    with settings(spark, {BATCH_BYTES_SETTING: "5000"}):
        plan = get_final_plan(filtered_df)
        assert_same_rows(filtered_df.select("doc_id").collect(), selected_df.collect())
    assert " Exchange" not in plan
    assert plan.count("ArrowEvalPython") + plan.count("BroadcastHashJoin") == 1


def test_keeps_all_duplicate_rows_at_top_k_cutoff(docs_of, labels_of, either_way):
    duplicates = [(None, "the only text")] * 3
    filtered_df = drop_low_quality(
        docs_of([*duplicates, (1, None)]), labels_of([]), k=1
    )
    assert_same_rows(filtered_df.collect(), duplicates)


@pytest.mark.parametrize("texts", [[], ["one text", "another", None]])
def test_selects_all_nonblank_documents_when_labels_are_empty(
    docs_of, labels_of, texts
):
    predictions = classify_quality(docs_of(enumerate(texts)), labels_of([]))
    actual = dict(predictions.select("doc_id", "selected").collect())
    assert actual == {i: text is not None for i, text in enumerate(texts)}


def test_sampling_is_proportional_to_weight_and_deterministic_per_seed(spark):
    weights = spark.range(20_000).selectExpr(
        "id AS doc_id", "0L AS text_hash", f"id % 2 * {math.log(3)}D AS log_weight"
    )

    def sample_doc_ids(df, seed: int) -> set[int]:
        return {
            row.doc_id
            for row in gumbel_top_k(df, 1_000, seed).filter("selected").collect()
        }

    sampled_ids = sample_doc_ids(weights, 1)
    assert len(sampled_ids) == 1_000 and sum(
        doc_id % 2 for doc_id in sampled_ids
    ) == pytest.approx(745, abs=50)
    assert (
        sampled_ids
        == sample_doc_ids(weights.repartition(5), 1)
        != sample_doc_ids(weights, 2)
    )


def test_ngrams_do_not_cross_document_boundaries():
    texts = ["One two", "two, three", "", "é"]
    row_indices, batch_hashes = hash_ngrams(pa.array(texts), 10_000)
    assert Counter(row_indices.tolist()) == {0: 4, 1: 7, 3: 1}
    for i, text in enumerate(texts):
        assert (
            batch_hashes[row_indices == i].tolist()
            == hash_ngrams(pa.array([text]), 10_000)[1].tolist()
        )
