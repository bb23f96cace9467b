from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimlake.llm import queries, quotient_filter
from claimlake.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    find_duplicate_fingerprints,
)
from claimlake.plain_sql import build_plain_sql
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, get_final_plan, fetch_sql_rows


@settings(deadline=None, database=None)
@given(
    st.integers(1, 64),
    st.lists(st.lists(st.integers(0, 2**64 - 1)), min_size=1, max_size=5),
)
def test_merged_filters_preserve_fingerprints_and_counts(bits, partitions):
    partitions = [
        [value % 2**bits for value in values * 2][1:] for values in partitions
    ]
    filters = (
        quotient_filter.build(
            *np.unique(np.array(values, np.uint64), return_counts=True), bits
        )
        for values in partitions
    )
    fingerprints, counts = quotient_filter.entries(quotient_filter.merge(filters, bits))
    expected = Counter(value for values in partitions for value in values)
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(expected.items())


def test_finds_only_duplicate_fingerprints(spark):
    hashes = spark.range(0, 30_000, 1, 5).selectExpr(
        "xxhash64(if(id % 3 = 0, -1, id % 29900)) AS fingerprint"
    )
    expected = hashes.groupBy("fingerprint").count().filter("count > 1").collect()
    assert_same_rows(find_duplicate_fingerprints(hashes).collect(), expected)


def test_query_matches_reference_sql(spark, sample):
    actual = queries.exact_duplicates(spark, sample).collect()
    assert_same_rows(
        actual, fetch_sql_rows(sample, build_plain_sql("exact_duplicates"))
    )


@pytest.mark.parametrize("fingerprint_bits", [64, 2])
def test_byte_comparison_resolves_fingerprint_collisions(docs_of, fingerprint_bits):
    long_text = generate_text(Random(1), 300_000)
    texts = [
        None,
        "",
        "a",
        "A",
        "a ",
        "é",
        "e\u0301",
        long_text,
        long_text + ".",
        long_text,
        *["hot"] * 50,
    ]
    marked_df = mark_exact_duplicates(docs_of(enumerate(texts)), fingerprint_bits).drop(
        "text"
    )
    expected = []
    for doc_id, text in enumerate(texts):
        matching_ids = [
            i
            for i, other_text in enumerate(texts)
            if (other_text or "") == (text or "")
        ]
        expected.append(
            (doc_id, max(matching_ids), len(matching_ids), doc_id == max(matching_ids))
        )
    assert_same_rows(marked_df.collect(), expected)
    deduped_df = drop_exact_duplicates(docs_of(enumerate(texts)), fingerprint_bits)
    assert_same_rows(
        deduped_df.collect(), [(i, texts[i]) for i, *_, is_kept in expected if is_kept]
    )


def test_keeps_one_row_per_text_and_preserves_columns(docs_of):
    expected = [
        (7, "tied", "x", "y"),
        (None, "unnamed", None, None),
        (-5, "named", "x", None),
    ]
    expected.append((9, None, "null", "stays null"))
    docs = docs_of(
        [*expected, *expected, (None, "named", "", ""), (8, "", "", "")],
        "kept",
        "a.row",
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(deduped_df.collect(), expected)


def test_dedup_without_broadcasts_scans_once_and_reuses_exchange(
    spark, sample, sample_texts, no_broadcasts
):
    deduped_df = drop_exact_duplicates(
        spark.read.parquet(f"{sample}/documents.parquet")
    )
    max_id_by_text = {
        text or "": doc_id for doc_id, text in sorted(sample_texts.items())
    }
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        max_id_by_text.values()
    )
    plan = get_final_plan(deduped_df)
    assert "ReusedExchange" in plan and plan.count("Scan parquet") == 1


def test_empty_input_returns_no_rows_and_overwrites_conflicting_columns(docs_of):
    marked_df = mark_exact_duplicates(docs_of([], "KEPT", "fingerprint"))
    assert marked_df.columns == [
        "doc_id",
        "text",
        "fingerprint",
        "keep_id",
        "group_size",
        "kept",
    ]
    assert (
        marked_df.collect() == [] and drop_exact_duplicates(docs_of([])).collect() == []
    )
