import re
from collections import Counter, defaultdict
from random import Random

from pyspark.sql.functions import lit, nvl, xxhash64

from claimlake.llm import queries
from claimlake.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, get_final_plan


def reference_shard_assignments(
    rows: list[tuple[int, str, int]], max_bytes: int, depth: int = 0
) -> dict[int, str]:
    """Assign each (doc_id, hash bits, byte size) row a shard by recursively splitting buckets."""
    if len(rows) < 2 or sum(size for *_, size in rows) <= max_bytes:
        return {doc_id: f"s{bits[:depth]}" for doc_id, bits, _ in rows}
    zeros, ones = ([row for row in rows if row[1][depth] == bit] for bit in "01")
    return reference_shard_assignments(
        zeros, max_bytes, depth + 1
    ) | reference_shard_assignments(ones, max_bytes, depth + 1)


def test_splits_only_oversized_buckets(docs_of):
    rng = Random(1)
    texts = [generate_text(rng, rng.randint(0, 12)) for _ in range(3_000)]
    texts += [None, "", "é" * 1_990, "x" * 3_999, "y" * 4_000, "z" * 50_000]
    docs = docs_of(enumerate(texts))
    hashed_df = docs.select(
        "doc_id", xxhash64(lit(0), "doc_id", nvl("text", lit(""))), "text"
    )
    rows = [
        (doc_id, f"{hash_value % 2**64:064b}", len((text or "").encode()) + 1)
        for doc_id, hash_value, text in hashed_df.collect()
    ]
    expected = reference_shard_assignments(rows, 4_000)
    actual = assign_shards(docs, 4_000).drop("text").collect()
    assert_same_rows(
        actual, [(i, expected[i], len(expected[i]) - 1, size) for i, _, size in rows]
    )
    assert max(row.shard_depth for row in actual) > 10


def test_written_shards_respect_size_limit_with_heavily_duplicated_row(
    spark, docs_of, tmp_path
):
    rng = Random(1)
    rows = [(i, generate_text(rng, 10), "extra", "old") for i in range(200)]
    rows += [(None, "the very same row", None, None)] * 100
    path = tmp_path / "shards"
    manifest = write_shards(docs_of(rows, "hash", "shard"), str(path), 1_000).collect()
    written_df = spark.read.parquet(str(path))
    assert_same_rows(
        written_df.select("doc_id", "text", "hash").collect(), [row[:3] for row in rows]
    )
    shard_sizes = defaultdict(int)
    for row in written_df.collect():
        shard_sizes[row.shard] += len(row.text) + 1
    assert (
        shard_sizes == {row.shard: row.n_bytes for row in manifest}
        and max(shard_sizes.values()) <= 1_000
    )
    assert set(Counter(file.parent for file in path.glob("*/*.parquet")).values()) == {
        1
    }


def test_query_returns_all_documents_without_python_udfs(spark, sample, sample_texts):
    sharded_df = queries.sharded_documents(spark, sample)
    assert not re.search("Python|Arrow|Pandas", get_final_plan(sharded_df))
    assert_same_rows(
        sharded_df.select("doc_id", "text").collect(), sample_texts.items()
    )


def test_empty_input_produces_no_shards(docs_of, tmp_path):
    assert write_shards(docs_of([]), str(tmp_path / "shards")).collect() == []
