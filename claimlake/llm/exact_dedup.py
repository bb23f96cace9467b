"""Exact deduplication: find candidates with counting quotient filters, then compare their bytes.

Each partition counts its text fingerprints in one small filter per fingerprint range. The filters
for a range are merged in one task, so a text with a billion duplicates costs one counter per
partition. A text whose fingerprint occurs once is guaranteed to be unique. The remaining candidates
are grouped by their bytes, so fingerprint collisions never cause false positives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnull,
    left,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
)

from claimlake.llm.batches import Batches, Columns, map_groups, map_partitions
from claimlake.llm.documents import (
    long_id,
    pack_documents,
    text_bytes,
    text_hash,
    unpack_documents,
)
from claimlake.llm.quotient_filter import (
    FILTER_SCHEMA,
    QuotientFilter,
    build,
    entries,
    merge,
)
from claimlake.operators.joins import lookup_join, materialize_for_join
from claimlake.operators.lineage import checkpoint

ROWS_PER_RANGE = 2**21
MIN_RANGE_BITS = 6


def mark_exact_duplicates(docs_df: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to every row, marking the largest id per text as kept.

    Texts are compared byte for byte regardless of length, and null equals empty. Exactly one row
    per text is kept: a null `doc_id` ranks lowest, and ties go to the last row read. Other columns
    pass through unless they share a name with one of the three new columns. Lowering
    `fingerprint_bits` gives smaller filters and more candidates, but does not change the result.
    Empty input returns no rows.
    """
    unique_df, candidates_df = _split_unique_and_candidates(docs_df, fingerprint_bits)
    unique_df = unique_df.select(
        "row",
        long_id("row.doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        lit(True).alias("kept"),
    )
    return unpack_documents(
        unique_df.unionByName(_verify(candidates_df)), "keep_id", "group_size", "kept"
    )


def drop_exact_duplicates(docs_df: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with the columns of `docs_df` unchanged.

    If rows tie on text and id, an arbitrary one is kept intact. Duplicates do not need to be
    marked, so they are dropped map-side and each partition shuffles one row per candidate text.
    """
    unique_df, candidates_df = _split_unique_and_candidates(docs_df, fingerprint_bits)
    # Shuffle the text only as the grouping key. The truncated field distinguishes null from empty.
    row_without_text = col("row").withField("text", left("row.text", lit(0)))
    deduplicated_df = candidates_df.groupBy(text_bytes("row.text")).agg(
        max_by(row_without_text, struct(long_id("row.doc_id"))).alias("row")
    )
    restored_text = concat(
        "row.text", col("text").cast(docs_df.select("text").schema[0].dataType)
    )
    return unpack_documents(
        unique_df.union(
            deduplicated_df.select(col("row").withField("text", restored_text))
        )
    )


def find_duplicate_fingerprints(
    fingerprints_df: DataFrame, bits: int = 64
) -> DataFrame:
    """Return each `bits`-bit `fingerprint` that occurs more than once, with its `occurrences`."""
    range_bits = (fingerprints_df.count() // ROWS_PER_RANGE).bit_length()
    low_bits = max(bits - max(range_bits, MIN_RANGE_BITS), 1)
    filters_df = map_partitions(
        fingerprints_df,
        partial(_build_filters, low_bits),
        f"range long, {FILTER_SCHEMA}",
    )
    return map_groups(
        filters_df,
        ["range"],
        partial(_merge_filters, low_bits),
        "fingerprint long, occurrences long",
    )


def _split_unique_and_candidates(
    docs_df: DataFrame, bits: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents, packed as `row`, into unique rows and candidates for byte comparison."""
    packed_df = pack_documents(
        docs_df, shiftrightunsigned(text_hash(), 64 - bits).alias("fingerprint")
    )
    duplicate_fingerprints_df = find_duplicate_fingerprints(
        packed_df.select("fingerprint"), bits
    )
    joined_df = lookup_join(
        packed_df, materialize_for_join(duplicate_fingerprints_df), ["fingerprint"]
    )
    is_unique = isnull("occurrences")
    return joined_df.filter(is_unique).select("row"), joined_df.filter(
        ~is_unique
    ).select("row")


def _build_filters(low_bits: int, batches: Batches) -> Iterator[Columns]:
    """Build one filter per range, flushing extra ones for large partitions to bound task memory."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy().view(np.uint64))
        buffered_rows += batch.num_rows
        if buffered_rows >= ROWS_PER_RANGE:
            yield _filters_by_range(np.concatenate(buffer), low_bits)
            buffer, buffered_rows = [], 0
    if buffer:
        yield _filters_by_range(np.concatenate(buffer), low_bits)


def _filters_by_range(fingerprints: np.ndarray, low_bits: int) -> Columns:
    distinct, counts = np.unique(fingerprints, return_counts=True)
    ranges, starts = np.unique(distinct >> low_bits, return_index=True)
    chunks = zip(
        np.split(distinct & (1 << low_bits) - 1, starts[1:]),
        np.split(counts, starts[1:]),
    )
    return ranges.astype(np.int64), *zip(*(build(*chunk, low_bits) for chunk in chunks))


def _merge_filters(low_bits: int, group: pa.Table) -> Columns:
    fields = (group[name].to_pylist() for name in QuotientFilter._fields)
    suffixes, counts = entries(merge(map(QuotientFilter, *fields), low_bits))
    fingerprints = (
        np.uint64(group["range"][0].as_py() << low_bits) | suffixes[counts > 1]
    )
    return fingerprints.view(np.int64), counts[counts > 1]


def _verify(candidates_df: DataFrame) -> DataFrame:
    # Checkpoint to keep row numbers stable, since monotonically_increasing_id is nondeterministic.
    numbered_df = checkpoint(
        candidates_df.withColumn("row_no", monotonically_increasing_id())
    )
    keyed_df = numbered_df.select("*", long_id("row.doc_id"), text_bytes("row.text"))
    groups_df = keyed_df.groupBy("text").agg(
        F.max(struct("doc_id", "row_no")).alias("keeper"),
        count("*").alias("group_size"),
    )
    return lookup_join(keyed_df, groups_df.hint("merge"), ["text"]).select(
        "row",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("row_no") == col("keeper.row_no")).alias("kept"),
    )
