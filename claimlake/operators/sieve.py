"""Bloom filtering to find the rows of a large table that may match a key, without shuffling it."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, col, expr

from claimlake.operators.lineage import checkpoint_with_metrics

# The filter uses one 64-bit word for every few keys, up to 2^20 words (about 40 MB when broadcast).
MAX_WORD_BITS = 20
# Above this, the false positive rate exceeds 50% and the filter costs more than it saves.
MAX_KEYS_PER_WORD = 32

_KEY_BITMASK_SQL = " | ".join(
    f"shiftleft(1L, int((_hash >> {shift}) & 63))" for shift in (0, 6, 12)
)


class BloomFilterSplit(NamedTuple):
    """Rows that may match a key (`candidates`) and rows that definitely do not (`others`)."""

    candidates: DataFrame
    others: DataFrame


def split_by_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    key_cols: Sequence[str],
    max_word_bits: int = MAX_WORD_BITS,
) -> BloomFilterSplit:
    """Split `df` using a null-safe Bloom filter built from the `key_cols` of `keys_df`.

    Rows with the same key end up on the same side. False positives increase with the number of
    keys, so callers must still match exactly. In the worst case, every row is a candidate.
    """
    dtypes = dict(df.dtypes)
    key_hash = expr(
        f"xxhash64({', '.join(f'cast({c} AS {dtypes[c]})' for c in key_cols)})"
    )
    hashes_df, metrics = checkpoint_with_metrics(
        keys_df.select(key_hash.alias("_hash")), keys=approx_count_distinct("_hash")
    )
    if metrics["keys"] > MAX_KEYS_PER_WORD << max_word_bits:
        return BloomFilterSplit(df, df.limit(0))
    word_bits = min(max(metrics["keys"].bit_length() - 1, 1), max_word_bits)
    word_index = expr(f"shiftrightunsigned(_hash, {64 - word_bits})")
    bloom_df = hashes_df.groupBy(word_index.alias("_word_no")).agg(
        expr(f"bit_or({_KEY_BITMASK_SQL}) AS _word")
    )
    probed_df = df.withColumn("_hash", key_hash).join(
        broadcast(bloom_df), word_index == col("_word_no"), "left"
    )
    is_candidate = expr(f"_word IS NOT NULL AND ({_KEY_BITMASK_SQL}) & ~_word = 0")

    def filter_rows(condition: Column) -> DataFrame:
        return probed_df.filter(condition).drop("_hash", *bloom_df.columns)

    return BloomFilterSplit(filter_rows(is_candidate), filter_rows(~is_candidate))
