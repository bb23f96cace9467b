"""Shared column expressions and DataFrame helpers for document tables.

A document table has an integer `doc_id`, a `text` column, and any other columns. Operators that
pass those columns through pack them into one struct to avoid name collisions with their own.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from claimlake.operators.joins import materialize_for_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the `<name>.parquet` file or directory under `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def long_id(column: str = "doc_id") -> Column:
    """Cast the id column to long, aliased as `doc_id`."""
    return col(column).cast("long").alias("doc_id")


def text_bytes(column: str = "text") -> Column:
    """Return the column as UTF-8 bytes aliased as `text`, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary").alias("text")


def text_hash(column: str = "text") -> Column:
    """Return a `text_hash` column, which distinguishes rows with a duplicate or null `doc_id`."""
    return xxhash64(text_bytes(column)).alias("text_hash")


def word_count(column: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(column, lit(WORD_PATTERN))).cast("long")


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash `cols` to a deterministic pseudorandom number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / 2**52


def sample_labels(labels_df: DataFrame, column: str, limit: int) -> DataFrame:
    """Sample the `label` of up to `limit` documents by `doc_id` hash, materialized for a join.

    Null ids and labels are dropped. If a document has conflicting labels, the maximum is used.
    """
    labelled_df = labels_df.select(
        long_id(), col(column).cast("int").alias("label")
    ).dropna()
    sample_key = deterministic_uniform("doc_id")
    # Downsample first so that each partition does not send its own top `limit` rows to one task.
    sampled_df = labelled_df.filter(sample_key * labelled_df.count() < limit)
    deduplicated_df = sampled_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    return materialize_for_join(deduplicated_df.orderBy(sample_key).limit(limit))


def pack_documents(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack all document columns into the `row` struct, alongside `extra_cols`."""
    return docs_df.select(struct("*").alias("row"), *extra_cols)


def unpack_documents(packed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpack the `row` struct and append `extra_cols`, which replace fields of the same name."""
    names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return packed_df.select(
        *(col("row")[name].alias(name) for name in names), *extra_cols
    )


def anti_join(docs_df: DataFrame, excluded_df: DataFrame, *keys: Column) -> DataFrame:
    """Return the documents whose `keys` match no row of `excluded_df`, using null-safe equality.

    The texts are not shuffled as long as the excluded keys are small enough to broadcast.
    """
    keyed_df = pack_documents(docs_df, struct(*keys).alias("key"))
    excluded_keys_df = materialize_for_join(excluded_df.distinct())
    return unpack_documents(
        keyed_df.join(
            excluded_keys_df,
            col("key") == struct(*excluded_keys_df.columns),
            "left_anti",
        )
    )
