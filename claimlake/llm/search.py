"""Exact top-k maximum inner product search over sharded ball trees.

Vectors are hash-partitioned into shards and queries into blocks, both sized to fit a task. Shards
are searched in rounds of increasing size. Each query's k-th best score and id carry over to the
next round as its initial pruning threshold. A round therefore returns a small multiple of k rows
per query regardless of shard count or ties, and neither side is ever broadcast or collected.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from claimlake.llm.ball_tree import MAX_ID, NO_SCORE, TopKMatches, search
from claimlake.operators.joins import lookup_join
from claimlake.operators.lineage import checkpoint_with_metrics, checkpoint_to_parquet
from claimlake.operators.ranking import top_n_per_key
from claimlake.operators.shaping import create_literal_df

QUANTIZATION_SCALE = 1024
COMPONENTS_PER_SHARD = 2**19
COMPONENTS_PER_BLOCK = 2**21
ROUND_GROWTH_FACTOR = 8

_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize_vector(vector: Column | str, scale: int = QUANTIZATION_SCALE) -> Column:
    """Quantize each component x to the integer floor(scale * x), so that scores are exact.

    Returns null if the vector is null, contains a null or non-finite component, or has a norm large
    enough that a score could overflow 64 bits.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    return when(
        squared_norm_bound < 0.99 * 2**63, transform(scaled, lambda x: floor(x))
    )


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_components: int = COMPONENTS_PER_SHARD,
    block_components: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` best matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`; other columns are ignored. Ties go to the
    smaller `vec_id`. A query never matches a row with its own id. Rows with a null id or vector are
    dropped, and shorter vectors are zero-padded. Duplicate vectors are ranked separately; queries
    are deduplicated by id, keeping the lexicographically smallest vector. Returns no rows if either
    input is empty.
    """
    if k < 1:
        raise ValueError("Ask for at least one match")
    vectors, n_shards = _assign_partitions(
        _select_valid_vectors(vectors), "shard", shard_components
    )
    distinct_queries = (
        _select_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    queries, n_blocks = _assign_partitions(distinct_queries, "block", block_components)
    queries = queries.withColumnRenamed("vec_id", "query_id")

    top_k = create_literal_df(vectors.sparkSession, [], f"{_HITS_SCHEMA}, rank int")
    next_shard = 0
    while next_shard < n_shards:
        round_shards = range(
            next_shard, min(next_shard * ROUND_GROWTH_FACTOR + 1, n_shards)
        )
        kth_matches = top_k.filter(col("rank") == k)
        thresholds = kth_matches.selectExpr(
            "query_id", "score AS floor", "vec_id AS floor_id"
        )
        round_queries = lookup_join(queries, thresholds, ["query_id"]).withColumn(
            "shard", _explode_range(round_shards)
        )
        round_vectors = vectors.filter(
            col("shard").between(round_shards[0], round_shards[-1])
        )
        round_vectors = round_vectors.withColumn(
            "block", _explode_range(range(n_blocks))
        )
        tiles = round_vectors.groupBy("shard", "block").cogroup(
            round_queries.groupBy("shard", "block")
        )
        hits = tiles.applyInArrow(partial(_search_tile, k), _HITS_SCHEMA).unionByName(
            top_k.drop("rank")
        )
        ranked = top_n_per_key(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
        top_k = checkpoint_to_parquet(ranked)
        next_shard = round_shards.stop
    return top_k.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "bigint(vec_id) vec_id", "cast(vector AS array<bigint>) vector"
    ).dropna()


def _assign_partitions(
    df: DataFrame, partition_col: str, target_components: int
) -> tuple[DataFrame, int]:
    """Add a partition id column and return the DataFrame with the number of partitions."""
    # Hash row ids, which are stable once checkpointed, to avoid skew from duplicate rows.
    with_row_ids = df.withColumn(partition_col, monotonically_increasing_id())
    checkpointed, metrics = checkpoint_with_metrics(
        with_row_ids, width=F.max(size("vector"))
    )
    n_partitions = metrics["rows"] * (metrics["width"] or 1) // target_components + 1
    return (
        checkpointed.withColumn(
            partition_col, pmod(xxhash64(partition_col), n_partitions).cast("int")
        ),
        n_partitions,
    )


def _explode_range(values: range) -> Column:
    return explode(sequence(lit(values[0]), lit(values[-1])))


def _search_tile(k: int, shard: pa.Table, block: pa.Table) -> pa.Table:
    query_ids = block["query_id"].to_numpy()
    threshold_scores = block["floor"].fill_null(NO_SCORE)
    threshold_ids = block["floor_id"].fill_null(MAX_ID)
    top_k = TopKMatches(threshold_scores.to_numpy(), k, threshold_ids.to_numpy())
    if shard.num_rows and block.num_rows:
        matrix = _to_matrix(
            pa.concat_arrays(shard["vector"].chunks + block["vector"].chunks)
        )
        points, queries = np.split(matrix, [shard.num_rows])
        search(shard["vec_id"].to_numpy(), points, query_ids, queries, top_k)
    is_match = top_k.scores != NO_SCORE
    columns = (
        query_ids[is_match.nonzero()[0]],
        top_k.ids[is_match],
        top_k.scores[is_match],
    )
    return pa.table(list(columns), names=["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
