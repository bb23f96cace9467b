"""Near-duplicate detection using HyperMinHash LSH followed by exact Jaccard verification.

1. Sketch every text in one pass. Documents with identical shingle sets collapse into one node.
2. Build candidate clusters from nodes that share an LSH band and pass a similarity estimate check.
3. Re-read only the texts in those clusters and link them by exact similarity.

Buckets and clusters are never truncated or collected in full. A bucket too large for one task is
added to a cluster without estimation, and `rare_overlap` splits such clusters without losing edges.
This prunes texts that only share boilerplate before step 3, where `linking` connects the remaining
duplicates.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    isnull,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from claimlake.llm.batches import (
    Columns,
    lengths_to_offsets,
    flatten_to_bytes,
    map_batches,
)
from claimlake.llm.documents import long_id, text_bytes, text_hash, anti_join
from claimlake.llm.hyperminhash import (
    BUCKETS,
    compute_band_keys,
    choose_band_width,
    estimate_jaccard,
    min_plausible_estimate,
    hash_shingles,
    build_sketches,
)
from claimlake.llm.linking import BLOCK_ROWS, SimilarityPredicate, link_within_groups
from claimlake.llm.rare_overlap import split_groups
from claimlake.operators.components import connected_components
from claimlake.operators.joins import (
    broadcast_if_small,
    lookup_join,
    estimate_row_bytes,
    materialize_for_join,
)
from claimlake.operators.lineage import checkpoint, checkpoint_with_metrics, staged

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, set_digest binary, sketch binary"
)
_SHINGLE_SCHEMA = "group long, node long, elements array<long>"


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (its group's minimum id) and `kept` per row.

    Two documents are linked if the Jaccard similarity of their full-text shingle sets is greater
    than or equal to `similarity`. Null, empty and blank texts are never linked. Rows that share a
    `doc_id` are treated as one document, which can match on any of its texts. Rows with a null
    `doc_id` are never linked and always kept. Other columns are ignored. Empty input returns no rows.
    """
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    texts = docs.select(long_id(), text_hash(), text_bytes())
    threshold = Fraction(similarity).limit_denominator()
    build_predicate = partial(_build_jaccard_predicate, threshold, shingle_words)
    with staged(
        map_batches(texts, partial(_sketch_batch, shingle_words), _SKETCH_SCHEMA)
    ) as (sketches, _):
        nodes, identical_set_edges = _deduplicate_shingle_sets(sketches)
        get_texts = partial(_get_cluster_texts, texts, nodes)
        clusters = connected_components(
            _find_candidate_edges(nodes, similarity, block_rows)
        )
        clusters = _split_large_clusters(
            clusters, get_texts, threshold, shingle_words, block_rows
        )
        verified_edges = link_within_groups(
            get_texts(clusters), build_predicate, block_rows
        )
        components = connected_components(
            verified_edges.unionByName(identical_set_edges)
        )
        shingle_counts = checkpoint(sketches.select("doc_id", "n_shingles"))
    with_components = lookup_join(
        shingle_counts,
        materialize_for_join(components.toDF("doc_id", "leader")),
        ["doc_id"],
    )
    return with_components.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(leader, doc_id) AS component_id",
        "coalesce(leader = doc_id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` kept by `find_near_duplicate_groups`, preserving all columns."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, similarity).filter("NOT kept").select("doc_id")
    )
    return anti_join(docs, duplicate_ids, long_id())


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one `node` (the lowest id) per distinct shingle set, and edges from its duplicates."""
    sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    duplicate_sets = (
        sketches.groupBy("set_digest")
        .agg(F.min("doc_id").alias("neighbour"), count("*").alias("rows"))
        .filter("rows > 1")
    )
    joined = lookup_join(
        sketches, materialize_for_join(duplicate_sets.drop("rows")), ["set_digest"]
    )
    joined = joined.withColumnRenamed("doc_id", "node")
    nodes = joined.filter("neighbour IS NULL OR neighbour = node")
    return nodes, joined.filter("neighbour != node").select("node", "neighbour")


def _find_candidate_edges(
    nodes: DataFrame, similarity: float, block_rows: int
) -> DataFrame:
    sketches = nodes.selectExpr("node", "n_shingles AS size", "sketch AS content")
    bands = map_batches(
        sketches,
        partial(_compute_band_keys, choose_band_width(similarity)),
        "node long, band long",
    )
    # Near-duplicates share most bands. Key buckets by membership to compare identical ones only once.
    buckets = (
        bands.groupBy("band")
        .agg(
            F.sum(xxhash64("node").cast("decimal(20,0)")).alias("members"),
            (F.min("node") != F.max("node")).alias("is_shared"),
            when(count("*") > block_rows, F.min("node")).alias("hub"),
        )
        .filter("is_shared")
        .select("band", "hub", when(isnull("hub"), xxhash64("members")).alias("group"))
    )
    groups = (
        lookup_join(bands, materialize_for_join(buckets), ["band"], "inner")
        .groupBy("node")
        .agg(collect_set("group").alias("groups"), collect_set("hub").alias("hubs"))
    )
    groups, metrics = checkpoint_with_metrics(
        groups, bytes=F.sum(estimate_row_bytes(groups))
    )
    members = lookup_join(
        sketches, broadcast_if_small(groups, metrics["bytes"]), ["node"], "inner"
    )
    members = members.select(
        explode("groups").alias("group"), "node", "size", "content"
    )
    build_predicate = partial(
        _build_sketch_predicate, min_plausible_estimate(similarity)
    )
    hub_edges = groups.select("node", explode("hubs").alias("neighbour"))
    return link_within_groups(members, build_predicate, block_rows).unionByName(
        hub_edges
    )


def _split_large_clusters(
    clusters: DataFrame,
    get_texts: Callable[[DataFrame], DataFrame],
    similarity: Fraction,
    shingle_words: int,
    block_rows: int,
) -> DataFrame:
    """Split clusters larger than `block_rows` into subgroups without separating similar pairs."""
    large_clusters = (
        clusters.groupBy("leader").count().filter(col("count") > block_rows)
    )
    large_clusters, metrics = checkpoint_with_metrics(
        large_clusters, bytes=F.sum(estimate_row_bytes(large_clusters))
    )
    if not metrics["rows"]:
        return clusters
    clusters = lookup_join(
        clusters, broadcast_if_small(large_clusters, metrics["bytes"]), ["leader"]
    )
    is_small = isnull("count")
    large_cluster_texts = get_texts(clusters.filter(~is_small).drop("count"))
    shingle_sets = map_batches(
        large_cluster_texts, partial(_shingle_batch, shingle_words), _SHINGLE_SCHEMA
    )
    return (
        clusters.filter(is_small)
        .drop("count")
        .unionByName(split_groups(shingle_sets, similarity))
    )


def _get_cluster_texts(
    texts: DataFrame, nodes: DataFrame, clusters: DataFrame
) -> DataFrame:
    join_keys = ["node", "text_hash"]
    cluster_nodes = materialize_for_join(
        lookup_join(nodes.select(*join_keys), clusters, ["node"], "inner").distinct()
    )
    members = lookup_join(
        texts.withColumnRenamed("doc_id", "node"), cluster_nodes, join_keys, "inner"
    )
    return members.selectExpr(
        "leader AS group", "node", "0L AS size", "text AS content"
    )


def _sketch_batch(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    shingle_sets = [
        hash_shingles(text, shingle_words) for text in batch["text"].to_pylist()
    ]
    return (
        batch["doc_id"],
        batch["text_hash"],
        [len(shingles) for shingles in shingle_sets],
        [xxh3_128_digest(shingles) for shingles in shingle_sets],
        [registers.tobytes() for registers in build_sketches(shingle_sets)],
    )


def _shingle_batch(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    shingle_sets = (
        hash_shingles(text, shingle_words) for text in batch["content"].to_pylist()
    )
    return (
        batch["group"],
        batch["node"],
        [shingles.view(np.int64) for shingles in shingle_sets],
    )


def _decode_registers(column: pa.Array) -> np.ndarray:
    return flatten_to_bytes(column)[0].view(np.uint16).reshape(-1, BUCKETS)


def _compute_band_keys(width: int, batch: pa.RecordBatch) -> Columns:
    keys = compute_band_keys(_decode_registers(batch["content"]), width)
    return np.repeat(batch["node"].to_numpy(), keys.shape[1]), keys.ravel()


def _build_sketch_predicate(
    least_estimate: float, tile: pa.Table
) -> SimilarityPredicate:
    registers = _decode_registers(tile["content"].combine_chunks())
    sizes = tile["size"].to_numpy()

    def is_similar(index: int, candidates: np.ndarray) -> np.ndarray:
        estimates = estimate_jaccard(
            registers[index], sizes[index], registers[candidates], sizes[candidates]
        )
        return estimates >= least_estimate

    return is_similar


def _build_jaccard_predicate(
    similarity: Fraction, shingle_words: int, tile: pa.Table
) -> SimilarityPredicate:
    shingle_sets = [
        hash_shingles(text, shingle_words) for text in tile["content"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    encoded_sets = np.split(shingle_ids, lengths_to_offsets(sizes)[1:-1])

    def is_similar(index: int, candidates: np.ndarray) -> np.ndarray:
        in_set = np.zeros(len(vocabulary), bool)
        in_set[encoded_sets[index]] = True
        candidate_shingles = np.concatenate(
            [encoded_sets[candidate] for candidate in candidates.tolist()]
        )
        intersection_sizes = np.add.reduceat(
            in_set[candidate_shingles],
            lengths_to_offsets(sizes[candidates])[:-1],
            dtype=np.int64,
        )
        union_sizes = sizes[index] + sizes[candidates] - intersection_sizes
        return (
            intersection_sizes * similarity.denominator
            >= union_sizes * similarity.numerator
        )

    return is_similar
