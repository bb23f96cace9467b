"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from claimlake.operators.joins import (
    broadcast_if_small,
    lookup_join,
    estimate_row_bytes,
)
from claimlake.operators.lineage import LoopState, checkpoint_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in (`node`, `neighbour`) edges with its component's minimum id as `leader`.

    Each iteration merges every node into the minimum of itself and its neighbours, until no edges
    remain. Nodes are ordered by id, which collapses stars and cliques immediately. If an iteration
    fails to halve the edge count, the next uses a random order. That shrinks any graph by a steady
    fraction, so even a chain takes O(log n) iterations. Adjacency lists are never collected.
    """
    edges = edges.filter("node != neighbour").select("node", "neighbour")
    contractions, seed = [], None
    with LoopState(edges) as remaining:
        while remaining.count or not contractions:
            contractions.append(
                _ComponentLabels(_select_merge_targets(remaining.rows, seed))
            )
            previous_count = remaining.count
            remaining.advance(_contract_edges(remaining.rows, contractions[-1]))
            seed = None if 2 * remaining.count <= previous_count else len(contractions)
    final_labels = contractions.pop()
    for labels in reversed(contractions):
        final_labels = _ComponentLabels(final_labels.follow(labels.rows, "leader"))
    min_nodes = (
        final_labels.rows.groupBy("leader").agg(F.min("node")).toDF("node", "leader")
    )
    return _ComponentLabels(min_nodes.filter("node != leader")).follow(
        final_labels.rows, "leader"
    )


class _ComponentLabels:
    """A checkpointed node-to-leader mapping, sized so it can be broadcast when small."""

    def __init__(self, rows: DataFrame):
        self.rows, metrics = checkpoint_with_metrics(
            rows, bytes=F.sum(estimate_row_bytes(rows))
        )
        self._bytes = metrics["bytes"]

    def follow(self, rows: DataFrame, column: str) -> DataFrame:
        """Replace each node in `column` with its leader, leaving unmapped nodes unchanged."""
        joined = lookup_join(
            rows.withColumn("_node", col(column)),
            broadcast_if_small(self.rows.toDF("_node", "_next"), self._bytes),
            ["_node"],
        )
        return joined.withColumn(column, coalesce("_next", column)).drop(
            "_node", "_next"
        )


def _select_merge_targets(edges: DataFrame, seed: int | None) -> DataFrame:
    node = explode(array(*edges.columns)).alias("node")
    if seed is None:
        candidates = edges.select(node, least(*edges.columns).alias("best"))
        target = F.min("best")
    else:
        endpoints = (
            struct(xxhash64(lit(seed), c), col(c).alias("id")) for c in edges.columns
        )
        candidates = edges.select(node, least(*endpoints).alias("best"))
        target = F.min("best")["id"]
    return candidates.groupBy("node").agg(target.alias("leader"))


def _contract_edges(edges: DataFrame, labels: _ComponentLabels) -> DataFrame:
    merged = labels.follow(labels.follow(edges, "node"), "neighbour")
    return (
        merged.filter("node != neighbour")
        .selectExpr(
            "least(node, neighbour) AS node", "greatest(node, neighbour) AS neighbour"
        )
        .distinct()
    )
