"""Similarity linking within groups of any size, without materializing all pairs in a group.

Each group is partitioned into blocks that fit in a task. The first pass links the members of each
block along with a small sample replicated to all blocks of the group, so a large cluster of
near-duplicates ends up under one leader in linear time. The second pass compares only the members
outside the largest cluster with the other blocks. Any two members are therefore either compared or
already connected, and a task emits at most one edge per input member.
"""

from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from claimlake.llm.batches import Columns, map_groups
from claimlake.operators.joins import lookup_join, materialize_for_join
from claimlake.operators.lineage import checkpoint, checkpoint_with_metrics

BLOCK_ROWS = 1024
BLOCK_BYTES = 8 * 1024**2
ROWS_PER_SAMPLE = 32

SimilarityPredicate = Callable[[int, np.ndarray], np.ndarray]
"""Given a member's index and candidate indices, returns which candidates are similar to it."""

PredicateFactory = Callable[[pa.Table], SimilarityPredicate]
"""Builds the similarity predicate for the members in a task."""


def link_within_groups(
    members: DataFrame, judge: PredicateFactory, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return (`node`, `neighbour`) edges that preserve the similarity graph's connected components.

    `members` has long `group`, `node` and `size` columns and a binary `content` column; `judge`
    builds the similarity predicate from the last two. A node whose ID equals its group's ID is
    always included in that group's sample.
    """
    load = greatest(octet_length("content") / BLOCK_BYTES, lit(1 / block_rows))
    extra_columns = {"member": monotonically_increasing_id(), "load": load}
    members = checkpoint(members.withColumns(extra_columns))
    group_sizes = members.groupBy("group").agg(
        ceil(F.sum("load")).alias("blocks"),
        F.min(when(col("node") == col("group"), col("member"))).alias("namesake"),
    )
    members = lookup_join(
        members, materialize_for_join(group_sizes.filter("blocks > 1")), ["group"]
    )
    members = members.fillna({"blocks": 1}).withColumn("home", _hash_bucket("blocks"))

    first_pass, metrics = checkpoint_with_metrics(
        _link_blocks_to_samples(members, judge), unfinished=count_if("may_straggle")
    )
    links = first_pass
    if metrics["unfinished"]:
        leaders = materialize_for_join(
            first_pass.filter("may_straggle").select("member", "leader")
        )
        links = first_pass.union(
            _link_remaining_members(
                lookup_join(members, leaders, ["member"], "inner"), judge
            )
        )
    return (
        links.filter("node != leader")
        .selectExpr("node", "leader AS neighbour")
        .distinct()
    )


def _link_blocks_to_samples(members: DataFrame, judge: PredicateFactory) -> DataFrame:
    """Link each block together with its group's sampled members, which are preferred as leaders."""
    is_split = col("blocks") > 1
    is_hash_sampled = _hash_bucket(col("blocks") * ROWS_PER_SAMPLE, "scouts") == 0
    is_sample = is_split & (is_hash_sampled | col("member").eqNullSafe(col("namesake")))
    target_blocks = when(is_sample, _index_sequence("blocks")).otherwise(array("home"))
    role_columns = {
        "leader": col("node"),
        "preferred": is_sample,
        "is_guest": lit(True),
        "is_host": lit(True),
        "may_straggle": is_split & (col("block") == col("home")),
    }
    return _link_tiles(
        members.withColumn("block", explode(target_blocks)).withColumns(role_columns),
        [],
        judge,
    )


def _link_remaining_members(members: DataFrame, judge: PredicateFactory) -> DataFrame:
    """Compare the members outside each group's largest cluster with every block, in chunks."""
    clusters = members.groupBy("group", "leader").agg(F.sum("load").alias("load"))
    largest_cluster = F.max(struct("load", "leader"))
    group_stats = clusters.groupBy("group").agg(
        largest_cluster["leader"].alias("crowd"),
        greatest(ceil(F.sum("load") - largest_cluster["load"]), lit(1)).alias(
            "parties"
        ),
        count("*").alias("leaders"),
    )
    members = lookup_join(
        members,
        materialize_for_join(group_stats.filter("leaders > 1")),
        ["group"],
        "inner",
    )

    def assign_tile(block: Column, chunk: Column, is_probe: bool) -> Column:
        fields = {"block": block, "party": chunk, "is_guest": lit(is_probe)}
        return struct(*(value.alias(name) for name, value in fields.items()))

    member_chunk = _hash_bucket("parties", "parties")
    in_largest_cluster = col("leader") == col("crowd")
    target_tiles = transform(
        _index_sequence("parties"), lambda chunk: assign_tile(col("home"), chunk, False)
    )
    probe_tiles = transform(
        _index_sequence("blocks"), lambda block: assign_tile(block, member_chunk, True)
    )
    assignments = when(in_largest_cluster, target_tiles).otherwise(
        concat(target_tiles, probe_tiles)
    )
    role_columns = {
        "preferred": in_largest_cluster,
        "is_host": ~col("is_guest"),
        "may_straggle": lit(False),
    }
    return _link_tiles(
        members.select("*", inline(assignments)).withColumns(role_columns),
        ["party"],
        judge,
    )


def _hash_bucket(num_buckets: Column | str, salt: str = "blocks") -> Column:
    return pmod(xxhash64(lit(salt), "member"), num_buckets)


def _index_sequence(count_column: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_column) - 1)


def _link_tiles(
    tiles: DataFrame, extra_keys: list[str], judge: PredicateFactory
) -> DataFrame:
    keys = ["group", "block", *extra_keys]
    role_columns = ["leader", "preferred", "is_guest", "is_host", "may_straggle"]
    return map_groups(
        tiles.select(*keys, *role_columns, "member", "node", "size", "content"),
        keys,
        partial(_link_tile, judge),
        "member long, node long, may_straggle boolean, leader long",
    )


def _link_tile(judge: PredicateFactory, tile: pa.Table) -> Columns:
    """Compare each probe (`is_guest`) with the targets (`is_host`) it is not yet connected to.

    Members with the same leader start out connected. A merged component takes its smallest
    preferred leader, or its smallest leader if none is preferred. Preferred targets are compared
    first, as they tend to connect all members. Every other target is also a probe in some tile, so
    such pairs are compared only from the side with the smaller member ID.
    """
    is_similar = judge(tile)
    member_ids, leaders, preferred, is_probe, is_target = (
        tile[name].to_numpy()
        for name in ("member", "leader", "preferred", "is_guest", "is_host")
    )
    unique_leaders, components = np.unique(leaders, return_inverse=True)
    components[~preferred] += len(unique_leaders)
    probes, preferred_targets, other_targets = map(
        np.flatnonzero, (is_probe, is_target & preferred, is_target & ~preferred)
    )
    for probe, targets in chain(
        ((probe, preferred_targets) for probe in probes),
        (
            (probe, other_targets[member_ids[other_targets] > member_ids[probe]])
            for probe in probes
        ),
    ):
        candidates = targets[components[targets] != components[probe]]
        if len(candidates) and len(
            matches := candidates[is_similar(probe, candidates)]
        ):
            merge_mask = np.zeros(2 * len(unique_leaders), bool)
            merge_mask[components[matches]] = merge_mask[components[probe]] = True
            components[merge_mask[components]] = merge_mask.argmax()
    return (
        tile["member"],
        tile["node"],
        tile["may_straggle"],
        unique_leaders[components % len(unique_leaders)],
    )
