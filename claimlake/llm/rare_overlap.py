"""Split large groups of sets without pairwise comparisons, keeping similar sets together.

Elements are ordered globally by ascending frequency. The intersection of two sets starts at their
first common element, so they can be similar only if that element is in the prefix of both (the
prefix and positional filters of Xiao, Wang, Lin and Yu, WWW 2008). For pages that share a template,
page-specific content sorts first, so they are separated regardless of their number. This takes a
few aggregations and joins over the elements; the sets containing an element are never collected.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from claimlake.operators.components import connected_components
from claimlake.operators.joins import lookup_join, materialize_for_join
from claimlake.operators.lineage import checkpoint, staged


def split_groups(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return each `node` that has a candidate match in its group, with its subgroup's `leader`.

    `sets` has long columns `group` and `node`, and an array of distinct long `elements`; a node may
    have several sets. Nodes in a group whose Jaccard similarity is at least `similarity` get the
    same leader: the node with the highest in-degree, such as the original of many edited copies.
    """
    with (
        staged(sets.withColumn("member", monotonically_increasing_id())) as (
            staged_sets,
            _,
        ),
        staged(_get_prefix_elements(staged_sets, similarity)) as (prefixes, _),
    ):
        edges = checkpoint(_build_hub_edges(prefixes, similarity))
    subgroups = connected_components(edges)
    in_degrees = materialize_for_join(
        edges.groupBy(col("neighbour").alias("node")).count()
    )
    centres = (
        lookup_join(subgroups, in_degrees, ["node"], "inner")
        .groupBy("leader")
        .agg(F.max(struct("count", "node"))["node"].alias("centre"))
    )
    with_centres = lookup_join(
        subgroups, materialize_for_join(centres), ["leader"], "inner"
    )
    return with_centres.selectExpr("node", "centre AS leader")


def _get_prefix_elements(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return each shared `element` in a set's prefix, with the maximum overlap (`left`) from there."""
    set_cols = ["member", "node", "size"]
    elements = (
        sets.withColumn("size", size("elements").cast("long"))
        .select(*set_cols, "group", explode("elements").alias("element"))
        .select(*set_cols, xxhash64("group", "element").alias("element"))
    )
    shared_elements = materialize_for_join(
        elements.groupBy("element").count().filter("count > 1")
    )
    min_overlap = expr(
        f"(size * {similarity.numerator} - 1) div {similarity.denominator} + 1"
    )
    prefix_length = (col("n_shared") - min_overlap + 1).cast("int")
    return (
        lookup_join(elements, shared_elements, ["element"], "inner")
        .groupBy(*set_cols)
        .agg(
            sort_array(collect_list(struct("count", "element"))).alias("ordered"),
            count("*").alias("n_shared"),
        )
        .filter(prefix_length > 0)
        .select(
            "node",
            "size",
            "n_shared",
            posexplode(F.slice("ordered.element", 1, prefix_length)),
        )
        .selectExpr("node", "size", "col AS element", "n_shared - pos AS left")
    )


def _build_hub_edges(prefixes: DataFrame, similarity: Fraction) -> DataFrame:
    """Link the sets that pass the positional filter at a prefix element to that element's hub node.

    A set's `reach` is the largest candidate size for which an overlap of `left` elements suffices.
    """
    numerator, denominator = similarity.as_integer_ratio()
    prefixes = prefixes.withColumn(
        "reach", expr(f"`left` * {numerator + denominator} div {numerator} - size")
    )
    hubs = (
        prefixes.groupBy("element")
        .agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("greatest_reach"),
            F.max(struct(col("left") / col("size"), "node"))["node"].alias("neighbour"),
        )
        .filter("least_size <= greatest_reach")
    )
    return (
        lookup_join(prefixes, materialize_for_join(hubs), ["element"], "inner")
        .filter("node != neighbour AND least_size <= reach AND size <= greatest_reach")
        .select("node", "neighbour")
        .distinct()
    )
