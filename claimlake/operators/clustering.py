"""K-means in the plane over all points, with the same outcome however they are partitioned.

MLlib's k-means draws its starting centres partition by partition, so its result changes with the
size of the cluster. Here the starts are fixed by the data, and sums are decimal, so that the order
of adding does not matter. Each Lloyd step is one aggregation that advances all starts together.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    expr,
    lit,
    posexplode,
    struct,
)

MAX_ITERATIONS = 50
MIN_IMPROVEMENT = 0.003

Centroids = list[list[float]]


def fit_centroids(points: DataFrame, k: int) -> Centroids:
    """Up to `k` centres for a table of two numeric columns; none if it is empty.

    Checkpoint `points` first if they are costly to compute.
    """
    points = points.toDF("x", "y")
    running = [(math.inf, centres) for centres in _initialize_centroids(points, k)]
    finished = []
    for _ in range(MAX_ITERATIONS):
        if not running:
            break
        clusterings = _compute_cluster_stats(
            points, [centres for _, centres in running], k
        )
        earlier, running = running, []
        for (earlier_cost, _), clusters in zip(earlier, clusterings):
            cost = float(sum(cluster.cost for cluster in clusters))
            improves = 0 < cost < earlier_cost * (1 - MIN_IMPROVEMENT)
            (running if improves else finished).append(
                (cost, _update_centroids(clusters, k))
            )
    return min(finished + running, default=(0, []))[1]


def nearest_centroid(axes: Sequence[str], centres: Column, k: int) -> Column:
    """The squared `distance` to the nearest of an array of `k` centres, and that one's `number`."""
    offers = []
    for number in range(k):
        dx, dy = (col(axis) - centres[number][place] for place, axis in enumerate(axes))
        distance = (dx * dx + dy * dy).alias("distance")
        offers.append(struct(distance, lit(number).alias("number")))
    return array_min(array(*offers))


def _initialize_centroids(points: DataFrame, k: int) -> list[Centroids]:
    """Centres along either axis, and on a ring, all scaled to the spread of the points."""
    moments = (_exact_sum(term) / count("*") for term in ("x", "y", "x * x", "y * y"))
    x, y, xx, yy = points.agg(*moments).first()
    if x is None:
        return []
    width = math.sqrt(max(xx - x * x, 0))
    height = math.sqrt(max(yy - y * y, 0))
    shares = [(number + 0.5) / k for number in range(k)]
    line = list(map(NormalDist().inv_cdf, shares))
    ring = [
        (math.cos(math.tau * share), math.sin(math.tau * share)) for share in shares
    ]
    layouts = [(z, 0) for z in line], [(0, z) for z in line], ring
    return [
        [[float(x) + u * width, float(y) + v * height] for u, v in spots]
        for spots in layouts
    ]


def _compute_cluster_stats(
    points: DataFrame, starts: list[Centroids], k: int
) -> list[list[Row]]:
    """For each start, a summary of each of its clusters that has points."""
    means = (_exact_sum(axis).cast("double") / count("*") for axis in "xy")
    summaries = (
        points.select("*", posexplode(lit(starts)).alias("start", "centres"))
        .select(
            "start",
            "x",
            "y",
            nearest_centroid("xy", col("centres"), k).alias("nearest"),
        )
        .groupBy("start", "nearest.number")
        .agg(
            array(*means).alias("mean"),
            _exact_sum("nearest.distance").alias("cost"),
            F.max(struct("nearest.distance", "x", "y")).alias("farthest"),
        )
    )
    by_start = defaultdict(list)
    for summary in sorted(summaries.collect()):
        by_start[summary.start].append(summary)
    return list(by_start.values())


def _update_centroids(clusters: list[Row], k: int) -> Centroids:
    """The means; centres without points go to the edges of the costliest clusters."""
    by_cost = sorted(clusters, key=lambda cluster: cluster.cost, reverse=True)
    edges = [[cluster.farthest.x, cluster.farthest.y] for cluster in by_cost]
    return ([cluster.mean for cluster in clusters] + edges * k)[:k]


def _exact_sum(term: str) -> Column:
    return F.sum(expr(term).cast("decimal(28,18)"))
