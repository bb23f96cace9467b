"""Segment providers by volume and cost per service using k-means."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, ln

from claimlake.dashboard.measures import (
    AVG_COST,
    NPI,
    PAYMENT,
    SERVICES,
    aggregate_totals,
)
from claimlake.operators.clustering import fit_centroids, nearest_centroid
from claimlake.operators.joins import lookup_join
from claimlake.operators.lineage import checkpoint
from claimlake.operators.ranking import number_rows_single_partition
from claimlake.operators.shrinkage import stable_sum

FEATURE_COLUMNS = ["log_services", "log_cost"]


def segment_providers(facts_df: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster providers with positive services and payment; segment 1 has the lowest volume."""
    features_df = checkpoint(
        aggregate_totals(facts_df, NPI)
        .filter((col(SERVICES) > 0) & (col(PAYMENT) > 0))
        .select(NPI, ln(SERVICES).alias("log_services"), ln(AVG_COST).alias("log_cost"))
    )
    centroids = fit_centroids(features_df.select(*FEATURE_COLUMNS), num_segments)
    if not centroids:
        return features_df.withColumn("segment", lit(1))
    clustered_df = features_df.withColumn(
        "centre",
        nearest_centroid(FEATURE_COLUMNS, lit(centroids), num_segments)["number"],
    )
    mean_log_volume = stable_sum(col("log_services")) / count("*")
    volumes_df = clustered_df.groupBy("centre").agg(mean_log_volume.alias("volume"))
    # Safe to broadcast: one row per segment.
    segment_ids_df = broadcast(
        number_rows_single_partition(volumes_df, ["volume", "centre"], "segment")
    )
    return lookup_join(clustered_df, segment_ids_df, ["centre"]).select(
        NPI, *FEATURE_COLUMNS, "segment"
    )
