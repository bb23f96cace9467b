"""Named queries for benchmarks, networks, segments and predictions over the tables at a path."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlake.defaults import RELEASE_YEAR
from claimlake.insights.benchmarks import compute_cost_benchmarks
from claimlake.insights.denials import score_denial_risk
from claimlake.insights.expected_payment import predict_expected_payments
from claimlake.insights.networks import find_address_networks
from claimlake.insights.segments import segment_providers
from claimlake.plans.star import Star
from claimlake.sources.tables import read_table

DENIAL_CUTOFF = date(2023, 7, 1)


def trimmed_cost_benchmarks(
    spark: SparkSession, path: str, sigmas: int = 3
) -> DataFrame:
    """Return each procedure's standardized cost benchmark after trimming outliers."""
    return compute_cost_benchmarks(Star.at(spark, path).model("stg_claims"), sigmas)


def provider_address_networks(spark: SparkSession, path: str) -> DataFrame:
    """Assign each provider to a network based on shared practice addresses."""
    return find_address_networks(Star.at(spark, path).model("stg_providers"))


def provider_segments(spark: SparkSession, path: str, segments: int = 4) -> DataFrame:
    """Cluster paid providers into segments by volume and cost."""
    return segment_providers(Star.at(spark, path).facts, segments)


def expected_payment_model(
    spark: SparkSession, path: str, year: int = RELEASE_YEAR
) -> DataFrame:
    """Return a year's actual payments per service alongside predictions from prior years."""
    return predict_expected_payments(Star.at(spark, path), year)


def claim_denial_model(
    spark: SparkSession, path: str, cutoff: date = DENIAL_CUTOFF
) -> DataFrame:
    """Predict denial probabilities for payer claims with a service date on or after `cutoff`."""
    return score_denial_risk(read_table(spark, path, "payer_claims"), cutoff)
