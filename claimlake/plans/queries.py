"""Named queries that expose the models over the tables at a given path."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimlake.defaults import REPORT_TIME
from claimlake.operators.shaping import cast_to_report_types
from claimlake.plans.fact import with_provider_states
from claimlake.plans.star import Star


def stg_claims(
    spark: SparkSession, path: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return all raw claim rows with readable column names."""
    return cast_to_report_types(Star.at(spark, path, now).model("stg_claims"))


def stg_providers(
    spark: SparkSession, path: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return all raw provider rows with readable column names, excluding gender."""
    return cast_to_report_types(Star.at(spark, path, now).model("stg_providers"))


def stg_procedures(
    spark: SparkSession, path: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return all raw procedure rows with readable column names."""
    return Star.at(spark, path, now).model("stg_procedures")


def dim_providers(
    spark: SparkSession, path: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return each provider's latest attributes, display name, entity type and urban/rural class."""
    return cast_to_report_types(Star.at(spark, path, now).model("dim_providers"))


def dim_procedures(
    spark: SparkSession, path: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return each HCPCS code's latest description and drug flag with its level and category."""
    return Star.at(spark, path, now).model("dim_procedures")


def dim_geography(spark: SparkSession, path: str) -> DataFrame:
    """Return each state's census grouping and urban/rural class by mean provider RUCA code."""
    return Star.at(spark, path).model("dim_geography")


def fct_claims(spark: SparkSession, path: str) -> DataFrame:
    """Return services, weighted averages and estimated totals per provider, procedure and year."""
    return cast_to_report_types(Star.at(spark, path).model("fct_claims"))


def claims_with_provider_state(spark: SparkSession, path: str) -> DataFrame:
    """Return each claim row with its provider's current state and state as of the claim year."""
    star = Star.at(spark, path)
    claims_df = star.model("stg_claims").select(
        "provider_npi", "hcpcs_code", "place_of_service", "data_year", "total_services"
    )
    return cast_to_report_types(
        with_provider_states(claims_df, star.model("stg_providers"))
    )
