"""Approximate aggregations for dashboard cards and median lines, using fixed memory per group."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from claimlake.dashboard.measures import (
    CODE,
    FACT_ROWS,
    NPI,
    sum_columns,
    join_provider_attributes,
)
from claimlake.dashboard.scatter import MEDIANS
from claimlake.functions.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    merge_sketches,
)
from claimlake.plans.star import Star

# Bounds the rank error of an approximate median to 0.1% of the group size.
MEDIAN_ACCURACY = 1_000


def estimate_provider_counts(staged_claims_df: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct provider counts for a cube of code and year.

    Sketches are built once at the finest grain, then merged for the subtotals and grand total.
    """
    zero_totals_df = staged_claims_df.sparkSession.range(1).selectExpr(
        "0L AS claim_rows", "0L AS approx_providers"
    )
    return (
        staged_claims_df.groupBy(CODE, "data_year")
        .agg(count("*").alias("claim_rows"), distinct_sketch(NPI).alias("providers"))
        .cube(CODE, "data_year")
        .agg(
            *sum_columns("claim_rows"),
            estimate_distinct_count(merge_sketches("providers")).alias(
                "approx_providers"
            ),
        )
        .unionByName(zero_totals_df, allowMissingColumns=True)
        .groupBy(CODE, "data_year")
        .agg(*sum_columns(*zero_totals_df.columns))
    )


def estimate_medians(star: Star) -> DataFrame:
    """Return the approximate median services and cost per specialty and year."""
    median_exprs = (
        percentile_approx(col(column).cast("double"), 0.5, MEDIAN_ACCURACY).alias(alias)
        for alias, column in MEDIANS.items()
    )
    return (
        join_provider_attributes(star.facts, star, "specialty")
        .groupBy("specialty", "data_year")
        .agg(count("*").alias(FACT_ROWS), *median_exprs)
    )
