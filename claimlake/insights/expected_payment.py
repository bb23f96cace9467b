"""Predict the expected payment per service from prior years to detect billing anomalies.

The fee model is multiplicative: a procedure base price, a facility discount, an annual trend, and
a factor for the provider's state, specialty and NPI. On a log scale these become sums of group
means, which are fitted in two passes of map-side aggregation without shuffling the claims.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, ln, substring

from claimlake.dashboard.measures import CODE, NPI, join_provider_attributes
from claimlake.functions.numbers import safe_divide
from claimlake.operators.lineage import checkpoint
from claimlake.operators.shrinkage import HierarchicalMeans, stable_sum
from claimlake.plans.star import Star

PLACE = "place_of_service"
PAID = "avg_medicare_payment"

# Hierarchy levels from coarse to fine, each with the prior weight (in rows) of its parent's mean.
PRICE_LEVELS = {"code_family": 5.0, CODE: 0.05, PLACE: 1.0}
PROVIDER_LEVELS = {"state_abbr": 10.0, "specialty": 200.0, NPI: 10.0}


def predict_expected_payments(star: Star, year: int) -> DataFrame:
    """Return actual and predicted mean payments for `year` by provider, code and place."""
    claims_df = star.model("stg_claims").filter(col(PAID) > 0)
    claims_df = claims_df.withColumn("code_family", substring(CODE, 1, 2))
    train_df = claims_df.filter(col("data_year") < year)
    group_stats_df = checkpoint(
        _aggregate_sum_and_count(train_df, [*PRICE_LEVELS, "data_year"], ln(PAID))
    )
    adjustment = _fit_global_adjustment(group_stats_df, year)
    base_total = col("total") - adjustment * col("weight")
    price_model = HierarchicalMeans(
        group_stats_df.withColumn("total", base_total), PRICE_LEVELS
    )

    residual = ln(PAID) - adjustment - col("price")
    residuals_df = _aggregate_sum_and_count(
        price_model.estimate(train_df, "price"), [NPI], residual
    )
    attributes = [level for level in PROVIDER_LEVELS if level != NPI]
    provider_model = HierarchicalMeans(
        join_provider_attributes(residuals_df, star, *attributes), PROVIDER_LEVELS
    )

    actual_df = (
        claims_df.filter(col("data_year") == year)
        .groupBy(NPI, *PRICE_LEVELS, "data_year")
        .agg(safe_divide(F.sum(PAID), count(PAID)).alias("actual_payment"))
    )
    priced_df = price_model.estimate(
        join_provider_attributes(actual_df, star, *attributes), "price"
    )
    expected = exp(col("price") + adjustment + col("factor")).alias("expected_payment")
    return provider_model.estimate(priced_df, "factor").select(
        NPI, CODE, PLACE, "actual_payment", expected
    )


def _aggregate_sum_and_count(
    df: DataFrame, keys: list[str], value: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(
        stable_sum(value).alias("total"), count("*").alias("weight")
    )


def _fit_global_adjustment(group_stats_df: DataFrame, year: int) -> Column:
    """Fit the facility discount and annual trend as pooled within-code least-squares slopes."""
    terms = [col(PLACE).eqNullSafe("F").cast("int"), col("data_year") - year]
    total, weight = col("total"), col("weight")

    def centred_product_sum(x: Column, y: Column) -> Column:
        return stable_sum(x * y) - F.sum(x * weight) * stable_sum(y) / F.sum(weight)

    code_stats_df = group_stats_df.groupBy(CODE).agg(
        array(*(centred_product_sum(term, total) for term in terms)).alias(
            "covariance"
        ),
        array(*(centred_product_sum(term, term * weight) for term in terms)).alias(
            "variance"
        ),
    )
    slopes = code_stats_df.agg(
        *(
            safe_divide(
                stable_sum(col("covariance")[i]), stable_sum(col("variance")[i])
            )
            for i in range(len(terms))
        )
    ).first()
    return sum((slope or 0.0) * term for slope, term in zip(slopes, terms))
