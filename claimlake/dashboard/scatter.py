"""Volume vs. cost scatter plot: median lines, quadrants and outliers."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, lit, when

from claimlake.dashboard.measures import (
    AVG_COST,
    BENEFICIARIES,
    CODE,
    FACT_ROWS,
    NPI,
    PAYMENT,
    SERVICES,
    payment_sort_order,
    per_service,
    sum_columns,
    aggregate_totals,
    join_provider_attributes,
)
from claimlake.functions.numbers import safe_divide
from claimlake.operators.joins import lookup_join, materialize_for_join
from claimlake.operators.lineage import checkpoint
from claimlake.operators.medians import exact_medians
from claimlake.operators.ranking import top_n
from claimlake.plans.fact import GRAIN
from claimlake.plans.star import Star

COST = "avg_medicare_payment"

# Maps each of the plot's median lines to its source column in the fact table.
MEDIANS = {"median_services": SERVICES, "median_avg_cost": COST}

# Spark compares mismatched decimal types at the smaller scale, so cast both sides to this type.
_EXACT_DECIMAL_TYPE = "decimal(38,6)"


def compute_exact_medians(facts: DataFrame) -> DataFrame:
    """Compute exact medians of services and cost by year, plus an overall row with a null year."""
    counts = _value_counts(facts, "data_year")
    counts_with_overall = counts.withColumn(
        "data_year", explode(array("data_year", lit(None)))
    )
    medians = exact_medians(
        counts_with_overall, ["data_year", "axis"], "value", col("count")
    )
    empty_input_fallback = facts.sparkSession.range(1).selectExpr("0L AS row_count")
    return (
        medians.unionByName(empty_input_fallback, allowMissingColumns=True)
        .groupBy("data_year")
        .agg(F.max("row_count").alias(FACT_ROWS), *_median_per_axis())
    )


def assign_quadrants(star: Star) -> DataFrame:
    """Assign each provider-procedure pair a quadrant; `high` means strictly above the median."""
    facts = star.reusable(
        star.facts.select(NPI, CODE, SERVICES, BENEFICIARIES, PAYMENT, COST)
    )
    medians = exact_medians(_value_counts(facts), ["axis"], "value", col("count"))
    median_row = medians.agg(*_median_per_axis()).first()
    median_services, median_cost = (
        lit(median_row[name]).cast(_EXACT_DECIMAL_TYPE) for name in MEDIANS
    )
    services = col(SERVICES)
    payment = col(PAYMENT).cast(_EXACT_DECIMAL_TYPE)
    # Cross-multiply to compare costs exactly; division would introduce rounding error.
    threshold = (services * median_cost).cast(_EXACT_DECIMAL_TYPE)
    is_high_cost = when(services > 0, payment > threshold).when(
        services < 0, payment < threshold
    )
    is_high_volume = services.cast(_EXACT_DECIMAL_TYPE) > median_services
    quadrant = concat(
        _high_low_label(is_high_volume),
        lit("_services_"),
        _high_low_label(is_high_cost),
        lit("_cost"),
    )
    pair_totals = facts.groupBy(NPI, CODE).agg(
        *sum_columns(SERVICES, BENEFICIARIES, PAYMENT)
    )
    return join_provider_attributes(pair_totals, star, "specialty").select(
        NPI,
        CODE,
        "specialty",
        SERVICES,
        per_service().alias(AVG_COST),
        BENEFICIARIES,
        quadrant.alias("quadrant"),
    )


def get_top_points_by_payment(star: Star, limit: int) -> DataFrame:
    """Return the top provider-procedure pairs by payment, with provider labels for plotting."""
    label_cols = ["provider_name", "specialty", "city", "state_abbr"]
    pair_totals = aggregate_totals(star.facts, NPI, CODE).select(
        NPI, CODE, PAYMENT, SERVICES, AVG_COST
    )
    points = checkpoint(
        top_n(pair_totals, payment_sort_order(NPI, CODE), limit, "payment_rank")
    )
    plotted_providers = star.providers_among(
        materialize_for_join(points.select(NPI).distinct())
    )
    return lookup_join(
        points, plotted_providers.select(NPI, *label_cols), [NPI]
    ).select("payment_rank", NPI, CODE, *label_cols, PAYMENT, SERVICES, AVG_COST)


def find_cost_outliers(star: Star, min_peers: int, factor: float) -> DataFrame:
    """Return fact rows whose cost exceeds `factor` times the median for their procedure and year."""
    peer_keys = [CODE, "data_year"]
    paid_facts = star.reusable(star.facts.select(*GRAIN, COST)).filter(col(COST) > 0)
    benchmarks = materialize_for_join(
        exact_medians(paid_facts, peer_keys, COST)
        .filter(col("value_count") >= min_peers)
        .selectExpr(*peer_keys, "value_count AS peer_count", "median AS peer_median")
    )
    threshold = col("peer_median") * lit(Decimal(str(factor)))
    return (
        lookup_join(paid_facts, benchmarks, peer_keys, "inner", match_nulls=True)
        .filter(
            col(COST).cast(_EXACT_DECIMAL_TYPE) > threshold.cast(_EXACT_DECIMAL_TYPE)
        )
        .withColumn("cost_ratio", safe_divide(col(COST), col("peer_median")))
    )


def _value_counts(facts: DataFrame, *keys: str) -> DataFrame:
    """Count fact rows by `keys`, `axis` and `value`. Amounts repeat, so the result is small."""
    unpivoted = facts.unpivot(list(keys), list(MEDIANS.values()), "axis", "value")
    return checkpoint(unpivoted.groupBy(*keys, "axis", "value").count())


def _median_per_axis() -> list[Column]:
    return [
        F.max(when(col("axis") == axis, col("median"))).alias(name)
        for name, axis in MEDIANS.items()
    ]


def _high_low_label(is_above_median: Column) -> Column:
    return when(is_above_median, "high").when(~is_above_median, "low")
