"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, signum, when

from claimlake.operators.joins import lookup_join, materialize_for_join

# Each band has a relative width of about 0.25%; all 38-digit decimals fit in 70,000 bands.
BANDS_PER_DOUBLING = 256


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, frequency: Column | int = 1
) -> DataFrame:
    """Compute `row_count`, non-null `value_count` and the exact decimal `median` per group.

    Spark's built-in `median` holds all of a group's values in one task's memory. Here the first
    pass builds a histogram of narrow bands to locate the two middle positions. The second pass
    shuffles and sorts only the distinct values in those bands. `frequency` is the number of
    occurrences each row represents. Checkpoint `df` first if it is expensive to compute.
    """
    band_keys = [*keys, "_band"]
    helper_cols = {"_band": _band_index(col(value_col)), "_copies": lit(frequency)}
    banded = df.withColumns(helper_cols).select(*keys, value_col, *helper_cols)
    median_bands = materialize_for_join(_find_median_bands(banded, keys))
    running_count = F.sum("_copies").over(
        Window.partitionBy(*band_keys).orderBy(value_col)
    )
    lower, upper = (
        F.min(when(col("_reached") >= col(position), col(value_col)))
        for position in ("_lower", "_upper")
    )
    return (
        lookup_join(banded, median_bands, band_keys, "inner", match_nulls=True)
        .groupBy(*median_bands.columns, value_col)
        .agg(F.sum("_copies").alias("_copies"))
        .repartition(*keys)
        .withColumn("_reached", col("_before") + running_count)
        .groupBy(*keys, "row_count", "value_count")
        .agg(((lower + upper) / 2).alias("median"))
    )


def _band_index(value: Column) -> Column:
    """Return a log-scale band index that is non-decreasing in `value`, or null for null input."""
    as_double = value.cast("double")
    return floor(signum(as_double) * log2(F.abs(as_double) + 1) * BANDS_PER_DOUBLING)


def _find_median_bands(banded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each group's one or two median bands, or its null band if all values are null."""
    group_window = Window.partitionBy(*keys)
    non_null_count = when(col("_band").isNotNull(), col("_size")).otherwise(0)
    running_count = F.sum(non_null_count).over(group_window.orderBy("_band"))
    return (
        banded.groupBy(*keys, "_band")
        .agg(F.sum("_copies").alias("_size"))
        .select(
            *keys,
            "_band",
            F.sum("_size").over(group_window).alias("row_count"),
            F.sum(non_null_count).over(group_window).alias("value_count"),
            (running_count - non_null_count).alias("_before"),
            running_count.alias("_through"),
        )
        .selectExpr(
            "*", "(value_count + 1) div 2 AS _lower", "value_count div 2 + 1 AS _upper"
        )
        .filter("_before < _upper AND _through >= _lower")
        .drop("_through")
    )
