"""Per-procedure cost benchmarks that are robust to outliers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimlake.operators.trimming import trim_outliers

CENTS_PER_DOLLAR = 100


def compute_cost_benchmarks(staged_claims_df: DataFrame, sigmas: int = 3) -> DataFrame:
    """Compute the mean and stddev of standardized amounts per code after iterative trimming."""
    cents_df = staged_claims_df.select(
        col("hcpcs_code").alias("key"),
        (col("avg_medicare_standardized_amount") * CENTS_PER_DOLLAR)
        .cast("bigint")
        .alias("value"),
    )
    return trim_outliers(cents_df, sigmas).select(
        col("key").alias("hcpcs_code"),
        "input_values",
        "kept_values",
        col("trims").cast("int").alias("trim_rounds"),
        (col("mean") / CENTS_PER_DOLLAR).alias("benchmark_mean"),
        (col("stddev") / CENTS_PER_DOLLAR).alias("benchmark_stddev"),
    )
