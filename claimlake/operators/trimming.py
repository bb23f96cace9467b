"""Iterative outlier trimming (sigma clipping) for groups of any size."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    try_multiply,
    when,
)

from claimlake.operators.joins import (
    broadcast_if_small,
    lookup_join,
    estimate_row_bytes,
)
from claimlake.operators.lineage import LoopState, checkpoint_with_metrics
from claimlake.operators.shaping import union_all

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def trim_outliers(df: DataFrame, sigmas: int) -> DataFrame:
    """Sigma-clip the integer `value` per `key` at `sigmas` standard deviations until convergence.

    Returns the `input_values` and `kept_values` counts, the number of iterations that removed a
    value (`trims`), and the `mean` and sample `stddev` of the remaining values. Each iteration
    aggregates the distinct values of the unconverged groups, joins the statistics back and
    filters, so no group is ever collected into a single task.
    """
    counts_df = (
        df.dropna(subset="value")
        .groupBy("key", "value")
        .agg(count("*").alias("copies"))
    )
    is_converged = _is_within_sigmas("least", sigmas) & _is_within_sigmas(
        "greatest", sigmas
    )
    is_inlier = _is_within_sigmas("value", sigmas)
    iteration_stats = []
    with LoopState(counts_df) as state:
        while True:
            stats_df = _sums(state.rows).withColumn("is_settled", is_converged)
            stats_df, metrics = checkpoint_with_metrics(
                stats_df,
                open_bytes=F.sum(
                    when(~col("is_settled"), estimate_row_bytes(stats_df))
                ),
            )
            iteration_stats.append(stats_df)
            if not metrics["open_bytes"]:
                break
            unconverged_df = broadcast_if_small(
                stats_df.filter("NOT is_settled"), metrics["open_bytes"]
            )
            joined_df = lookup_join(
                state.rows, unconverged_df, ["key"], "inner", match_nulls=True
            )
            state.advance(joined_df.filter(is_inlier).select(*counts_df.columns))
    variance = "try_divide(double(squares) - double(rest) * rest / size, size - 1)"
    return (
        union_all(iteration_stats)
        .groupBy("key")
        .agg(
            F.max("size").alias("input_values"),
            F.min("size").alias("kept_values"),
            expr("min_by(centre + rest / size, size)").alias("mean"),
            expr(f"min_by(sqrt({variance}), size)").alias("stddev"),
            count_if(~col("is_settled")).alias("trims"),
        )
    )


def _sums(counts_df: DataFrame) -> DataFrame:
    """Compute exact summary statistics for each group.

    The mean is `centre` + `rest` / `size`, and `squares` is the sum of squared deviations from
    `centre`.
    """
    value = col("value").cast(_INTEGER_DECIMAL_TYPE)
    return (
        counts_df.groupBy("key")
        .agg(
            F.sum("copies").alias("size"),
            F.sum(value * col("copies")).alias("total"),
            F.sum(value * value * col("copies")).alias("around_zero"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        .selectExpr("*", "total div size AS centre", "bigint(total % size) AS rest")
        .withColumn("squares", expr("around_zero - centre * (total + rest)"))
        .drop("total", "around_zero")
    )


def _is_within_sigmas(value_col: str, sigmas: int) -> Column:
    """Check whether `value_col` is within `sigmas` standard deviations of the group mean.

    Avoids division and square roots, so the comparison is exact unless a product exceeds 38
    digits, in which case it falls back to doubles.
    """

    def compare_as(data_type: str) -> Column:
        x, size, centre, remainder, sum_squares = (
            col(name).cast(data_type)
            for name in (value_col, "size", "centre", "rest", "squares")
        )
        scaled_deviation = size * (x - centre) - remainder
        scaled_variance = try_multiply(size, sum_squares) - remainder * remainder
        threshold = reduce(try_multiply, [scaled_variance, size, lit(sigmas**2)])
        return (
            reduce(try_multiply, [scaled_deviation, scaled_deviation, size - 1])
            <= threshold
        )

    return coalesce(compare_as(_INTEGER_DECIMAL_TYPE), compare_as("double"))
