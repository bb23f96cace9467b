"""Hierarchical shrinkage: each group's mean is shrunk toward the mean of its parent group."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    grouping_id,
    lit,
    rint,
    when,
    zeroifnull,
)

from claimlake.operators.joins import (
    broadcast_if_small,
    lookup_join,
    estimate_row_bytes,
)
from claimlake.operators.lineage import checkpoint_with_metrics

_FIXED_POINT_SCALE = 100_000


def stable_sum(value: Column) -> Column:
    """Sum small doubles in five-decimal fixed point, so the result is independent of row order."""
    return F.sum(rint(value * _FIXED_POINT_SCALE).cast("bigint")) / _FIXED_POINT_SCALE


class HierarchicalMeans:
    """Shrinkage estimator fitted on rows with `total` and `weight` columns.

    `levels` maps each grouping column, from coarsest to finest, to the prior weight given to its
    parent's mean. Small groups stay close to the parent mean, and unseen groups fall back to it.
    """

    def __init__(self, train_df: DataFrame, levels: Mapping[str, float]):
        self._levels = levels
        depth = len(levels) - bit_count(grouping_id())
        sums_df = train_df.rollup(*levels).agg(
            depth.alias("_depth"),
            stable_sum(col("total")).alias("_total"),
            F.sum("weight").alias("_weight"),
        )
        level_bytes = {
            level: F.sum(when(col("_depth") == n, estimate_row_bytes(sums_df)))
            for n, level in enumerate(levels, start=1)
        }
        global_mean = F.max(when(col("_depth") == 0, col("_total") / col("_weight")))
        self._sums, self._found = checkpoint_with_metrics(
            sums_df, overall=global_mean, **level_bytes
        )

    def estimate(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's estimated mean as `output_col`, or 0 if there was no training data."""
        df = df.withColumn(output_col, lit(self._found["overall"] or 0.0))
        keys = []
        for level, prior_weight in self._levels.items():
            keys.append(level)
            sums_df = self._sums.filter(col("_depth") == len(keys)).select(
                *keys, "_total", "_weight"
            )
            lookup_df = broadcast_if_small(sums_df, self._found[level])
            total = zeroifnull("_total")
            weight = zeroifnull("_weight")
            mean = (total + prior_weight * col(output_col)) / (weight + prior_weight)
            df = lookup_join(df, lookup_df, keys, match_nulls=True)
            df = df.withColumn(output_col, mean).drop("_total", "_weight")
        return df
