"""Mergeable sketches for approximate distinct counts.

Theta sketches keep the smallest hashes of the values. Unlike Spark's HLL sketches, their estimate
depends only on the set of values, so it is unaffected by duplicates or row order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

# 2^13 hashes: counts are exact up to 8,192 and have a standard error of 1.1% above that.
LOG_SKETCH_SIZE = 13


def distinct_sketch(column: str) -> Column:
    """Aggregate a non-null column into a sketch, hashing first so empty strings are counted."""
    return theta_sketch_agg(xxhash64(column), LOG_SKETCH_SIZE)


def merge_sketches(sketch_col: str) -> Column:
    """Aggregate a column of sketches into their union."""
    return theta_union_agg(sketch_col, LOG_SKETCH_SIZE)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the number of distinct values from a sketch."""
    return theta_sketch_estimate(sketch)
