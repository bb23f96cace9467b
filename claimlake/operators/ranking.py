"""Top-N, ranking and running totals that avoid sorting a whole table in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from claimlake.operators.joins import lookup_join
from claimlake.operators.lineage import checkpoint

SortOrder = Sequence[Column | str]


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the top `limit` rows per key, with the row number in `rank_col`.

    For limits up to 1,000, Spark applies the limit before the shuffle, so a hot key shuffles at
    most `limit` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order. Null keys compare as equal."""
    return top_n_per_key(rows, keys, order_by, 1, "_position").drop("_position")


def top_n(rows: DataFrame, order_by: SortOrder, limit: int, rank_col: str) -> DataFrame:
    """Return the top `limit` rows overall, with the row number prepended as `rank_col`."""
    return number_rows_single_partition(
        rows.orderBy(*order_by).limit(limit), order_by, rank_col
    )


def number_rows_single_partition(
    rows: DataFrame, order_by: SortOrder, rank_col: str
) -> DataFrame:
    """Add row numbers using a single partition.

    Only suitable for small inputs, such as one row per state. Otherwise use `number_rows`.
    """
    return rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def number_rows(rows: DataFrame, order_by: SortOrder, rank_col: str) -> DataFrame:
    """Add 1-based row numbers to a DataFrame of any size.

    Works like `add_running_totals`, but numbers each range partition as it is sorted, so the rows
    are shuffled only once.
    """
    partitioned_df = checkpoint(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    stats_df = partitioned_df.groupBy("_range").agg(
        count("*").alias("rows"), F.min("_serial").alias("low")
    )
    offset = exclusive_prefix_sum("rows", ["_range"]) + 1 - col("low")
    return (
        partitioned_df.join(
            broadcast(stats_df.select("_range", offset.alias("_shift"))), "_range"
        )
        .withColumn(rank_col, col("_serial") + col("_shift"))
        .drop("_range", "_serial", "_shift")
    )


def rank_descending(rows: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Rank a DataFrame of any size by `value_col` descending, nulls last. Ties share a rank."""
    counts_df = rows.groupBy(value_col).agg(count("*").alias("_ties"))
    cumulative_df = add_running_totals(
        counts_df, [desc_nulls_last(value_col)], _reached=col("_ties")
    )
    ranks_df = cumulative_df.select(
        value_col, (col("_reached") - col("_ties") + 1).alias(rank_col)
    )
    return lookup_join(rows, ranks_df, [value_col], match_nulls=True)


def add_running_totals(
    rows: DataFrame, order_by: SortOrder, **measures: Column
) -> DataFrame:
    """Add a running total for each measure, including the current row.

    Range partitions are summed in parallel, then offset by the totals of the preceding partitions.
    Range boundaries are sampled, so a checkpoint keeps the partition assignment stable.
    """
    partitioned_df = checkpoint(
        rows.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    offsets_df = broadcast(
        compute_block_offsets(partitioned_df, ["_range"], **measures)
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: col(name) + F.sum(measure).over(window)
        for name, measure in measures.items()
    }
    return partitioned_df.join(offsets_df, "_range").withColumns(totals).drop("_range")


def compute_block_offsets(
    rows: DataFrame, block: Sequence[str], **measures: Column
) -> DataFrame:
    """Return one row per block, with each measure summed over all preceding blocks."""
    sums = (F.sum(measure).alias(name) for name, measure in measures.items())
    offsets = {name: exclusive_prefix_sum(name, block) for name in measures}
    return rows.groupBy(*block).agg(*sums).withColumns(offsets)


def exclusive_prefix_sum(
    value_col: str, order_by: SortOrder, within: Sequence[str] = ()
) -> Column:
    """Sum `value_col` over all preceding rows. Intended for inputs with one row per block."""
    window = (
        Window.partitionBy(*within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(value_col).over(window))
