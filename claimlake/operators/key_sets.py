"""Exact key membership tests on large tables with minimal shuffling."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from claimlake.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    lookup_join,
    estimate_row_bytes,
)
from claimlake.operators.lineage import checkpoint_with_metrics
from claimlake.operators.sieve import split_by_bloom_filter

_MEMBERSHIP_COLUMN = "_listed"


@dataclass(frozen=True)
class KeySet:
    """A set of distinct `keys`, matched to rows by column name with null-safe equality.

    Small key sets are broadcast. For larger ones only a Bloom filter is broadcast, and only the
    rows that pass it are shuffled for the join.
    """

    keys: DataFrame
    measured_bytes: int | None

    @classmethod
    def of(cls, keys: DataFrame) -> "KeySet":
        """Deduplicate and checkpoint `keys`, recording their estimated size."""
        checkpointed, metrics = checkpoint_with_metrics(
            keys.distinct(), bytes=F.sum(estimate_row_bytes(keys))
        )
        return cls(checkpointed, metrics["bytes"])

    def named(self, *columns: str) -> "KeySet":
        """Return a copy with the key columns renamed."""
        return replace(self, keys=self.keys.toDF(*columns))

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean `flag_col` indicating whether each row's key is in the set."""
        key_cols = self.keys.columns
        unmatched = df.limit(0)
        if not fits_broadcast(self.measured_bytes):
            df, unmatched = split_by_bloom_filter(df, self.keys, key_cols)
        # The optimiser would push a semi or anti join below the filter and shuffle every row.
        lookup = broadcast_if_small(
            self.keys.withColumn(flag_col, lit(True)), self.measured_bytes
        )
        return (
            lookup_join(df, lookup, key_cols, match_nulls=True)
            .withColumn(flag_col, col(flag_col).isNotNull())
            .unionByName(unmatched.withColumn(flag_col, lit(False)))
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return (
            self.mark(df, _MEMBERSHIP_COLUMN)
            .filter(col(_MEMBERSHIP_COLUMN))
            .drop(_MEMBERSHIP_COLUMN)
        )

    def not_matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return (
            self.mark(df, _MEMBERSHIP_COLUMN)
            .filter(~col(_MEMBERSHIP_COLUMN))
            .drop(_MEMBERSHIP_COLUMN)
        )
