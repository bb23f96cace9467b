"""Reconstruct the claims table at any point in time from a base table and its change log.

The table is a multiset: an insert increments a row's count, a delete decrements it, and an update
is a delete plus an insert. Negative counts are clamped to zero. The log's storage order does not
matter. Only the log and the base rows that may match a delete are shuffled.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, when, zeroifnull

from claimlake.defaults import RETENTION
from claimlake.errors import OutsideRetentionError
from claimlake.functions.calendar import timestamp_ntz_literal
from claimlake.operators.key_sets import KeySet
from claimlake.operators.lineage import checkpoint
from claimlake.operators.shaping import repeat_rows
from claimlake.operators.sieve import split_by_bloom_filter
from claimlake.schemas import RAW_CLAIMS
from claimlake.sources.tables import open_tables

INSERT, DELETE = "INSERT", "DELETE"
BEFORE_LOG = datetime.min
END_OF_LOG = datetime.max
COPIES = "copies"

_IN_BASE = "_in_base"


def is_action(action: str) -> Column:
    """Check whether `change_action` exactly matches `action`."""
    return col("change_action") == action


def change_sign() -> Column:
    """Return a change's row count delta: 1 for inserts, -1 for deletes, 0 for unknown actions."""
    return expr(
        f"CASE change_action WHEN '{INSERT}' THEN 1 WHEN '{DELETE}' THEN -1 ELSE 0 END"
    )


def committed_by(as_of: datetime) -> Column:
    """Check whether a change was committed at or before `as_of`."""
    return col("committed_at") <= timestamp_ntz_literal(as_of)


def validate_within_retention(
    as_of: datetime, now: datetime, retention: timedelta = RETENTION
) -> None:
    """Raise `OutsideRetentionError` if `as_of` is in the future or before the retention window."""
    if not now - retention <= as_of <= now:
        raise OutsideRetentionError(
            f"{as_of} is not within the {retention.days} days up to {now}"
        )


@dataclass(frozen=True)
class ClaimHistory:
    """A `base` snapshot of the raw claims and a log of subsequent `changes`.

    If `is_applied` is set, the base already includes the changes, and earlier versions are
    reconstructed by reverting them.
    """

    base: DataFrame
    changes: DataFrame
    is_applied: bool = False
    _saved: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "ClaimHistory":
        """The history in the warehouse or table folder at `path`."""
        tables = open_tables(spark, path)
        return cls(tables.read("raw_claims"), tables.read("claim_changes"))

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Return the changes committed between `start` (exclusive) and `end` (inclusive)."""
        return self.changes.filter(committed_by(end) & ~committed_by(start))

    def of_years(self, years: Collection[int]) -> "ClaimHistory":
        """Filter the history to the given release years."""
        in_years = col("data_year").isin(list(years))
        return replace(
            self, base=self.base.filter(in_years), changes=self.changes.filter(in_years)
        )

    def of_keys(self, keys: KeySet) -> "ClaimHistory":
        """Filter the history to rows that match one of `keys` on all key columns."""
        base = keys.matching(self.base)
        changes = keys.matching(self.changes)
        return replace(self, base=checkpoint(base), changes=changes)

    def at(self, as_of: datetime) -> DataFrame:
        """Return the full table as of a timestamp, including duplicate rows."""
        unchanged, deltas = self._split({COPIES: as_of})
        row_counts = deltas.withColumn(COPIES, col(_IN_BASE) + col(COPIES)).drop(
            _IN_BASE
        )
        return unchanged.unionByName(repeat_rows(row_counts, COPIES))

    def gains_at(self, **timestamps: datetime) -> DataFrame:
        """Return distinct changed rows with count deltas from the base at each named timestamp."""
        _, deltas = self._split(timestamps)
        has_changed = " OR ".join(f"`{name}` != 0" for name in timestamps)
        return deltas.filter(has_changed).drop(_IN_BASE)

    def entries_at(self, **timestamps: datetime) -> DataFrame:
        """Return rows with signed counts that sum to the table's state at each named timestamp.

        Prefer this for aggregations, since it covers multiple versions in a single pass.
        """
        base = self.base.withColumns({name: lit(1) for name in timestamps})
        return base.unionByName(self.gains_at(**timestamps))

    def _split(self, timestamps: Mapping[str, datetime]) -> tuple[DataFrame, DataFrame]:
        """Return base rows unaffected by deletes, and per-timestamp count deltas for the rest.

        The deltas are checkpointed and cached for reuse by a version's read, count and profile.
        """
        cache_key = tuple(timestamps.items())
        if cache_key not in self._saved:
            log = self.changes.withColumns(
                {c: self._effect(ts) for c, ts in timestamps.items()}
            )
            removals = log.filter(" OR ".join(f"`{name}` < 0" for name in timestamps))
            candidates, unchanged = split_by_bloom_filter(
                self.base, removals, RAW_CLAIMS.names
            )
            entries = candidates.withColumn(_IN_BASE, lit(True)).unionByName(
                log.dropna(how="all", subset=list(timestamps)), allowMissingColumns=True
            )
            # Clamp each delta so that a row's count cannot drop below zero.
            base_count = count(_IN_BASE)
            aggs = (
                greatest(zeroifnull(F.sum(c)), -base_count).alias(c) for c in timestamps
            )
            deltas = entries.groupBy(*RAW_CLAIMS.names).agg(
                base_count.alias(_IN_BASE), *aggs
            )
            self._saved[cache_key] = unchanged, checkpoint(deltas)
        return self._saved[cache_key]

    def _effect(self, as_of: datetime) -> Column:
        """Return a change's count delta from the base to `as_of`, or null if it does not apply."""
        if self.is_applied:
            return when(~committed_by(as_of), -change_sign())
        return when(committed_by(as_of), change_sign())
