"""Merge the claims change log into a staging table.

The result is equivalent to applying the changes sequentially in log order: an update overwrites
every row with its key, a plain insert on an existing key is a no-op, a delete removes every row
with its key, and an insert or update on a missing key adds one row. Instead of replaying each
key's changes, two aggregations find the delete and the insert that determine its final state.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from claimlake.errors import CorruptInputError
from claimlake.functions.calendar import timestamp_ntz_literal
from claimlake.history.log import DELETE, INSERT, is_action
from claimlake.operators.joins import lookup_join, materialize_for_join
from claimlake.operators.shaping import union_all
from claimlake.schemas import BIGINT, TIMESTAMP_NTZ, RAW_CLAIMS, column
from claimlake.sources.layout import Definition
from claimlake.sources.stored import StoredTable

# The streaming target starts empty; the batch merge target is seeded from the raw claims.
STAGING_TABLE = "stg_claims_incremental"
MERGED_TABLE = "stg_claims_merged"

RAW_TO_STAGING_COLUMNS = {
    "rndrng_npi": "provider_npi",
    "hcpcs_cd": "hcpcs_code",
    "place_of_srvc": "place_of_service",
    "data_year": "data_year",
    "tot_benes": "beneficiary_count",
    "tot_srvcs": "total_services",
    "tot_bene_day_srvcs": "beneficiary_day_svcs",
    "avg_sbmtd_chrg": "avg_submitted_charge",
    "avg_mdcr_alowd_amt": "avg_medicare_allowed",
    "avg_mdcr_pymt_amt": "avg_medicare_payment",
    "avg_mdcr_stdzd_amt": "avg_medicare_stdz",
    "load_date": "load_date",
}
CLAIM_COLUMNS = list(RAW_TO_STAGING_COLUMNS.values())
KEY, VALUES = CLAIM_COLUMNS[:4], CLAIM_COLUMNS[4:]

STAGING_DEFINITION = Definition(
    StructType(
        [
            *(
                column(
                    name,
                    RAW_CLAIMS[raw_name].dataType,
                    RAW_CLAIMS[raw_name].metadata["comment"],
                )
                for raw_name, name in RAW_TO_STAGING_COLUMNS.items()
            ),
            column(
                "stream_processed_at", TIMESTAMP_NTZ, "When a merge last wrote the row"
            ),
            column("change_id", BIGINT, "The change that last wrote the row"),
        ]
    ),
    "Claims kept current from their change log",
    part_by="data_year",
    bucket_by="provider_npi, hcpcs_code",
)

# Progress markers of a staging table: the last merged change, the high-water mark of backlog
# merges, and the changes bootstrapped from the raw claims rather than merged.
LAST_CHANGE = "last_change_id"
BACKLOG = "backlog"
TAKEN_OVER = "taken_over"


class LogExtent(NamedTuple):
    """A log's high-water mark and the change count up to it, used to detect late arrivals."""

    last_change_id: int
    changes: int

    @classmethod
    def of(cls, log: DataFrame) -> "LogExtent | None":
        """Return the extent of a log, or None if it is empty."""
        extent = cls(*log.agg(F.max("change_id"), count("*")).first())
        return extent if extent.changes else None

    @classmethod
    def marked(cls, table: StoredTable, marker_key: str) -> "LogExtent | None":
        """Return the extent stored in the given progress marker of a table, if any."""
        values = table.snapshot().marks.get(marker_key)
        return values and cls(*values)

    def follows(self) -> Column:
        """Return a predicate matching changes above the high-water mark."""
        return col("change_id") > self.last_change_id

    def has_late_changes(self, log: DataFrame) -> bool:
        """Return whether changes within this extent have arrived since it was recorded."""
        return log.filter(~self.follows()).count() > self.changes


def get_bootstrap_marks(log: DataFrame) -> dict:
    """Return progress markers for a table that reflects all of `log` without having merged it."""
    if (extent := LogExtent.of(log)) is None:
        return {}
    return {LAST_CHANGE: extent.last_change_id, BACKLOG: extent, TAKEN_OVER: extent}


def seed_staging(table: StoredTable, raw_claims: DataFrame, **marks) -> None:
    """Initialize the staging table with all raw claims if it does not exist."""
    if not table.exists():
        table.replace(
            raw_claims.withColumnsRenamed(RAW_TO_STAGING_COLUMNS),
            STAGING_DEFINITION,
            **marks,
        )


def get_effective_changes(log: DataFrame) -> DataFrame:
    """Filter out update before-images and unknown actions, and apply staging column names."""
    is_effective = is_action(INSERT) | (is_action(DELETE) & ~col("is_update"))
    return log.filter(is_effective).withColumnsRenamed(RAW_TO_STAGING_COLUMNS)


def compute_net_changes(changes_df: DataFrame) -> DataFrame:
    """Reduce the changes to one row per key, with a `was_deleted` flag and a `winner` struct.

    Among the changes after the last delete, `winner` is the latest update or, if there is none,
    the earliest plain insert.
    """
    change_id = col("change_id")
    is_update = col("is_update")
    deletes_df = (
        changes_df.filter(is_action(DELETE))
        .groupBy(*KEY)
        .agg(F.max(change_id).alias("deleted"))
    )
    is_candidate = is_action(INSERT) & coalesce(change_id > col("deleted"), lit(True))
    priority = struct(
        is_update, when(is_update, change_id).otherwise(bitwise_not(change_id))
    )
    winning_change = max_by(
        struct(is_update, change_id, *VALUES), when(is_candidate, priority)
    )
    return (
        lookup_join(changes_df, deletes_df, KEY, match_nulls=True)
        .groupBy(*KEY)
        .agg(
            F.max("deleted").isNotNull().alias("was_deleted"),
            winning_change.alias("winner"),
        )
    )


def apply_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    now: datetime,
    null_safe_keys: bool = False,
) -> DataFrame:
    """Return the staging rows after applying the output of `get_effective_changes`.

    Unless `null_safe_keys` is set, a key containing a null never matches, so its inserts are
    always appended.
    """
    can_match = lit(True) if null_safe_keys else _has_non_null_key()
    net_df = materialize_for_join(
        compute_net_changes(changes_df.filter(can_match)).select(
            *KEY, *_net_change_columns()
        )
    )
    joined_df = lookup_join(target_df, net_df, KEY, match_nulls=True)
    was_deleted = col("was_deleted")
    processed_at = timestamp_ntz_literal(now)

    # A late-arriving plain insert also overwrites the row from an insert logged after it.
    should_overwrite = col("new_is_update") | (col("new_change_id") < col("change_id"))
    assignments = {name: col(f"new_{name}") for name in [*VALUES, "change_id"]}
    assignments["stream_processed_at"] = processed_at
    retained_df = joined_df.filter(~was_deleted.eqNullSafe(True)).select(
        *KEY,
        *(
            when(should_overwrite, expr).otherwise(col(name)).alias(name)
            for name, expr in assignments.items()
        ),
    )
    existing_keys_df = joined_df.filter(~was_deleted).select(*KEY).distinct()
    inserts_df = lookup_join(
        net_df.dropna(subset="new_change_id"),
        existing_keys_df,
        KEY,
        "left_anti",
        match_nulls=True,
    )
    null_key_inserts_df = changes_df.filter(~can_match & is_action(INSERT))
    return union_all(
        [
            retained_df,
            inserts_df.select(
                *KEY, *(expr.alias(name) for name, expr in assignments.items())
            ),
            null_key_inserts_df.select(
                *CLAIM_COLUMNS, "change_id", processed_at.alias("stream_processed_at")
            ),
        ]
    )


def merge_changes(
    table: StoredTable,
    batch_df: DataFrame,
    log: DataFrame,
    now: datetime,
    null_safe_keys: bool = False,
    **marks,
) -> None:
    """Merge a batch of changes in one commit, reading and rewriting only the affected partitions.

    If the batch contains out-of-order changes, the later changes for the same keys are replayed
    from `log`, so the result does not depend on arrival order.
    """
    changes_df = get_effective_changes(batch_df)
    base_version = table.latest()
    if bootstrap_extent := LogExtent.marked(table, TAKEN_OVER):
        if not changes_df.filter(
            ~bootstrap_extent.follows()
        ).isEmpty() and bootstrap_extent.has_late_changes(log):
            raise CorruptInputError(
                f"Changes came too late for the last resync of {table.path}; redo it"
            )
        changes_df = changes_df.filter(bootstrap_extent.follows())
    min_change_id, max_change_id, partitions = changes_df.agg(
        F.min("change_id"),
        F.max("change_id"),
        collect_set(table.snapshot().definition.part()),
    ).first()
    if not partitions:
        return
    last_applied_id = table.snapshot().marks.get(LAST_CHANGE)
    if last_applied_id is not None and min_change_id < last_applied_id:
        replay_df = get_effective_changes(log).filter(
            col("change_id").between(min_change_id, last_applied_id)
        )
        keys_df = changes_df.select(*KEY).distinct()
        changes_df = changes_df.unionByName(
            lookup_join(replay_df, keys_df, KEY, "left_semi", null_safe_keys)
        )
        max_change_id = max(max_change_id, last_applied_id)
    merged_df = apply_changes(
        table.read(parts=partitions), changes_df, now, null_safe_keys
    )
    table.replace_parts(
        merged_df, partitions, base_version, **marks, **{LAST_CHANGE: max_change_id}
    )


def merge_backlog(
    table: StoredTable, log: DataFrame, now: datetime, null_safe_keys: bool = False
) -> None:
    """Merge all unprocessed changes in the log as a single batch.

    If late changes have arrived below the high-water mark, the whole log is replayed. Replay is
    idempotent except for null-key inserts that never match, so those already stored are excluded.
    """
    backlog_df = log
    merged_extent = LogExtent.marked(table, BACKLOG)
    if merged_extent and not merged_extent.has_late_changes(log):
        backlog_df = log.filter(merged_extent.follows())
    elif LAST_CHANGE in table.snapshot().marks and not null_safe_keys:
        null_key_change_ids_df = (
            table.read().filter(~_has_non_null_key()).select("change_id")
        )
        backlog_df = lookup_join(
            log, null_key_change_ids_df, ["change_id"], "left_anti"
        )
    merge_changes(
        table, backlog_df, log, now, null_safe_keys, **{BACKLOG: LogExtent.of(log)}
    )


def _has_non_null_key() -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in KEY))


def _net_change_columns() -> list[Column]:
    winner_cols = [
        col(f"winner.{name}").alias(f"new_{name}")
        for name in ["is_update", "change_id", *VALUES]
    ]
    return [col("was_deleted"), *winner_cols]
