"""Reload one release year and log the changes for downstream change streams.

A table and its change log cannot be updated atomically, so reloads use an outbox: the change batch
is written to the outbox, the table commit records its location, and only then is it moved into the
log. Every load first completes any pending move, so a rerun after a failure at any point logs each
change exactly once.
"""

import uuid
from datetime import datetime
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    sha1,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from claimlake.errors import MissingInputError
from claimlake.functions.calendar import timestamp_ntz_literal
from claimlake.history.audits import deltas_to_change_feed, reconcile
from claimlake.history.log import COPIES
from claimlake.ingest.raw_tables import RAW_TABLE_DEFINITIONS
from claimlake.ingest.release import Release, extract_raw_table_rows
from claimlake.operators.lineage import checkpoint_with_metrics, staged
from claimlake.operators.ranking import number_rows
from claimlake.operators.shaping import repeat_rows, union_all
from claimlake.operators.sieve import split_by_bloom_filter
from claimlake.schemas import CLAIM_CHANGES, RAW_CLAIMS, RAW_KEYS, RAW_PROVIDERS
from claimlake.session import map_concurrently
from claimlake.sources.files import Folder
from claimlake.sources.layout import COMPRESSION
from claimlake.sources.tables import Feed, LoadLog
from claimlake.sources.warehouse import RAW, Warehouse

_PENDING_DELIVERY = "waiting_delivery"


def get_claim_log(warehouse: Warehouse) -> LoadLog:
    """Return the log of raw claim changes made by reloads, in the `claim_changes` schema."""
    return LoadLog(
        warehouse.spark, f"{warehouse.root}/logs/claim_changes", CLAIM_CHANGES
    )


def get_change_log(warehouse: Warehouse, path: str | None) -> Feed:
    """The claims change log at `path`, which by default is the warehouse's own `claim_log`."""
    default_log = get_claim_log(warehouse)
    spark = warehouse.spark
    is_default = (
        path is None or Folder(spark, path).path == Folder(spark, default_log.path).path
    )
    return default_log if is_default else Feed(spark, path, CLAIM_CHANGES)


def get_provider_log(warehouse: Warehouse) -> LoadLog:
    """Return the log of providers whose state a reload changed, added or removed in any year."""
    schema = StructType([RAW_PROVIDERS["rndrng_npi"]])
    return LoadLog(warehouse.spark, f"{warehouse.root}/logs/provider_changes", schema)


def reload_year(
    warehouse: Warehouse,
    release: Release,
    year: int,
    now: datetime,
    claims_only: bool = False,
) -> int:
    """Replace one year of the raw tables by its release; returns the claim changes logged.

    Claim rows that the release repeats keep their load date and are not logged, so loading the
    same release again logs nothing. A release without records fails before anything is touched.
    """
    with staged(release.of_year(year).typed(now.date())) as (typed_df, metrics):
        if not metrics["rows"]:
            raise MissingInputError(
                f"The release holds no data records of {year}; nothing was changed"
            )
        steps = [
            lambda: _reload_claims(warehouse, typed_df, year, now),
            lambda: _reload_providers(warehouse, typed_df, year),
            lambda: _reload_procedures(warehouse, typed_df, year),
        ]
        change_count, *_ = map_concurrently(
            warehouse.spark, call, steps[:1] if claims_only else steps
        )
    return change_count


class _LoggedTable:
    """A raw table and its change log. Construction syncs them by publishing any pending batch."""

    def __init__(self, warehouse: Warehouse, name: str, log: LoadLog):
        self.table = warehouse.table(RAW, name)
        self.log = log
        self.table.create(RAW_TABLE_DEFINITIONS[name])
        self._deliver()

    def replace_year(
        self, df: DataFrame, year: int, changes_df: DataFrame | None
    ) -> None:
        """Overwrite the partition for `year` and log `changes_df`, if provided."""
        batch_id = uuid.uuid4().hex
        if changes_df is not None:
            batch_df = changes_df.to(self.log.schema)
            batch_df.write.parquet(
                self._waiting(batch_id).path, compression=COMPRESSION
            )
        self.table.replace_parts(df, [year], **{_PENDING_DELIVERY: batch_id})
        self._deliver()

    def _deliver(self) -> None:
        batch_id = self.table.snapshot().marks.get(_PENDING_DELIVERY)
        if batch_id and self._waiting(batch_id).exists():
            self._waiting(batch_id).move_to(f"{self.log.existing_path()}/{batch_id}")

    def _waiting(self, name: str) -> Folder:
        return Folder(self.table.spark, f"{self.table.path}/outbox/{name}")


def _reload_claims(
    warehouse: Warehouse, typed_df: DataFrame, year: int, now: datetime
) -> int:
    claims = _LoggedTable(warehouse, "raw_claims", get_claim_log(warehouse))
    deltas_df, metrics = checkpoint_with_metrics(
        _diff_claims(
            claims.table.read(parts=[year]),
            extract_raw_table_rows(typed_df, "raw_claims"),
        ),
        changes=F.sum(F.abs(COPIES)),
    )
    if metrics["changes"]:
        reloaded_df = repeat_rows(
            deltas_df.withColumn(COPIES, col("held") + col(COPIES)), COPIES
        )
        claims.replace_year(
            reloaded_df,
            year,
            _build_log_statement(
                deltas_to_change_feed(deltas_df), claims.log.read(), now
            ),
        )
    return metrics["changes"]


def _diff_claims(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff claim snapshots; Bloom filter misses skip the shuffle and yield one delta per row."""
    compare_cols = [name for name in RAW_CLAIMS.names if name != "load_date"]
    old_df, deleted_df = split_by_bloom_filter(old_df, new_df, compare_cols)
    new_df, inserted_df = split_by_bloom_filter(new_df, old_df, compare_cols)
    return union_all(
        [
            reconcile(old_df, new_df),
            deleted_df.withColumns({"held": lit(1), COPIES: lit(-1)}),
            inserted_df.withColumns({"held": lit(0), COPIES: lit(1)}),
        ]
    )


def _build_log_statement(
    changes_df: DataFrame, log_df: DataFrame, now: datetime
) -> DataFrame:
    """Build the log's next statement, with deletes first and one `row_id` per update pair."""
    max_id_exprs = (zeroifnull(F.max(name)) for name in ("change_id", "statement_id"))
    last_change_id, last_statement_id = log_df.agg(*max_id_exprs).first()
    numbered_df = number_rows(
        changes_df, ["change_action", *RAW_CLAIMS.names], "change_id"
    ).withColumns(
        {
            "change_id": col("change_id") + last_change_id,
            "statement_id": lit(last_statement_id + 1),
            "committed_at": timestamp_ntz_literal(now),
        }
    )
    update_key = to_json(struct("statement_id", *RAW_KEYS["raw_claims"]))
    row_key = when(col("is_update"), update_key).otherwise(
        col("change_id").cast("string")
    )
    return numbered_df.withColumn("row_id", sha1(row_key))


def _reload_providers(warehouse: Warehouse, typed_df: DataFrame, year: int) -> None:
    providers = _LoggedTable(warehouse, "raw_providers", get_provider_log(warehouse))
    incoming_df = extract_raw_table_rows(typed_df, "raw_providers")
    latest_state = max_by("rndrng_prvdr_state_abrvtn", "load_date").alias("state")
    before_df, after_df = (
        df.groupBy("rndrng_npi").agg(latest_state)
        for df in (providers.table.read(parts=[year]), incoming_df)
    )
    symmetric_diff_df = (
        before_df.union(after_df)
        .groupBy("rndrng_npi", "state")
        .count()
        .filter("count = 1")
    )
    changed_df, metrics = checkpoint_with_metrics(
        symmetric_diff_df.select("rndrng_npi").distinct()
    )
    providers.replace_year(incoming_df, year, changed_df if metrics["rows"] else None)


def _reload_procedures(warehouse: Warehouse, typed_df: DataFrame, year: int) -> None:
    procedures = warehouse.table(RAW, "raw_procedures")
    procedures.create(RAW_TABLE_DEFINITIONS["raw_procedures"])
    procedures.replace_parts(extract_raw_table_rows(typed_df, "raw_procedures"), [year])
