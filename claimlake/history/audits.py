"""Audits for diagnosing a bad load: per-statement metrics and diffs between claims versions."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnull,
    least,
    lit,
    when,
    zeroifnull,
)

from claimlake.errors import MissingInputError
from claimlake.functions.numbers import claim_payment, in_millions
from claimlake.history.log import (
    COPIES,
    DELETE,
    INSERT,
    ClaimHistory,
    change_sign,
    is_action,
)
from claimlake.operators.key_sets import KeySet
from claimlake.operators.lineage import checkpoint
from claimlake.operators.ranking import add_running_totals
from claimlake.operators.shaping import repeat_rows
from claimlake.schemas import RAW_CLAIMS, RAW_KEYS

# Key columns that identify a claim across versions, regardless of its amounts.
CLAIM_IDENTITY_COLUMNS = ["rndrng_npi", "hcpcs_cd", "data_year", "load_date"]


def net_row_count(count_col: str) -> Column:
    """Return a version's row count by summing the signed counts in `count_col`."""
    return zeroifnull(F.sum(count_col))


def net_payment(count_col: str) -> Column:
    """Return a version's exact total payment, or null if no remaining row has a payment."""
    payment = claim_payment()
    rows_with_payment = F.sum(when(payment.isNotNull(), col(count_col)))
    return when(
        rows_with_payment > 0, F.sum(payment * col(count_col).cast("decimal(12,0)"))
    )


def profile_version(entries: DataFrame) -> DataFrame:
    """Return one row with a version's `row_count`, `total_payment` and `latest_load_date`."""
    load_totals = entries.groupBy("load_date").agg(
        net_row_count(COPIES).alias("rows"), net_payment(COPIES).alias("payment")
    )
    return load_totals.filter(col("rows") > 0).agg(
        net_row_count("rows").alias("row_count"),
        F.sum("payment").alias("total_payment"),
        F.max("load_date").alias("latest_load_date"),
    )


def get_statement_history(history: ClaimHistory) -> DataFrame:
    """Return each statement's version number, change metrics and resulting table row count."""
    is_update = col("is_update")
    metrics = {
        "rows_inserted": count_if(is_action(INSERT) & ~is_update),
        "rows_updated": count_if(is_action(INSERT) & is_update),
        "rows_deleted": count_if(is_action(DELETE) & ~is_update),
        "payment_change": coalesce(F.sum(change_sign() * claim_payment()), lit(0)),
    }
    statements = history.changes.groupBy("statement_id").agg(
        F.min("committed_at").alias("committed_at"),
        F.sum(change_sign()).alias("net_rows"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    versions = add_running_totals(
        statements,
        ["committed_at", "statement_id"],
        version_no=lit(1),
        added=col("net_rows"),
    )
    base_row_count = history.base.select(count("*")).scalar()
    return versions.select(
        "statement_id",
        col("version_no").cast("int"),
        "committed_at",
        *metrics,
        (base_row_count + col("added")).alias("rows_after"),
    )


def find_suspect_statement(
    history: ClaimHistory, statement_id: int | None = None
) -> tuple[int, datetime] | None:
    """Return a statement's ID and the timestamp just before its commit.

    Defaults to the statement that deleted the most rows, returning None if none deleted any.
    """
    statements = history.changes.groupBy("statement_id").agg(
        F.min("committed_at").alias("committed_at"),
        count_if(is_action(DELETE) & ~col("is_update")).alias("deleted"),
    )
    if statement_id is None:
        row = (
            statements.filter("deleted > 0")
            .orderBy(desc("deleted"), "statement_id")
            .first()
        )
    elif not (row := statements.filter(col("statement_id") == statement_id).first()):
        raise MissingInputError(f"The change log has no statement {statement_id}")
    return row and (row.statement_id, row.committed_at - timedelta(microseconds=1))


def summarize_before_statement(
    history: ClaimHistory, statement_id: int | None = None
) -> DataFrame:
    """Return the row count and payment per year just before a statement.

    Defaults to the statement that deleted the most rows.
    """
    if suspect := find_suspect_statement(history, statement_id):
        statement_id, as_of = suspect
        entries = history.entries_at(copies=as_of)
    else:
        entries = history.base.limit(0).withColumn(COPIES, lit(0))
    return (
        entries.groupBy("data_year")
        .agg(
            lit(statement_id).cast("bigint").alias("statement_id"),
            net_row_count(COPIES).alias("row_count"),
            in_millions(net_payment(COPIES)).alias("payment_millions"),
        )
        .filter("row_count > 0")
    )


def compute_version_drift(
    history: ClaimHistory, start: datetime, end: datetime
) -> DataFrame:
    """Compare row counts and payments (in millions) per year between two versions."""
    start_millions = in_millions(net_payment("then"))
    end_millions = in_millions(net_payment("now"))
    return (
        history.entries_at(then=start, now=end)
        .groupBy("data_year")
        .agg(
            net_row_count("then").alias("rows_then"),
            net_row_count("now").alias("rows_now"),
            (net_row_count("now") - net_row_count("then")).alias("rows_change"),
            start_millions.alias("payment_millions_then"),
            end_millions.alias("payment_millions_now"),
        )
        .filter("rows_then + rows_now > 0")
        .withColumn(
            "payment_millions_change",
            zeroifnull("payment_millions_now") - zeroifnull("payment_millions_then"),
        )
    )


def find_added_claims(
    history: ClaimHistory, start: datetime, end: datetime
) -> DataFrame:
    """Return the claim keys present at `end` but not at `start`.

    Only keys inserted in that interval can qualify, so the comparison is limited to those.
    """
    inserted = (
        history.between(start, end)
        .filter(is_action(INSERT))
        .select(*CLAIM_IDENTITY_COLUMNS)
    )
    return _get_current_claim_keys(
        history.of_keys(KeySet.of(inserted)), start, end, existed=False
    )


def find_retained_claims(
    history: ClaimHistory, start: datetime, end: datetime
) -> DataFrame:
    """Return the claim keys present at both `start` and `end`."""
    return _get_current_claim_keys(history, start, end, existed=True)


def build_change_feed(
    history: ClaimHistory, start: datetime, end: datetime
) -> DataFrame:
    """Return the minimal inserts and deletes to get from the version at `start` to `end`."""
    deltas = history.gains_at(old=start, new=end)
    return deltas_to_change_feed(deltas.withColumn(COPIES, col("new") - col("old")))


def diff_snapshots(
    old: DataFrame, new: DataFrame, compare_load_dates: bool = True
) -> DataFrame:
    """Build a change feed from two claims snapshots, such as those before and after a reload.

    A reload resets every row's load date. Disable `compare_load_dates` to exclude rows that are
    otherwise unchanged.
    """
    if not compare_load_dates:
        return deltas_to_change_feed(reconcile(old, new))
    entries = old.withColumn(COPIES, lit(-1)).unionByName(
        new.withColumn(COPIES, lit(1))
    )
    return deltas_to_change_feed(
        entries.groupBy(*RAW_CLAIMS.names).agg(F.sum(COPIES).alias(COPIES))
    )


def reconcile(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each distinct row with its count in `old` (`held`) and the delta to match `new`.

    Rows are matched ignoring load date, and the most recently loaded excess duplicates are removed
    first. Rows are pre-aggregated, so each window has one row per load date, not per duplicate.
    """
    window = Window.partitionBy(
        *(name for name in RAW_CLAIMS.names if name != "load_date")
    )
    cumulative = window.orderBy("load_date")
    old_count = col("held")
    new_count = col("delivered")
    excess = least(
        old_count, F.sum(old_count).over(cumulative) - F.sum(new_count).over(window)
    )
    missing = least(
        new_count, F.sum(new_count).over(cumulative) - F.sum(old_count).over(window)
    )
    entries = old.withColumn("is_old", lit(True)).unionByName(
        new, allowMissingColumns=True
    )
    return (
        entries.groupBy(*RAW_CLAIMS.names)
        .agg(
            count("is_old").alias("held"), count_if(isnull("is_old")).alias("delivered")
        )
        .withColumn(COPIES, greatest(missing, lit(0)) - greatest(excess, lit(0)))
        .drop("delivered")
    )


def deltas_to_change_feed(deltas: DataFrame) -> DataFrame:
    """Expand row count deltas into individual insert and delete records.

    A key with exactly one insert and one delete is flagged as an update.
    """
    key_cols = RAW_KEYS["raw_claims"]
    delta = col(COPIES)
    changes = checkpoint(
        deltas.filter(delta != 0).select(
            when(delta > 0, INSERT).otherwise(DELETE).alias("change_action"),
            *RAW_CLAIMS.names,
            F.abs(delta).alias(COPIES),
        )
    )
    is_update = (F.sum(COPIES) == 2) & (F.sum(change_sign()) == 0)
    updates = (
        changes.groupBy(*key_cols).agg(is_update.alias("is_update")).filter("is_update")
    )
    flagged = KeySet.of(updates.select(*key_cols)).mark(
        repeat_rows(changes, COPIES), "is_update"
    )
    return flagged.select("change_action", "is_update", *RAW_CLAIMS.names)


def _get_current_claim_keys(
    history: ClaimHistory, start: datetime, end: datetime, existed: bool
) -> DataFrame:
    return (
        history.entries_at(then=start, now=end)
        .groupBy(*CLAIM_IDENTITY_COLUMNS)
        .agg(((F.sum("now") > 0) & ((F.sum("then") > 0) == existed)).alias("wanted"))
        .filter("wanted")
        .drop("wanted")
    )
