"""Load a release into the raw tables and audit the row counts."""

import logging
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from enum import Enum

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from claimlake.errors import MissingInputError
from claimlake.ingest.raw_tables import MISSING_TABLE_ROW_COUNT, RAW_TABLE_DEFINITIONS
from claimlake.ingest.release import FILE_ORDER, Release, extract_raw_table_rows
from claimlake.operators.joins import lookup_join
from claimlake.operators.lineage import staged
from claimlake.schemas import RAW_KEYS, RAW_TABLES
from claimlake.session import map_concurrently
from claimlake.sources.stored import Snapshot, StoredTable
from claimlake.sources.warehouse import RAW, Warehouse

log = logging.getLogger(__name__)


class LoadMode(Enum):
    """How a load handles a table's existing rows."""

    REPLACE = "replace"
    """Overwrite the entire table, including years that are not in the release."""
    YEARS = "years"
    """Overwrite only the partitions for the years in the release."""
    APPEND = "append"
    """Append to the table, skipping providers and procedures that already exist."""


@dataclass(frozen=True)
class LoadAudit:
    """The `years` loaded into one table and its row counts per year `before` and `after`."""

    table_name: str
    years: list[int]
    before: Counter[int] | None
    rows_kept: int
    rows_inbound: int
    after: Counter[int]

    @property
    def rows_before(self) -> int:
        """Row count before the load, or -1 if the table did not exist."""
        return MISSING_TABLE_ROW_COUNT if self.before is None else self.before.total()

    @property
    def rows_after(self) -> int:
        """Row count after the load, read back from the table's files."""
        return self.after.total()

    @property
    def mismatch(self) -> bool:
        """Whether the final row count differs from the sum of retained and inbound rows."""
        return self.rows_after != self.rows_kept + self.rows_inbound


def load_release(
    warehouse: Warehouse,
    release: Release,
    load_date: date,
    mode: LoadMode = LoadMode.REPLACE,
    table_names: Collection[str] = tuple(RAW_TABLES),
    allow_empty: bool = False,
) -> list[LoadAudit]:
    """Parse a release once and load each raw table from it in a single commit.

    An empty release fails before any table is modified, unless `allow_empty` is set. Except in
    append mode, the load is idempotent and can be rerun after an interrupted or successful run.
    """
    if missing := ", ".join(release.missing_columns):
        log.warning("Loading as null where a file lacks them: %s", missing)
    columns = dict.fromkeys(
        column for name in table_names for column in RAW_TABLES[name].names
    )
    parsed = release.typed(load_date).selectExpr(*FILE_ORDER, *columns)
    with staged(parsed, years=collect_set("data_year")) as (staged_df, metrics):
        if metrics["rows"] == 0 and not allow_empty:
            raise MissingInputError(
                "The release holds no data records; the raw tables were not changed"
            )
        years = sorted(metrics["years"])

        def load(name: str) -> LoadAudit:
            return _load_table(
                warehouse.table(RAW, name),
                name,
                extract_raw_table_rows(staged_df, name),
                years,
                mode,
            )

        return map_concurrently(warehouse.spark, load, table_names)


def _load_table(
    table: StoredTable, name: str, df: DataFrame, years: list[int], mode: LoadMode
) -> LoadAudit:
    before = _row_counts_by_year(table.snapshot()) if table.exists() else None
    if before and mode is LoadMode.APPEND and name != "raw_claims":
        existing_keys = table.read(parts=years).select(*RAW_KEYS[name]).distinct()
        df = lookup_join(
            df, existing_keys, RAW_KEYS[name], "left_anti", match_nulls=True
        )
    observation = Observation()
    df = df.observe(observation, F.count("*").alias("rows"))
    if before is None or mode is LoadMode.REPLACE:
        rows_kept = 0
        snapshot = table.replace(df, RAW_TABLE_DEFINITIONS[name])
    elif mode is LoadMode.YEARS:
        rows_kept = sum(count for year, count in before.items() if year not in years)
        snapshot = table.replace_parts(df, years)
    else:
        rows_kept = before.total()
        snapshot = table.append(df)
    audit = LoadAudit(
        name,
        years,
        before,
        rows_kept,
        observation.get["rows"],
        _row_counts_by_year(snapshot),
    )
    log.log(
        logging.WARNING if audit.mismatch else logging.INFO,
        "%s: %d rows before, %d sent, %d after",
        name,
        audit.rows_before,
        audit.rows_inbound,
        audit.rows_after,
    )
    return audit


def _row_counts_by_year(snapshot: Snapshot) -> Counter[int]:
    return Counter(
        {int(year): count for year, count in snapshot.rows_by_part().items()}
    )
