"""Update the fact table from the claims change log, by incremental refresh or blue-green swap."""

import logging
import uuid
from collections.abc import Callable, Mapping
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count_if

from claimlake.history.log import BEFORE_LOG, ClaimHistory, committed_by
from claimlake.operators.key_sets import KeySet
from claimlake.plans import staging
from claimlake.plans.fact import GRAIN, claim_key, build_payment_fact
from claimlake.plans.star import FACT, Star
from claimlake.quality.testing import run_model_tests, summarise_tests
from claimlake.sources.stored import StoredTable
from claimlake.sources.warehouse import MARTS, Warehouse

log = logging.getLogger(__name__)

RAW_GRAIN = ["rndrng_npi", "hcpcs_cd", "data_year"]


class LogPosition(NamedTuple):
    """A fact table's change log watermark and the number of changes applied up to it."""

    through: datetime = BEFORE_LOG
    changes: int = 0

    @classmethod
    def from_marks(cls, marks: Mapping[str, Any]) -> "LogPosition":
        """Read the position from commit metadata; a full build starts before the first change."""
        if "applied_through" not in marks:
            return cls()
        return cls(
            datetime.fromisoformat(marks["applied_through"]), marks["applied_changes"]
        )

    def as_marks(self) -> dict[str, Any]:
        """Serialize the position as metadata to commit with the rows."""
        return {
            "applied_through": self.through.isoformat(),
            "applied_changes": self.changes,
        }


class SwapOutcome(NamedTuple):
    """Row counts and test results of a rebuild, and whether it was published."""

    model: str
    live_rows_before: int
    candidate_rows: int
    failed_tests: int
    warned_tests: int
    swapped: bool
    live_rows_after: int


def refresh_fact(
    fact_table: StoredTable, history: ClaimHistory, star: Star, as_of: datetime
) -> None:
    """Recompute only the fact rows whose claims have changed since the last refresh.

    Applying deltas is not enough, since a delete can lower the maximum beneficiary count. The
    new rows and the log position are published in one commit.
    """
    applied = LogPosition.from_marks(fact_table.snapshot().marks)
    count_at_watermark, count_at_target = history.changes.agg(
        count_if(committed_by(applied.through)), count_if(committed_by(as_of))
    ).first()
    since, until = sorted([applied.through, as_of])
    if count_at_watermark != applied.changes:
        log.warning(
            "Changes before %s arrived late; going over the whole log", applied.through
        )
        since = BEFORE_LOG
    replace_facts(
        fact_table,
        history.between(since, until).select(*RAW_GRAIN),
        lambda keys, years: history.of_years(years).of_keys(keys).at(as_of),
        star,
        **LogPosition(as_of, count_at_target).as_marks(),
    )


def replace_facts(
    fact_table: StoredTable,
    keys: DataFrame,
    load_claims: Callable[[KeySet, list[int]], DataFrame],
    star: Star,
    **marks,
) -> None:
    """Recompute the fact rows for the given `RAW_GRAIN` keys, rewriting only affected partitions.

    `load_claims` takes the distinct keys and their years, and returns only the matching raw claims.
    Unchanged rows in the affected partitions are rewritten by the same tasks that read them.
    """
    raw_keys = KeySet.of(keys)
    base_version = fact_table.latest()
    fact_keys = raw_keys.named(*GRAIN)
    partition_col = fact_table.snapshot().definition.part()
    partitions, years = fact_keys.keys.agg(
        collect_set(partition_col), collect_set("data_year")
    ).first()
    if not partitions:
        log.info("The fact is already up to date")
        return
    changed_df = _build_fact_from_raw(load_claims(raw_keys, years), star)
    # Recomputing the surrogate key is cheaper than reading and shuffling it.
    unchanged_df = fact_keys.not_matching(
        fact_table.read(parts=partitions).drop("claim_key")
    )
    merged_df = unchanged_df.select(claim_key(), "*").unionByName(changed_df)
    fact_table.replace_parts(
        merged_df, partitions, base_version, rebalance=False, **marks
    )


def rebuild_and_swap(
    warehouse: Warehouse, history: ClaimHistory, star: Star, as_of: datetime
) -> SwapOutcome:
    """Rebuild the fact in a clone of the warehouse, and publish it only if no test fails."""
    live_table = warehouse.table(MARTS, FACT)
    base_version = live_table.latest()
    rows_before = live_table.snapshot(base_version).row_count
    # Create the sandbox inside the warehouse because its files become the live data files.
    sandbox_root = f"{live_table.path}/sandboxes/{uuid.uuid4().hex[:16]}"
    sandbox = Warehouse(warehouse.spark, sandbox_root, in_catalog=False)
    warehouse.clone_into(sandbox)
    position = LogPosition(as_of, history.between(BEFORE_LOG, as_of).count())
    candidate = sandbox.table(MARTS, FACT).replace(
        _build_fact_from_raw(history.at(as_of), star),
        rebalance=False,
        **position.as_marks(),
    )
    (test_summary,) = summarise_tests(run_model_tests(Star(sandbox), [FACT])).collect()
    if test_summary.run_passed:
        live_table.publish(candidate, "swap", base_version)
    else:
        log.error(
            "The candidate failed %d tests and stays in %s",
            test_summary.failed,
            sandbox_root,
        )
    return SwapOutcome(
        FACT,
        rows_before,
        candidate.row_count,
        test_summary.failed,
        test_summary.warned,
        test_summary.run_passed,
        live_table.read().count(),
    )


def _build_fact_from_raw(raw_claims_df: DataFrame, star: Star) -> DataFrame:
    claims_df = staging.CLAIMS_VIEW.over(raw_claims_df, star.loaded_at)
    return build_payment_fact(claims_df, star.model("stg_providers"), by_provider=True)
