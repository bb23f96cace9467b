"""Daily pipeline from release ingestion to tested marts. Failed quality gates block later steps."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import functions as F

from claimlake.errors import ClaimlakeError, GateFailed
from claimlake.ingest.load import LoadMode, load_release
from claimlake.ingest.release import Release
from claimlake.jobs.build import build_marts, publish_views, count_published_rows
from claimlake.jobs.lock import exclusive_run
from claimlake.plans.dimensions import CalendarSpan
from claimlake.plans.star import FACT, Star
from claimlake.quality import gates
from claimlake.quality.expectations import MIN_ROWS
from claimlake.quality.testing import run_model_tests
from claimlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"


class StepResult(NamedTuple):
    """The outcome of a step. `observed` is the number of rows built or violations found."""

    step_no: int
    step_name: str
    status: str
    observed: int | None


@dataclass(frozen=True)
class DailyRun:
    """A pipeline run against a warehouse. Every step overwrites its output, so reruns are safe."""

    warehouse: Warehouse
    read_release: Callable[[], Release]
    now: datetime
    keep_other_years: bool = False
    min_claims: int = MIN_ROWS
    mart_min_rows: Mapping[str, int] = field(default_factory=gates.MART_MIN_ROWS.copy)
    calendar_span: CalendarSpan = CalendarSpan()
    retry_seconds: float = 120
    on_success: Callable[[], object] = lambda: log.info(
        "The daily run passed all its gates"
    )

    def run(self) -> list[StepResult]:
        """Run the steps in order, skipping the remaining steps after a failure."""
        # Loads and builds can fail transiently; retrying a gate would only recheck the same data.
        retries_by_step = {
            self.ingest: 2,
            self.raw_checks: 0,
            self.staging: 1,
            self.marts: 1,
            self.model_tests: 0,
            self.mart_checks: 0,
        }
        results = []
        status = PASSED
        with exclusive_run(self.warehouse):
            for step_no, (step, retries) in enumerate(retries_by_step.items(), start=1):
                status, observed = (
                    self._try(step, retries) if status == PASSED else (SKIPPED, None)
                )
                results.append(StepResult(step_no, step.__name__, status, observed))
        if status == PASSED:
            self.on_success()
        return results

    def ingest(self) -> int:
        """Load the release into the raw tables and return the number of claim rows loaded."""
        mode = LoadMode.YEARS if self.keep_other_years else LoadMode.REPLACE
        audits = load_release(
            self.warehouse, self.read_release(), self.now.date(), mode
        )
        return next(
            audit.rows_inbound for audit in audits if audit.table_name == "raw_claims"
        )

    def raw_checks(self) -> None:
        """Check that raw claims meet the minimum row count and that each has a provider."""
        gates.require_valid_claims(self.warehouse.read("raw_claims"), self.min_claims)

    def staging(self) -> int:
        """Publish the staging views and return their total row count."""
        counts_df = count_published_rows(
            self.warehouse, publish_views(self.warehouse, self._star())
        )
        return counts_df.agg(F.sum("row_count")).first()[0]

    def marts(self) -> int:
        """Build the marts and return the fact table's row count."""
        return build_marts(self.warehouse, self._star())[FACT]

    def model_tests(self) -> None:
        """Check that no error-severity data test fails."""
        gates.require_passing_tests(run_model_tests(self._star()))

    def mart_checks(self) -> None:
        """Check that every mart meets its minimum row count."""
        gates.require_mart_min_rows(
            gates.check_mart_row_counts(self._star(), self.mart_min_rows)
        )

    def _star(self) -> Star:
        return Star(self.warehouse, self.now, self.calendar_span)

    def _try(self, step: Callable[[], int | None], retries: int) -> tuple[str, int]:
        try:
            observed = step() or 0
        except Exception as error:
            is_unexpected = not isinstance(error, ClaimlakeError)
            message = "Step %s failed with %d retries left: %s"
            log.error(message, step.__name__, retries, error, exc_info=is_unexpected)
            if retries == 0:
                return FAILED, error.offenders if isinstance(error, GateFailed) else 0
        else:
            log.info("Step %s passed", step.__name__)
            return PASSED, observed
        time.sleep(self.retry_seconds)
        return self._try(step, retries - 1)
