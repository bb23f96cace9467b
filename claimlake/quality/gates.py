"""Quality gates that log check results and abort the run on blocking failures."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from claimlake.errors import GateFailed
from claimlake.operators.shaping import union_all
from claimlake.plans.star import FACT, Star
from claimlake.quality import testing
from claimlake.quality.expectations import MIN_ROWS, ROW_COUNT_CHECK, check_claims

log = logging.getLogger(__name__)

# Row counts below these thresholds indicate an incomplete release load or a missing model input.
MART_MIN_ROWS = {
    "fct_claims": 500_000,
    "dim_providers": 100_000,
    "dim_procedures": 1_000,
    "dim_geography": 50,
    "dim_date": 2_192,
}


def check_mart_row_counts(
    star: Star, min_rows: Mapping[str, int] = MART_MIN_ROWS
) -> DataFrame:
    """Compare each mart's row count with its minimum and flag whether all marts pass."""
    counts = union_all(
        (star.facts if mart == FACT else star.model(mart)).select(
            lit(mart).alias("mart"),
            count("*").alias("row_count"),
            lit(minimum).cast("bigint").alias("min_rows"),
        )
        for mart, minimum in min_rows.items()
    )
    return counts.selectExpr(
        "*",
        "if(row_count >= min_rows, 'OK', 'LOW') AS status",
        "every(row_count >= min_rows) OVER () AS gate_passed",
    )


def require_expectations(results: DataFrame) -> None:
    """Raise `GateFailed` unless every check in `results` passed."""
    checks = results.select("check_name", "success", "unexpected").distinct().collect()
    failed = sorted(check for check in checks if not check.success)
    log.info(
        "Expectations: %d passed, %d failed", len(checks) - len(failed), len(failed)
    )
    if failed:
        names = ", ".join(check.check_name for check in failed)
        raise GateFailed(f"{len(failed)} expectations failed: {names}", len(failed))


def require_valid_claims(claims: DataFrame, min_rows: int = MIN_ROWS) -> None:
    """Raise on too few raw claims or any null NPI; only warn on invalid places of service."""
    checks = {check.check_name: check for check in check_claims(claims).collect()}
    row_count = checks[ROW_COUNT_CHECK].evaluated
    null_npi_count = checks["npi_not_null"].unexpected
    if invalid_place_count := checks["place_in_set"].unexpected:
        log.warning(
            "%d raw claims have a place of service other than F and O",
            invalid_place_count,
        )
    if row_count < min_rows:
        raise GateFailed(
            f"Only {row_count} raw claims were loaded; {min_rows} are needed",
            null_npi_count,
        )
    if null_npi_count:
        raise GateFailed(f"{null_npi_count} raw claims have no NPI", null_npi_count)


def require_passing_tests(results: DataFrame) -> None:
    """Raise if any error-severity test has failing rows; warnings are only logged."""
    tests = results.collect()
    failed = []
    for test in tests:
        name = f"{test.model}.{test.column_name} {test.test_kind}"
        if test.status == testing.WARN:
            log.warning("%s: %d rows", name, test.failing_rows)
        elif test.status == testing.FAIL:
            failed.append(f"{name} ({test.failing_rows} rows)")
    log.info("Data tests: %d run, %d failed", len(tests), len(failed))
    if failed:
        raise GateFailed(
            f"{len(failed)} data tests failed: {', '.join(failed)}", len(failed)
        )


def require_mart_min_rows(counts: DataFrame) -> None:
    """Raise if `check_mart_row_counts` found marts below their minimum, listing each one."""
    below_minimum = [
        f"{mart.mart} ({mart.row_count} of {mart.min_rows})"
        for mart in counts.collect()
        if mart.row_count < mart.min_rows
    ]
    if below_minimum:
        raise GateFailed(
            f"Marts below their minimum rows: {', '.join(below_minimum)}",
            len(below_minimum),
        )
