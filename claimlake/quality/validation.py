"""Raw claims validation, with each run's results appended to a table partitioned by run date."""

import uuid
from datetime import date
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit
from pyspark.sql.types import BooleanType, DateType, IntegerType, StructType

from claimlake.operators.joins import lookup_join
from claimlake.operators.lineage import checkpoint
from claimlake.operators.ranking import (
    compute_block_offsets,
    number_rows,
    top_n_per_key,
)
from claimlake.quality.expectations import (
    MAX_ROWS,
    MIN_ROWS,
    check_claims,
    find_failing_claims,
)
from claimlake.schemas import BIGINT, TEXT, column
from claimlake.sources.layout import Definition
from claimlake.sources.stored import StoredTable

SAMPLES_PER_CHECK = 5
RESULTS_TABLE = "raw_claims_validations"

RESULTS_DEFINITION = Definition(
    StructType(
        [
            column("check_name", TEXT, "The expectation"),
            column(
                "sample_no", BIGINT, "Number of the failing row shown; 0 if none is"
            ),
            column("run_date", DateType(), "Day of the validation"),
            column(
                "data_year",
                IntegerType(),
                "Year of the failing row, else the year validated",
            ),
            column("success", BooleanType(), "Whether the expectation holds"),
            column("unexpected", BIGINT, "All failing rows, shown or not"),
            column("rndrng_npi", TEXT, "Provider of the failing row"),
            column("hcpcs_cd", TEXT, "Procedure of the failing row"),
            column("run_id", TEXT, "Tells apart the runs of one day"),
        ]
    ),
    "Results of every validation of raw claims",
    part_by="run_date",
)

_ROW_KEY = ["rndrng_npi", "hcpcs_cd", "data_year"]


class DetailLevel(Enum):
    """Number of failing rows to report per check: none, up to five, or all."""

    BASIC = "basic"
    SUMMARY = "summary"
    COMPLETE = "complete"


def validate_claims(
    claims: DataFrame,
    results_table: StoredTable,
    run_date: date,
    year: int | None = None,
    detail: DetailLevel = DetailLevel.SUMMARY,
    min_rows: int = MIN_ROWS,
    max_rows: int = MAX_ROWS,
) -> DataFrame:
    """Validate one or all years, append to `results_table` and return this run's results."""
    if year is not None:
        claims = claims.filter(col("data_year") == year)
    check_results = check_claims(claims, min_rows, max_rows)
    if detail is DetailLevel.BASIC:
        report_rows = check_results
    else:
        # Safe to broadcast: one row per check.
        samples = lookup_join(
            _sample_failing_rows(claims, detail),
            broadcast(check_results),
            ["check_name"],
        )
        checks_without_samples = check_results.filter("coalesce(unexpected, 0) = 0")
        report_rows = samples.unionByName(
            checks_without_samples, allowMissingColumns=True
        )
    metadata_cols = {
        "sample_no": coalesce("sample_no", lit(0)),
        "run_date": lit(run_date),
        "data_year": coalesce("data_year", lit(year)),
        "run_id": lit(uuid.uuid4().hex),
    }
    report = checkpoint(
        report_rows.to(RESULTS_DEFINITION.schema).withColumns(metadata_cols)
    )
    results_table.create(RESULTS_DEFINITION)
    results_table.append(report)
    return report


def _sample_failing_rows(claims: DataFrame, detail: DetailLevel) -> DataFrame:
    """Return the failing rows to report, with a 1-based `sample_no` within each check."""
    failures = find_failing_claims(claims).select("check_name", *_ROW_KEY)
    if detail is DetailLevel.SUMMARY:
        return top_n_per_key(
            failures, ["check_name"], _ROW_KEY, SAMPLES_PER_CHECK, "sample_no"
        )
    numbered = number_rows(failures, ["check_name", *_ROW_KEY], "position")
    # Safe to broadcast: one row per check.
    offsets = broadcast(compute_block_offsets(failures, ["check_name"], earlier=lit(1)))
    return lookup_join(numbered, offsets, ["check_name"]).select(
        "check_name", *_ROW_KEY, (col("position") - col("earlier")).alias("sample_no")
    )
