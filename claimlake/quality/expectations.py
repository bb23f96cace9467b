"""Expectations for the raw claims table, all evaluated in a single full scan."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from claimlake.functions.numbers import safe_divide

ROW_COUNT_CHECK = "row_count"
MIN_ROWS, MAX_ROWS = 1_000, 10_000_000
MAX_PAYMENT = 500_000


@dataclass(frozen=True)
class Expectation:
    """A column rule: values must satisfy `predicate`, or be non-null if no predicate is given."""

    column: str
    predicate: str | None = None

    def evaluated(self) -> Column:
        """Return true for rows the rule applies to. Value rules leave nulls to not-null rules."""
        return col(self.column).isNotNull() if self.predicate else lit(True)

    def fails(self) -> Column:
        """Return true for rows that violate the rule."""
        return ~expr(f"{self.column} {self.predicate or 'IS NOT NULL'}")


EXPECTATIONS = {
    "npi_not_null": Expectation("rndrng_npi"),
    "code_not_null": Expectation("hcpcs_cd"),
    "place_not_null": Expectation("place_of_srvc"),
    "services_not_null": Expectation("tot_srvcs"),
    "place_in_set": Expectation("place_of_srvc", "IN ('F', 'O')"),
    "payment_in_range": Expectation(
        "avg_mdcr_pymt_amt", f"BETWEEN 0 AND {MAX_PAYMENT}"
    ),
}


def check_claims(
    claims: DataFrame, min_rows: int = MIN_ROWS, max_rows: int = MAX_ROWS
) -> DataFrame:
    """Return one row per check with `evaluated` and `unexpected` counts and a `success` flag."""

    def build_result(name: str, evaluated: Column, unexpected: Column) -> Column:
        return struct(
            lit(name).alias("check_name"),
            evaluated.alias("evaluated"),
            unexpected.alias("unexpected"),
        )

    results = [build_result(ROW_COUNT_CHECK, count("*"), lit(None).cast("bigint"))]
    results += (
        build_result(name, count_if(rule.evaluated()), count_if(rule.fails()))
        for name, rule in EXPECTATIONS.items()
    )
    evaluated = col("evaluated")
    unexpected = col("unexpected")
    return (
        claims.agg(array(*results).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("unexpected_pct", safe_divide(100 * unexpected, evaluated))
        .withColumn(
            "success", coalesce(unexpected == 0, evaluated.between(min_rows, max_rows))
        )
    )


def find_failing_claims(claims: DataFrame) -> DataFrame:
    """Return one row per claim and failed check, with `check_name` as the first column."""
    failed_checks = array(
        *(when(rule.fails(), name) for name, rule in EXPECTATIONS.items())
    )
    fails_any = reduce(or_, (rule.fails() for rule in EXPECTATIONS.values()))
    return claims.filter(fails_any).select(
        explode(array_compact(failed_checks)).alias("check_name"), "*"
    )
