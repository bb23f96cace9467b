"""Runner for the declared data tests. Every test runs even if others fail.

A model's row-level tests share a single global aggregation. Key tests count rows per value
first, so only the aggregated counts are joined to a parent model.
"""

from collections.abc import Collection, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    when,
)

from claimlake.operators.shaping import union_all
from claimlake.plans.star import Star
from claimlake.quality import declared
from claimlake.quality.declared import DataTest, build_model_tests
from claimlake.quality.findings import find_date_gaps

PASS, WARN, FAIL = "pass", "warn", "fail"


def run_model_tests(star: Star, models: Collection[str] | None = None) -> DataFrame:
    """Test the given models (default: all) and return `failing_rows` and `status` per test."""
    results = []
    for model, df, row_tests, key_tests in _iter_test_targets(star, models):
        counts = (
            _entry(model, t, f"count_if({t.fails_when}) AS failing_rows")
            for t in row_tests
        )
        results.append(df.select(inline(array(*counts))))
        for test in key_tests:
            total = _entry(model, test, "zeroifnull(sum(count)) AS failing_rows").alias(
                "entry"
            )
            results.append(
                _find_failing_keys(star, df, test).select(total).select("entry.*")
            )
    status = (
        when(col("failing_rows") == 0, PASS)
        .when(col("severity") == declared.WARN, WARN)
        .otherwise(FAIL)
    )
    return union_all(results).withColumn("status", status)


def find_failing_values(star: Star, models: Collection[str] | None = None) -> DataFrame:
    """Return one row per test and `failing_value`, with its row count in `failing_rows`."""

    def build_failure_entry(model: str, test: DataTest) -> Column:
        return _entry(
            model, test, f"string({test.shown_column}) AS failing_value"
        ).alias("entry")

    results = []
    for model, df, row_tests, key_tests in _iter_test_targets(star, models):
        entries = (
            when(expr(test.fails_when), build_failure_entry(model, test))
            for test in row_tests
        )
        failures = df.filter(" OR ".join(test.fails_when for test in row_tests))
        exploded = failures.select(explode(array(*entries)).alias("entry"))
        results.append(exploded.filter("entry IS NOT NULL").groupBy("entry").count())
        for test in key_tests:
            results.append(
                _find_failing_keys(star, df, test).select(
                    build_failure_entry(model, test), "count"
                )
            )
    return union_all(results).selectExpr("entry.*", "count AS failing_rows")


def summarise_tests(results: DataFrame) -> DataFrame:
    """Count tests by status for each model and flag whether the whole run passed."""
    statuses = {"passed": PASS, "warned": WARN, "failed": FAIL}
    counts = (
        count_if(col("status") == status).cast("int").alias(name)
        for name, status in statuses.items()
    )
    return (
        results.groupBy("model")
        .agg(count("*").cast("int").alias("tests"), *counts)
        .withColumn("run_passed", expr("sum(failed) OVER () = 0"))
    )


def _iter_test_targets(
    star: Star, models: Collection[str] | None
) -> Iterator[tuple[str, DataFrame, list[DataTest], list[DataTest]]]:
    """Yield each model's name, DataFrame, row-level tests and key tests."""
    tests_by_model = build_model_tests(star.span)
    for model in models or tests_by_model:
        tests, df = tests_by_model[model], star.model(model)
        if any(test.parent for test in tests):
            df = star.reusable(df)
        row_tests = [test for test in tests if test.fails_when]
        yield model, df, row_tests, [test for test in tests if test not in row_tests]


def _entry(model: str, test: DataTest, result_expr: str) -> Column:
    """Build a struct of the test's metadata followed by the SQL expression `result_expr`."""
    return expr(
        f"struct('{model}' AS model, '{test.column}' AS column_name, '{test.kind}' AS test_kind,"
        f" '{test.severity}' AS severity, {result_expr})"
    )


def _find_failing_keys(star: Star, df: DataFrame, test: DataTest) -> DataFrame:
    """Return the column values that fail a key test, each with its failure `count`."""
    if test.kind == declared.NO_GAPS:
        gaps = find_date_gaps(df, test.column)
        return gaps.selectExpr(f"gap_starts_after AS {test.column}", "1L AS count")
    key_counts = df.dropna(subset=test.column).groupBy(test.column).count()
    if test.parent:
        return key_counts.join(
            star.model(test.parent).select(test.column), test.column, "left_anti"
        )
    return key_counts.filter("count > 1")
