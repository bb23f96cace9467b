"""Data quality commands. Each reports its results and fails if a blocking check fails."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame

from claimlake.cli import options
from claimlake.cli.options import (
    Commands,
    calendar_options,
    get_warehouse,
    warehouse_options,
)
from claimlake.operators.lineage import checkpoint_with_metrics
from claimlake.plans.staging import VIEWS
from claimlake.plans.star import MART_MODELS, Star
from claimlake.quality import gates
from claimlake.quality.expectations import MAX_ROWS, MIN_ROWS, check_claims
from claimlake.quality.testing import run_model_tests
from claimlake.quality.validation import RESULTS_TABLE, DetailLevel, validate_claims
from claimlake.sources.warehouse import REPORTS


def add_commands(commands: Commands) -> None:
    """Register the data quality commands."""
    commands.add(
        "check-claims", check_raw_claims, warehouse_options, _add_row_count_options
    )

    parser = commands.add(
        "validate", validate, warehouse_options, _add_row_count_options
    )
    options.output_options(parser)
    parser.add_argument("--year", type=int, help="only this release year")
    parser.add_argument(
        "--detail",
        choices=[detail.value for detail in DetailLevel],
        default=DetailLevel.SUMMARY.value,
        help="failing rows to keep per check: none, up to five (default) or all",
    )

    parser = commands.add("test", run_tests, warehouse_options, calendar_options)
    parser.add_argument("--model", action="append", choices=[*VIEWS, *MART_MODELS])

    commands.add("check-marts", check_marts, warehouse_options, options.minimum_options)


def check_raw_claims(args: Namespace) -> None:
    """Check all raw claims against the seven data quality expectations."""
    results_df = check_claims(
        get_warehouse(args).read("raw_claims"), args.min_rows, args.max_rows
    )
    gates.require_expectations(_print_check_results(results_df))


def validate(args: Namespace) -> None:
    """Validate the raw claims and store the results with the run date and failing rows."""
    warehouse = get_warehouse(args)
    report_df = validate_claims(
        warehouse.read("raw_claims"),
        warehouse.table(REPORTS, RESULTS_TABLE),
        args.now.date(),
        args.year,
        DetailLevel(args.detail),
        args.min_rows,
        args.max_rows,
    )
    options.write_output(report_df.orderBy("sample_no", "check_name"), args)
    gates.require_expectations(report_df)


def run_tests(args: Namespace) -> None:
    """Run the declared data tests for all or selected models."""
    gates.require_passing_tests(
        _print_check_results(run_model_tests(options.get_star_schema(args), args.model))
    )


def check_marts(args: Namespace) -> None:
    """Check that every mart meets its minimum row count."""
    counts_df = gates.check_mart_row_counts(
        Star(get_warehouse(args)), options.get_min_row_counts(args)
    )
    gates.require_mart_min_rows(_print_check_results(counts_df))


def _add_row_count_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--min-rows", type=int, default=MIN_ROWS, help="default: %(default)s"
    )
    parser.add_argument(
        "--max-rows", type=int, default=MAX_ROWS, help="default: %(default)s"
    )


def _print_check_results(results_df: DataFrame) -> DataFrame:
    """Print one line per check, checkpointing the results so the gate does not recompute them."""
    results_df, metrics = checkpoint_with_metrics(results_df)
    results_df.show(metrics["rows"], truncate=False)
    return results_df
