"""Commands that build and refresh the models."""

from argparse import Namespace

from claimlake.cli import options
from claimlake.cli.options import (
    Commands,
    calendar_options,
    get_warehouse,
    warehouse_options,
)
from claimlake.errors import GateFailed
from claimlake.jobs.build import build_models, count_published_rows, register_warehouse
from claimlake.jobs.daily import FAILED, DailyRun
from claimlake.jobs.dimension_updates import extend_calendar, publish_provider_history
from claimlake.jobs.fact_updates import rebuild_and_swap, refresh_fact
from claimlake.jobs.quarantine import publish_with_quarantine
from claimlake.plans.star import DAILY, FACT, STATIC, Star
from claimlake.sources.warehouse import MARTS


def add_commands(commands: Commands) -> None:
    """Register the model build and refresh commands."""
    parser = commands.add("build", build, warehouse_options, calendar_options)
    parser.add_argument(
        "--only", choices=[DAILY, STATIC], help="static: date and geography"
    )

    parser = commands.add("daily", daily, warehouse_options, calendar_options)
    options.release_options(parser)
    options.minimum_options(parser)
    parser.add_argument("--min-claims", type=int, default=DailyRun.min_claims)
    parser.add_argument(
        "--keep-other-years", action="store_true", help="replace only this year"
    )
    parser.add_argument("--retry-seconds", type=float, default=DailyRun.retry_seconds)

    commands.add("build-screened", build_screened, warehouse_options, calendar_options)
    commands.add("extend-calendar", extend, warehouse_options, calendar_options)
    commands.add("provider-history", keep_provider_history, warehouse_options)
    commands.add("refresh-fact", refresh, warehouse_options, options.change_log_option)
    commands.add("swap-fact", swap, warehouse_options, options.change_log_option)
    commands.add("register", register, warehouse_options)


@options.exclusive
def build(args: Namespace) -> None:
    """Publish the staging views and rebuild the marts."""
    warehouse = get_warehouse(args)
    models = build_models(warehouse, options.get_star_schema(args), args.only)
    count_published_rows(warehouse, models).show(truncate=False)


@options.exclusive
def build_screened(args: Namespace) -> None:
    """Quarantine invalid raw rows and publish models built from the valid rows if tests pass."""
    report_df = publish_with_quarantine(
        get_warehouse(args), options.get_star_schema(args)
    )
    report_df.show(truncate=False)
    if failure_count := sum(row.failed for row in report_df.collect()):
        raise GateFailed("The published models were left as they are", failure_count)


@options.exclusive
def extend(args: Namespace) -> None:
    """Extend the date dimension by whole years to cover every loaded release year."""
    print(
        f"dim_date: {extend_calendar(get_warehouse(args), options.get_star_schema(args)).count()} days"
    )


@options.exclusive
def keep_provider_history(args: Namespace) -> None:
    """Rebuild the history table that tracks each provider's name, specialty and location."""
    warehouse = get_warehouse(args)
    print(
        f"{publish_provider_history(warehouse, Star(warehouse, args.now)).count()} versions"
    )


def daily(args: Namespace) -> None:
    """Run the daily pipeline from CSV release to tested marts, halting if a quality gate fails."""
    steps = DailyRun(
        get_warehouse(args),
        lambda: options.get_release(args),
        args.now,
        keep_other_years=args.keep_other_years,
        min_claims=args.min_claims,
        mart_min_rows=options.get_min_row_counts(args),
        calendar_span=options.get_calendar_span(args),
        retry_seconds=args.retry_seconds,
    ).run()
    for step in steps:
        print(*(field for field in step if field is not None))
    for step in steps:
        if step.status == FAILED:
            raise GateFailed(f"The daily run halted at {step.step_name}", step.observed)


@options.exclusive
def refresh(args: Namespace) -> None:
    """Incrementally refresh the fact table from the claims change log."""
    warehouse = get_warehouse(args)
    fact_table = warehouse.table(MARTS, FACT)
    star = Star(warehouse, args.now)
    refresh_fact(fact_table, options.get_claim_history(args), star, args.now)


@options.exclusive
def swap(args: Namespace) -> None:
    """Rebuild the fact table in a sandbox and swap it in only if its tests pass."""
    warehouse = get_warehouse(args)
    star = Star(warehouse, args.now)
    result = rebuild_and_swap(
        warehouse, options.get_claim_history(args), star, args.now
    )
    print(*(f"{name}: {value}" for name, value in result._asdict().items()), sep="\n")
    if not result.swapped:
        raise GateFailed("The live fact was left as it is", result.failed_tests)


def register(args: Namespace) -> None:
    """Enter the warehouse's tables and views in a catalog that does not know them yet."""
    warehouse = get_warehouse(args)
    print(*register_warehouse(warehouse, Star(warehouse, args.now)), sep="\n")
