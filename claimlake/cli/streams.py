"""Commands that sync tables from the change log and the payer feed."""

from argparse import Namespace

from claimlake.cli import options
from claimlake.cli.options import Commands, get_warehouse, warehouse_options
from claimlake.defaults import RETENTION
from claimlake.monitoring import tasks
from claimlake.sources.warehouse import STAGING
from claimlake.streaming import claim_merge
from claimlake.streaming.consumers import CONSUMERS, start_consumer
from claimlake.streaming.live_fact import start_fact_refresh_stream
from claimlake.streaming.resync import resync_staging
from claimlake.streaming.run_log import read_run_log


def add_commands(commands: Commands) -> None:
    """Register the streaming commands."""
    parser = commands.add("stream", stream, warehouse_options)
    parser.add_argument("name", choices=CONSUMERS)
    text = "a folder of Parquet files (default for claim changes: the log that `reload` writes)"
    parser.add_argument("--feed", metavar="PATH", help=text)
    parser.add_argument(
        "--hourly", action="store_true", help="keep running, with a batch an hour"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="cut a backlog into smaller commits"
    )

    parser = commands.add("stream-fact", stream_fact, warehouse_options)
    parser.add_argument(
        "--hourly", action="store_true", help="keep running, with a batch an hour"
    )

    parser = commands.add(
        "resync", resync, warehouse_options, options.change_log_option
    )
    options.output_options(parser)
    parser.add_argument(
        "--table", default=claim_merge.MERGED_TABLE, help="default: %(default)s"
    )
    parser.add_argument("--dry-run", action="store_true", help="only report the drift")

    parser = commands.add("merge-backlog", merge_backlog, warehouse_options)
    options.change_log_option(parser)
    parser.add_argument(
        "--null-safe-keys", action="store_true", help="let null places match"
    )

    parser = commands.add("stream-status", stream_status, warehouse_options)
    parser.add_argument(
        "--runs", type=int, default=5, help="newest runs to print per stream"
    )


def stream(args: Namespace) -> None:
    """Stream a feed's pending records into its target table, once or hourly."""
    warehouse = get_warehouse(args)
    query = start_consumer(
        warehouse, args.name, args.feed, args.hourly, args.files_per_batch
    )
    query.awaitTermination()


def stream_fact(args: Namespace) -> None:
    """Refresh the fact table from the changes logged by reloads, once or hourly."""
    start_fact_refresh_stream(get_warehouse(args), args.hourly).awaitTermination()


@options.exclusive
def resync(args: Namespace) -> None:
    """Reconcile a staging table with the raw claims, reporting and repairing mismatched keys."""
    table = get_warehouse(args).table(STAGING, args.table)
    drift_df = resync_staging(
        table, options.get_claim_history(args), args.now, repair=not args.dry_run
    )
    options.write_output(drift_df, args)


@options.exclusive
def merge_backlog(args: Namespace) -> None:
    """Merge the change log in one batch into a staging table seeded from the raw claims."""
    history = options.get_claim_history(args)
    table = get_warehouse(args).table(STAGING, claim_merge.MERGED_TABLE)
    bootstrap_marks = (
        claim_merge.get_bootstrap_marks(history.changes) if history.is_applied else {}
    )
    claim_merge.seed_staging(table, history.base, **bootstrap_marks)
    claim_merge.merge_backlog(table, history.changes, args.now, args.null_safe_keys)
    print(f"{claim_merge.MERGED_TABLE}: {table.snapshot().row_count} rows")


def stream_status(args: Namespace) -> None:
    """Show the time until each stream goes stale and the status of its latest batches."""
    warehouse = get_warehouse(args)
    tables = [warehouse.table(*name) for name in warehouse.table_names()]
    runs_df = read_run_log(warehouse.spark, tables)
    tasks.compute_stream_staleness(runs_df, args.now).orderBy("urgency_rank").show(
        truncate=False
    )
    latest_runs_df = tasks.get_latest_runs(runs_df, args.now - RETENTION, args.runs)
    latest_runs_df.orderBy("task_name", "run_rank").show(
        args.runs * len(CONSUMERS), truncate=False
    )
