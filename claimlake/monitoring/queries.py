"""Named queries that build operational reports from the tables at a given path."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from claimlake.defaults import REPORT_TIME
from claimlake.monitoring import statements, storage, tasks
from claimlake.operators.shaping import cast_to_report_types
from claimlake.sources.tables import read_table

MAIN_WAREHOUSE = "MAIN_WH"


def warehouse_daily_usage(
    spark: SparkSession, path: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Report credits, cost, active time and queue time per warehouse over the last day."""
    return cast_to_report_types(
        statements.summarise_daily_usage(read_table(spark, path, "query_history"), now)
    )


def warehouse_size_stats(
    spark: SparkSession,
    path: str,
    warehouse_name: str = MAIN_WAREHOUSE,
    days: int = 30,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Report the performance of a warehouse's successful statements by warehouse size."""
    recent = statements.filter_recent_statements(
        read_table(spark, path, "query_history"), days, now
    )
    return cast_to_report_types(
        statements.summarise_by_warehouse_size(
            statements.filter_successful_statements(recent, warehouse_name)
        )
    )


def slowest_queries(
    spark: SparkSession,
    path: str,
    warehouse_name: str = MAIN_WAREHOUSE,
    days: int = 7,
    limit: int = 20,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Return a warehouse's slowest successful statements from the last `days` days."""
    recent = statements.filter_recent_statements(
        read_table(spark, path, "query_history"), days, now
    )
    succeeded = statements.filter_successful_statements(recent, warehouse_name)
    return cast_to_report_types(statements.get_slowest_statements(succeeded, limit))


def recent_claims_statements(
    spark: SparkSession,
    path: str,
    pattern: str = "raw_claims",
    limit: int = 20,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Return the last day's latest statements containing `pattern`; `_` matches any character."""
    recent = statements.filter_recent_statements(
        read_table(spark, path, "query_history"), 1, now
    )
    return statements.get_latest_matching_statements(recent, pattern, limit)


def stream_staleness_report(
    spark: SparkSession, path: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Report how long each change stream can remain unconsumed before changes are lost."""
    return tasks.compute_stream_staleness(read_table(spark, path, "task_history"), now)


def task_run_history(
    spark: SparkSession,
    path: str,
    days: int = 7,
    limit: int = 50,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Return each merge task's latest runs from the last `days` days, with state and errors."""
    return tasks.get_latest_runs(
        read_table(spark, path, "task_history"), now - timedelta(days), limit
    )


def table_storage_report(
    spark: SparkSession,
    path: str,
    schema: str = "RAW",
    name_pattern: str = "RAW_CLAIMS%",
) -> DataFrame:
    """Report storage usage in GB for a table and its copies, matched by `name_pattern`."""
    tables = read_table(spark, path, "table_storage")
    return cast_to_report_types(
        storage.get_table_storage_gb(tables, schema, name_pattern)
    )
