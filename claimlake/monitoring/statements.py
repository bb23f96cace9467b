"""Query history analysis: cost, warehouse sizing, and slow or suspicious statements."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, lit, substring

from claimlake.functions.calendar import timestamp_ntz_literal
from claimlake.functions.numbers import BYTES_PER_GB, safe_divide, rounded_quotient
from claimlake.operators.ranking import top_n

MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60_000
DOLLARS_PER_CREDIT = 2


def filter_recent_statements(
    statements: DataFrame, days: int, now: datetime
) -> DataFrame:
    """Return statements that started no earlier than `days` days before `now`."""
    return statements.filter(
        col("start_time") >= timestamp_ntz_literal(now - timedelta(days))
    )


def filter_successful_statements(
    statements: DataFrame, warehouse_name: str
) -> DataFrame:
    """Return the successful statements for the given warehouse."""
    on_warehouse = col("warehouse_name") == warehouse_name
    return statements.filter(on_warehouse & (col("execution_status") == "SUCCESS"))


def summarise_daily_usage(statements: DataFrame, now: datetime) -> DataFrame:
    """Aggregate credits, cost, active time and queue time per warehouse over the last 24 hours."""
    credits = F.sum("credits_used")
    return (
        filter_recent_statements(statements, 1, now)
        .groupBy("warehouse_name")
        .agg(
            credits.alias("credits_24h"),
            F.round(credits * DOLLARS_PER_CREDIT, 2).alias("estimated_cost_usd_24h"),
            safe_divide(_overflow_safe_sum("execution_ms"), lit(MS_PER_MINUTE)).alias(
                "active_minutes_24h"
            ),
            count("query_id").alias("query_count_24h"),
            safe_divide(_overflow_safe_sum("queued_ms"), lit(MS_PER_MINUTE)).alias(
                "minutes_queries_waited_24h"
            ),
        )
    )


def summarise_by_warehouse_size(statements: DataFrame) -> DataFrame:
    """Aggregate execution, queue and compile times and data scanned by warehouse size."""

    def rounded_mean(column: str, unit: int, scale: int) -> Column:
        value_count = count(column).cast("decimal(19,0)")
        return rounded_quotient(_overflow_safe_sum(column), value_count * unit, scale)

    return statements.groupBy("warehouse_size").agg(
        count("*").alias("query_count"),
        rounded_mean("execution_ms", MS_PER_SECOND, 1).alias("avg_exec_seconds"),
        rounded_quotient(F.max("execution_ms"), MS_PER_SECOND, 1).alias(
            "max_exec_seconds"
        ),
        rounded_mean("queued_ms", MS_PER_SECOND, 1).alias("avg_queue_seconds"),
        rounded_mean("compile_ms", MS_PER_SECOND, 1).alias("avg_compile_seconds"),
        rounded_mean("bytes_scanned", BYTES_PER_GB, 2).alias("avg_gb_scanned"),
    )


def get_slowest_statements(
    statements: DataFrame, limit: int, preview_length: int = 80
) -> DataFrame:
    """Return the longest-running statements, each with a preview of its query text."""
    order = [desc_nulls_last("execution_ms"), "query_id"]
    return top_n(statements, order, limit, "slow_rank").select(
        "slow_rank",
        "query_id",
        "query_type",
        "warehouse_size",
        substring("query_text", 1, preview_length).alias("query_preview"),
        rounded_quotient(col("execution_ms"), MS_PER_MINUTE, 2).alias("exec_minutes"),
        rounded_quotient(col("queued_ms"), MS_PER_SECOND, 1).alias("queued_seconds"),
        rounded_quotient(col("bytes_scanned"), BYTES_PER_GB, 2).alias("gb_scanned"),
        "rows_produced",
    )


def get_latest_matching_statements(
    statements: DataFrame, pattern: str, limit: int
) -> DataFrame:
    """Return the latest statements whose text contains a case-insensitive LIKE pattern."""
    matching = statements.filter(col("query_text").ilike(f"%{pattern}%"))
    projected = matching.select("query_id", "query_text", "start_time", "rows_produced")
    return top_n(
        projected, [desc("start_time"), desc("query_id")], limit, "recency_rank"
    )


def _overflow_safe_sum(column: str) -> Column:
    """Sum an integer column as a decimal to avoid overflow."""
    return F.sum(col(column).cast("decimal(20,0)"))
