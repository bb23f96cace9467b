"""Task history analysis for merge tasks and the streams they consume."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, floor, lit, when

from claimlake.defaults import RETENTION
from claimlake.functions.calendar import timestamp_ntz_literal
from claimlake.operators.ranking import number_rows, top_n_per_key

SECONDS_PER_HOUR = 3_600


def compute_stream_staleness(
    runs: DataFrame, now: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Compute when each stream's unconsumed changes expire, ranked by earliest expiry.

    For a stream that has never been consumed, retention starts at its first scheduled run.
    """
    last_consumed = F.max(when(col("task_state") == "succeeded", col("completed_time")))
    stale_after = col("stale_after")
    now_ts = timestamp_ntz_literal(now)
    seconds_left = (stale_after - now_ts).cast("decimal(20,6)")
    streams = (
        runs.dropna(subset="stream_name")
        .groupBy("stream_name")
        .agg(
            last_consumed.alias("last_consumed_at"),
            (coalesce(last_consumed, F.min("scheduled_time")) + lit(retention)).alias(
                "stale_after"
            ),
        )
        .withColumn(
            "hours_until_stale", floor(seconds_left / SECONDS_PER_HOUR).cast("bigint")
        )
        .withColumn("stale", stale_after <= now_ts)
    )
    ranked = number_rows(streams, ["stale_after", "stream_name"], "urgency_rank")
    return ranked.withColumn("urgency_rank", col("urgency_rank").cast("int"))


def get_latest_runs(runs: DataFrame, since: datetime, limit: int) -> DataFrame:
    """Return each task's latest runs in any state, ordering unstarted runs by scheduled time."""
    recent = runs.filter(col("scheduled_time") >= timestamp_ntz_literal(since))
    order = [coalesce("query_start_time", "scheduled_time").desc(), desc("run_id")]
    return top_n_per_key(recent, ["task_name"], order, limit, "run_rank").select(
        "task_name",
        "run_rank",
        "run_id",
        "task_state",
        "query_start_time",
        "completed_time",
        "rows_affected",
        "error_message",
    )
