"""Log every micro-batch attempt using the `task_history` table schema.

Sharing the schema lets the stale-stream and recent-run reports cover this library's own streams.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimlake.functions.calendar import utc_now
from claimlake.schemas import TASK_HISTORY
from claimlake.sources.files import Folder
from claimlake.sources.stored import StoredTable


def run_and_record(
    table: StoredTable,
    process: Callable[[DataFrame, int], int],
    batch: DataFrame,
    batch_id: int,
) -> None:
    """Process a micro-batch and write the outcome to the table's run log, even on failure."""
    table_name = posixpath.basename(table.path)
    started_at = utc_now()
    run = {
        "run_id": batch_id,
        "task_name": table_name,
        "stream_name": table_name,
        "task_state": "failed",
        "scheduled_time": started_at,
        "query_start_time": started_at,
    }
    try:
        run.update(rows_affected=process(batch, batch_id), task_state="succeeded")
    except Exception as error:
        run["error_message"] = str(error)
        raise
    finally:
        run_json = json.dumps(
            {**run, "completed_time": utc_now()}, default=datetime.isoformat
        )
        _runs_folder(table).create(f"{batch_id}-{uuid.uuid4().hex[:8]}.json", run_json)


def read_run_log(spark: SparkSession, tables: Iterable[StoredTable]) -> DataFrame:
    """Read the run logs of the streams that write to the given tables."""
    log_paths = [folder.path for folder in map(_runs_folder, tables) if folder.exists()]
    return spark.read.schema(TASK_HISTORY).json(log_paths)


def _runs_folder(table: StoredTable) -> Folder:
    return Folder(table.spark, f"{table.path}/runs")
