"""Write a stream to a stored table with exactly-once semantics, hourly or on demand."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimlake.errors import ConcurrentRunError, MissingInputError
from claimlake.sources.files import Folder
from claimlake.sources.stored import StoredTable
from claimlake.streaming.run_log import run_and_record

HOURLY_TRIGGER_INTERVAL = "60 minutes"


def start_stream(
    stream_df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], int],
    hourly: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to `process_batch`, which returns a row count, and log the outcome.

    Checkpoints are stored under the target table's path, one per epoch. A dropped and recreated
    table therefore reprocesses the whole feed, while a table rolled back to the middle of the feed
    is rejected. Unless `hourly` is set, the query stops after processing all available data.
    """
    epoch = table.latest().epoch
    checkpoint_path = require_checkpoint(table)

    def process_with_epoch_check(batch_df: DataFrame, batch_id: int) -> int:
        if table.latest().epoch != epoch:
            raise ConcurrentRunError(
                f"{table.path} was replaced or rolled back under its stream"
            )
        return process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": HOURLY_TRIGGER_INTERVAL}
        if hourly
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(partial(run_and_record, table, process_with_epoch_check))
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )


def start_merge_stream(
    stream_df: DataFrame,
    table: StoredTable,
    merge_batch: Callable[..., object],
    hourly: bool,
) -> StreamingQuery:
    """Call `merge_batch(batch_df, batch_id=...)` for each new, non-empty micro-batch.

    The callback must record `batch_id` in its commit metadata (`marks`). Spark advances the
    checkpoint only after the merge returns, so a failure in between replays the batch. The
    committed batch ID makes that replay a no-op.
    """

    def merge_if_new(batch_df: DataFrame, batch_id: int) -> int:
        if not is_new_batch(table, batch_id):
            return 0
        try:
            if row_count := batch_df.persist().count():
                merge_batch(batch_df, batch_id=batch_id)
            return row_count
        finally:
            batch_df.unpersist()

    return start_stream(stream_df, table, merge_if_new, hourly)


def require_checkpoint(table: StoredTable) -> str:
    """Return the stream's checkpoint path; raise if it is missing but batches were committed."""
    checkpoint_dir = Folder(table.spark, f"{table.path}/stream/{table.latest().epoch}")
    if _get_last_batch_id(table) >= 0 and not checkpoint_dir.exists():
        raise MissingInputError(
            f"{table.path} holds streamed rows but not the stream's position, as after a clone or "
            "a rollback; going on would repeat or skip changes, so drop it and stream it anew"
        )
    return checkpoint_dir.path


def is_new_batch(table: StoredTable, batch_id: int) -> bool:
    """Return True if the batch has not yet been committed to the table."""
    return batch_id > _get_last_batch_id(table)


def _get_last_batch_id(table: StoredTable) -> int:
    return table.snapshot().marks.get("batch_id", -1)
