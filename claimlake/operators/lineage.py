"""Checkpointing of intermediate results to shared storage so they survive executor loss."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from claimlake.errors import ClaimlakeError

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, made ready for checkpoints.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    with _setup_lock:
        directory = (
            spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
        )
        if directory is None:
            if not re.fullmatch(r"local(\[.*\])?", context.master):
                raise ClaimlakeError(
                    f"Set {CHECKPOINT_DIR_SETTING} to a folder all executors share"
                )
            directory = tempfile.mkdtemp(prefix="claimlake-")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(directory)
    return directory.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` and return the checkpointed DataFrame."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows`, collecting the row count (key `rows`) and `metrics` in the same pass."""
    observed, observation = _observe(rows, metrics)
    return checkpoint(observed), observation.get


def checkpoint_to_parquet(rows: DataFrame, prefix: str = "saved") -> DataFrame:
    """Write `rows` to the checkpoint directory as compressed Parquet and read them back."""
    return _write_and_read_parquet(rows, new_scratch_path(rows.sparkSession, prefix))


@contextmanager
def staged(
    rows: DataFrame, **metrics: Column
) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
    """Like `checkpoint_with_metrics`, but use temporary Parquet files that are deleted on exit."""
    spark = rows.sparkSession
    observed, observation = _observe(rows, metrics)
    path = new_scratch_path(spark, "staged")
    try:
        yield _write_and_read_parquet(observed, path), observation.get
    finally:
        staging_dir = spark._jvm.org.apache.hadoop.fs.Path(path)
        staging_dir.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            staging_dir, True
        )


class LoopState:
    """Loop state staged in Parquet, retaining only the latest iteration's files.

    A checkpoint keeps the planner's size estimate, which every join multiplies. In a loop it soon
    has millions of digits, making planning slower than execution. Reading files resets it.
    """

    def __init__(self, rows: DataFrame):
        self._files = ExitStack()
        self.advance(rows)

    def advance(self, rows: DataFrame) -> None:
        """Stage `rows` and delete the old state; checkpoint anything else derived from it first."""
        with self._files.pop_all():
            self.rows, metrics = self._files.enter_context(staged(rows))
        self.count: int = metrics["rows"]

    def __enter__(self) -> "LoopState":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.close()


def _observe(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return (
        rows.observe(observation, count("*").alias("rows"), *metric_cols),
        observation,
    )


def _write_and_read_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
