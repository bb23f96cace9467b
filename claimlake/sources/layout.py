"""Table partitioning and bucketing, so reads and writes touch only the relevant directories.

A partition is named after its value, such as `2022`, plus the key's hash bucket in a bucketed
table, such as `2022/bucket-3`. A value or bucket alone selects all partitions that share it.
"""

import os
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr
from pyspark.sql.types import StructType

from claimlake.sources.files import Folder

# Config key for the bucket count of new tables. Aim for about 1 GB per partition.
BUCKETS_SETTING = "spark.claimlake.buckets"
DEFAULT_BUCKETS = 4

# Hexadecimal keys make up much of each fact or change log row, and Snappy cannot compress them.
COMPRESSION = "zstd"

_HIDDEN_PART = "stored_part"
_HIDDEN_BUCKET = "stored_bucket"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Definition:
    """A table's schema, comment, and SQL expressions for partitioning and bucketing.

    If `part_by` is a plain column name, it becomes a partition column and filters on it benefit
    from partition pruning. `bucket_by` lists the key columns of a merge target.
    """

    schema: StructType
    comment: str
    part_by: str = "'all'"
    bucket_by: str | None = None
    buckets: int | None = None

    def for_session(self, spark: SparkSession) -> "Definition":
        """Return the definition, defaulting an unset bucket count to the session's."""
        if not self.bucket_by or self.buckets:
            return self
        return replace(
            self, buckets=int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        )

    def part(self) -> Column:
        """Return an expression for a row's partition name."""
        value = _partition_value(self.part_by)
        return concat_ws("/", value, self.bucket()) if self.bucket_by else value

    def bucket(self) -> Column:
        """Return an expression for a key's bucket name."""
        return expr(
            f"concat('bucket-', pmod(xxhash64({self.bucket_by}), {self.buckets}))"
        )

    def read_options(self, path: str) -> dict[str, str]:
        """Return options for reading partitions of multiple writes on the file system of `path`."""
        if not self._is_partitioned():
            return {"recursiveFileLookup": "true"}
        uri = urlsplit(path)
        root = f"{uri.scheme}://{uri.netloc}/"
        return {"basePath": root, "ignoreInvalidPartitionPaths": "true"}

    def write(
        self, rows: DataFrame, output_dir: str, rebalance: bool = True
    ) -> dict[str, int]:
        """Write rows to a new directory and return the row count read back per partition path.

        If `rebalance` is False, the rows of a bucketed table are not shuffled first, so each task
        writes a file to every partition it has rows for.
        """
        spark = rows.sparkSession
        rows = rows.to(self.schema)
        partition_cols = [self.part_by if self._is_partitioned() else _HIDDEN_PART]
        if not self._is_partitioned():
            rows = rows.withColumn(_HIDDEN_PART, _partition_value(self.part_by))
        if self.bucket_by:
            partition_cols.append(_HIDDEN_BUCKET)
            rows = rows.withColumn(_HIDDEN_BUCKET, self.bucket())
            if rebalance:
                rows = rows.hint("rebalance", *partition_cols)
        rows.write.partitionBy(*partition_cols).parquet(
            output_dir, compression=COMPRESSION
        )

        written_df = spark.read.schema(rows.schema).parquet(output_dir)
        counts_df = written_df.groupBy(
            _partition_value(partition_cols[0]), *partition_cols[1:]
        ).count()
        counts_by_path = {}
        for value, *buckets, count in sorted(counts_df.collect()):
            path = f"{output_dir}/{partition_cols[0]}={value}"
            for bucket in buckets:
                # Rename the directory so SQL clients do not see the bucket as an extra column.
                Folder(spark, f"{path}/{_HIDDEN_BUCKET}={bucket}").move_to(
                    f"{path}/{bucket}"
                )
            counts_by_path["/".join([path, *buckets])] = count
        return counts_by_path

    def _is_partitioned(self) -> bool:
        return self.part_by in self.schema.names


def get_partition_name(path: str) -> str:
    """Extract the partition name from a directory path."""
    return path.rpartition("=")[2]


def filter_partition_folders(paths: Iterable[str], partitions: Iterable) -> list[str]:
    """Return the paths that belong to any of the given partitions."""
    requested = set(map(str, partitions))
    return [
        path
        for path in paths
        if requested & {get_partition_name(path), *get_partition_name(path).split("/")}
    ]


def build_glob_pattern(paths: Sequence[str]) -> str:
    """Build a single glob pattern that matches one or more directories."""
    if len(paths) == 1:
        return paths[0]
    parent = os.path.commonprefix(paths).rpartition("/")[0] + "/"
    return parent + "{" + ",".join(path.removeprefix(parent) for path in paths) + "}"


def _partition_value(expression: str) -> Column:
    return expr(f"coalesce(cast({expression} AS string), '{_HIVE_DEFAULT_PARTITION}')")
