"""Versioned Parquet tables with atomic commits.

Plain Parquet has no MERGE and no safe overwrite, so rows are always written to a new directory
and a small numbered manifest then lists the directories that make up the table. An interrupted
job leaves only an orphaned directory. Nothing is ever deleted, which keeps earlier versions
readable and makes swaps and rollbacks metadata-only operations.
"""

import json
import posixpath
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimlake.errors import ConcurrentRunError, MissingInputError
from claimlake.functions.calendar import utc_now
from claimlake.operators.lineage import new_scratch_path
from claimlake.operators.shaping import create_literal_df
from claimlake.sources import catalog
from claimlake.sources.files import Folder
from claimlake.sources.layout import (
    Definition,
    filter_partition_folders,
    build_glob_pattern,
    get_partition_name,
)

RESTORE, UNDROP = "restore", "undrop"


@dataclass(frozen=True)
class Snapshot:
    """A table's state: its data directories with row counts, and its writer's progress markers."""

    definition: Definition
    folders: Mapping[str, int] = field(default_factory=dict)
    marks: Mapping[str, Any] = field(default_factory=dict)

    @property
    def row_count(self) -> int:
        """The total row count, as read back from the data directories at write time."""
        return sum(self.folders.values())

    def rows_by_part(self) -> Counter[str]:
        """Return the recorded row count for each partition."""
        counts: Counter[str] = Counter()
        for path, row_count in self.folders.items():
            counts[get_partition_name(path)] += row_count
        return counts


@dataclass(frozen=True)
class Version:
    """A committed table version. Dropping the table commits a version without a snapshot.

    `epoch` is the version at which the table was last created or rolled back. Rows that a stream
    wrote before then may no longer be present.
    """

    number: int
    committed_at: datetime
    operation: str
    snapshot: Snapshot | None
    epoch: int


class StoredTable:
    """A versioned table at a path, registered in the SQL catalog if it has a `catalog_name`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        catalog_name: str | None = None,
        clock: Callable[[], datetime] = utc_now,
    ):
        self.spark = spark
        self.catalog_name = catalog_name
        self._clock = clock
        self._log = Folder(spark, f"{path}/versions")
        self.path = posixpath.dirname(self._log.path)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "StoredTable":
        """Return a handle to a not-yet-created table in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, label))

    def versions(self) -> Iterator[Version]:
        """Yield every version, newest first."""
        for number in range(self._log.last_number(".json"), 0, -1):
            yield _deserialize_version(number, self._log.read(f"{number}.json"))

    def latest(self) -> Version:
        """Return the latest version, or version 0 if the table was never written."""
        return next(self.versions(), Version(0, datetime.min, "none", None, 0))

    def exists(self) -> bool:
        """Return whether the table has been created and not dropped since."""
        return self.latest().snapshot is not None

    def snapshot(self, version: Version | None = None) -> Snapshot:
        """Return the snapshot of a version, defaulting to the latest."""
        snapshot = (version or self.latest()).snapshot
        if snapshot is None:
            raise MissingInputError(f"There is no table at {self.path}")
        return snapshot

    def marks(self) -> Mapping[str, Any]:
        """Return the writer's progress markers, or an empty mapping if the table does not exist."""
        snapshot = self.latest().snapshot
        return snapshot.marks if snapshot else {}

    def read(
        self, snapshot: Snapshot | None = None, parts: Iterable | None = None
    ) -> DataFrame:
        """Read a snapshot (the latest by default), optionally only the partitions in `parts`."""
        snapshot = snapshot or self.snapshot()
        paths = (
            list(snapshot.folders)
            if parts is None
            else filter_partition_folders(snapshot.folders, parts)
        )
        schema = snapshot.definition.schema.toNullable()
        if not paths:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.options(**snapshot.definition.read_options(paths[0]))
        return reader.schema(schema).parquet(*paths).to(schema)

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the partitions that these rows would be written to."""
        return _collect_distinct_values(rows, self.snapshot().definition.part())

    def buckets_of(self, keys_df: DataFrame) -> list[str]:
        """Return the buckets that these keys hash to."""
        return _collect_distinct_values(keys_df, self.snapshot().definition.bucket())

    def location(self, snapshot: Snapshot | None = None) -> str:
        """Return a glob matching exactly the directories of a snapshot (the latest by default)."""
        if paths := sorted((snapshot or self.snapshot()).folders):
            return build_glob_pattern(paths)
        empty_dir = Folder(self.spark, f"{self.path}/data/empty")
        empty_dir.make()
        return empty_dir.path

    def create(self, definition: Definition) -> None:
        """Create an empty table if it does not exist."""
        latest = self.latest()
        if latest.snapshot is None:
            self.publish(Snapshot(definition.for_session(self.spark)), "create", latest)

    def replace(
        self,
        rows: DataFrame,
        definition: Definition | None = None,
        rebalance: bool = True,
        **marks,
    ) -> Snapshot:
        """Overwrite all rows and progress markers, and the definition if one is given."""
        latest = self.latest()
        staged = self.stage(
            rows, definition or self.snapshot(latest).definition, rebalance
        )
        return self.publish(
            Snapshot(staged.definition, staged.folders, marks), "replace", latest
        )

    def replace_parts(
        self,
        rows: DataFrame,
        parts: Iterable,
        seen: Version | None = None,
        rebalance: bool = True,
        **marks,
    ) -> Snapshot:
        """Truncate the given partitions and add the rows, keeping the files of other partitions.

        If the rows were computed from version `seen`, it must still be the latest version.
        """
        return self._change(
            rows, parts, marks, "replace parts", seen or self.latest(), rebalance
        )

    def append(self, rows: DataFrame, **marks) -> Snapshot:
        """Append rows to the table."""
        return self._change(rows, (), marks, "append", self.latest())

    def drop(self) -> None:
        """Drop the table if it exists; its earlier versions can still be restored."""
        latest = self.latest()
        if latest.snapshot is not None:
            self._commit(None, "drop", latest)

    def stage(
        self, rows: DataFrame, definition: Definition, rebalance: bool = True
    ) -> Snapshot:
        """Write rows to a new directory and read back their counts, without committing."""
        output_dir = f"{self.path}/data/{uuid.uuid4().hex[:16]}"
        definition = definition.for_session(self.spark)
        return Snapshot(definition, definition.write(rows, output_dir, rebalance))

    def publish(
        self, snapshot: Snapshot, operation: str, base_version: Version
    ) -> Snapshot:
        """Commit `snapshot`, provided `base_version` is still the latest version."""
        self._commit(snapshot, operation, base_version)
        return snapshot

    def register(self) -> None:
        """Register the table in a catalog that does not yet reflect its latest commit."""
        snapshot = self.snapshot()
        self._claim_layer()
        self._update_catalog(snapshot, previous=snapshot)

    def _change(
        self,
        rows: DataFrame,
        parts: Iterable,
        marks: Mapping,
        operation: str,
        base_version: Version,
        rebalance: bool = True,
    ) -> Snapshot:
        current = self.snapshot(base_version)
        replaced_dirs = set(filter_partition_folders(current.folders, parts))
        staged = self.stage(rows, current.definition, rebalance)
        retained_dirs = {
            path: count
            for path, count in current.folders.items()
            if path not in replaced_dirs
        }
        updated = Snapshot(
            current.definition,
            {**retained_dirs, **staged.folders},
            {**current.marks, **marks},
        )
        return self.publish(updated, operation, base_version)

    def _commit(
        self, snapshot: Snapshot | None, operation: str, base_version: Version
    ) -> None:
        self._claim_layer()
        is_new_epoch = operation == RESTORE or (
            base_version.snapshot is None and operation != UNDROP
        )
        epoch = base_version.number + 1 if is_new_epoch else base_version.epoch
        version = Version(
            base_version.number + 1, self._clock(), operation, snapshot, epoch
        )
        if not self._log.create(f"{version.number}.json", _serialize_version(version)):
            raise ConcurrentRunError(
                f"{self.path} was changed by another run; nothing was published"
            )
        self._update_catalog(snapshot, base_version.snapshot)

    def _claim_layer(self) -> None:
        if self.catalog_name:
            catalog.ensure_database(
                self.spark, self.catalog_name, posixpath.dirname(self.path)
            )

    def _update_catalog(
        self, snapshot: Snapshot | None, previous: Snapshot | None
    ) -> None:
        if not self.catalog_name:
            return
        if not (snapshot and previous and snapshot.definition == previous.definition):
            catalog.unpublish_table(self.spark, self.catalog_name)
        if snapshot:
            location = self.location(snapshot)
            catalog.publish_table(
                self.spark, self.catalog_name, snapshot.definition, location
            )


def _collect_distinct_values(rows: DataFrame, column: Column) -> list[str]:
    return [value for (value,) in rows.select(column).distinct().collect()]


def _serialize_version(version: Version) -> str:
    manifest = {
        "committed_at": version.committed_at.isoformat(),
        "operation": version.operation,
        "epoch": version.epoch,
    }
    if snapshot := version.snapshot:
        definition_dict = vars(snapshot.definition) | {
            "schema": snapshot.definition.schema.jsonValue()
        }
        manifest |= {
            "marks": snapshot.marks,
            "folders": snapshot.folders,
            "definition": definition_dict,
        }
    return json.dumps(manifest, indent=1)


def _deserialize_version(number: int, text: str) -> Version:
    manifest = json.loads(text)
    snapshot = None
    if definition_dict := manifest.get("definition"):
        definition = Definition(
            **definition_dict
            | {"schema": StructType.fromJson(definition_dict["schema"])}
        )
        snapshot = Snapshot(definition, manifest["folders"], manifest["marks"])
    committed_at = datetime.fromisoformat(manifest["committed_at"])
    return Version(
        number, committed_at, manifest["operation"], snapshot, manifest["epoch"]
    )
