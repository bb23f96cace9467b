"""A warehouse of stored tables, organized into layers under one root directory."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from claimlake.errors import ClaimlakeError
from claimlake.operators.lineage import new_scratch_path
from claimlake.schemas import INPUT_TABLES
from claimlake.sources.files import Folder
from claimlake.sources.stored import StoredTable

RAW, STAGING, MARTS, REPORTS = LAYERS = ("raw", "staging", "marts", "reports")
PRODUCTION = "prod"

_NAME_PATTERN = re.compile(r"\w+", re.ASCII)


@dataclass(frozen=True)
class Warehouse:
    """Resolves tables to their storage paths and catalog names.

    Environments are isolated either by separate roots (and `catalog_prefix` values) or by
    `schema_isolation`. With the latter, they share the root and its raw layer, and every
    non-production `target` builds into its own layers, such as `dev_marts`.
    """

    spark: SparkSession
    root: str
    target: str = PRODUCTION
    schema_isolation: bool = False
    catalog_prefix: str = ""
    in_catalog: bool = True

    def __post_init__(self):
        if not _NAME_PATTERN.fullmatch(self.catalog_prefix + self.target):
            raise ClaimlakeError(
                "Targets and catalog prefixes take letters, digits and _ only"
            )

    def layer_name(self, layer: str) -> str:
        """Return a layer's name for this target."""
        is_shared = (
            layer == RAW or self.target == PRODUCTION or not self.schema_isolation
        )
        return layer if is_shared else f"{self.target.lower()}_{layer}"

    def layer_path(self, layer: str) -> str:
        """Return a layer's fully qualified path.

        The catalog would resolve a relative path against its own warehouse directory.
        """
        return Folder(self.spark, f"{self.root}/{self.layer_name(layer)}").path

    def catalog_name(self, layer: str, name: str) -> str:
        """Return the qualified catalog name of a table or view."""
        return f"{self.catalog_prefix}{self.layer_name(layer)}.{name}"

    def table(self, layer: str, name: str) -> StoredTable:
        """Return a handle to a table in a layer, whether or not it exists yet."""
        if layer not in LAYERS or not _NAME_PATTERN.fullmatch(name):
            raise ClaimlakeError(
                f"{layer}.{name} does not name a table in a layer of {LAYERS}"
            )
        catalog_name = self.catalog_name(layer, name) if self.in_catalog else None
        return StoredTable(self.spark, f"{self.layer_path(layer)}/{name}", catalog_name)

    def table_names(self) -> list[tuple[str, str]]:
        """Return `(layer, name)` for every existing table."""
        return [
            (layer, name)
            for layer in LAYERS
            for name in Folder(self.spark, self.layer_path(layer)).names()
            if _NAME_PATTERN.fullmatch(name) and self.table(layer, name).exists()
        ]

    def read(self, name: str) -> DataFrame:
        """Read the latest snapshot of an input table or mart."""
        return self._input_or_mart(name).read()

    def version(self, name: str) -> int:
        """Return the latest version number of an input table or mart."""
        return self._input_or_mart(name).latest().number

    def sql_name(self, name: str) -> str:
        """Register an input table or mart in the catalog and return its SQL identifier."""
        table = self._input_or_mart(name)
        table.register()
        return table.catalog_name

    def clone_into(self, sandbox: "Warehouse") -> list[tuple[str, str]]:
        """Deep clone the tables missing from `sandbox` and return their `(layer, name)` pairs."""
        cloned = []
        for layer, name in self.table_names():
            target_table = sandbox.table(layer, name)
            latest = target_table.latest()
            if latest.snapshot is None:
                source_table = self.table(layer, name)
                snapshot = source_table.snapshot()
                staged = target_table.stage(
                    source_table.read(snapshot), snapshot.definition, rebalance=False
                )
                target_table.publish(
                    replace(staged, marks=snapshot.marks), "clone", latest
                )
                cloned.append((layer, name))
        return cloned

    def _input_or_mart(self, name: str) -> StoredTable:
        return self.table(RAW if name in INPUT_TABLES else MARTS, name)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse outside the catalog, for a dry run whose tables are read later."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), in_catalog=False)


@contextmanager
def trial_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield an empty warehouse for a dry run and drop its catalog databases on exit."""
    prefix = f"trial_{uuid.uuid4().hex}_"
    try:
        yield Warehouse(
            spark, new_scratch_path(spark, "warehouse"), catalog_prefix=prefix
        )
    finally:
        for layer in reversed(LAYERS):
            spark.sql(f"DROP DATABASE IF EXISTS {prefix}{layer} CASCADE")
