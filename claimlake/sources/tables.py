"""Batch and streaming readers for input tables stored as Parquet files."""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimlake.errors import MissingInputError
from claimlake.schemas import INPUT_TABLES
from claimlake.sources.files import Folder
from claimlake.sources.warehouse import RAW, Warehouse


@dataclass(frozen=True)
class Feed:
    """A Parquet file, or a directory that receives new Parquet files, with its declared schema."""

    spark: SparkSession
    path: str
    schema: StructType
    files_per_batch: int | None = None

    # Whether this feed's changes have already been applied to the raw tables.
    is_applied: ClassVar[bool] = False
    _options: ClassVar[Mapping[str, bool]] = {}

    def read(self) -> DataFrame:
        """Read all currently available data as a batch."""
        reader = self.spark.read.schema(self.schema).options(**self._options)
        return reader.parquet(self.existing_path())

    def stream(self) -> DataFrame:
        """Read the feed as a streaming DataFrame."""
        path = self.existing_path()
        if Folder(self.spark, path).is_file():
            # The file stream source rejects a single file path but accepts a glob that matches it.
            parent, name = posixpath.split(path)
            path = f"{parent}/{{{name}}}"
        reader = self.spark.readStream.schema(self.schema).options(**self._options)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(path)

    def existing_path(self) -> str:
        """Return the fully qualified path, raising `MissingInputError` if nothing matches it."""
        folder = Folder(self.spark, self.path)
        if not folder.matches_anything():
            raise MissingInputError(f"There is nothing to read at {self.path}")
        return folder.path


class LoadLog(Feed):
    """The change log written by a warehouse's own loads, with one subdirectory per load."""

    is_applied = True
    _options = {"recursiveFileLookup": True}

    def existing_path(self) -> str:
        """Return the fully qualified path, creating an empty log if no load has run yet."""
        Folder(self.spark, self.path).make()
        return super().existing_path()


@dataclass(frozen=True)
class TableFolder:
    """A directory with one `<table>.parquet` file or subdirectory for each input table."""

    spark: SparkSession
    path: str

    def feed(self, name: str) -> Feed:
        """Return the feed for a table."""
        return Feed(self.spark, f"{self.path}/{name}.parquet", INPUT_TABLES[name])

    def read(self, name: str) -> DataFrame:
        """Read all rows of a table."""
        return self.feed(name).read()

    def version(self, name: str) -> float:
        """Return a table's modification time, which changes whenever it is rewritten."""
        return Folder(self.spark, self.path).modified_at(f"{name}.parquet")

    def sql_name(self, name: str) -> str:
        """Return the SQL identifier for a table."""
        return f"parquet.`{self.feed(name).existing_path().replace('`', '``')}`"

    def names(self) -> list[str]:
        """List the input tables present in the directory."""
        folder = Folder(self.spark, self.path)
        return [name for name in INPUT_TABLES if folder.has(f"{name}.parquet")]


Tables = TableFolder | Warehouse


def open_tables(spark: SparkSession, path: str) -> Tables:
    """Open `path` as a `Warehouse` if it has a raw layer, otherwise as a `TableFolder`."""
    return (
        Warehouse(spark, path)
        if Folder(spark, path).has(RAW)
        else TableFolder(spark, path)
    )


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One table of the warehouse or table folder at `path`."""
    return open_tables(spark, path).read(name)


def open_feed(spark: SparkSession, path: str, name: str) -> Feed:
    """The change log or the payer feed of the warehouse or table folder at `path`."""
    tables = open_tables(spark, path)
    if isinstance(tables, Warehouse):
        return Feed(spark, tables.table(RAW, name).location(), INPUT_TABLES[name])
    return tables.feed(name)


def preview(df: DataFrame, num_rows: int) -> DataFrame:
    """Return up to `num_rows` arbitrary rows of a Parquet scan, reading just enough of its files.

    When written out, a plain `limit` would first read that many rows from every file.
    """
    files = sorted(map(unquote, df.inputFiles()))
    num_files = 1
    while num_files < len(files):
        sample_df = df.sparkSession.read.schema(df.schema).parquet(*files[:num_files])
        if sample_df.count() >= num_rows:
            return sample_df.limit(num_rows)
        num_files *= 4
    return df.limit(num_rows)
