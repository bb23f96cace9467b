"""Entries in the Spark catalog, through which SQL and BI clients reach the warehouse.

Tables are external, so withdrawing an entry never touches a file. Entries that belong to anyone
else are refused rather than replaced.
"""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField

from claimlake.errors import NameConflictError
from claimlake.functions.literals import sql_string_literal
from claimlake.sources.files import Folder
from claimlake.sources.layout import Definition


def ensure_database(spark: SparkSession, qualified_name: str, location: str) -> None:
    """Create the database for `database.table` if missing, and verify that it is at `location`."""
    database = qualified_name.partition(".")[0]
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_string_literal(location)}"
    )
    actual_location = unquote(spark.catalog.getDatabase(database).locationUri)
    if Folder(spark, actual_location).path != Folder(spark, unquote(location)).path:
        raise NameConflictError(
            f"The database {database} belongs to {actual_location}; choose a catalog prefix"
        )


def publish_table(
    spark: SparkSession, name: str, definition: Definition, location: str
) -> None:
    """Set a table's location to a Parquet directory glob, creating it with comments if missing."""
    if _is_published(spark, name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string_literal(location)}")
        return
    options = (
        f"{key} {sql_string_literal(value)}"
        for key, value in definition.read_options(location).items()
    )
    spark.sql(
        f"CREATE TABLE {name} ({', '.join(map(_column_ddl, definition.schema))}) USING parquet "
        f"OPTIONS ({', '.join(options)}) "
        f"COMMENT {sql_string_literal(definition.comment)} LOCATION {sql_string_literal(location)}"
    )
    # Spark infers the partition column from directory names and loses its comment, so restore it.
    for field in definition.schema:
        if field.name == definition.part_by and (
            comment := field.metadata.get("comment")
        ):
            spark.sql(
                f"ALTER TABLE {name} ALTER COLUMN {field.name} COMMENT {sql_string_literal(comment)}"
            )


def unpublish_table(spark: SparkSession, name: str) -> None:
    """Drop a table from the catalog if it exists."""
    if _is_published(spark, name):
        spark.sql(f"DROP TABLE {name}")


def publish_view(
    spark: SparkSession,
    name: str,
    comment: str,
    column_comments: Mapping[str, str],
    query: str,
) -> None:
    """Create or replace a view with comments. `column_comments` must be in query column order."""
    columns = ", ".join(
        f"{col} COMMENT {sql_string_literal(text)}"
        for col, text in column_comments.items()
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} ({columns}) COMMENT {sql_string_literal(comment)} AS {query}"
    )


def _is_published(spark: SparkSession, name: str) -> bool:
    if not spark.catalog.tableExists(name):
        return False
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise NameConflictError(
            f"{name} was not published by this library and is left as it is"
        )
    return True


def _column_ddl(field: StructField) -> str:
    ddl = f"{field.name} {field.dataType.simpleString()}"
    comment = field.metadata.get("comment")
    return f"{ddl} COMMENT {sql_string_literal(comment)}" if comment else ddl
