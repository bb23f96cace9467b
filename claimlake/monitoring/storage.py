"""Storage usage of tables and their copies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimlake.functions.numbers import BYTES_PER_GB, rounded_quotient
from claimlake.operators.ranking import number_rows

STORAGE_TYPES = ("active", "time_travel", "failsafe")


def get_table_storage_gb(
    tables: DataFrame, schema: str, name_pattern: str
) -> DataFrame:
    """Return sizes in GB for tables in `schema` that match a LIKE pattern, ranked by name."""
    table_filter = (col("table_schema") == schema) & col("table_name").like(
        name_pattern
    )
    size_columns = (
        rounded_quotient(col(f"{storage_type}_bytes"), BYTES_PER_GB, 3).alias(
            f"{storage_type}_gb"
        )
        for storage_type in STORAGE_TYPES
    )
    return number_rows(
        tables.filter(table_filter), ["table_name", "table_id"], "name_order"
    ).select(
        "table_id",
        "name_order",
        "table_catalog",
        "table_schema",
        "table_name",
        *size_columns,
    )
