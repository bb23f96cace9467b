"""Create the raw tables and populate them from existing source tables."""

from collections.abc import Collection

from claimlake.errors import ConfirmationRequiredError
from claimlake.schemas import INPUT_TABLES, RAW_KEYS, RAW_TABLES
from claimlake.session import map_concurrently
from claimlake.sources.layout import Definition
from claimlake.sources.stored import StoredTable
from claimlake.sources.tables import Tables
from claimlake.sources.warehouse import RAW, Warehouse

MISSING_TABLE_ROW_COUNT = -1

_TABLE_DESCRIPTIONS = {
    "raw_providers": "Providers as delivered",
    "raw_procedures": "Procedure codes as delivered",
    "raw_claims": "Yearly use and payment as delivered",
}

RAW_TABLE_DEFINITIONS = {
    name: Definition(
        schema,
        f"{_TABLE_DESCRIPTIONS[name]}; key: {', '.join(RAW_KEYS[name])}",
        "data_year",
    )
    for name, schema in RAW_TABLES.items()
}


def describe_raw_table(name: str) -> str:
    """Format a raw table's definition as text for a dry run."""
    definition = RAW_TABLE_DEFINITIONS[name]
    column_lines = (
        f"  {field.name:<30} {field.dataType.simpleString():<14} {field.metadata['comment']}"
        for field in definition.schema
    )
    return "\n".join([f"{name}: {definition.comment}", *column_lines])


def create_raw_tables(
    warehouse: Warehouse,
    table_names: Collection[str] = tuple(RAW_TABLES),
    drop_first: bool = False,
    confirmed: bool = False,
) -> dict[str, int]:
    """Create each raw table if it does not exist and return the row counts."""
    if drop_first and not confirmed:
        raise ConfirmationRequiredError(
            f"Dropping {', '.join(table_names)} first needs explicit confirmation"
        )
    for name in table_names:
        table = warehouse.table(RAW, name)
        if drop_first:
            table.drop()
        table.create(RAW_TABLE_DEFINITIONS[name])
    return count_raw_rows(warehouse, table_names)


def count_raw_rows(
    warehouse: Warehouse, table_names: Collection[str] = tuple(RAW_TABLES)
) -> dict[str, int]:
    """Read each raw table and return its row count, or -1 if it does not exist."""
    tables = [warehouse.table(RAW, name) for name in table_names]
    return dict(
        zip(table_names, map_concurrently(warehouse.spark, _count_rows, tables))
    )


def import_raw_tables(
    warehouse: Warehouse,
    source: Tables,
    table_names: Collection[str] = tuple(RAW_TABLES),
) -> dict[str, int]:
    """Overwrite input tables with exact copies from `source` and return the row counts."""

    def copy_table(name: str) -> int:
        definition = RAW_TABLE_DEFINITIONS.get(name) or Definition(
            INPUT_TABLES[name], "As delivered"
        )
        return (
            warehouse.table(RAW, name).replace(source.read(name), definition).row_count
        )

    return dict(
        zip(table_names, map_concurrently(warehouse.spark, copy_table, table_names))
    )


def _count_rows(table: StoredTable) -> int:
    return table.read().count() if table.exists() else MISSING_TABLE_ROW_COUNT
