"""Format Python values as SQL literals."""

from collections.abc import Iterable


def sql_string_literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_literal_list(values: Iterable[str | int]) -> str:
    """Format strings or integers as a comma-separated list of SQL literals."""
    return ", ".join(
        sql_string_literal(value) if isinstance(value, str) else str(value)
        for value in values
    )
