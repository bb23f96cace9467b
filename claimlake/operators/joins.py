"""Skew-tolerant many-to-one joins and size-based broadcast hints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import AtomicType, BinaryType, StringType

from claimlake.operators.lineage import checkpoint_with_metrics

BROADCAST_BUDGET_BYTES = 64 * 1024**2

# Hash table overhead per row and per value, excluding variable-length data.
_BYTES_PER_ROW = 32
_BYTES_PER_VALUE = 12


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `rows` to a lookup `table` with one row per key, tolerating skewed join keys.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides come directly
    from a shuffle. A table just grouped by the join key would skip its shuffle and disable skew
    handling. Null-safe equality partitions by different expressions than the grouping, which
    forces the separate shuffle that AQE needs.
    """
    if not match_nulls:
        table = table.dropna(subset=list(keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate each row's broadcast size in bytes, including the full length of its strings."""
    sizes = [f"{_BYTES_PER_ROW + _BYTES_PER_VALUE * len(table.columns)}L"]
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            sizes.append(f"zeroifnull(octet_length(`{field.name}`))")
        elif not isinstance(field.dataType, AtomicType):
            sizes.append(f"zeroifnull(octet_length(to_json(`{field.name}`)) * 4L)")
    return expr(" + ".join(sizes))


def fits_broadcast(size_bytes: int | None) -> bool:
    """Return whether a table's summed `estimate_row_bytes` is within the broadcast budget."""
    return (size_bytes or 0) <= BROADCAST_BUDGET_BYTES


def broadcast_if_small(table: DataFrame, size_bytes: int | None) -> DataFrame:
    """Hint a broadcast join if the summed `estimate_row_bytes` fits, else a sort-merge join."""
    return broadcast(table) if fits_broadcast(size_bytes) else table.hint("merge")


def materialize_for_join(table: DataFrame) -> DataFrame:
    """Checkpoint a table, estimate its size, and add a broadcast hint if it fits.

    The planner cannot predict the output size of a filter or aggregation. It would shuffle the
    large side of the join before discovering that the shuffle was unnecessary.
    """
    checkpointed, metrics = checkpoint_with_metrics(
        table, bytes=F.sum(estimate_row_bytes(table))
    )
    return broadcast_if_small(checkpointed, metrics["bytes"])
