"""Map codes to labels using small static lookups, without a join."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, try_element_at, when

from claimlake.functions.literals import sql_literal_list


def label_by_code(code: Column, labels: Mapping[str, str]) -> Column:
    """Return the label for an exact match on `code`, or null if there is none."""
    return try_element_at(
        expr(f"map({sql_literal_list(chain(*labels.items()))})"), code
    )


def label_by_range(value: Column, ranges: Mapping[str, tuple]) -> Column:
    """Return the first label whose inclusive `(low, high)` range contains `value`, or null."""
    return coalesce(
        *(when(value.between(*bounds), label) for label, bounds in ranges.items())
    )
