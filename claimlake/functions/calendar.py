"""Date and time helpers. Timestamps are timezone-naive, so the session time zone has no effect."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    expr,
    hour,
    lit,
    make_date,
    quarter,
    timestamp_add,
)

# The fiscal year starts on October 1, three months before the calendar year it is named after.
FISCAL_LEAD_MONTHS = 3


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_sql(timestamp: datetime) -> str:
    """Format a datetime as a SQL `TIMESTAMP_NTZ` literal."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `TIMESTAMP_NTZ` literal column; `lit` would apply the system time zone."""
    return expr(timestamp_ntz_sql(timestamp))


def fiscal_year(date: Column) -> Column:
    """Return the fiscal year of a date."""
    return F.year(add_months(date, FISCAL_LEAD_MONTHS))


def fiscal_quarter(date: Column) -> Column:
    """Return the fiscal quarter of a date; Q1 is October to December."""
    return quarter(add_months(date, FISCAL_LEAD_MONTHS))


def year_start(year: Column) -> Column:
    """Return January 1 of `year`, the date assigned to yearly facts."""
    return make_date(year, lit(1), lit(1))


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour; `date_trunc` would shift hours that fall in a DST gap."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return timestamp_add("HOUR", hour(timestamp), midnight)
