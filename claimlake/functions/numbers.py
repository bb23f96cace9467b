"""Exact decimal arithmetic. Amounts stay decimal until they are cast for report output."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when
from pyspark.sql.types import DataType

BYTES_PER_GB = 1024**3

_DIGITS = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
# Limit exponents to four digits, since the cast would try to expand larger ones in full.
_CASTABLE_PATTERN = rf"^ *[+-]?{_DIGITS}(?:[eE][+-]?0*[0-9]{{1,4}})? *\z"
_ZERO_OR_UNDERFLOW_PATTERN = rf"^ *[+-]?(?:(?:0++\.?+0*+|\.0++)[eE]\+?|{_DIGITS}[eE]-0*+(?=[0-9]{{5}}))[0-9]+ *\z"


def parse_decimal(text: Column, data_type: DataType) -> Column:
    """Parse a string in decimal or scientific notation, rounding half away from zero.

    Returns null for other formats, such as `1,234.56` or `NA`, and on overflow of `data_type`.
    """
    return coalesce(
        when(text.rlike(_CASTABLE_PATTERN), text.try_cast(data_type)),
        when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), lit(0).cast(data_type)),
    )


def rounded_quotient(dividend: Column, divisor: Column | int, scale: int) -> Column:
    """Divide and round half away from zero to `scale` places; return null if the divisor is zero.

    Spark rounds a high-precision decimal quotient to six places, so 0.0049996 becomes a tie that
    double rounding would push up to 0.01. Multiplying by the divisor detects these false ties.
    Supports up to four decimal places in the dividend, two in the divisor and three in the result.
    """
    dividend = dividend.cast("decimal(35,4)")
    divisor = lit(divisor).cast("decimal(30,2)")
    quotient = try_divide(dividend, divisor)
    rounded = F.round(quotient, scale)
    error = rounded - quotient
    is_tie = F.abs(error) == lit(Decimal(5).scaleb(-scale - 1))
    was_rounded_up = F.abs(quotient * divisor) > F.abs(dividend)
    return when(is_tie & was_rounded_up, F.round(quotient - error, scale)).otherwise(
        rounded
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or null if an operand is null or the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def growth_rate(current: Column, prior: Column) -> Column:
    """Return the change from `prior` to `current` as a fraction of `prior`."""
    return safe_divide(current - prior, prior)


def claim_payment() -> Column:
    """Return the dollars paid for a raw claim row: average payment times service count."""
    return col("avg_mdcr_pymt_amt") * col("tot_srvcs")


def in_millions(amount: Column) -> Column:
    """Convert an amount to millions, rounded to two decimal places."""
    return rounded_quotient(amount, 1_000_000, 2)
