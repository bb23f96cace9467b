"""Time series measures: period-over-period growth and year-to-date totals.

Windows run over pre-aggregated period totals, so partition size is bounded by the number of periods
regardless of how many claims a provider has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, month, trunc, when, year

from claimlake.dashboard.measures import NPI, PAYMENT, sum_columns
from claimlake.functions.calendar import fiscal_year
from claimlake.functions.numbers import growth_rate

DAY = "service_date"


def prior_period(
    amount_col: str, period_number: Column, *partition_cols: str
) -> Column:
    """Return the amount for the immediately preceding period, or null if that period is missing."""
    window = Window.partitionBy(*partition_cols).orderBy(period_number)
    is_consecutive = lag(period_number).over(window) == period_number - 1
    return when(is_consecutive, lag(amount_col).over(window))


def compute_yearly_growth(facts: DataFrame) -> DataFrame:
    """Compute each provider's yearly payment and year-over-year growth."""
    return (
        facts.groupBy(NPI, "data_year")
        .agg(*sum_columns(PAYMENT))
        .withColumn("prior_year_payment", prior_period(PAYMENT, col("data_year"), NPI))
        .withColumn("yoy_growth", growth_rate(col(PAYMENT), col("prior_year_payment")))
    )


def compute_monthly_growth(claims: DataFrame) -> DataFrame:
    """Compute claim count, paid amount and month-over-month payment growth by service month."""
    month_number = year("month_start") * 12 + month("month_start")
    return (
        claims.dropna(subset=DAY)
        .groupBy(trunc(DAY, "month").alias("month_start"))
        .agg(count("*").alias("claims"), F.sum("paid_amount").alias("paid"))
        .withColumn("_month", month_number)
        .withColumn("prior_month_paid", prior_period("paid", col("_month")))
        .withColumn("mom_growth", growth_rate(col("paid"), col("prior_month_paid")))
        .drop("_month")
    )


def aggregate_by_calendar_day(claims: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compute claim count and paid amount for each day in `dim_date`, even days with no claims."""
    daily_totals = claims.groupBy(col(DAY).alias("date_day")).agg(
        count("*").alias("claims"), F.sum("paid_amount").alias("paid")
    )
    return dim_date.join(daily_totals, "date_day", "left").fillna(0, "claims")


def compute_year_to_date(claims: DataFrame) -> DataFrame:
    """Compute calendar and fiscal year-to-date paid amounts by provider and service date."""

    def running_total(year_col: str) -> Column:
        return F.sum("paid").over(Window.partitionBy(NPI, year_col).orderBy(DAY))

    return (
        claims.dropna(subset=DAY)
        .groupBy(NPI, DAY)
        .agg(F.sum("paid_amount").alias("paid"))
        .withColumns({"year": year(DAY), "fiscal_year": fiscal_year(col(DAY))})
        # Repartition by provider so both windows share one shuffle.
        .repartition(NPI)
        .select(
            NPI,
            DAY,
            "paid",
            running_total("year").alias("ytd_paid"),
            "fiscal_year",
            running_total("fiscal_year").alias("fiscal_ytd_paid"),
        )
    )
