"""The four dimensions of the star schema."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_format,
    dayname,
    dayofmonth,
    dayofyear,
    desc,
    lag,
    lead,
    lit,
    month,
    monthname,
    quarter,
    row_number,
    struct,
    weekday,
    weekofyear,
)

from claimlake.functions import calendar, geography
from claimlake.functions.numbers import safe_divide
from claimlake.functions.procedures import code_category, code_level
from claimlake.functions.providers import display_name, entity_type
from claimlake.operators.ranking import first_per_key
from claimlake.plans.staging import LOADED_AT

# A change to any of these columns starts a new version in the provider history (SCD Type 2).
TRACKED_COLUMNS = [
    "last_org_name",
    "first_name",
    "specialty",
    "address_line_1",
    "city",
    "state_abbr",
    "zip5",
]


@dataclass(frozen=True)
class CalendarSpan:
    """The inclusive date range of the date dimension."""

    first: date = date(2019, 1, 1)
    last: date = date(2024, 12, 31)

    @property
    def days(self) -> int:
        """The number of days in the span, including both endpoints."""
        return (self.last - self.first).days + 1

    @property
    def years(self) -> range:
        """The calendar years that overlap the span."""
        return range(self.first.year, self.last.year + 1)

    def covering(self, years: Iterable[int]) -> "CalendarSpan":
        """Return the span, extended just enough to fully cover the given years."""
        bounds = [
            day for year in years for day in (date(year, 1, 1), date(year, 12, 31))
        ]
        return self._including(bounds)

    def as_marks(self) -> dict[str, list[str]]:
        """Serialize the bounds as commit metadata for an extended date dimension."""
        return {"extended_to": [self.first.isoformat(), self.last.isoformat()]}

    def widened_by(self, metadata: Mapping) -> "CalendarSpan":
        """Return the span, extended to any bounds in the date dimension's commit metadata."""
        return self._including(
            list(map(date.fromisoformat, metadata.get("extended_to", [])))
        )

    def _including(self, dates: list[date]) -> "CalendarSpan":
        return CalendarSpan(min([self.first, *dates]), max([self.last, *dates]))


def get_latest_records(df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest record for each key, by release year and then load date."""
    return first_per_key(df, keys, [desc("data_year"), desc("_source_load_date")])


def build_provider_dimension(staged_providers: DataFrame) -> DataFrame:
    """Build one row per provider from its latest record. Nulls are not filled from older ones."""
    return get_latest_records(staged_providers, "provider_npi").select(
        *_provider_columns()
    )


@cache
def _provider_columns() -> tuple[Column | str, ...]:
    entity_code = col("entity_code")
    name_parts = [col("last_org_name"), col("first_name"), col("middle_initial")]
    return (
        "provider_npi",
        display_name(entity_code, *name_parts).alias("provider_name"),
        *name_parts,
        "credentials",
        lit(None).cast("string").alias("gender"),
        entity_code,
        entity_type(entity_code).alias("entity_type"),
        "medicare_participating_ind",
        "specialty",
        "address_line_1",
        "address_line_2",
        "city",
        "state_abbr",
        "state_fips",
        "zip5",
        "country",
        "ruca_code",
        "ruca_description",
        geography.classify_ruca(col("ruca_code")).alias("urban_rural_classification"),
        col("data_year").alias("source_data_year"),
        LOADED_AT,
    )


def build_provider_history(staged_providers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each provider's `TRACKED_COLUMNS`, versioned by year.

    `valid_to_year` is exclusive: it is the first year of the next version. The input is
    deduplicated to one row per provider and year before changes are detected.
    """
    window = Window.partitionBy("provider_npi").orderBy("data_year")
    tracked = struct(*TRACKED_COLUMNS)
    valid_to = lead("data_year").over(window)
    return (
        get_latest_records(staged_providers, "provider_npi", "data_year")
        .withColumn("is_unchanged", tracked.eqNullSafe(lag(tracked).over(window)))
        .filter("NOT is_unchanged")
        .select(
            "provider_npi",
            row_number().over(window).alias("version_no"),
            col("data_year").alias("valid_from_year"),
            valid_to.alias("valid_to_year"),
            valid_to.isNull().alias("is_current"),
            *TRACKED_COLUMNS,
        )
    )


def build_procedure_dimension(staged_procedures: DataFrame) -> DataFrame:
    """Build one row per HCPCS code with its latest description, drug flag, level and category."""
    return get_latest_records(staged_procedures, "hcpcs_code").select(
        *_procedure_columns()
    )


@cache
def _procedure_columns() -> tuple[Column | str, ...]:
    code = col("hcpcs_code")
    return (
        code,
        "hcpcs_description",
        "drug_indicator",
        code_level(code).alias("hcpcs_level"),
        code_category(code).alias("hcpcs_category"),
        col("data_year").alias("source_data_year"),
        LOADED_AT,
    )


def build_geography_dimension(staged_providers: DataFrame) -> DataFrame:
    """Build one row per state in the data, aggregating provider rows across all years and loads."""
    state = col("state_abbr")
    ruca_sum = F.sum("ruca_code")
    ruca_count = count("ruca_code")
    return (
        staged_providers.filter(geography.has_state(state))
        .groupBy(state)
        .agg(
            safe_divide(ruca_sum, ruca_count).alias("avg_ruca_code"),
            count("*").alias("provider_count"),
            geography.state_name(state).alias("state_name"),
            geography.census_region(state).alias("census_region"),
            geography.census_division(state).alias("census_division"),
            geography.classify_mean_ruca(ruca_sum, ruca_count).alias(
                "urban_rural_classification"
            ),
        )
    )


def build_date_dimension(spark: SparkSession, span: CalendarSpan) -> DataFrame:
    """Build one row per day in the span with its calendar, ISO week and fiscal attributes."""
    day = col("date_day")
    attributes = {
        "year": F.year(day),
        "quarter_of_year": quarter(day),
        "quarter_label": date_format(day, "QQQ"),
        "month_of_year": month(day),
        "month_name": date_format(day, "MMMM"),
        "month_name_short": monthname(day),
        "year_month": date_format(day, "yyyy-MM"),
        "week_of_year": weekofyear(day),
        "day_of_month": dayofmonth(day),
        "day_of_year": dayofyear(day),
        "day_of_week_iso": weekday(day) + 1,
        "day_name": dayname(day),
        "is_weekend": weekday(day) >= 5,
        "fiscal_year": calendar.fiscal_year(day),
        "fiscal_quarter": calendar.fiscal_quarter(day),
    }
    dates_df = spark.range(span.days, numPartitions=1).select(
        date_add(lit(span.first), col("id").cast("int")).alias("date_day")
    )
    return dates_df.withColumns(attributes)
