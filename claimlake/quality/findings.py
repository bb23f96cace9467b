"""Data quality reports that list the violations that data tests only count."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lead, lit, when

from claimlake.functions.numbers import claim_payment, in_millions
from claimlake.operators.shaping import union_all, union_labelled
from claimlake.operators.sieve import split_by_bloom_filter
from claimlake.plans.fact import (
    AMOUNT_COLUMNS,
    GRAIN,
    TOTAL_TO_AVERAGE_COLUMN,
    claim_key,
)
from claimlake.plans.star import FACT, Star
from claimlake.schemas import RAW_KEYS

# Specialties supported by the reports; any other value triggers a warning.
ACCEPTED_SPECIALTIES = (
    "Internal Medicine",
    "Family Practice",
    "Cardiology",
    "Orthopaedic Surgery",
    "Dermatology",
    "Ophthalmology",
    "Psychiatry",
    "Gastroenterology",
    "General Surgery",
    "Neurology",
    "Obstetrics & Gynecology",
    "Medical Oncology",
    "Anesthesiology",
    "Emergency Medicine",
    "Diagnostic Radiology",
    "Urology",
    "Pulmonary Disease",
    "Nephrology",
    "Endocrinology",
    "Hematology/Oncology",
    "Physical Medicine and Rehabilitation",
    "Rheumatology",
    "Nurse Practitioner",
    "Physician Assistant",
    "Geriatric Medicine",
    "Infectious Disease",
    "Vascular Surgery",
    "Thoracic Surgery",
    "Plastic and Reconstructive Surgery",
    "Certified Registered Nurse Anesthetist (CRNA)",
    "Neurosurgery",
    "Otolaryngology",
    "Pathology",
    "Allergy/Immunology",
    "Critical Care (Intensivists)",
)

# Maps each fact table foreign key to its dimension, where the key column has the same name.
FACT_FOREIGN_KEYS = {
    "provider_npi": "dim_providers",
    "hcpcs_code": "dim_procedures",
    "state_abbr": "dim_geography",
}

HAS_NEGATIVE_AMOUNT = f"least({', '.join(AMOUNT_COLUMNS)}) < 0"


def find_negative_amounts(facts: DataFrame) -> DataFrame:
    """Return fact rows with a negative amount; `failing_column` names the first such column."""
    first_negative = coalesce(*(when(col(name) < 0, name) for name in AMOUNT_COLUMNS))
    return facts.filter(HAS_NEGATIVE_AMOUNT).select(
        claim_key(), *GRAIN, *AMOUNT_COLUMNS, first_negative.alias("failing_column")
    )


def find_facts_with_negative_input(star: Star) -> DataFrame:
    """Return a superset of the fact rows with negative amounts.

    Only a negative claim measure can produce one, so the candidates are narrowed using those
    claims. If the star schema is already published, all fact rows are returned.
    """
    if star.is_published:
        return star.facts
    measures = ", ".join(["total_services", *TOTAL_TO_AVERAGE_COLUMN.values()])
    negative_claims = star.model("stg_claims").filter(f"least({measures}) < 0")
    return star.facts_around(negative_claims.select(*GRAIN))


def find_orphaned_fact_keys(star: Star) -> DataFrame:
    """Return foreign keys missing from their dimension, with fact row counts and total payment.

    All foreign keys are checked in one pass, and facts are aggregated by key before the anti join.
    """
    join_keys = ["column_name", "orphan_value"]
    payment_col = "total_medicare_payment"
    dimension_keys = {
        name: star.model(parent).select(col(name).alias("orphan_value"))
        for name, parent in FACT_FOREIGN_KEYS.items()
    }
    return (
        star.model(FACT)
        .unpivot(payment_col, list(FACT_FOREIGN_KEYS), *join_keys)
        .dropna(subset="orphan_value")
        .groupBy(*join_keys)
        .agg(count("*").alias("fact_rows"), F.sum(payment_col).alias(payment_col))
        .join(union_labelled(dimension_keys, "column_name"), join_keys, "left_anti")
    )


def find_unlisted_specialties(providers: DataFrame) -> DataFrame:
    """Count providers for each specialty that is not in the accepted list."""
    return (
        providers.filter(~col("specialty").isin(*ACCEPTED_SPECIALTIES))
        .groupBy("specialty")
        .agg(count("*").alias("providers"))
    )


def find_duplicate_keys(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate primary keys with their total and distinct row counts.

    Only the key columns are counted first, so full rows are shuffled only for likely duplicates.
    """

    def find_table_duplicates(name: str, df: DataFrame) -> DataFrame:
        keys = RAW_KEYS[name]
        candidates = split_by_bloom_filter(
            df, df.groupBy(*keys).count().filter("count > 1"), keys
        ).candidates
        return (
            candidates.groupBy(*df.columns)
            .count()
            .groupBy(lit(name).alias("table_name"), *keys)
            .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
            .filter("row_count > 1")
        )

    duplicates = union_all(
        (find_table_duplicates(*table) for table in raw_tables.items()),
        fill_missing=True,
    )
    return duplicates.select(
        "table_name", *RAW_KEYS["raw_claims"], "row_count", "distinct_rows"
    )


def find_date_gaps(df: DataFrame, date_col: str, *series_cols: str) -> DataFrame:
    """Return adjacent dates within each series that are more than one day apart.

    Only distinct dates are sorted, so the size of each window is bounded by the date range.
    """
    next_date = lead(date_col).over(Window.partitionBy(*series_cols).orderBy(date_col))
    return (
        df.select(*series_cols, date_col)
        .dropna(subset=date_col)
        .distinct()
        .select(
            *series_cols,
            col(date_col).alias("gap_starts_after"),
            next_date.alias("gap_ends_before"),
        )
        .withColumn("days_between", datediff("gap_ends_before", "gap_starts_after"))
        .withColumn("missing_days", col("days_between") - 1)
        .filter("missing_days > 0")
    )


def find_feed_and_calendar_gaps(feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return gaps in the date dimension and in the payer feed's load and service dates."""
    feed_dates = feed.select(
        col("loaded_at").cast("date").alias("load_day"), "service_date"
    )
    dates = feed_dates.unpivot([], None, "series", "day")
    return find_date_gaps(
        dates.union(calendar.select(lit("calendar"), "date_day")), "day", "series"
    )


def profile_by_year(
    claims: DataFrame, providers: DataFrame, procedures: DataFrame
) -> DataFrame:
    """Return raw table row counts, the latest claims load date and total payment by year."""
    by_year = claims.groupBy("data_year").agg(
        count("*").alias("claim_rows"),
        F.max("load_date").alias("latest_load_date"),
        in_millions(F.sum(claim_payment())).alias("payment_millions"),
    )
    for name, df in {"provider_rows": providers, "procedure_rows": procedures}.items():
        counts = df.groupBy("data_year").agg(count("*").alias(name))
        by_year = by_year.join(counts, "data_year", "full")
    count_cols = ["claim_rows", "provider_rows", "procedure_rows"]
    return by_year.fillna(0, count_cols).select(
        "data_year", *count_cols, "latest_load_date", "payment_millions"
    )
