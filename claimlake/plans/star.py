"""Star schema model definitions and a single entry point for reading them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from claimlake.defaults import REPORT_TIME
from claimlake.functions.geography import census_region
from claimlake.operators.joins import lookup_join
from claimlake.operators.lineage import checkpoint
from claimlake.operators.sieve import split_by_bloom_filter
from claimlake.plans import descriptions, dimensions, fact
from claimlake.plans.dimensions import CalendarSpan
from claimlake.plans.staging import VIEWS
from claimlake.schemas import column
from claimlake.sources.layout import Definition
from claimlake.sources.tables import Tables, open_tables
from claimlake.sources.warehouse import MARTS, Warehouse

DAILY, STATIC = "daily", "static"
FACT, CALENDAR = "fct_claims", "dim_date"


@dataclass(frozen=True)
class Mart:
    """A materialized model. Marts read only staging views, so they can be built in any order."""

    comment: str
    cadence: str
    derive: Callable[["Star"], DataFrame]
    column_comments: dict[str, str]
    part_by: str = Definition.part_by
    bucket_by: str | None = None

    def definition(self, df: DataFrame) -> Definition:
        """Build the table definition from the schema of `df`, with a comment on every column."""
        inherited = (
            item for view in VIEWS.values() for item in view.column_comments().items()
        )
        comments = dict(inherited) | self.column_comments
        fields = [column(f.name, f.dataType, comments[f.name]) for f in df.schema]
        return Definition(
            StructType(fields), self.comment, self.part_by, self.bucket_by
        )


MART_MODELS = {
    FACT: Mart(
        "Services and payment per provider, procedure and year",
        DAILY,
        lambda star: fact.build_payment_fact(
            star.model("stg_claims"),
            star.model("stg_providers"),
            by_provider=star.is_read_whole,
        ),
        descriptions.FACT_DESCRIPTIONS,
        part_by="data_year",
        bucket_by="provider_npi, hcpcs_code",
    ),
    "dim_providers": Mart(
        "Every provider with its latest attributes",
        DAILY,
        lambda star: dimensions.build_provider_dimension(star.model("stg_providers")),
        descriptions.PROVIDER_DESCRIPTIONS,
    ),
    "dim_procedures": Mart(
        "Every procedure code with its latest description",
        DAILY,
        lambda star: dimensions.build_procedure_dimension(star.model("stg_procedures")),
        descriptions.PROCEDURE_DESCRIPTIONS,
    ),
    "dim_geography": Mart(
        "Every state in which a provider is on record",
        STATIC,
        lambda star: dimensions.build_geography_dimension(star.model("stg_providers")),
        descriptions.GEOGRAPHY_DESCRIPTIONS,
    ),
    CALENDAR: Mart(
        "Every day of the reporting calendar",
        STATIC,
        lambda star: dimensions.build_date_dimension(star.spark, star.span),
        descriptions.DATE_DESCRIPTIONS,
    ),
}

PROVIDER_HISTORY = Mart(
    "Every version of each provider's name, specialty and location",
    DAILY,
    lambda star: dimensions.build_provider_history(star.model("stg_providers")),
    descriptions.PROVIDER_HISTORY_DESCRIPTIONS,
)


@dataclass(frozen=True)
class Star:
    """Provides access to the star schema models over a set of tables.

    For a warehouse, marts are read from the published tables. For a table directory, they are lazy
    query plans over the raw tables, from which Spark prunes whatever a report does not use.
    `row_filters` maps raw table names to SQL predicates that are applied before staging.
    """

    tables: Tables
    loaded_at: datetime = REPORT_TIME
    calendar_span: CalendarSpan = CalendarSpan()
    row_filters: Mapping[str, str] = field(default_factory=dict)
    is_read_whole: bool = field(default=False, kw_only=True)

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, loaded_at: datetime = REPORT_TIME
    ) -> "Star":
        """The models over the warehouse or table folder at `path`."""
        return cls(open_tables(spark, path), loaded_at)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession used to read the tables."""
        return self.tables.spark

    @property
    def is_published(self) -> bool:
        """Whether the marts are materialized tables rather than lazy query plans."""
        return isinstance(self.tables, Warehouse)

    @property
    def span(self) -> CalendarSpan:
        """The `calendar_span`, or more if the warehouse's calendar has been extended beyond it."""
        if not isinstance(self.tables, Warehouse):
            return self.calendar_span
        return self.calendar_span.widened_by(self.tables.table(MARTS, CALENDAR).marks())

    def whole(self) -> "Star":
        """Return a copy whose plans are optimized for materializing all rows and columns."""
        return replace(self, is_read_whole=True)

    def model(self, name: str) -> DataFrame:
        """Return the named staging view or mart as a DataFrame."""
        if view := VIEWS.get(name):
            raw_df = self.tables.read(view.source)
            condition = self.row_filters.get(view.source)
            return view.over(
                raw_df.filter(condition) if condition else raw_df, self.loaded_at
            )
        if self.is_published:
            return self.tables.read(name)
        return MART_MODELS[name].derive(self)

    @cached_property
    def facts(self) -> DataFrame:
        """Fact grain and measures. Reports join the state from `providers` after aggregating."""
        if self.is_published:
            return self.model(FACT).drop("claim_key", "state_abbr")
        return fact.roll_up_claims(self.model("stg_claims"))

    def facts_around(self, *key_dfs: DataFrame) -> DataFrame:
        """Return the `facts` that match a key in each of `key_dfs`, plus some false positives.

        Each DataFrame holds a subset of the grain columns. Bloom filters drop unrelated claims
        before aggregation, so those claims are never shuffled.
        """
        df = self.facts if self.is_published else self.model("stg_claims")
        for keys_df in key_dfs:
            df = split_by_bloom_filter(df, keys_df, keys_df.columns).candidates
        return df if self.is_published else fact.roll_up_claims(df)

    def reusable(self, facts_df: DataFrame) -> DataFrame:
        """Checkpoint derived facts for reuse. Published facts are returned as is and rescanned."""
        return facts_df if self.is_published else checkpoint(facts_df)

    @cached_property
    def providers(self) -> DataFrame:
        """The provider dimension with the census region of each provider's state."""
        region = census_region(col("state_abbr"))
        return self.model("dim_providers").withColumn("census_region", region)

    def providers_among(self, npis_df: DataFrame) -> DataFrame:
        """Return provider dimension rows for the given NPIs without building the full dimension."""
        df = self.model("dim_providers" if self.is_published else "stg_providers")
        df = lookup_join(df, npis_df, npis_df.columns, "left_semi")
        return df if self.is_published else dimensions.build_provider_dimension(df)

    @cached_property
    def procedures(self) -> DataFrame:
        """The procedure dimension."""
        return self.model("dim_procedures")
