"""Attributes for filtering and grouping facts, mapped to their source dimensions.

Facts join to the geography dimension on the provider's state, and to the date dimension on
January 1 of the data year. Providers and states each have an urban/rural classification:
`provider_urban_rural` (an alias of `urban_rural_classification`) and `state_urban_rural`.
"""

from collections.abc import Collection, Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from claimlake.errors import ClaimlakeError
from claimlake.operators.joins import lookup_join, materialize_for_join
from claimlake.plans import descriptions
from claimlake.plans.fact import GRAIN
from claimlake.plans.star import CALENDAR, Star

NPI, CODE, YEAR = GRAIN
STATE = "state_abbr"

PROCEDURE_ATTRIBUTES = (
    "hcpcs_description",
    "drug_indicator",
    "hcpcs_level",
    "hcpcs_category",
)
# State and region are on the provider dimension; these require a join to the geography dimension.
STATE_ATTRIBUTES = (
    "state_name",
    "census_division",
    "state_urban_rural",
    "avg_ruca_code",
    "provider_count",
)

Slicers = Mapping[str, Collection]


class Attributes:
    """Resolves requested attributes and fact keys to only the dimension columns they require."""

    def __init__(self, star: Star, names: Iterable[str]):
        self._star = star
        names = [name for name in dict.fromkeys(names) if name not in GRAIN]
        self.of_procedure = [name for name in names if name in PROCEDURE_ATTRIBUTES]
        self.of_calendar = [
            name for name in names if name in descriptions.DATE_DESCRIPTIONS
        ]
        self.of_provider = [
            n for n in names if n not in self.of_procedure + self.of_calendar
        ]

    @cached_property
    def providers(self) -> DataFrame:
        """The provider dimension, joined with any requested state attributes."""
        urban_rural = col("urban_rural_classification")
        providers_df = self._star.providers.withColumn(
            "provider_urban_rural", urban_rural
        )
        if state_columns := [
            name for name in self.of_provider if name in STATE_ATTRIBUTES
        ]:
            states_df = self._star.model("dim_geography").withColumn(
                "state_urban_rural", urban_rural
            )
            providers_df = lookup_join(
                providers_df,
                materialize_for_join(states_df.select(STATE, *state_columns)),
                [STATE],
            )
        if missing_columns := [
            name for name in self.of_provider if name not in providers_df.columns
        ]:
            raise ClaimlakeError(
                f"The star schema has no attribute {', '.join(missing_columns)}"
            )
        return providers_df

    def by_procedure_and_year(self, df: DataFrame, slicers: Slicers) -> DataFrame:
        """Join procedure and calendar attributes to claims or facts and apply the matching slicers.

        Calendar slicers are resolved to a list of years to allow partition pruning on stored tables.
        """
        if self.of_procedure:
            df = lookup_join(
                df, self._star.procedures.select(CODE, *self.of_procedure), [CODE]
            )
        if self.of_calendar:
            year_starts_df = self._star.model(CALENDAR).filter("day_of_year = 1")
            # One row per calendar year.
            years_df = apply_slicers(
                year_starts_df.select(col("year").alias(YEAR), *self.of_calendar),
                slicers,
            )
            if slicers.keys() & self.of_calendar:
                df = apply_slicers(
                    df, {YEAR: [row[YEAR] for row in years_df.collect()]}
                )
            df = lookup_join(df, broadcast(years_df), [YEAR])
        return apply_slicers(df, slicers)

    def by_provider(self, df: DataFrame) -> DataFrame:
        """Join the provider and state attributes, leaving them null for unmatched providers."""
        if not self.of_provider:
            return df
        return lookup_join(df, self.providers.select(NPI, *self.of_provider), [NPI])

    def selections(self, slicers: Slicers) -> list[DataFrame]:
        """Return the matching provider and procedure keys, one DataFrame per sliced dimension."""
        key_dfs = []
        if slicers.keys() & self.of_provider:
            providers_df = self.providers.select(NPI, *self.of_provider)
            key_dfs.append(apply_slicers(providers_df, slicers).select(NPI))
        if slicers.keys() & self.of_procedure:
            procedures_df = self._star.procedures.select(CODE, *self.of_procedure)
            key_dfs.append(apply_slicers(procedures_df, slicers).select(CODE))
        return key_dfs


def is_provider_attribute(name: str) -> bool:
    """Return whether an attribute describes a provider rather than a procedure, geography or date."""
    non_provider_attributes = {
        CODE,
        YEAR,
        STATE,
        "census_region",
        *PROCEDURE_ATTRIBUTES,
        *STATE_ATTRIBUTES,
    }
    return (
        name not in non_provider_attributes
        and name not in descriptions.DATE_DESCRIPTIONS
    )


def apply_slicers(df: DataFrame, slicers: Slicers) -> DataFrame:
    """Filter `df` by each slicer, skipping slicers whose column is absent."""
    for name, values in slicers.items():
        if name in df.columns:
            df = df.filter(col(name).isin(list(values)))
    return df
