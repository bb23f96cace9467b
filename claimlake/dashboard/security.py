"""Row-level security: restrict each user's fact rows by census region and entity type.

Access is denied by default. User principal names are case-insensitive, labels must match exactly,
and only the `ALL` grant gives access to facts with an unknown region or entity type.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    lit,
    lower,
    when,
)

from claimlake.dashboard.measures import (
    FACT_ROWS,
    NPI,
    PAYMENT,
    PROVIDERS,
    compute_measures,
    aggregate_provider_totals,
    share_of_total,
    sum_columns,
    join_provider_attributes,
)
from claimlake.operators.lineage import checkpoint
from claimlake.plans.star import Star
from claimlake.sources.tables import Tables

ALL_ACCESS = "ALL"
USER = "user_principal_name"


@dataclass(frozen=True)
class Role:
    """A row-level security role that restricts access by one provider attribute.

    `grants` has one row per user and allowed `label`. Users with no rows get `default_label`, if set.
    """

    attribute: str
    grants: DataFrame
    default_label: str | None = None

    @classmethod
    def from_list(
        cls,
        attribute: str,
        access_list: DataFrame,
        label_col: str,
        default_label: str | None = None,
    ) -> "Role":
        """Build a role from an access list whose `label_col` holds the allowed values."""
        grants = access_list.select(
            lower(USER).alias(USER), col(label_col).alias("label")
        )
        return cls(attribute, grants.dropna(subset=USER), default_label)

    def shows(self, user: str) -> Column:
        """Return a predicate matching the rows that `user` can access under this role."""
        fallback = array(lit(self.default_label).cast("string"))
        labels = when(count("*") == 0, fallback).otherwise(collect_set("label"))
        granted_labels = (
            self.grants.filter(col(USER) == lower(lit(user))).select(labels).scalar()
        )
        return arrays_overlap(granted_labels, array(lit(ALL_ACCESS), self.attribute))


def build_region_role(tables: Tables, default_region: str | None = None) -> Role:
    """Build the role that restricts access by provider census region."""
    access_list = tables.read("user_region_mapping")
    return Role.from_list(
        "census_region", access_list, "allowed_region", default_region
    )


def build_entity_role(tables: Tables) -> Role:
    """Build the role that restricts access by provider entity type."""
    access_list = tables.read("user_facility_mapping")
    return Role.from_list("entity_type", access_list, "allowed_entity_type")


def build_all_roles(tables: Tables) -> list[Role]:
    """Build the region and entity type roles, both of which must grant access."""
    return [build_region_role(tables), build_entity_role(tables)]


def apply_row_level_security(
    df: DataFrame, user: str, roles: Sequence[Role]
) -> DataFrame:
    """Filter `df` to the rows that `user` can access under every role."""
    for role in roles:
        df = df.filter(role.shows(user))
    return df


def get_visible_facts(star: Star, user: str, roles: Sequence[Role]) -> DataFrame:
    """Return the fact rows visible to `user`, with the provider attributes the roles filter on."""
    facts = join_provider_attributes(
        star.facts, star, *(role.attribute for role in roles)
    )
    return apply_row_level_security(facts, user, roles)


def compute_visible_shares(star: Star, user: str, roles: Sequence[Role]) -> DataFrame:
    """Compute each visible provider's share of the visible and national payment totals."""
    attributes = [role.attribute for role in roles]
    all_providers = checkpoint(
        aggregate_provider_totals(star, *attributes).select(NPI, PAYMENT, *attributes)
    )
    visible_providers = apply_row_level_security(all_providers, user, roles)
    return visible_providers.select(
        NPI,
        PAYMENT,
        share_of_total(visible_providers).alias("visible_share"),
        share_of_total(all_providers).alias("national_share"),
    )


def aggregate_totals_by_user(star: Star, role: Role) -> DataFrame:
    """Compute the totals visible to each user under one role, for auditing an access list.

    Facts are pre-aggregated per label and for `ALL`, so users are joined only to this small result.
    """
    label_totals = compute_measures(star, [role.attribute]).withColumn(
        "label", explode(array(role.attribute, lit(ALL_ACCESS)))
    )
    labels = collect_set("label")
    all_access_override = when(
        array_contains(labels, ALL_ACCESS), array(lit(ALL_ACCESS))
    )
    return (
        role.grants.groupBy(USER)
        .agg(explode_outer(all_access_override.otherwise(labels)).alias("label"))
        .join(label_totals, "label", "left")
        .groupBy(USER)
        .agg(*sum_columns(FACT_ROWS, PROVIDERS, PAYMENT))
        .fillna(0, [FACT_ROWS, PROVIDERS])
    )
