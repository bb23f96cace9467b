"""Data test definitions for each model: the column, test type and severity."""

from collections.abc import Iterable
from dataclasses import dataclass

from claimlake.functions import geography, procedures, providers
from claimlake.functions.literals import sql_literal_list
from claimlake.plans.dimensions import CalendarSpan
from claimlake.quality.findings import (
    ACCEPTED_SPECIALTIES,
    FACT_FOREIGN_KEYS,
    HAS_NEGATIVE_AMOUNT,
)

ERROR, WARN = "error", "warn"

NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"
NO_NEGATIVE_AMOUNTS = "no_negative_amounts"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"
NO_GAPS = "no_gaps"

YES_NO = ("Y", "N")


@dataclass(frozen=True)
class DataTest:
    """A data test on a single column.

    Row-level tests set `fails_when`, a SQL predicate that matches failing rows. Relationship
    tests set `parent`, the model in which the column's values must exist.
    """

    column: str
    kind: str
    severity: str = ERROR
    fails_when: str | None = None
    parent: str | None = None

    @property
    def shown_column(self) -> str:
        """The column reported on failure; tests on entire fact rows report the claim key."""
        return "claim_key" if self.column == "*" else self.column


def not_null(*columns: str) -> list[DataTest]:
    """Build a not-null test for each column."""
    return [DataTest(name, NOT_NULL, fails_when=f"{name} IS NULL") for name in columns]


def key(column: str) -> list[DataTest]:
    """Build not-null and uniqueness tests for a primary key column."""
    return [*not_null(column), DataTest(column, UNIQUE)]


def null_or_one_of(
    column: str, values: Iterable, severity: str = ERROR
) -> list[DataTest]:
    """Build an accepted-values test that allows nulls."""
    return [
        DataTest(
            column,
            ACCEPTED_VALUES,
            severity,
            f"{column} NOT IN ({sql_literal_list(values)})",
        )
    ]


def one_of(column: str, values: Iterable, severity: str = ERROR) -> list[DataTest]:
    """Build not-null and accepted-values tests; nulls are errors regardless of `severity`."""
    return [*not_null(column), *null_or_one_of(column, values, severity)]


def build_model_tests(span: CalendarSpan) -> dict[str, list[DataTest]]:
    """Return the data tests for the given calendar span, keyed by model name."""
    return {
        "stg_claims": [
            *not_null(
                "provider_npi", "hcpcs_code", "beneficiary_count", "total_services"
            ),
            *not_null("data_year"),
            *one_of("place_of_service", ("F", "O")),
        ],
        "stg_providers": [
            *not_null("provider_npi", "specialty", "data_year"),
            *one_of("entity_code", providers.ENTITY_TYPES),
            *null_or_one_of("medicare_participating_ind", YES_NO),
        ],
        "stg_procedures": [
            *not_null("hcpcs_code", "data_year"),
            *one_of("drug_indicator", YES_NO),
        ],
        "dim_providers": [
            *key("provider_npi"),
            *one_of("entity_code", providers.ENTITY_TYPES),
            *one_of(
                "entity_type",
                [*providers.ENTITY_TYPES.values(), providers.UNKNOWN_ENTITY],
            ),
            *one_of("specialty", ACCEPTED_SPECIALTIES, WARN),
            *null_or_one_of("gender", ("M", "F"), WARN),
            *null_or_one_of("medicare_participating_ind", YES_NO),
            *null_or_one_of(
                "urban_rural_classification",
                [*geography.RUCA_CLASSES, geography.UNKNOWN_AREA],
            ),
        ],
        "dim_procedures": [
            *key("hcpcs_code"),
            *one_of("drug_indicator", YES_NO),
            *one_of("hcpcs_level", [procedures.LEVEL_ONE, procedures.LEVEL_TWO]),
            *one_of("hcpcs_category", procedures.CATEGORIES),
        ],
        "dim_geography": [
            *key("state_abbr"),
            *not_null("state_name"),
            *one_of("census_region", [*geography.CENSUS, geography.OUTSIDE_CENSUS]),
            *one_of(
                "census_division", [*geography.DIVISIONS, geography.OUTSIDE_CENSUS]
            ),
            *one_of("urban_rural_classification", geography.RUCA_CLASSES),
        ],
        "dim_date": [
            *key("date_day"),
            DataTest("date_day", NO_GAPS),
            *not_null("month_of_year", "fiscal_year"),
            *one_of("year", span.years),
            *one_of("quarter_of_year", (1, 2, 3, 4)),
            *one_of("fiscal_quarter", (1, 2, 3, 4)),
        ],
        "fct_claims": [
            *key("claim_key"),
            *not_null(
                "provider_npi", "hcpcs_code", "beneficiary_count", "total_services"
            ),
            *not_null("data_year"),
            DataTest("*", NO_NEGATIVE_AMOUNTS, fails_when=HAS_NEGATIVE_AMOUNT),
            *(
                DataTest(name, RELATIONSHIPS, WARN, parent=dim)
                for name, dim in FACT_FOREIGN_KEYS.items()
            ),
        ],
    }
