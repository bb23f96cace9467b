"""Tests for dashboard functions with parameters not covered by the named queries."""

import pytest

from claimlake.dashboard import security
from claimlake.dashboard.extract import refresh_extract
from claimlake.dashboard.measures import PAYMENT, PROVIDERS, compute_measures
from claimlake.dashboard.providers import search_by_name, compute_shares_in_context
from claimlake.dashboard.queries import DEFAULT_USER
from claimlake.dashboard.scatter import find_cost_outliers
from claimlake.dashboard.views import View
from claimlake.errors import ClaimlakeError
from claimlake.ingest.raw_tables import import_raw_tables
from claimlake.jobs.build import build_marts
from claimlake.named import NAMED_QUERIES
from claimlake.plain_sql import build_plain_sql
from claimlake.plans.star import Star
from claimlake.sources.tables import TableFolder
from tests import made_up, odd_rows
from tests.made_up import claim, make_provider
from tests.support import assert_same_rows, fetch_sql_rows


@pytest.mark.parametrize(
    "by, slicers",
    [
        ([], {}),
        (["hcpcs_category", "entity_type"], {"data_year": [2021, 2022]}),
        (
            ["provider_npi"],
            {"hcpcs_level": ["Level I (CPT)"], "census_region": ["West", "South"]},
        ),
        (["hcpcs_code", "state_abbr"], {}),
    ],
)
def test_measures_with_slicers_match_denormalized_join(spark, odd_tables, by, slicers):
    conditions = (
        " AND ".join(f"{name} IN {values}" for name, values in slicers.items())
        or "true"
    )
    expected = fetch_sql_rows(
        odd_tables,
        f"""SELECT {"".join(f"{name}, " for name in by)} sum(payment), count(DISTINCT provider_npi)
            FROM ({build_plain_sql("provider_facts")})
            LEFT JOIN ({build_plain_sql("dim_procedures")}) USING (hcpcs_code)
            WHERE {conditions} GROUP BY ALL""",
    )
    actual_df = compute_measures(Star.at(spark, odd_tables), by, slicers)
    assert expected
    assert_same_rows(actual_df.select(*by, PAYMENT, PROVIDERS).collect(), expected)


@pytest.fixture
def small_star(star_over):
    """Each claim pays 200 dollars. California's mean RUCA code of 5.5 makes it micropolitan."""
    years_by_npi = {
        "city": [2018, 2021, 2022],
        "country": [2022],
        "texan": [2022],
        "unknown": [2022],
    }
    return star_over(
        raw_claims=[
            claim(npi, year=year) for npi in years_by_npi for year in years_by_npi[npi]
        ],
        raw_providers=[
            make_provider("city", ruca=1),
            make_provider("country", ruca=10, type="Urology"),
            make_provider("texan", state="TX", ruca=1),
        ],
    )


@pytest.mark.parametrize(
    "by, slicers, expected",
    [
        (
            ["fiscal_year"],
            {"census_division": ["Pacific"]},
            [(None, 200), (2021, 200), (2022, 400)],
        ),
        (["census_division"], {"state_name": ["Texas"]}, [("West South Central", 200)]),
        (
            ["state_name", "state_urban_rural", "provider_urban_rural"],
            {"fiscal_year": [2018, 2022]},
            [
                ("California", "Micropolitan", "Metropolitan", 200),
                ("California", "Micropolitan", "Rural", 200),
                ("Texas", "Metropolitan", "Metropolitan", 200),
                (None, None, None, 200),
            ],
        ),
    ],
)
def test_filters_and_groups_by_geography_and_date_dimensions(
    small_star, by, slicers, expected
):
    assert_same_rows(
        compute_measures(small_star, by, slicers).select(*by, PAYMENT).collect(),
        expected,
    )
    filtered_star = View(slicers).at(small_star.spark, small_star.tables.path)
    assert_same_rows(
        compute_measures(filtered_star, by).select(*by, PAYMENT).collect(), expected
    )


@pytest.mark.parametrize(
    "context, slicers, expected",
    [
        ([], {}, {"city": (0.25, 0.5), "texan": (0.25, 0.5)}),
        ([], {"state_abbr": ["CA"]}, {"city": (0.5, 1)}),
        (["census_division"], {}, {"city": (0.5, 1), "texan": (1, 1)}),
    ],
)
def test_share_denominator_ignores_only_provider_slicers(
    small_star, context, slicers, expected
):
    slicers = slicers | {"fiscal_year": [2022], "specialty": ["Cardiology"]}
    shares = compute_shares_in_context(small_star, context, slicers).collect()
    assert {row.provider_npi: row[-2:] for row in shares} == expected


def test_unknown_attribute_error_includes_name(star_over):
    with pytest.raises(ClaimlakeError, match="shoe_size"):
        compute_measures(star_over(), ["shoe_size"])


@pytest.mark.parametrize(
    "user, default_region, visible",
    [
        ("WEST@claims.example", None, {"west"}),
        ("all@claims.example", None, {"west", "company", "south", "unknown"}),
        ("region-only@claims.example", None, set()),
        ("entity-only@claims.example", None, set()),
        ("entity-only@claims.example", "South", {"south"}),
        ("stranger@claims.example", None, set()),
    ],
)
def test_row_level_security_requires_grant_in_every_role(
    star_over, user, default_region, visible
):
    # The user principal names are fictitious.
    def make_grants(column: str, **allowed_by_user) -> list[dict]:
        return [
            {
                "user_principal_name": f"{name.replace('_', '-')}@claims.example",
                column: allowed_value,
            }
            for name, allowed_value in allowed_by_user.items()
        ]

    star = star_over(
        raw_claims=map(claim, ["west", "company", "south", "unknown"]),
        raw_providers=[
            make_provider("west"),
            make_provider("company", ent_cd="O"),
            make_provider("south", state="TX"),
        ],
        user_region_mapping=make_grants(
            "allowed_region", west="West", all="ALL", region_only="ALL"
        ),
        user_facility_mapping=make_grants(
            "allowed_entity_type", west="Individual", all="ALL", entity_only="ALL"
        ),
    )
    roles = [
        security.build_region_role(star.tables, default_region),
        security.build_entity_role(star.tables),
    ]
    facts_df = security.get_visible_facts(star, user, roles).select("provider_npi")
    assert {npi for (npi,) in facts_df.collect()} == visible


@pytest.mark.parametrize("published", [False, True])
def test_query_with_view_matches_sql_on_prefiltered_claims(
    spark, odd_tables, warehouse, tmp_path, published
):
    view = View(
        {"data_year": [2021, 2022], "hcpcs_level": ["Level I (CPT)"]}, DEFAULT_USER
    )
    visible_npis = {
        npi
        for npi, *_ in fetch_sql_rows(odd_tables, build_plain_sql("secured_fact_rows"))
    }
    tables = odd_rows.generate_edge_case_tables()
    tables["raw_claims"] = [
        row
        for row in tables["raw_claims"]
        if row["rndrng_npi"] in visible_npis and row["data_year"] > 2020
        if row["hcpcs_cd"][:1].isdigit()
    ]
    assert tables["raw_claims"]
    prefiltered_path = made_up.write_tables(tmp_path / "shown", **tables)
    if published:
        import_raw_tables(warehouse, TableFolder(spark, odd_tables), list(tables))
        build_marts(warehouse, Star(warehouse))
    for name in (
        "state_summary",
        "provider_share",
        "top_procedures",
        "state_drillthrough",
    ):
        actual_df = NAMED_QUERIES[name](
            spark, warehouse.root if published else odd_tables, view=view
        )
        assert_same_rows(
            actual_df.collect(),
            fetch_sql_rows(prefiltered_path, build_plain_sql(name), actual_df.columns),
        )


@pytest.mark.parametrize(
    "name", ["provider_detail_card", "provider_name_search", "annual_trend"]
)
def test_user_without_grants_sees_no_facts_or_providers(spark, odd_tables, name):
    view = View(user="stranger@claims.example")
    assert NAMED_QUERIES[name](spark, odd_tables, view=view).isEmpty()


def test_name_search_treats_wildcards_as_literals(star_over):
    names = ["100% Care", "100 Cares"]
    star = star_over(
        raw_providers=[make_provider(name, last_org_name=name) for name in names]
    )
    assert [
        row.provider_npi for row in search_by_name(star, "0% cARE").collect()
    ] == names[:1]


def test_outlier_must_exceed_threshold_and_have_min_peers(star_over):
    payments_by_npi = {
        "a": 9,
        "b": 9,
        "c": 10,
        "d": 11,
        "on the line": 21,
        "above": 21.01,
        "not a peer": 0,
    }
    star = star_over(
        raw_claims=[claim(npi, paid=amount) for npi, amount in payments_by_npi.items()]
    )
    outliers = find_cost_outliers(star, min_peers=6, factor=2).collect()
    assert [(row.provider_npi, row.peer_median) for row in outliers] == [
        ("above", 10.5)
    ]
    assert find_cost_outliers(star, min_peers=7, factor=2).isEmpty()


def test_refresh_overwrites_extract(star_over, table):
    star = star_over(raw_claims=[claim(year=2021), claim(year=2022)])
    assert refresh_extract(star, table) == 2
    assert refresh_extract(star, table, year=2021) == 1
    assert [row.fiscal_year for row in table.read().collect()] == [2021]
