"""Tests for star schema business rules, using examples that can be checked by hand."""

from datetime import date
from decimal import Decimal
from hashlib import md5

from claimlake.plans.dimensions import CalendarSpan, build_date_dimension
from tests.made_up import CODE, NPI, claim, procedure, make_provider


def collect_by_key(df, key_col: str, value_col: str) -> dict:
    return dict(df.select(key_col, value_col).collect())


def test_fact_weights_payments_by_services_and_takes_max_beneficiary_count(star_over):
    claims = [
        claim(place="O", services=1, paid=10, tot_benes=11),
        claim(place="F", services=2, paid="20.01", tot_benes=14),
        claim(place=None, services=1, paid=None, tot_benes=None),
    ]
    providers = [
        make_provider(year=2023, state="TX"),
        make_provider(year=2022, state="CA"),
    ]
    (fact,) = (
        star_over(raw_claims=claims, raw_providers=providers)
        .model("fct_claims")
        .collect()
    )
    assert fact.claim_key == md5(f"{NPI}|{CODE}|2022".encode()).hexdigest()
    assert (fact.state_abbr, fact.total_services, fact.beneficiary_count) == (
        "TX",
        4,
        14,
    )
    assert fact.total_medicare_payment == Decimal("50.02")
    assert fact.avg_medicare_payment == Decimal("12.51")


def test_fact_keeps_row_with_null_npi_and_zero_services(star_over):
    star = star_over(
        raw_claims=[claim(npi=None, services=0)],
        raw_providers=[make_provider(npi=None)],
    )
    (fact,) = star.model("fct_claims").collect()
    assert fact.claim_key == md5(f"_null_|{CODE}|2022".encode()).hexdigest()
    assert (fact.state_abbr, fact.avg_medicare_payment) == (None, None)


def test_provider_deduplication_keeps_entire_latest_record_by_year_and_load_date(
    star_over,
):
    rows = [
        make_provider(year=2021, loaded=date(2024, 1, 1), city="Older year"),
        make_provider(year=2022, loaded=date(2023, 1, 1), city="Older load"),
        make_provider(year=2022, loaded=date(2023, 2, 1), city=None),
    ]
    providers_df = star_over(raw_providers=rows).providers
    assert collect_by_key(providers_df, "source_data_year", "city") == {2022: None}


def test_display_names(star_over):
    rows = [
        make_provider("full", first_name="Ana", mi="B"),
        make_provider("lone"),
        make_provider(
            "company", ent_cd="O", last_org_name=" Clinic ", first_name="Ignored"
        ),
        make_provider("nameless", ent_cd=None, last_org_name=None),
    ]
    names = collect_by_key(
        star_over(raw_providers=rows).providers, "provider_npi", "provider_name"
    )
    assert names == {
        "full": "Dorvan, Ana B",
        "lone": "Dorvan,",
        "company": " Clinic ",
        "nameless": "",
    }


def test_ruca_classification_has_gaps_for_providers_but_not_states(star_over):
    expected_by_ruca = {
        3: ("Metropolitan", "Metropolitan"),
        3.5: ("Unknown", "Metropolitan"),
        4: ("Micropolitan", "Micropolitan"),
        9.9: ("Unknown", "Small Town"),
        99: ("Rural", "Rural"),
        None: ("Unknown", "Rural"),
    }
    star = star_over(
        raw_providers=[
            make_provider(f"{n}", state=f"{n}", ruca=n) for n in expected_by_ruca
        ]
    )
    provider_classes, state_classes = (
        collect_by_key(star.model(name), "state_abbr", "urban_rural_classification")
        for name in ("dim_providers", "dim_geography")
    )
    assert {
        ruca: (provider_classes[f"{ruca}"], state_classes[f"{ruca}"])
        for ruca in expected_by_ruca
    } == expected_by_ruca


def test_procedure_categories_use_lexicographic_code_ranges(star_over):
    categories = {
        "J1": "Drugs & Biologics (Injectable)",
        "j1": "Other",
        "09999": "Anesthesia",
        "1A": "Surgery",
        "7": "Other",
        "99213": "Evaluation, Management & Other",
    }
    star = star_over(raw_procedures=map(procedure, categories))
    assert collect_by_key(star.procedures, "hcpcs_code", "hcpcs_category") == categories


def test_date_dimension_covers_span_and_derives_fiscal_periods(spark):
    span = CalendarSpan(date(2020, 9, 30), date(2021, 1, 2))
    first, second, *_, last = days = build_date_dimension(spark, span).collect()
    assert (len(days), CalendarSpan().days) == (95, 2_192)
    assert (first.fiscal_year, first.fiscal_quarter, first.is_weekend) == (
        2020,
        4,
        False,
    )
    assert (second.fiscal_year, second.fiscal_quarter, second.quarter_label) == (
        2021,
        1,
        "Q4",
    )
    assert (last.week_of_year, last.day_of_week_iso, last.is_weekend) == (53, 6, True)
