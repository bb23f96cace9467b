"""Test row quarantine, calendar extension, and provider history (SCD Type 2)."""

from datetime import date
from unittest.mock import patch

from claimlake.ingest.raw_tables import import_raw_tables
from claimlake.jobs import quarantine
from claimlake.jobs.build import build_marts
from claimlake.jobs.dimension_updates import extend_calendar, publish_provider_history
from claimlake.plans.dimensions import CalendarSpan
from claimlake.plans.star import CALENDAR, FACT, STATIC, Star
from claimlake.quality.testing import run_model_tests
from claimlake.sources.warehouse import MARTS, REPORTS, STAGING
from tests.made_up import claim, procedure, make_provider


def test_quarantines_invalid_rows_and_publishes_only_passing_models(
    spark, warehouse, star_over
):
    invalid_claim = claim("bad", place="x", paid=500_000.01, tot_benes=-1)
    star = star_over(
        raw_claims=[
            claim(paid=500_000),
            claim("unknown", paid=None),
            invalid_claim,
            invalid_claim,
        ],
        raw_providers=[make_provider(year=2021), make_provider(state="TX", ent_cd="x")],
        raw_procedures=[procedure()],
    )
    report = {
        row.model: row[1:]
        for row in quarantine.publish_with_quarantine(warehouse, star).collect()
    }
    assert (report["stg_claims"], report[FACT]) == (
        (2, 2, 0, 0, True),
        (None, 2, 1, 0, True),
    )
    assert warehouse.read("dim_providers").first().state_abbr == "CA"

    published_version = warehouse.table(MARTS, FACT).latest()
    with patch("claimlake.quality.declared.HAS_NEGATIVE_AMOUNT", "true"):
        rerun_report = quarantine.publish_with_quarantine(warehouse, star).collect()
    assert (
        not any(row.published for row in rerun_report)
        and sum(row.failed for row in rerun_report) == 1
    )
    assert warehouse.table(MARTS, FACT).latest() == published_version
    assert spark.table(warehouse.catalog_name(STAGING, "stg_claims")).count() == 2
    violated_rules = ["place_of_srvc_accepted_values", "tot_benes_not_negative"]
    violated_rules.append("avg_mdcr_pymt_amt_plausible")
    quarantined_rows = (
        warehouse.table(REPORTS, "quarantined_raw_claims").read().collect()
    )
    assert [row.asDict() for row in quarantined_rows] == [
        invalid_claim | {"broken_rules": violated_rules}
    ] * 2


def test_extended_calendar_passes_data_tests_and_survives_rebuild(warehouse, star_over):
    claims = [claim(year=year) for year in (1899, 2017, 2025, 2101)]
    import_raw_tables(warehouse, star_over(raw_claims=claims).tables)
    star = Star(
        warehouse, calendar_span=CalendarSpan(date(2020, 3, 1), date(2026, 1, 31))
    )
    days = sorted(row.date_day for row in extend_calendar(warehouse, star).collect())
    assert (days[0], days[-1], len(days)) == (
        date(2017, 1, 1),
        date(2026, 1, 31),
        3_318,
    )
    assert build_marts(warehouse, Star(warehouse), STATIC)[CALENDAR] == len(days)
    results = run_model_tests(Star(warehouse), [CALENDAR]).collect()
    assert {result.status for result in results} == {"pass"}


def test_provider_history_adds_version_on_change_but_not_on_year_gap(
    warehouse, star_over
):
    rows = [
        make_provider(year=2016),
        make_provider(year=2018, crdntls="MD"),
        make_provider(year=2019, state="NY"),
        make_provider(year=2019, state="TX", loaded=date(2023, 9, 9)),
        make_provider(year=2020),
        make_provider(year=2022, city=""),
    ]
    history_df = publish_provider_history(warehouse, star_over(raw_providers=rows * 2))
    assert sorted((*row[1:5], row.state_abbr) for row in history_df.collect()) == [
        (1, 2016, 2019, False, "CA"),
        (2, 2019, 2020, False, "TX"),
        (3, 2020, 2022, False, "CA"),
        (4, 2022, None, True, "CA"),
    ]
