"""Test reports on a small synthetic dataset against manually calculated results.

The data covers ties, nulls, and values on and just outside each report's time window boundaries.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from functools import partial

import pytest

from claimlake.named import NAMED_QUERIES
from tests import made_up
from tests.made_up import (
    CODE,
    make_change,
    claim,
    make_delivery,
    procedure,
    make_provider,
    make_release_row,
    make_row,
)
from tests.support import assert_same_rows

NOW = datetime(2024, 1, 20)
TICK = timedelta(microseconds=1)
DAY_AGO, WEEK_AGO, MONTH_AGO = (NOW - timedelta(days) for days in (1, 7, 30))
HALF_HOUR = timedelta(minutes=30)
VISITS_CATEGORY = "Evaluation, Management & Other"

# A and B tie at 600 dollars paid. C and its procedure code have no matching dimension rows.
CLAIMS = [
    claim("A", year=2019, services=10, paid=10),
    claim("A", year=2021, services=10, paid=20),
    claim("A", services=20, paid=15),
    claim("B", "99213", services=30, paid=20),
    claim("C", "none", year=2021, services=5, paid=-10),
    claim("C", "none", services=10, paid=None),
]
REDELIVERED_ROWS = [
    make_release_row("A", tot_srvcs=20, avg_mdcr_pymt_amt="15.004"),
    make_release_row(
        "B", "99213", place_of_srvc="", tot_srvcs=1, avg_mdcr_pymt_amt="$2"
    ),
    make_release_row("C", "none", avg_mdcr_pymt_amt=3),
]


def make_query_history_row(
    query_id: int, start_time: datetime, execution_ms: int | None, **overrides
) -> dict:
    defaults = {
        "warehouse_name": "MAIN_WH",
        "execution_status": "SUCCESS",
        "warehouse_size": "S",
    }
    fields = {
        "query_id": query_id,
        "start_time": start_time,
        "execution_ms": execution_ms,
    }
    return make_row("query_history", **defaults | fields | overrides)


def make_task_history_row(
    run_id: int, stream_name: str | None, state: str, run_time: datetime
) -> dict:
    fields = {"task_name": "T", "stream_name": stream_name, "task_state": state}
    return make_row(
        "task_history",
        run_id=run_id,
        scheduled_time=run_time,
        completed_time=run_time,
        **fields,
    )


def make_table_storage_row(
    table_id: int, table_name: str, active_bytes: int | None, schema: str = "RAW"
) -> dict:
    fields = {"table_catalog": "P", "table_schema": schema, "table_name": table_name}
    return make_row(
        "table_storage", table_id=table_id, active_bytes=active_bytes, **fields
    )


def grants(column: str, *pairs: tuple) -> list[dict]:
    return [
        {"user_principal_name": user, column: allowed_value}
        for user, allowed_value in pairs
    ]


TABLES = {
    "raw_claims": CLAIMS,
    "raw_providers": [
        make_provider("A", last_org_name="Able"),
        make_provider(
            "B", state="TX", last_org_name="Baker", ent_cd="O", type="Urology"
        ),
    ],
    "raw_procedures": [procedure(text="Visit"), procedure("99213", text="Check")],
    "release_records": [
        *made_up.make_release_records(
            "again.csv", made_up.format_csv_records(REDELIVERED_ROWS)
        ),
        *made_up.make_release_records(
            "odd.csv", ['\ufeff Rndrng_NPI ,"a,b",HCPCS_Cd,hcpcs_cd']
        ),
    ],
    "claim_changes": [
        make_change(
            1,
            "INSERT",
            claim("D", year=2023, services=1000, paid=5),
            at=DAY_AGO,
            statement=7,
        ),
        make_change(2, "DELETE", CLAIMS[3], at=DAY_AGO, statement=3),
        make_change(3, "DELETE", CLAIMS[0], update=True, at=NOW, statement=9),
        make_change(
            4,
            "INSERT",
            claim("A", year=2019, paid=1500),
            update=True,
            at=NOW,
            statement=9,
        ),
        make_change(5, "INSERT", claim("E", paid=None), at=NOW + TICK, statement=1),
    ],
    "payer_claims": [
        make_delivery(9, "1", service_date=date(2023, 5, 5), paid_amount=10),
        make_delivery(1, "1", service_date=date(2022, 9, 30), paid_amount=999),
        make_delivery(2, "2", service_date=date(2022, 10, 1), paid_amount=20),
        make_delivery(3, "3", service_date=date(2022, 12, 31), paid_amount=-5),
        make_delivery(4, "4", service_date=date(2023, 1, 1), paid_amount=15),
        make_delivery(5, "5", service_date=date(2023, 1, 2), paid_amount=None),
        make_delivery(6, "6", service_date=None, paid_amount=999),
    ],
    "user_region_mapping": grants(
        "allowed_region",
        ("W", "West"),
        ("w", "West"),
        ("a", "ALL"),
        ("a", "West"),
        ("n", "west"),
    ),
    "user_facility_mapping": grants(
        "allowed_entity_type", ("o", "Organization"), ("u", "Unknown"), (None, "ALL")
    ),
    "query_history": [
        make_query_history_row(
            1, DAY_AGO, 90_300, queued_ms=50, compile_ms=100, query_text="x\nRAW.claims"
        ),
        make_query_history_row(
            2,
            DAY_AGO,
            90_300,
            compile_ms=200,
            credits_used=0.0025,
            query_text="raw_claims",
        ),
        make_query_history_row(
            3, WEEK_AGO, None, bytes_scanned=2**29, query_text="😀" * 81
        ),
        make_query_history_row(4, MONTH_AGO, 150, warehouse_size=None),
        make_query_history_row(5, MONTH_AGO - TICK, 999_999),
        make_query_history_row(
            6, NOW, None, warehouse_name=None, query_text="rawclaims"
        ),
        make_query_history_row(
            7, DAY_AGO - TICK, 999_999, execution_status="FAIL", query_text="raw_claims"
        ),
    ],
    "task_history": [
        make_task_history_row(1, "S1", "succeeded", WEEK_AGO),
        make_task_history_row(2, None, "succeeded", WEEK_AGO),
        make_task_history_row(3, "S2", "failed", WEEK_AGO - HALF_HOUR),
        make_task_history_row(0, "S1", "skipped", DAY_AGO),
    ],
    "table_storage": [
        make_table_storage_row(2, "RAW_CLAIMS", 536_871),
        make_table_storage_row(1, "RAW_CLAIMS", 536_870),
        make_table_storage_row(3, "RAW.CLAIMS_OLD", None),
        make_table_storage_row(4, "RAWCLAIMS", 1),
        make_table_storage_row(5, "RAW_CLAIMS", 1, schema="raw"),
    ],
}

EXPECTED = {
    "executive_kpis": [(2022, 900.0, 150.0, 5.0, 3, 60.0, 15.0)],
    "provider_yearly_growth": [
        ("A", 2019, 100.0, None, None),
        ("A", 2021, 200.0, None, None),
        ("A", 2022, 300.0, 200.0, 0.5),
        ("B", 2022, 600.0, None, None),
        ("C", 2021, -50.0, None, None),
        ("C", 2022, None, -50.0, None),
    ],
    "slicer_totals": [
        (15, None, None, None, None, 1150.0, 85.0, 3),
        (7, 2019, None, None, None, 100.0, 10.0, 1),
        (7, 2021, None, None, None, 150.0, 15.0, 2),
        (7, 2022, None, None, None, 900.0, 60.0, 3),
        (13, None, None, "West", None, 600.0, 40.0, 1),
        (13, None, None, "South", None, 600.0, 30.0, 1),
        (13, None, None, None, None, -50.0, 15.0, 1),
    ],
    "top_procedures": [
        (1, "Check", VISITS_CATEGORY, 600.0, 30.0, 5),
        (2, "Visit", VISITS_CATEGORY, 600.0, 40.0, 15),
        (3, None, None, -50.0, 15.0, 10),
    ],
    "top_reimbursement_combos": [
        ("Cardiology", VISITS_CATEGORY, "Visit", "West", 600.0, 40.0, 1, 1),
        ("Urology", VISITS_CATEGORY, "Check", "South", 600.0, 30.0, 1, 1),
    ],
    "top_bottom_providers": [
        ("top", 1, "A", "Able,", "Cardiology", 600.0, 40.0, 15.0, 12 / 23),
        ("top", 2, "B", "Baker", "Urology", 600.0, 30.0, 20.0, 12 / 23),
        ("bottom", 1, "C", None, None, -50.0, 15.0, -10 / 3, -1 / 23),
        ("bottom", 2, "A", "Able,", "Cardiology", 600.0, 40.0, 15.0, 12 / 23),
    ],
    "top_scatter_points": [
        (1, "A", CODE, "Able,", "Cardiology", None, "CA", 600.0, 40.0, 15.0),
        (2, "B", "99213", "Baker", "Urology", None, "TX", 600.0, 30.0, 20.0),
        (3, "C", "none", None, None, None, None, -50.0, 15.0, -10 / 3),
    ],
    "services_cost_quadrants": [
        ("A", CODE, "Cardiology", 40.0, 15.0, 15, "high_services_low_cost"),
        ("B", "99213", "Urology", 30.0, 20.0, 5, "high_services_high_cost"),
        ("C", "none", None, 15.0, -10 / 3, 10, "high_services_low_cost"),
    ],
    "specialties_with_other": [
        ("Cardiology", 600.0, 40.0, 1, 15.0),
        ("Other", 550.0, 45.0, 2, 110 / 9),
    ],
    "secured_region_totals": [
        ("w", 3, 1, 600.0),
        ("a", 6, 3, 1150.0),
        ("n", 0, 0, None),
    ],
    "secured_entity_totals": [("o", 1, 1, 600.0), ("u", 0, 0, None)],
    "paid_year_to_date": [
        (None, date(2022, 9, 30), 10.0, 10.0, 2022, 10.0),
        (None, date(2022, 10, 1), 20.0, 30.0, 2023, 20.0),
        (None, date(2022, 12, 31), -5.0, 25.0, 2023, 15.0),
        (None, date(2023, 1, 1), 15.0, 15.0, 2023, 30.0),
        (None, date(2023, 1, 2), None, 15.0, 2023, 30.0),
    ],
    "monthly_paid_growth": [
        (date(2022, 9, 1), 1, 10.0, None, None),
        (date(2022, 10, 1), 1, 20.0, 10.0, 1.0),
        (date(2022, 12, 1), 1, -5.0, None, None),
        (date(2023, 1, 1), 2, 15.0, -5.0, -4.0),
    ],
    "release_schema_drift": [
        ("odd.csv", "rndrng_npi", "present", 1),
        ("odd.csv", '"a', "unexpected", 2),
        ("odd.csv", 'b"', "unexpected", 3),
        ("odd.csv", "hcpcs_cd", "present", 4),
    ],
    "release_redelivery_diff": [
        ("B", "99213", "O", "removed", 1, 0, 30.0, None, 600.0, None),
        ("B", "99213", None, "added", 0, 1, None, 1.0, None, None),
        ("C", "none", "O", "changed", 1, 1, 10.0, 10.0, None, 30.0),
    ],
    "claims_version_history": [
        (3, 1, DAY_AGO, 0, 0, 1, -600.0, 5),
        (7, 2, DAY_AGO, 1, 0, 0, 5000.0, 6),
        (9, 3, NOW, 0, 1, 0, 14_900.0, 6),
        (1, 4, NOW + TICK, 1, 0, 0, 0.0, 7),
    ],
    "claims_snapshot_drift": [
        (2019, 1, 1, 0, 0.0, 0.02, 0.02),
        (2021, 2, 2, 0, 0.0, 0.0, 0.0),
        (2022, 2, 2, 0, 0.0, 0.0, 0.0),
        (2023, 1, 1, 0, 0.01, 0.01, 0.0),
    ],
    "warehouse_daily_usage": [
        ("MAIN_WH", 0.0025, 0.01, 3.01, 2, 1 / 1200),
        (None, None, None, None, 1, None),
    ],
    "warehouse_size_stats": [
        ("S", 3, 90.3, 90.3, 0.1, 0.2, 0.5),
        (None, 1, 0.2, 0.2, None, None, None),
    ],
    "slowest_queries": [
        (1, 1, None, "S", "x\nRAW.claims", 1.51, 0.1, None, None),
        (2, 2, None, "S", "raw_claims", 1.51, None, None, None),
        (3, 3, None, "S", "😀" * 80, None, None, 0.5, None),
    ],
    "recent_claims_statements": [
        (1, 2, "raw_claims", DAY_AGO, None),
        (2, 1, "x\nRAW.claims", DAY_AGO, None),
    ],
    "stream_staleness_report": [
        ("S2", None, NOW - HALF_HOUR, -1, True, 1),
        ("S1", WEEK_AGO, NOW, 0, True, 2),
    ],
    "task_run_history": [
        ("T", 1, 0, "skipped", None, DAY_AGO, None, None),
        ("T", 2, 2, "succeeded", None, WEEK_AGO, None, None),
        ("T", 3, 1, "succeeded", None, WEEK_AGO, None, None),
    ],
    "table_storage_report": [
        (3, 1, "P", "RAW", "RAW.CLAIMS_OLD", None, None, None),
        (1, 2, "P", "RAW", "RAW_CLAIMS", 0.0, None, None),
        (2, 3, "P", "RAW", "RAW_CLAIMS", 0.001, None, None),
    ],
}
PARAMETERS = {
    "top_bottom_providers": {"limit": 2},
    "specialties_with_other": {"limit": 1},
}
EXPECTED_ROW_FILTERS = {
    "slicer_totals": "all_mask IN (7, 13, 15)",
    "release_schema_drift": "file_name = 'odd.csv' AND status != 'missing'",
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    tables = made_up.write_tables(tmp_path_factory.mktemp("worked"), **TABLES)

    def run_query(name: str) -> list:
        query = partial(NAMED_QUERIES[name], **PARAMETERS.get(name, {}))
        return (
            query(spark, tables)
            .filter(EXPECTED_ROW_FILTERS.get(name, "true"))
            .collect()
        )

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


def test_provider_counts_returns_grand_total_for_empty_input(spark, tmp_path):
    counts_df = NAMED_QUERIES["approx_provider_counts"](
        spark, made_up.write_tables(tmp_path)
    )
    assert counts_df.collect() == [(None, None, 0, 0)]
