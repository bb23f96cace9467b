import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from threading import Barrier
from unittest.mock import Mock, patch

import pytest

from claimlake.errors import ConcurrentRunError
from claimlake.ingest.release import Release
from claimlake.jobs import daily
from claimlake.jobs.daily import DailyRun
from claimlake.jobs.lock import exclusive_run
from claimlake.jobs.queries import daily_warehouse_run
from claimlake.plain_sql import build_plain_sql
from claimlake.sources.files import Folder
from claimlake.sources.warehouse import RAW
from tests import made_up
from tests.made_up import make_release_row
from tests.support import connect

SKIPPED = ("skipped", None)


def make_yearly_release_records(rows, year=2022) -> list[dict]:
    return made_up.make_release_records(
        f"{year}.csv", made_up.format_csv_records(rows), year
    )


def get_step_outcomes(steps) -> list[tuple]:
    return [(step.status, step.observed) for step in steps]


@pytest.fixture
def run_of(spark, warehouse):
    """Return a DailyRun factory with row count thresholds lowered for a small release."""

    def make_run(*rows) -> DailyRun:
        release = Release.of(
            made_up.make_dataframe(
                spark, "release_records", make_yearly_release_records(rows)
            )
        )
        return DailyRun(
            warehouse,
            Mock(return_value=release),
            datetime(2024, 1, 20),
            min_claims=1,
            mart_min_rows={"fct_claims": 1},
            retry_seconds=0,
            on_success=Mock(),
        )

    return make_run


def test_each_year_stops_at_first_failed_quality_gate(spark, tmp_path):
    valid_rows = [make_release_row(f"{n // 2}", f"A{n % 5}") for n in range(1_000)]
    releases = {
        2019: [],
        2020: valid_rows[:999],
        2021: [*valid_rows, make_release_row("0", "")],
        2022: [*valid_rows, valid_rows[0]],
    }
    records = [
        record
        for year, rows in releases.items()
        for record in make_yearly_release_records(rows, year)
    ]
    steps = daily_warehouse_run(
        spark, made_up.write_tables(tmp_path, release_records=records)
    )
    steps = steps.orderBy("step_no").collect()
    outcomes_by_year = {
        year: get_step_outcomes(s for s in steps if s.data_year == year)
        for year in releases
    }
    load_outcomes = [("passed", 1_001), ("passed", 0)]
    assert outcomes_by_year == {
        2019: [("failed", 0), *[SKIPPED] * 5],
        2020: [("passed", 999), ("failed", 0), *[SKIPPED] * 4],
        2021: [
            *load_outcomes,
            ("passed", 1_507),
            ("passed", 1_001),
            ("failed", 4),
            SKIPPED,
        ],
        2022: [
            *load_outcomes,
            ("passed", 1_506),
            ("passed", 1_000),
            ("passed", 0),
            ("failed", 4),
        ],
    }


def compute_steps_with_sql(tables_path, year: int) -> list[tuple]:
    """Compute the expected outcomes of one year's six steps using plain SQL."""
    queries_by_table = {
        "raw_claims": "typed_release",
        "raw_providers": "release_first_providers",
        "raw_procedures": "release_first_procedures",
    }
    with connect(tables_path) as connection:

        def fetch_scalar(sql: str) -> int:
            return connection.sql(sql).fetchall()[0][0]

        for table, query_name in queries_by_table.items():
            source_sql = (
                f"FROM ({build_plain_sql(query_name)}) WHERE data_year = {year}"
            )
            connection.sql(f"DROP VIEW {table}; CREATE TABLE {table} AS {source_sql}")
        claim_count, *other_counts = (
            fetch_scalar(f"SELECT count(*) FROM {table}") for table in queries_by_table
        )
        null_npi_count = fetch_scalar(
            "SELECT count(*) - count(rndrng_npi) FROM raw_claims"
        )
        fact_count = fetch_scalar(
            f"SELECT count(*) FROM ({build_plain_sql('exact_facts')})"
        )
        failed_tests = fetch_scalar(
            f"SELECT sum(failed) FROM ({build_plain_sql('model_test_run')})"
        )
        undersized_marts = fetch_scalar(
            f"SELECT count_if(status = 'LOW') FROM ({build_plain_sql('mart_min_rows_gate')})"
        )
    observed = [
        claim_count,
        null_npi_count,
        claim_count + sum(other_counts),
        fact_count,
        failed_tests,
        undersized_marts,
    ]
    step_failed = [
        not claim_count,
        claim_count < 1_000 or null_npi_count,
        False,
        False,
        failed_tests,
        undersized_marts,
    ]
    return [
        (
            SKIPPED
            if any(step_failed[:step])
            else ("failed" if step_failed[step] else "passed", observed[step])
        )
        for step in range(6)
    ]


def test_sample_release_outcomes_match_plain_sql(spark, data_dir):
    tables_path = str(data_dir / "sf0.1")
    steps = (
        daily_warehouse_run(spark, tables_path)
        .orderBy("data_year", "step_no")
        .collect()
    )
    assert get_step_outcomes(steps) == compute_steps_with_sql(
        tables_path, 2022
    ) + compute_steps_with_sql(tables_path, 2023)


def test_run_retries_load_twice_and_calls_on_success(run_of):
    run = run_of(make_release_row())
    run.read_release.side_effect = [OSError(), OSError(), run.read_release.return_value]
    assert {step.status for step in run.run()} == {"passed"}
    run.on_success.assert_called_once()


def test_failed_quality_gate_is_not_retried_and_skips_downstream_writes(
    warehouse, run_of, caplog
):
    run = run_of(make_release_row(""), make_release_row(place_of_srvc="x"))
    assert get_step_outcomes(run.run()) == [
        ("passed", 2),
        ("failed", 1),
        *[SKIPPED] * 4,
    ]
    assert {layer for layer, _ in warehouse.table_names()} == {RAW}
    assert caplog.text.count("Step raw_checks failed") == 1
    run.on_success.assert_not_called()


def test_invalid_place_of_service_only_warns_and_build_is_retried_once(
    warehouse, run_of, caplog
):
    run = run_of(make_release_row(place_of_srvc="x"))
    with patch.object(daily, "build_marts", side_effect=OSError("down")) as mock_build:
        for _ in range(2):
            assert [step.status for step in run.run()[1:4]] == [
                "passed",
                "passed",
                "failed",
            ]
    assert mock_build.call_count == 4
    assert "1 raw claims have a place of service other than F and O" in caplog.text
    assert warehouse.read("raw_claims").count() == 1


def test_lock_lease_is_renewed_until_run_exits(warehouse):
    with exclusive_run(warehouse, lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(ConcurrentRunError), exclusive_run(
            warehouse, lease_seconds=2
        ):
            pass
    with exclusive_run(warehouse):
        pass


def test_exactly_one_concurrent_run_acquires_lock(warehouse):
    barrier = Barrier(2)

    def try_acquire_lock(_) -> bool:
        barrier.wait()
        try:
            with exclusive_run(warehouse):
                barrier.wait()
        except ConcurrentRunError:
            barrier.wait()
            return False
        return True

    with ThreadPoolExecutor(2) as pool:
        assert all(sum(pool.map(try_acquire_lock, "ab")) == 1 for _ in range(100))


def test_stale_lock_is_released_when_lease_expires(warehouse):
    Folder(warehouse.spark, f"{warehouse.root}/runs").create("1.started")
    with pytest.raises(ConcurrentRunError), exclusive_run(warehouse):
        pass
    with exclusive_run(warehouse, lease_seconds=0):
        pass
