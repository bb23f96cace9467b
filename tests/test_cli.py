"""End-to-end tests for the CLI commands and their exit codes."""

import shlex
from datetime import timedelta

import pytest

from claimlake.cli import main
from claimlake.functions.calendar import utc_now
from claimlake.jobs.lock import exclusive_run
from claimlake.named import NAMED_QUERIES
from claimlake.plain_sql import build_plain_sql
from claimlake.sources.warehouse import RAW, REPORTS
from tests import made_up
from tests.made_up import make_change, claim, make_release_row
from tests.support import assert_same_rows, fetch_sql_rows

pytestmark = pytest.mark.usefixtures("spark")

REPORT_NAMES = [
    "secured_fact_rows",
    "state_drillthrough",
    "fact_negative_amounts",
    "slowest_queries",
    "claim_changes_merge",
    "claims_append_stream",
]
SMALL_MART_ARGS = " ".join(
    f"--mart-min {mart}=1"
    for mart in ("fct_claims", "dim_providers", "dim_procedures", "dim_geography")
)


@pytest.fixture
def run(capsys):
    """Return a helper that runs a CLI command, asserts its exit code and returns its stdout."""

    def run_command(command: str, status: int = 0) -> str:
        assert main(shlex.split(command)) == status
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def run_on_warehouse(run, warehouse):
    warehouse_args = (
        f"--warehouse '{warehouse.root}' --catalog-prefix {warehouse.catalog_prefix}"
    )
    return lambda command, status=0: run(f"{command} {warehouse_args}", status)


@pytest.fixture
def csv_of(tmp_path_factory):
    def write_release_csv(*rows) -> str:
        path = tmp_path_factory.mktemp("release") / "release.csv"
        path.write_text("\n".join(made_up.format_csv_records(rows)))
        return str(path)

    return write_release_csv


def test_create_tables(run_on_warehouse, warehouse):
    assert "decimal(12,2)" in run_on_warehouse("create-tables --dry-run")
    assert warehouse.table_names() == []
    assert (
        run_on_warehouse("create-tables --table raw_claims") == "raw_claims: 0 rows\n"
    )
    run_on_warehouse("create-tables --drop-first", status=1)
    assert warehouse.table_names() == [(RAW, "raw_claims")]
    assert run_on_warehouse("create-tables --drop-first --force").count(": 0 rows") == 3


def test_valid_release_passes_daily_run_and_all_checks(run_on_warehouse, csv_of):
    release = csv_of(make_release_row("1"), make_release_row("2"))
    daily_output = run_on_warehouse(
        f"daily --csv {release} --min-claims 2 {SMALL_MART_ARGS}"
    )
    assert daily_output.count("passed") == 6
    run_on_warehouse("check-claims --min-rows 2")
    run_on_warehouse("validate --min-rows 2 --year 2022 --detail basic")
    assert run_on_warehouse("test --model fct_claims").count("|pass") == 11
    run_on_warehouse(f"check-marts {SMALL_MART_ARGS}")
    assert run_on_warehouse("extract --year 2022") == "dashboard_extract: 2 rows\n"


def test_invalid_release_fails_all_quality_checks(
    run, run_on_warehouse, csv_of, caplog
):
    release = csv_of(make_release_row("", tot_srvcs="1,234"), make_release_row("2"))
    assert "not_a_number" in run(f"inspect --csv {release}")
    run_on_warehouse(f"ingest --csv {release}.absent", status=1)
    assert "2 raw_checks failed 1" in run_on_warehouse(
        f"daily --csv {release}", status=1
    )
    ingest_output = run_on_warehouse(
        f"ingest --csv {release} --max-chunks 1 --chunk-rows 1"
    )
    assert "raw_claims: 1 rows" in ingest_output
    run_on_warehouse("build")
    for check_command in (
        "check-claims",
        "validate --detail complete",
        "test",
        "check-marts",
    ):
        run_on_warehouse(check_command, status=1)
    assert "fct_claims (1 of 500000)" in caplog.text


def test_recovers_from_bad_load(run_on_warehouse, warehouse, csv_of, tmp_path):
    run_on_warehouse(f"ingest --csv {csv_of(make_release_row('good'))}")
    restore_point = utc_now().isoformat()
    run_on_warehouse(f"ingest --csv {csv_of(make_release_row('bad'))} --mode years")
    assert "good" in run_on_warehouse(f"read raw.raw_claims --at {restore_point}")
    assert "DELETE" in run_on_warehouse(f"diff-claims --since {restore_point}")
    run_on_warehouse("copy raw.raw_claims raw.evidence --note 'The bad load'")
    run_on_warehouse(f"rollback raw.raw_claims --to {restore_point}")
    run_on_warehouse("drop raw.raw_claims", status=1)
    run_on_warehouse("drop raw.raw_claims --force")
    run_on_warehouse("undrop raw.raw_claims")
    assert len(run_on_warehouse("versions raw.raw_claims").splitlines()) == 5
    assert warehouse.read("raw_claims").first().rndrng_npi == "good"
    assert warehouse.table(RAW, "evidence").read().first().rndrng_npi == "bad"
    assert "raw.evidence" in run_on_warehouse(f"clone {tmp_path}/sandbox")


def test_commands_consume_change_log(run_on_warehouse, warehouse, csv_of, tmp_path):
    insert_change = make_change(
        1, "INSERT", claim("new", paid=-1), at=utc_now() - timedelta(hours=1)
    )
    log_path = made_up.write_file(
        tmp_path / "changes" / "1.parquet", "claim_changes", [insert_change]
    )
    run_on_warehouse(f"ingest --csv {csv_of(make_release_row())}")
    run_on_warehouse("build")
    assert "succeeded" not in run_on_warehouse("stream-status")
    run_on_warehouse(f"stream live-totals --feed {tmp_path}/changes")
    assert warehouse.table(REPORTS, "live_payment_totals").snapshot().row_count == 2
    assert "succeeded" in run_on_warehouse("stream-status")
    assert (
        run_on_warehouse(f"merge-backlog --changes {log_path}")
        == "stg_claims_merged: 2 rows\n"
    )
    assert "swapped: False" in run_on_warehouse(
        f"swap-fact --changes {log_path}", status=1
    )
    run_on_warehouse(f"refresh-fact --changes {log_path}")
    assert warehouse.read("fct_claims").count() == 2


def test_reloads_propagate_to_streams_and_merges(run_on_warehouse, warehouse, csv_of):
    first_csv = csv_of(make_release_row("1"))
    second_csv = csv_of(make_release_row("2"), make_release_row("3"))
    assert (
        run_on_warehouse(f"reload --csv {first_csv} --year 2018")
        == "1 claim changes logged\n"
    )
    assert run_on_warehouse("build-screened").count("true") == 8
    assert run_on_warehouse("merge-backlog") == "stg_claims_merged: 1 rows\n"
    run_on_warehouse(f"reload --csv {second_csv} --year 2018")
    run_on_warehouse("stream-fact")
    run_on_warehouse("stream live-totals")
    totals_df = warehouse.table(REPORTS, "live_payment_totals").read()
    assert totals_df.first().claim_rows == warehouse.read("fct_claims").count() == 2
    assert run_on_warehouse("resync").count("2018") == 3
    assert run_on_warehouse("extend-calendar") == "dim_date: 2557 days\n"
    assert run_on_warehouse("provider-history") == "2 versions\n"
    run_on_warehouse("stream payer-claims", status=1)


@pytest.mark.parametrize(
    "line",
    [
        "ingest --csv x",
        "reload --csv x",
        "build",
        "refresh-fact",
        "swap-fact",
        "resync",
    ],
)
def test_write_commands_fail_while_warehouse_is_locked(
    run_on_warehouse, warehouse, caplog, line
):
    with exclusive_run(warehouse):
        run_on_warehouse(line, status=1)
    assert "Another run holds" in caplog.text


def test_reports_on_built_warehouse_match_plain_sql(
    spark, run, run_on_warehouse, warehouse, odd_tables, tmp_path
):
    run_on_warehouse(f"import-tables --source {odd_tables}")
    run_on_warehouse("build")
    for name in REPORT_NAMES:
        run(
            f"query {name} --tables '{warehouse.root}' --now 2024-01-20 --output {tmp_path / name}"
        )
        report_df = spark.read.parquet(str(tmp_path / name))
        assert_same_rows(
            report_df.collect(),
            fetch_sql_rows(odd_tables, build_plain_sql(name), report_df.columns),
        )
    run(f"register --warehouse '{warehouse.root}' --catalog-prefix anew_")
    assert spark.table("anew_staging.stg_claims").count() == 880


def test_query_parameters_are_parsed_by_type(run, odd_tables):
    card_command = f"query provider_detail_card --tables {odd_tables}"
    assert "0000000002" in run(f"{card_command} --set npi=0000000002")
    run(f"{card_command} --set colour=red", status=1)
    run(f"{card_command} --output {odd_tables}", status=1)
    slice_command = (
        f"""query sliced_measures --tables {odd_tables} --set 'by=["entity_type"]'"""
    )
    assert "Individual" in run(f"{slice_command} --set slicers={{}}")
    run(f"{slice_command} --set slicers=none", status=1)
    trend_output = run(
        f"query annual_trend --tables {odd_tables} --slice data_year=2020"
    )
    assert "|2020|" in trend_output and "|2021|" not in trend_output
    run(f"query stg_claims --tables {odd_tables} --as-user b@claims.example", status=1)
    listing = run("queries")
    assert all(f"{name}(" in listing for name in NAMED_QUERIES)
