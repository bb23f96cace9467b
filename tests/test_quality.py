from collections import Counter, defaultdict
from datetime import date

import pytest

from claimlake.errors import GateFailed
from claimlake.jobs.build import build_marts
from claimlake.plain_sql import build_plain_sql
from claimlake.plans.star import FACT, STATIC, Star
from claimlake.quality import gates
from claimlake.quality.expectations import check_claims
from claimlake.quality.queries import (
    model_test_failures,
    raw_claims_checkpoint,
    raw_claims_sample,
)
from claimlake.quality.testing import run_model_tests
from claimlake.quality.validation import DetailLevel, validate_claims
from claimlake.sources.warehouse import MARTS
from tests import made_up
from tests.made_up import claim
from tests.support import fetch_sql_rows


def collect_failures(results_df) -> dict:
    failures = results_df.filter("status != 'pass'").collect()
    return {
        (row.column_name, row.test_kind): (row.failing_rows, row.status)
        for row in failures
    }


def test_quality_gate_raises_only_on_error_severity(star_over, caplog):
    orphan_results_df = run_model_tests(star_over(raw_claims=[claim()]), [FACT])
    gates.require_passing_tests(orphan_results_df)
    assert "fct_claims.provider_npi relationships: 1 rows" in caplog.text
    invalid_results_df = run_model_tests(
        star_over(raw_claims=[claim(paid=-1, tot_benes=None)]), [FACT]
    )
    with pytest.raises(GateFailed, match="2 data tests failed"):
        gates.require_passing_tests(invalid_results_df)


def test_failure_report_lists_invalid_values_and_matches_row_counts(spark, odd_tables):
    actual = defaultdict(dict)
    for *test_key, value, row_count in model_test_failures(spark, odd_tables).collect():
        actual[tuple(test_key)][value] = row_count
    expected = {
        tuple(test_key): row_count
        for report in ("staging_tests", "dimension_tests", "fact_tests")
        for *test_key, row_count, _ in fetch_sql_rows(
            odd_tables, build_plain_sql(report)
        )
        if row_count
    }
    assert {
        test_key: sum(counts.values()) for test_key, counts in actual.items()
    } == expected
    assert actual[
        "stg_claims", "place_of_service", "accepted_values", "error"
    ].keys() == {"", "f"}
    assert actual["stg_claims", "place_of_service", "not_null", "error"].keys() == {
        None
    }
    negative_rows = fetch_sql_rows(odd_tables, build_plain_sql("fact_negative_amounts"))
    negative_key_counts = Counter(claim_key for claim_key, *_ in negative_rows)
    assert actual[FACT, "*", "no_negative_amounts", "error"] == negative_key_counts
    for column, value, row_count, _ in fetch_sql_rows(
        odd_tables, build_plain_sql("fact_orphan_keys")
    ):
        assert actual[FACT, column, "relationships", "warn"][value] == row_count


def test_detects_gaps_and_duplicates_in_published_calendar(warehouse, star_over):
    build_marts(warehouse, star_over(), STATIC)
    table = warehouse.table(MARTS, "dim_date")
    calendar_df = table.read()
    duplicate_df = calendar_df.filter("date_day = '2021-01-01'")
    table.replace(calendar_df.filter("year_month != '2020-02'").union(duplicate_df))
    assert collect_failures(run_model_tests(Star(warehouse), ["dim_date"])) == {
        ("date_day", "no_gaps"): (1, "fail"),
        ("date_day", "unique"): (2, "fail"),
    }


@pytest.mark.parametrize(
    "bounds, holds", [((3, 3), True), ((4, 9), False), ((1, 2), False)]
)
def test_row_count_bounds_are_inclusive(spark, bounds, holds):
    results = check_claims(
        made_up.make_dataframe(spark, "raw_claims", [claim()] * 3), *bounds
    ).collect()
    assert all(result.success for result in results) == holds


def test_mart_gate_reports_every_mart_below_min_row_count(star_over):
    min_rows = {"fct_claims": 1, "dim_providers": 1, "dim_date": 5_000}
    counts = gates.check_mart_row_counts(star_over(raw_claims=[claim()]), min_rows)
    with pytest.raises(GateFailed) as exc_info:
        gates.require_mart_min_rows(counts)
    reported_marts = [mart for mart in min_rows if mart in str(exc_info.value)]
    assert reported_marts == ["dim_providers", "dim_date"]


def test_validation_respects_detail_level_and_persists_every_run(spark, table):
    rows = [claim(f"{n}", place="x") for n in range(7)]
    rows += [claim(paid=-1), claim(year=2021, place=None)]
    claims_df = made_up.make_dataframe(spark, "raw_claims", rows)
    samples_by_level = {
        DetailLevel.BASIC: [0],
        DetailLevel.SUMMARY: range(1, 6),
        DetailLevel.COMPLETE: range(1, 8),
    }
    for day, (detail, expected_sample_numbers) in zip(
        [1, 1, 2], samples_by_level.items()
    ):
        run_date = date(2024, 1, day)
        report = validate_claims(
            claims_df, table, run_date, 2022, detail, min_rows=8
        ).collect()
        sample_numbers = [
            row.sample_no for row in report if row.check_name == "place_in_set"
        ]
        assert sorted(sample_numbers) == list(expected_sample_numbers)
        failures = {row.check_name: row.unexpected for row in report if not row.success}
        assert failures == {"place_in_set": 7, "payment_in_range": 1}
        assert len({row.check_name for row in report}) == 7
    runs = table.read().select("run_date", "run_id").distinct().collect()
    assert sorted(run.run_date.day for run in runs) == [1, 1, 2]


def test_stored_validation_samples_only_failing_rows(spark, odd_tables):
    sql = f"SELECT check_name, rndrng_npi, hcpcs_cd FROM ({build_plain_sql('raw_claims_failing_rows')})"
    failures = fetch_sql_rows(odd_tables, f"{sql} WHERE data_year = 2022")
    failure_counts = Counter(check for check, *_ in failures)
    samples = raw_claims_checkpoint(spark, odd_tables).filter("sample_no > 0").collect()
    assert Counter(
        (r.check_name, r.rndrng_npi, r.hcpcs_cd) for r in samples
    ) <= Counter(failures)
    assert sorted(
        (row.check_name, row.sample_no, row.unexpected) for row in samples
    ) == [
        (check, i + 1, count)
        for check, count in sorted(failure_counts.items())
        for i in range(min(count, 5))
    ]


@pytest.mark.parametrize("size, rows, files", [(2, 2, 1), (7, 7, 4), (100, 18, 6)])
def test_sample_reads_only_required_files(spark, tmp_path, size, rows, files):
    tables_dir = tmp_path / "the tables"
    for npi in "123456":
        claims = [claim(npi, code, paid=None) for code in "ABC"]
        made_up.write_file(
            tables_dir / "raw_claims.parquet" / f"{npi}.parquet", "raw_claims", claims
        )
    sample_df = raw_claims_sample(spark, str(tables_dir), size)
    samples = sample_df.collect()
    assert (len(samples), len(set(samples)), len(sample_df.inputFiles())) == (
        rows,
        rows,
        files,
    )
