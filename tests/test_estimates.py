"""Compare approximate aggregates with exact results on groups large enough to be estimated."""

from collections import defaultdict
from datetime import date
from itertools import product

import pytest

from claimlake.dashboard.estimates import estimate_provider_counts
from claimlake.dashboard.queries import approx_fact_medians, approx_provider_counts
from claimlake.plain_sql import build_plain_sql
from claimlake.streaming.queries import approx_monthly_members_stream
from tests import made_up
from tests.support import assert_same_rows, fetch_sql_rows


def test_small_provider_counts_are_exact(spark, odd_tables):
    exact_sql = """SELECT hcpcs_cd, data_year, count(*), count(DISTINCT rndrng_npi)
               FROM raw_claims GROUP BY CUBE (hcpcs_cd, data_year)"""
    actual = approx_provider_counts(spark, odd_tables).collect()
    assert_same_rows(actual, fetch_sql_rows(odd_tables, exact_sql))


def test_large_provider_counts_are_within_tolerance_and_ignore_duplicates(spark):
    claims_df = spark.range(150_000).selectExpr(
        "string(id div 2) AS provider_npi",
        "string(id % 3) AS hcpcs_code",
        "id % 2 AS data_year",
    )
    npis_by_group = defaultdict(set)
    for row_id in range(150_000):
        for group in product([str(row_id % 3), None], [row_id % 2, None]):
            npis_by_group[group].add(row_id // 2)
    estimates, estimates_with_duplicates = (
        {
            row[:2]: row.approx_providers
            for row in estimate_provider_counts(df).collect()
        }
        for df in (claims_df, claims_df.union(claims_df).repartition(3))
    )
    assert estimates == pytest.approx(
        {group: len(npis) for group, npis in npis_by_group.items()}, rel=0.05
    )
    assert estimates_with_duplicates == estimates


def test_monthly_member_counts_are_within_tolerance(spark, tmp_path):
    service_dates = [date(2023, 1, 31), date(2023, 2, 1), None]
    feed = [
        made_up.make_delivery(
            n, "C", member_id=f"M{n // 6}", service_date=service_dates[n % 3]
        )
        for n in range(120_000)
    ]
    tables_path = made_up.write_tables(tmp_path, payer_claims=feed)
    assert sorted(approx_monthly_members_stream(spark, tables_path).collect()) == [
        (date(2023, month, 1), 40_000, pytest.approx(20_000, rel=0.05))
        for month in (1, 2)
    ]


@pytest.mark.parametrize("size", ["odd", "sf0.1"])
def test_approx_median_rank_error_is_within_one_percent(
    spark, odd_tables, data_dir, size
):
    tables_path = odd_tables if size == "odd" else str(data_dir / size)
    groups = fetch_sql_rows(
        tables_path,
        f"""SELECT specialty, data_year, list(services::DOUBLE), list(avg_payment::DOUBLE)
            FROM ({build_plain_sql("provider_facts")}) GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:] for row in approx_fact_medians(spark, tables_path).collect()
    }
    assert len(actual) == len(groups)
    for specialty, year, *measures in groups:
        fact_count, *estimates = actual[specialty, year]
        assert fact_count == len(measures[0])
        for measure, estimate in zip(measures, estimates):
            values = [value for value in measure if value is not None]
            assert (estimate is None) == (not values)
            assert sum(value < estimate for value in values) <= 0.51 * len(values)
            assert sum(value > estimate for value in values) <= 0.51 * len(values)
