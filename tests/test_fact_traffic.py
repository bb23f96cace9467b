"""Tests for the shuffles and writes needed to build and refresh the stored fact table."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from claimlake.history.log import ClaimHistory
from claimlake.jobs import queries as jobs
from claimlake.operators import joins
from claimlake.operators.key_sets import KeySet
from claimlake.operators.ranking import number_rows
from claimlake.plain_sql import build_plain_sql
from claimlake.plans.star import FACT, Star
from tests.support import assert_same_rows, get_final_plan, settings, fetch_sql_rows


@pytest.fixture
def as_if_large(spark):
    """Simulate tables that are too large to broadcast."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with patch.object(joins, "BROADCAST_BUDGET_BYTES", 0):
            yield


@contextmanager
def fact_writes() -> Iterator[list[str]]:
    """Capture the physical plan of each fact table write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        if f"/{FACT}" in path and "claim_key" in writer._df.columns:
            plans.append(get_final_plan(writer._df))
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def test_streaming_loads_do_not_reshuffle_fact_table(spark, odd_tables, as_if_large):
    with fact_writes() as plans:
        fact_df = jobs.release_to_fact_stream(spark, odd_tables)
    assert len(plans) == 3
    assert not any("REBALANCE" in plan or "LeftAnti" in plan for plan in plans)
    assert all(name.endswith(".zstd.parquet") for name in fact_df.inputFiles())
    expected = fetch_sql_rows(
        odd_tables, build_plain_sql("release_to_fact_stream"), fact_df.columns
    )
    assert_same_rows(fact_df.collect(), expected)


def test_incremental_refresh_does_not_reshuffle_fact_table(
    spark, odd_tables, as_if_large
):
    with fact_writes() as plans:
        fact_df = jobs.fct_claims_incremental_refresh(spark, odd_tables)
    build_plan, refresh_plan = plans
    assert build_plan.partition("FileScan")[0].count("Exchange") == 1
    assert "REBALANCE" not in refresh_plan and "LeftAnti" not in refresh_plan
    expected = fetch_sql_rows(
        odd_tables, build_plain_sql("fct_claims_incremental_refresh"), fact_df.columns
    )
    assert_same_rows(fact_df.collect(), expected)


def test_blue_green_swap_does_not_reshuffle_fact_table_or_clone(
    spark, odd_tables, as_if_large
):
    with fact_writes() as plans:
        result_df = jobs.mart_blue_green_swap(spark, odd_tables)
    live_plan, clone_plan, candidate_plan = plans
    assert "Exchange" not in clone_plan
    assert all(
        plan.index("partial_sum") < plan.index("Exchange")
        for plan in (live_plan, candidate_plan)
    )
    expected = fetch_sql_rows(
        odd_tables, build_plain_sql("mart_blue_green_swap"), result_df.columns
    )
    assert_same_rows(result_df.collect(), expected)


def test_large_key_set_prefilters_history_before_shuffle(
    spark, odd_tables, as_if_large
):
    history = ClaimHistory.read(spark, odd_tables)
    plan = get_final_plan(
        history.of_keys(KeySet.of(history.changes.select("rndrng_npi"))).changes
    )
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_full_fact_build_does_not_shuffle_after_aggregation(
    spark, odd_tables, as_if_large
):
    plan = get_final_plan(Star.at(spark, odd_tables).whole().model(FACT))
    plan_above_scan = plan.partition("FileScan")[0]
    assert plan_above_scan.count("Exchange") == 1
    assert plan_above_scan.index("partial_sum") < plan_above_scan.index("Exchange")


@pytest.mark.parametrize("rows_per_task", [20, 1_000_000])
def test_provider_skew_handling_preserves_fact_rows(spark, odd_tables, rows_per_task):
    star = Star.at(spark, odd_tables)
    with patch("claimlake.plans.fact.ROWS_PER_TASK", rows_per_task):
        full_fact_df = star.whole().model(FACT)
    assert ("LeftSemi" in get_final_plan(full_fact_df)) == (rows_per_task == 20)
    assert full_fact_df.dtypes == star.model(FACT).dtypes
    assert_same_rows(full_fact_df.collect(), star.model(FACT).collect())


@pytest.mark.parametrize("budget", [0, joins.BROADCAST_BUDGET_BYTES])
def test_key_set_splits_matched_and_unmatched_rows_exactly(spark, budget):
    df = spark.range(6000).selectExpr("nullif(id % 3000, 0) AS key", "id")
    with patch.object(joins, "BROADCAST_BUDGET_BYTES", budget):
        keys = KeySet.of(df.filter("id % 3 = 0").select("key"))
        matched_df = keys.matching(df)
        unmatched_df = keys.not_matching(df)
    assert_same_rows(matched_df.collect(), df.filter("id % 3 = 0").collect())
    assert_same_rows(unmatched_df.collect(), df.filter("id % 3 != 0").collect())


def test_large_key_set_prefilters_rows_before_shuffle(spark, as_if_large):
    keys = KeySet.of(spark.range(10))
    for df in (keys.matching(spark.range(1000)), keys.not_matching(spark.range(1000))):
        plan = get_final_plan(df)
        assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_number_rows_avoids_extra_shuffle(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(spark.range(999, -1, -1), ["id"], "number")
        assert "Exchange" not in get_final_plan(numbered_df).partition("Scan")[0]
    assert sorted(numbered_df.collect()) == [
        (value, value + 1) for value in range(1000)
    ]
