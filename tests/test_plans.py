"""Test the physical plan properties that determine performance at scale."""

import posixpath
import re
from unittest.mock import patch

import pytest

from claimlake.defaults import REPORT_TIME
from claimlake.history.log import ClaimHistory
from claimlake.ingest.raw_tables import import_raw_tables
from claimlake.jobs.build import build_marts
from claimlake.jobs.fact_updates import refresh_fact
from claimlake.named import NAMED_QUERIES
from claimlake.plans.star import FACT, MART_MODELS, Star
from claimlake.sources.layout import BUCKETS_SETTING
from claimlake.sources.tables import TableFolder
from claimlake.sources.warehouse import MARTS, RAW, trial_warehouse
from claimlake.streaming import claim_merge, payer_merge
from tests import made_up
from tests.support import get_final_plan, settings

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture
def plan_of(spark, odd_tables):
    def get_query_plan(name: str, tables_path: str = odd_tables) -> str:
        with settings(spark, LARGE_DATA_CONF):
            plan = get_final_plan(NAMED_QUERIES[name](spark, tables_path))
        assert not re.search("Cartesian|NestedLoop|EvalPython", plan)
        return plan

    return get_query_plan


def test_fact_is_aggregated_before_shuffle_and_join(plan_of):
    plan = plan_of("fct_claims")
    assert plan.count("Exchange hashpartitioning") == 4
    assert plan.index("Join") < plan.index("HashAggregate") < plan.index("partial_sum")
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_report_pushes_down_year_filter_and_prunes_columns(plan_of):
    plan = plan_of("executive_kpis")
    assert "In(data_year, [2021,2022])" in plan
    assert not re.search("avg_sbmtd_chrg|md5|raw_providers", plan)


def test_provider_filter_is_pushed_down_to_scan(plan_of):
    assert "EqualTo(rndrng_npi,9000000001)" in plan_of("provider_detail_card")


@pytest.mark.parametrize(
    "name",
    [
        "raw_claims_suite",
        "staging_tests",
        "slicer_totals",
        "state_summary",
        "claims_as_of_offset",
    ],
)
def test_claims_are_scanned_once(plan_of, name):
    assert plan_of(name).count("raw_claims.parquet") == 1


def test_top_scatter_points_avoids_global_sort(plan_of):
    with patch("claimlake.dashboard.scatter.checkpoint", lambda df: df):
        assert "TakeOrderedAndProject(limit=10000" in plan_of("top_scatter_points")


@pytest.mark.parametrize(
    "name", ["provider_share", "claims_as_of_offset", "provider_cost_outliers"]
)
def test_queries_avoid_windows_over_skewed_keys(plan_of, name):
    assert not re.search("Window|SinglePartition", plan_of(name))


@pytest.mark.parametrize("name", ["staging_tests", "fact_tests"])
def test_data_tests_do_not_explode_input_rows(plan_of, name):
    _, *generator_subplans = plan_of(name).split("Generate")
    sources = [
        re.search(r"HashAggregate\(keys=\[\]|Scan", plan)[0]
        for plan in generator_subplans
    ]
    assert "Scan" not in sources


def test_derived_fact_data_tests_share_one_aggregation(plan_of):
    assert "raw_claims.parquet" not in plan_of("fact_tests")


def test_provider_slicers_filter_claims_before_aggregation(plan_of):
    plan_above_scan = plan_of("sliced_measures").partition("raw_claims.parquet")[0]
    assert plan_above_scan.rindex("partial_sum") < plan_above_scan.rindex(
        "BroadcastHashJoin"
    )


def test_provider_dimension_is_computed_only_for_plotted_providers(plan_of):
    plan = plan_of("top_scatter_points")
    assert (
        plan.rindex("WindowGroupLimit")
        < plan.index("LeftSemi")
        < plan.index("raw_providers")
    )


@pytest.fixture(scope="module")
def published(spark, odd_tables):
    with trial_warehouse(spark) as warehouse:
        import_raw_tables(warehouse, TableFolder(spark, odd_tables))
        build_marts(warehouse, Star(warehouse))
        warehouse.table(RAW, "raw_claims").append(warehouse.read("raw_claims"))
        yield warehouse


@pytest.mark.parametrize("layer, name", [(RAW, "raw_claims"), (MARTS, FACT)])
def test_year_filter_prunes_published_table_partitions(spark, published, layer, name):
    api_df = published.read(name)
    sql_df = spark.table(published.catalog_name(layer, name))
    assert sorted(sql_df.columns) == sorted(api_df.columns)
    for df in (api_df.filter("data_year = 2022"), sql_df.filter("data_year = 2022")):
        assert re.search(
            r"PartitionFilters: \[.*\(data_year#\d+ = 2022\)\]", get_final_plan(df)
        )
        assert df.count() == published.table(layer, name).read(parts=[2022]).count() > 0


def test_calendar_slicer_prunes_published_fact_partitions(plan_of, published):
    plan = plan_of("star_sliced_measures", published.root)
    assert re.search(r"PartitionFilters: \[data_year#\d+ IN \(2020,2021,2022\)\]", plan)


@pytest.mark.parametrize(
    "name", ["provider_share", "services_cost_quadrants", "provider_cost_outliers"]
)
def test_dashboard_queries_scan_published_fact_directly(plan_of, published, name):
    assert f"{MARTS}/{FACT}/data" in plan_of(name, published.root)


@pytest.mark.parametrize("job", ["claims", "fact", "payer", "payer, inserts only"])
def test_single_change_reads_and_rewrites_one_bucket(spark, star_over, table, job):
    star = star_over(
        raw_claims=[made_up.claim(f"{i}") for i in range(200)],
        claim_changes=[
            made_up.make_change(1, "INSERT", made_up.claim("7", paid=1), update=True)
        ],
        payer_claims=[made_up.make_delivery(i, f"{i % 200}") for i in range(201)],
    )
    history = ClaimHistory.read(spark, star.tables.path)
    feed_df = star.tables.read("payer_claims")
    with settings(spark, {BUCKETS_SETTING: "8"}):
        if job == "claims":
            claim_merge.seed_staging(table, history.base)
        elif job == "fact":
            table.replace(
                star.model(FACT), MART_MODELS[FACT].definition(star.model(FACT))
            )
        else:
            table.create(payer_merge.CLAIMS_DEFINITION)
            payer_merge.merge_deliveries(table, feed_df.filter("feed_row_id > 0"))
    initial_dirs = set(table.snapshot().folders)
    original_read = table.read
    scanned_dirs = set()

    def read_spy(*args, **kwargs):
        df = original_read(*args, **kwargs)
        scanned_dirs.update(map(posixpath.dirname, df.inputFiles()))
        return df

    with patch.object(table, "read", read_spy):
        if job == "claims":
            claim_merge.merge_backlog(table, history.changes, REPORT_TIME)
        elif job == "fact":
            refresh_fact(table, history, star, REPORT_TIME)
        else:
            updatable_columns = payer_merge.UPDATABLE_COLUMNS if job == "payer" else ()
            payer_merge.merge_deliveries(
                table, feed_df.filter("feed_row_id = 0"), updatable_columns
            )
    assert (
        len(initial_dirs),
        len(scanned_dirs),
        len(initial_dirs - set(table.snapshot().folders)),
    ) == (8, 1, 1)
