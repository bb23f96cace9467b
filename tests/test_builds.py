import os
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.types import DecimalType

from claimlake.history.log import ClaimHistory
from claimlake.jobs.build import build_marts, build_models, count_published_rows
from claimlake.jobs.fact_updates import rebuild_and_swap, refresh_fact
from claimlake.plans.fact import AMOUNT_COLUMNS
from claimlake.plans.star import DAILY, FACT, STATIC
from claimlake.sources.warehouse import MARTS, STAGING
from tests import made_up
from tests.made_up import make_change, claim, procedure, make_provider
from tests.support import stopping_before_commit

BASE_CLAIMS = [
    claim(tot_benes=11),
    claim(place="F", tot_benes=40),
    claim("gone"),
    claim("calm", year=2020),
]


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


@pytest.fixture
def star(star_over):
    return star_over(
        raw_claims=BASE_CLAIMS,
        raw_providers=[make_provider()],
        raw_procedures=[procedure()],
    )


@pytest.fixture
def fact(warehouse, star):
    build_marts(warehouse, star)
    return warehouse.table(MARTS, FACT)


@pytest.fixture
def history_with(spark, star):
    base_df = star.tables.read("raw_claims")
    return lambda *changes: ClaimHistory(
        base_df, made_up.make_dataframe(spark, "claim_changes", changes)
    )


def get_beneficiaries_by_provider(fact) -> dict:
    return dict(fact.read().select("provider_npi", "beneficiary_count").collect())


def test_daily_and_static_models_build_separately_with_catalog_comments(
    spark, warehouse, star
):
    dev = replace(warehouse, target="dev", schema_isolation=True)
    static = build_models(dev, star, STATIC)
    daily = build_models(dev, star, DAILY)
    assert (static, len(daily)) == (["dim_geography", "dim_date"], 6)
    assert warehouse.table_names() == []
    for model in static + daily:
        layer, table_type = (
            (STAGING, "VIEW") if model.startswith("stg") else (MARTS, "EXTERNAL")
        )
        name = f"{warehouse.catalog_prefix}dev_{layer}.{model}"
        catalog_entry = spark.catalog.getTable(name)
        assert catalog_entry.tableType == table_type and catalog_entry.description
        assert all(column.comment for column in spark.sql(f"DESCRIBE {name}").collect())
    assert all(
        isinstance(dev.read(FACT).schema[name].dataType, DecimalType)
        for name in AMOUNT_COLUMNS
    )


@pytest.mark.parametrize(
    "spell", [os.path.relpath, "file://{}/".format], ids=["relative", "uri"]
)
def test_warehouse_root_accepts_relative_path_or_uri(warehouse, star, spell):
    aliased_warehouse = replace(warehouse, root=spell(warehouse.root))
    counts_df = count_published_rows(
        warehouse, build_models(aliased_warehouse, star, DAILY)
    )
    assert sorted(row.row_count for row in counts_df.collect()) == [1, 1, 1, 1, 3, 4]


def test_incremental_refresh_matches_rebuild_after_failed_commit(
    fact, star, history_with
):
    history = history_with(
        make_change(1, "DELETE", BASE_CLAIMS[1], at=day(10)),
        make_change(2, "DELETE", BASE_CLAIMS[2], at=day(12)),
        make_change(3, "INSERT", claim("new", year=2023, tot_benes=7), at=day(12)),
        make_change(4, "INSERT", claim("not yet"), at=day(21)),
    )
    unchanged_partition_files = fact.read(parts=[2020]).inputFiles()
    refresh_fact(fact, history, star, day(10))
    assert get_beneficiaries_by_provider(fact) == {
        made_up.NPI: 11,
        "gone": 5,
        "calm": 5,
    }
    with stopping_before_commit():
        refresh_fact(fact, history, star, day(20))
    refresh_fact(fact, history, star, day(20))
    refreshed_version = fact.latest()
    refresh_fact(fact, history, star, day(20))
    assert fact.latest() == refreshed_version
    assert get_beneficiaries_by_provider(fact) == {made_up.NPI: 11, "new": 7, "calm": 5}
    assert fact.read(parts=[2020]).inputFiles() == unchanged_partition_files


def test_refresh_applies_late_arriving_changes(fact, star, history_with):
    on_time_change = make_change(2, "INSERT", claim("new"), at=day(12))
    refresh_fact(fact, history_with(on_time_change), star, day(15))
    late_change = make_change(1, "DELETE", BASE_CLAIMS[2], at=day(11))
    refresh_fact(fact, history_with(on_time_change, late_change), star, day(16))
    assert get_beneficiaries_by_provider(fact) == {made_up.NPI: 40, "new": 5, "calm": 5}


def test_swaps_in_candidate_only_when_validation_passes(
    spark, warehouse, fact, star, history_with
):
    live_version = fact.latest()
    invalid_history = history_with(make_change(1, "INSERT", claim("new", paid=-1)))
    assert rebuild_and_swap(warehouse, invalid_history, star, day(20)) == (
        FACT,
        3,
        4,
        1,
        1,
        False,
        3,
    )
    assert fact.latest() == live_version
    valid_history = history_with(make_change(1, "INSERT", claim("new")))
    assert rebuild_and_swap(warehouse, valid_history, star, day(20)) == (
        FACT,
        3,
        4,
        0,
        1,
        True,
        4,
    )
    assert spark.table(fact.catalog_name).count() == 4
