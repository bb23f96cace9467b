"""Test reloads, their change log, and the tables updated incrementally from that log."""

from datetime import date, datetime
from unittest.mock import patch

import pytest

from claimlake.errors import MissingInputError
from claimlake.functions.calendar import utc_now
from claimlake.history.log import BEFORE_LOG, ClaimHistory
from claimlake.history.recovery import roll_back
from claimlake.ingest.queries import reload_change_log
from claimlake.ingest.raw_tables import import_raw_tables
from claimlake.ingest.release import Release
from claimlake.ingest.reload import get_claim_log, reload_year
from claimlake.jobs.build import build_marts
from claimlake.jobs.fact_updates import refresh_fact
from claimlake.plans.star import DAILY, FACT, MART_MODELS, Star
from claimlake.sources.files import Folder
from claimlake.sources.warehouse import MARTS
from claimlake.streaming import claim_merge
from claimlake.streaming.live_fact import start_fact_refresh_stream
from tests import made_up
from tests.made_up import claim, make_provider, make_release_row
from tests.support import assert_same_rows, stopping_before_commit

NOW = datetime(2024, 1, 20)
LATER = datetime(2024, 1, 21)
LOADED_CLAIMS = [
    claim("same"),
    claim("changed"),
    claim("gone"),
    claim("same", year=2020),
]
DELIVERED_ROWS = [
    make_release_row("same", rndrng_prvdr_state_abrvtn="TX"),
    make_release_row("changed", tot_srvcs=11),
    make_release_row("new"),
]


@pytest.fixture
def reload(spark, warehouse, star_over):
    """Fills the warehouse, and gives a function that reloads one of its years."""
    providers = [make_provider(npi) for npi in ("same", "changed", "gone")]
    import_raw_tables(
        warehouse, star_over(raw_claims=LOADED_CLAIMS, raw_providers=providers).tables
    )

    def run_reload(rows, year=2022, now=NOW) -> int:
        records = made_up.make_release_records(
            "release.csv", made_up.format_csv_records(rows), year
        )
        release = Release.of(made_up.make_dataframe(spark, "release_records", records))
        return reload_year(warehouse, release, year, now)

    return run_reload


def assert_fact_is_current(warehouse, *ignored_columns: str) -> None:
    expected_df = MART_MODELS[FACT].derive(Star(warehouse)).drop(*ignored_columns)
    assert_same_rows(
        warehouse.read(FACT).drop(*ignored_columns).collect(), expected_df.collect()
    )


def test_merge_and_refresh_from_change_log_match_reloaded_table(
    warehouse, reload, table
):
    before_df = warehouse.read("raw_claims")
    claim_merge.seed_staging(table, before_df)
    build_marts(warehouse, Star(warehouse), DAILY)
    assert (reload(DELIVERED_ROWS), reload(DELIVERED_ROWS[:1], 2023)) == (4, 1)
    after_df = warehouse.read("raw_claims")
    change_log_df = get_claim_log(warehouse).read()
    updates = change_log_df.filter("is_update").select("rndrng_npi", "row_id").collect()
    assert len(updates) == 2 and updates[0] == updates[1] and updates[0][0] == "changed"

    claim_merge.merge_backlog(table, change_log_df, NOW)
    merged_df = table.read().select(claim_merge.CLAIM_COLUMNS)
    assert_same_rows(
        merged_df.collect(),
        after_df.select(*claim_merge.RAW_TO_STAGING_COLUMNS).collect(),
    )
    history = ClaimHistory(after_df, change_log_df, is_applied=True)
    assert_same_rows(history.at(BEFORE_LOG).collect(), before_df.collect())
    refresh_fact(warehouse.table(MARTS, FACT), history, Star(warehouse), NOW)
    # The claims log doesn't record provider relocations; `start_fact_refresh_stream` handles them.
    assert_fact_is_current(warehouse, "state_abbr")


def test_reload_logs_each_change_once_across_failures_and_retries(warehouse, reload):
    with stopping_before_commit():
        reload(DELIVERED_ROWS)
    with patch.object(Folder, "move_to", side_effect=OSError("stopped")), pytest.raises(
        OSError
    ):
        reload(DELIVERED_ROWS)
    assert get_claim_log(warehouse).read().isEmpty()
    assert reload(DELIVERED_ROWS, now=LATER) == 0
    assert sorted(
        row.change_id for row in get_claim_log(warehouse).read().collect()
    ) == [1, 2, 3, 4]
    load_dates_df = (
        warehouse.read("raw_claims")
        .filter("data_year = 2022")
        .select("rndrng_npi", "load_date")
    )
    updated_load_dates = dict.fromkeys(["changed", "new"], NOW.date())
    assert dict(load_dates_df.collect()) == updated_load_dates | {
        "same": date(2023, 6, 1)
    }
    with pytest.raises(MissingInputError):
        reload([])


def test_fact_stream_syncs_claims_and_providers_after_failure_and_rollback(
    warehouse, reload
):
    fact_table = warehouse.table(MARTS, FACT)
    with pytest.raises(MissingInputError):
        start_fact_refresh_stream(warehouse)
    build_marts(warehouse, Star(warehouse), DAILY)
    built_at = utc_now()
    reload(DELIVERED_ROWS)
    with stopping_before_commit():
        start_fact_refresh_stream(warehouse).awaitTermination()
    start_fact_refresh_stream(warehouse).awaitTermination()
    assert_fact_is_current(warehouse)
    assert fact_table.read(parts=[2020]).first().state_abbr == "TX"

    refreshed_version = fact_table.latest()
    start_fact_refresh_stream(warehouse).awaitTermination()
    assert fact_table.latest() == refreshed_version
    roll_back(fact_table, built_at, utc_now())
    start_fact_refresh_stream(warehouse).awaitTermination()
    assert_fact_is_current(warehouse)
