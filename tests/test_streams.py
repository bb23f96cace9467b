"""Test each stream against its batch SQL under out-of-order input, failures and replays."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from claimlake.errors import MissingInputError
from claimlake.functions.calendar import utc_now
from claimlake.history import recovery
from claimlake.ingest.raw_tables import import_raw_tables
from claimlake.operators.shaping import cast_to_report_types
from claimlake.plain_sql import build_plain_sql
from claimlake.plans.star import Star
from claimlake.schemas import INPUT_TABLES
from claimlake.sources.stored import StoredTable
from claimlake.sources.tables import Feed
from claimlake.streaming import claim_streams
from claimlake.streaming.consumers import CONSUMERS
from claimlake.streaming.run_log import read_run_log
from tests import made_up
from tests.made_up import make_change, claim, make_provider
from tests.support import assert_same_rows, connect, stopping_before_commit

EXACT_MONTHLY_MEMBERS_SQL = """
    SELECT date_trunc('month', service_date)::DATE AS month_start, count(*) AS feed_rows,
           count(DISTINCT member_id) AS approx_members
    FROM payer_claims WHERE service_date IS NOT NULL GROUP BY ALL
"""

FEED_AND_RESULT = {
    "claim-changes": ("claim_changes", build_plain_sql("claim_changes_sync_stream")),
    "new-claims": ("claim_changes", build_plain_sql("claims_append_stream")),
    "live-totals": ("claim_changes", build_plain_sql("live_payment_totals_stream")),
    "payer-claims": ("payer_claims", build_plain_sql("payer_claims_merge_stream")),
    "payer-first-deliveries": (
        "payer_claims",
        build_plain_sql("payer_claims_insert_only_stream"),
    ),
    "payer-hours": ("payer_claims", build_plain_sql("payer_feed_hourly_stream")),
    "payer-members": ("payer_claims", EXACT_MONTHLY_MEMBERS_SQL),
}


@pytest.mark.parametrize("name", CONSUMERS)
def test_restarted_stream_processes_rows_exactly_once(
    spark, odd_tables, tmp_path, table, name
):
    source, sql = FEED_AND_RESULT[name]
    rows = pq.read_table(f"{odd_tables}/{source}.parquet").to_pylist()
    feed = Feed(spark, str(tmp_path / "feed"), INPUT_TABLES[source])
    consumer_kwargs = (
        {"star": Star.at(spark, odd_tables)} if CONSUMERS[name].needs_star else {}
    )

    def write_batch(batch_id: int) -> None:
        made_up.write_file(
            tmp_path / "feed" / f"{batch_id}.parquet", source, rows[batch_id::3]
        )

    def run_stream() -> None:
        CONSUMERS[name].start(feed, table, **consumer_kwargs).awaitTermination()

    def publish_then_fail(*args):
        StoredTable.publish(table, *args)
        raise RuntimeError("stopped after the commit")

    write_batch(0)
    run_stream()
    write_batch(1)
    with stopping_before_commit(table):
        run_stream()
    with patch.object(table, "publish", publish_then_fail), pytest.raises(
        Exception, match="after"
    ):
        run_stream()
    write_batch(2)
    run_stream()
    final_version = table.latest()
    run_stream()
    assert table.latest() == final_version

    actual_df = (
        claim_streams.read_current_totals(table)
        if name == "live-totals"
        else table.read()
    )
    with connect(odd_tables) as connection:
        expected = connection.sql(sql)
        actual_df = cast_to_report_types(actual_df.select(expected.columns))
        assert_same_rows(actual_df.collect(), expected.fetchall())
    runs = read_run_log(spark, [table]).orderBy("completed_time").collect()
    assert [(run.run_id, run.task_state, run.error_message) for run in runs] == [
        (0, "succeeded", None),
        (1, "failed", "stopped"),
        (1, "failed", "stopped after the commit"),
        (1, "succeeded", None),
        (2, "succeeded", None),
    ]


@pytest.fixture
def feed_of(spark, tmp_path):
    def make_feed(*changes, files_per_batch=None) -> Feed:
        for change in changes:
            path = tmp_path / "feed" / f"{change['change_id']}.parquet"
            made_up.write_file(path, "claim_changes", [change])
        return Feed(
            spark,
            str(tmp_path / "feed"),
            INPUT_TABLES["claim_changes"],
            files_per_batch,
        )

    return make_feed


def test_noop_batch_does_not_create_table_version(table, feed_of):
    changes = make_change(1, "DELETE", claim(), update=True), make_change(
        2, "INSERT", claim()
    )
    claim_streams.sync_claims(
        feed_of(*changes, files_per_batch=1), table
    ).awaitTermination()
    assert [version.operation for version in table.versions()] == [
        "replace parts",
        "create",
    ]


def test_hourly_stream_processes_backlog_and_stays_active(table, feed_of):
    feed = feed_of(make_change(1, "INSERT", claim()))
    query = claim_streams.append_new_claims(feed, table, hourly=True)
    try:
        while query.lastProgress is None:
            assert not query.awaitTermination(0.2)
        assert query.isActive and table.snapshot().row_count == 1
    finally:
        query.stop()


def test_stream_rejects_cloned_table_without_checkpoint(
    spark, table, feed_of, tmp_path
):
    feed = feed_of(make_change(1, "INSERT", claim()))
    claim_streams.append_new_claims(feed, table).awaitTermination()
    clone = StoredTable(spark, str(tmp_path / "copy"))
    clone.publish(table.snapshot(), "clone", clone.latest())
    with pytest.raises(MissingInputError, match="position"):
        claim_streams.append_new_claims(feed, clone)


@pytest.mark.parametrize(
    "start", [claim_streams.append_new_claims, claim_streams.sync_claims]
)
def test_stream_never_skips_rows_after_table_drop_or_rollback(table, feed_of, start):
    def ingest_change(change_id: int) -> list[int]:
        start(
            feed_of(make_change(change_id, "INSERT", claim(f"{change_id}"))), table
        ).awaitTermination()
        return sorted(row.change_id for row in table.read().collect())

    ingest_change(1)
    table.drop()
    assert ingest_change(2) == [1, 2]
    restore_point = utc_now()
    table.drop()
    recovery.undrop(table, utc_now())
    assert ingest_change(3) == [1, 2, 3]
    recovery.roll_back(table, restore_point, utc_now())
    with pytest.raises(MissingInputError, match="rollback"):
        ingest_change(4)


def test_live_totals_reflect_provider_relocation_and_reloaded_claims(
    warehouse, star_over, table, feed_of
):
    def refresh_totals(*changes, **raw_tables) -> dict:
        import_raw_tables(warehouse, star_over(**raw_tables).tables, list(raw_tables))
        query = claim_streams.track_payment_totals(
            feed_of(*changes), table, Star(warehouse)
        )
        query.awaitTermination()
        return dict(table.read().select("state_abbr", "claim_rows").collect())

    initial_tables = {
        "raw_claims": [claim(), claim()],
        "raw_providers": [make_provider()],
    }
    assert refresh_totals(make_change(1, "INSERT", claim()), **initial_tables) == {
        "CA": 3
    }
    relocated_providers = [make_provider(state="TX")]
    assert refresh_totals(
        make_change(2, "DELETE", claim()), raw_providers=relocated_providers
    ) == {"TX": 2}
    assert refresh_totals(raw_claims=[claim()] * 7) == {"TX": 7}
