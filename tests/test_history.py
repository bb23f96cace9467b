from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pytest

from claimlake.errors import GateFailed, MissingInputError, OutsideRetentionError
from claimlake.history import audits, recovery
from claimlake.history.log import ClaimHistory
from claimlake.history.queries import claims_as_of_offset
from claimlake.ingest.raw_tables import RAW_TABLE_DEFINITIONS
from claimlake.sources.stored import StoredTable
from tests import brute_force, made_up, odd_rows
from tests.made_up import make_change, claim
from tests.support import assert_same_rows

NOW = datetime(2024, 1, 20)


def days_ago(days: float) -> datetime:
    return NOW - timedelta(days)


def collect_npis(df) -> list[str]:
    return sorted(row.rndrng_npi for row in df.collect())


@pytest.fixture
def history_of(spark):
    return lambda base_claims, changes: ClaimHistory(
        made_up.make_dataframe(spark, "raw_claims", base_claims),
        made_up.make_dataframe(spark, "claim_changes", changes),
    )


@pytest.fixture
def reloaded(spark, tmp_path) -> StoredTable:
    """Return a claims table with a good load five days ago and a bad load two days ago."""
    path = str(tmp_path / "claims")
    for npi, loaded_at in {"good": days_ago(5), "bad": days_ago(2)}.items():
        df = made_up.make_dataframe(spark, "raw_claims", [claim(npi)])
        backdated_table = StoredTable(
            spark, path, clock=lambda timestamp=loaded_at: timestamp
        )
        backdated_table.replace(df, RAW_TABLE_DEFINITIONS["raw_claims"])
    return StoredTable(spark, path, clock=lambda: NOW)


def test_replaying_change_feed_reproduces_later_snapshot(history_of):
    rng = Random(1)
    base_claims = odd_rows.generate_claims(rng, 60)
    changes = odd_rows.generate_changes(rng, base_claims, 300)
    history = history_of(base_claims, changes)
    start_time = days_ago(3)
    feed = audits.build_change_feed(history, start_time, NOW).collect()
    row_counts = brute_force.get_claims_as_of(base_claims, changes, start_time)
    assert Counter(map(tuple, history.at(start_time).collect())) == row_counts
    for action, _, *values in feed:
        row_counts[tuple(values)] += 1 if action == "INSERT" else -1
    assert row_counts == brute_force.get_claims_as_of(base_claims, changes, NOW)
    assert_same_rows(
        audits.diff_snapshots(history.at(start_time), history.at(NOW)).collect(), feed
    )


def test_profile_excludes_deleted_rows(history_of):
    late_claim = claim("late", load_date=date(2024, 1, 1))
    history = history_of(
        [claim(paid=None), late_claim],
        [make_change(n, "DELETE", late_claim) for n in (1, 2)],
    )
    assert audits.profile_version(history.entries_at(copies=NOW)).first() == (
        1,
        None,
        date(2023, 6, 1),
    )


def test_summarize_before_statement_handles_explicit_default_and_unknown_ids(
    history_of,
):
    changes = [
        make_change(n, "INSERT", claim(), at=days_ago(9 - n), statement=n)
        for n in (1, 2)
    ]
    history = history_of([claim()], changes)
    assert audits.summarize_before_statement(history, 2).collect() == [(2022, 2, 2, 0)]
    assert audits.summarize_before_statement(history).collect() == []
    with pytest.raises(MissingInputError):
        audits.summarize_before_statement(history, 3)


@pytest.mark.parametrize("seconds_ago", [-1, 7 * 86_400 + 1])
def test_time_travel_outside_retention_period_raises(spark, odd_tables, seconds_ago):
    with pytest.raises(OutsideRetentionError):
        claims_as_of_offset(spark, odd_tables, seconds_ago)


def test_rollback_keeps_replaced_version_readable(reloaded):
    assert recovery.roll_back(reloaded, days_ago(3), NOW) == 1
    assert collect_npis(reloaded.read()) == ["good"]
    assert collect_npis(recovery.read_as_of(reloaded, days_ago(1), NOW)) == ["bad"]
    with pytest.raises(MissingInputError):
        recovery.roll_back(reloaded, days_ago(6), NOW)


def test_rollback_rejects_version_with_row_count_mismatch(reloaded):
    (file,) = recovery.read_as_of(reloaded, days_ago(3), NOW).inputFiles()
    extra_file = Path(file.removeprefix("file://")).with_name("stray.parquet")
    made_up.write_file(extra_file, "raw_claims", [claim("stray")])
    with pytest.raises(GateFailed, match="2 rows found, 1 expected"):
        recovery.roll_back(reloaded, days_ago(3), NOW)
    assert collect_npis(reloaded.read()) == ["bad"]


def test_undrop_restores_table_only_within_retention_period(reloaded):
    with pytest.raises(MissingInputError):
        recovery.undrop(reloaded, NOW)
    reloaded.drop()
    with pytest.raises(OutsideRetentionError):
        recovery.undrop(reloaded, days_ago(-8))
    recovery.undrop(reloaded, days_ago(-7))
    assert collect_npis(reloaded.read()) == ["bad"]


def test_clone_keeps_comment_and_is_never_overwritten(spark, reloaded, table):
    assert recovery.clone_version(
        reloaded, table, "Before the bad load", NOW, days_ago(3)
    )
    assert not recovery.clone_version(reloaded, table, "Another note", NOW)
    table.append(
        made_up.make_dataframe(spark, "raw_claims", [claim("only in the copy")])
    )
    assert table.snapshot().definition.comment == "Before the bad load"
    assert collect_npis(table.read()) == ["good", "only in the copy"]
    assert all(folder.startswith(table.path) for folder in table.snapshot().folders)
    assert collect_npis(reloaded.read()) == ["bad"]
