"""Tests for merging the claims change log with arbitrary batching and interrupted merges."""

from datetime import datetime
from operator import itemgetter
from random import Random

import pytest

from claimlake.errors import CorruptInputError
from claimlake.history.log import ClaimHistory
from claimlake.streaming import claim_merge
from claimlake.streaming.claim_merge import CLAIM_COLUMNS, RAW_TO_STAGING_COLUMNS
from claimlake.streaming.resync import resync_staging
from tests import brute_force, made_up, odd_rows
from tests.made_up import make_change, claim
from tests.support import assert_same_rows, stopping_before_commit

NOW = datetime(2024, 1, 20)
staged_values = itemgetter(*RAW_TO_STAGING_COLUMNS)


@pytest.mark.parametrize("seed, null_safe_keys", [(1, False), (2, False), (3, True)])
def test_out_of_order_batches_match_sequential_replay(
    spark, table, seed, null_safe_keys
):
    rng = Random(seed)
    base_claims = odd_rows.generate_claims(rng, 60)
    changes = odd_rows.generate_changes(rng, base_claims, 240)
    log_df = made_up.make_dataframe(spark, "claim_changes", changes)
    claim_merge.seed_staging(
        table, made_up.make_dataframe(spark, "raw_claims", base_claims)
    )
    for start in range(3):
        batch_df = made_up.make_dataframe(spark, "claim_changes", changes[start::3])
        claim_merge.merge_changes(table, batch_df, log_df, NOW, null_safe_keys)
    expected = brute_force.apply_changes_sequentially(
        base_claims, changes, null_safe_keys
    )
    assert_same_rows(
        table.read().select(CLAIM_COLUMNS).collect(), map(staged_values, expected)
    )


def test_merge_timestamps_only_upserted_rows_and_rewrites_only_affected_partitions(
    spark, table
):
    base_claims = [
        claim("same"),
        claim("updated"),
        claim("deleted"),
        claim("old", year=2020),
    ]
    log_df = made_up.make_dataframe(
        spark,
        "claim_changes",
        [
            make_change(1, "INSERT", claim("same", paid=1)),
            make_change(2, "DELETE", claim("updated"), update=True),
            make_change(3, "INSERT", claim("updated", paid=2), update=True),
            make_change(4, "DELETE", claim("deleted")),
            make_change(5, "INSERT", claim("new", paid=3, place=None)),
        ],
    )
    claim_merge.seed_staging(
        table, made_up.make_dataframe(spark, "raw_claims", base_claims)
    )
    initial_snapshot = table.snapshot()
    with stopping_before_commit():
        claim_merge.merge_backlog(table, log_df, NOW)
    assert table.snapshot() == initial_snapshot
    for _ in range(2):
        claim_merge.merge_backlog(table, log_df, NOW)
    merged_df = table.read().select(
        "provider_npi", "avg_medicare_payment", "stream_processed_at"
    )
    assert_same_rows(
        merged_df.collect(),
        [("same", 20, None), ("updated", 2, NOW), ("new", 3, NOW), ("old", 20, None)],
    )
    assert (
        table.read(parts=[2020]).inputFiles()
        == table.read(initial_snapshot, [2020]).inputFiles()
    )


@pytest.mark.parametrize("null_safe_keys", [False, True])
def test_second_backlog_merge_applies_late_arriving_changes(
    spark, table, null_safe_keys
):
    rng = Random(4)
    base_claims = odd_rows.generate_claims(rng, 60)
    changes = odd_rows.generate_changes(rng, base_claims, 240)
    claim_merge.seed_staging(
        table, made_up.make_dataframe(spark, "raw_claims", base_claims)
    )
    for received_changes in (changes[:120], changes):
        log_df = made_up.make_dataframe(spark, "claim_changes", received_changes)
        claim_merge.merge_backlog(table, log_df, NOW, null_safe_keys)
    expected = brute_force.apply_changes_sequentially(
        base_claims, changes, null_safe_keys
    )
    assert_same_rows(
        table.read().select(CLAIM_COLUMNS).collect(), map(staged_values, expected)
    )


def test_resync_repairs_only_drifted_keys_and_merges_resume_afterwards(spark, table):
    def make_change_log(*changes):
        return made_up.make_dataframe(spark, "claim_changes", changes)

    base_df = made_up.make_dataframe(
        spark, "raw_claims", [claim("calm"), claim("twice"), claim("twice")]
    )
    missed_changes = [
        make_change(2, "DELETE", claim("twice")),
        make_change(3, "INSERT", claim("new", place=None)),
    ]
    history = ClaimHistory(base_df, make_change_log(*missed_changes))
    claim_merge.seed_staging(table, base_df)
    with stopping_before_commit():
        resync_staging(table, history, NOW)
    for repair in (False, True):
        drift = resync_staging(table, history, NOW, repair).collect()
        assert {row[0]: row[4:] for row in drift} == {
            "twice": (1, 2, 0, 1),
            "new": (1, 0, 1, 0),
        }
    repaired_version = table.latest()
    assert (
        resync_staging(table, history, NOW).isEmpty()
        and table.latest() == repaired_version
    )

    log_df = make_change_log(*missed_changes, make_change(4, "INSERT", claim("later")))
    claim_merge.merge_changes(table, log_df, log_df, NOW)
    timestamps = table.read().select("provider_npi", "stream_processed_at").collect()
    assert_same_rows(
        timestamps, [("calm", None), ("twice", NOW), ("new", NOW), ("later", NOW)]
    )
    with pytest.raises(CorruptInputError, match="late"):
        claim_merge.merge_backlog(
            table, log_df.union(make_change_log(make_change(1, "INSERT", claim()))), NOW
        )
