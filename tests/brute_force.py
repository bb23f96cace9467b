"""Brute-force reference implementations of the library's Spark computations."""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime
from fractions import Fraction
from operator import itemgetter
from statistics import mean, stdev, variance

from claimlake.schemas import RAW_CLAIMS, RAW_KEYS

SIGNS = {"INSERT": 1, "DELETE": -1}

claim_values = itemgetter(*RAW_CLAIMS.names)
claim_key = itemgetter(*RAW_KEYS["raw_claims"])


def find_connected_components(groups: Iterable[Iterable]) -> list[set]:
    """Merge overlapping groups into disjoint connected components."""
    components: list[set] = []
    for group in map(set, groups):
        overlapping = [other for other in components if other & group]
        components = [other for other in components if not other & group] + [
            group.union(*overlapping)
        ]
    return components


def compute_sigma_clipped_stats(values: Sequence) -> tuple:
    """Return (input count, inlier count, iterations, mean, stddev) after three-sigma clipping."""
    remaining, iterations = list(map(Fraction, values)), 0
    while len(remaining) > 1:
        sample_mean, squared_threshold = mean(remaining), 9 * variance(remaining)
        inliers = [
            value
            for value in remaining
            if (value - sample_mean) ** 2 <= squared_threshold
        ]
        if inliers == remaining:
            break
        remaining, iterations = inliers, iterations + 1
    return (
        len(values),
        len(remaining),
        iterations,
        float(mean(remaining)),
        stdev(remaining) if len(remaining) > 1 else None,
    )


def get_claims_as_of(
    base_rows: Iterable[dict], change_log: Iterable[dict], as_of: datetime
) -> Counter:
    """Return the occurrence count of each claim row as of the given timestamp."""
    row_counts = Counter(map(claim_values, base_rows))
    for change in change_log:
        if change["committed_at"] <= as_of:
            row_counts[claim_values(change)] += SIGNS.get(change["change_action"], 0)
    return +row_counts


def apply_changes_sequentially(
    target_rows: Iterable[dict], change_log: Iterable[dict], match_nulls=False
) -> list[dict]:
    """Return the target rows after applying each change in log order."""
    rows = list(target_rows)
    for change in sorted(change_log, key=itemgetter("change_id")):
        key = claim_key(change)
        can_match = match_nulls or None not in key
        unmatched_rows = [
            row for row in rows if not (can_match and claim_key(row) == key)
        ]
        match_count = len(rows) - len(unmatched_rows)
        if change["change_action"] == "DELETE" and not change["is_update"]:
            rows = unmatched_rows
        elif change["change_action"] == "INSERT" and (
            change["is_update"] or not match_count
        ):
            rows = unmatched_rows + [change] * max(match_count, 1)
    return rows
