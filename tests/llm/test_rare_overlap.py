from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from claimlake.llm.rare_overlap import split_groups
from claimlake.operators.shaping import create_literal_df


def get_group_representatives(spark, rows, similarity: str) -> dict[int, int]:
    sets_df = create_literal_df(
        spark, rows, "group long, node long, elements array<long>"
    )
    return dict(split_groups(sets_df, Fraction(similarity)).collect())


def make_unique_elements(node: int, count: int) -> list[int]:
    return [1_000 * (node + 1) + i for i in range(count)]


@pytest.mark.parametrize("similarity", ["0.5", "0.85"])
def test_similar_pairs_stay_in_same_group(spark, no_broadcasts, similarity):
    rng, sets = Random(1), []
    for _ in range(150):
        pool = rng.sample(range(20_000), rng.randint(3, 30)) + [-1, -2, -3]
        sets += [set(rng.sample(pool, len(pool) - rng.randint(0, 5))) for _ in range(3)]
    rows = [(1, node, list(elements)) for node, elements in enumerate(sets)]
    representatives = get_group_representatives(spark, rows, similarity)
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= Fraction(similarity) * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 50 and all(
        representatives[a] == representatives[b] for a, b in similar_pairs
    )
    assert len(set(representatives.values())) > 40


def test_ignores_shared_template_and_groups_near_duplicates_under_original(spark):
    rng = Random(1)
    templated_pages = [
        (1, node, [*range(100), *make_unique_elements(node, 10 + node % 9)])
        for node in range(300)
    ]
    near_duplicates = [
        (2, node, rng.sample(range(100), 93) + make_unique_elements(node, 7))
        for node in range(300, 600)
    ]
    near_duplicates[150] = (2, 450, list(range(100)))
    at_threshold = [(3, 600, list(range(17))), (3, 601, list(range(20)))]
    below_threshold = [(4, 602, list(range(16))), (4, 603, list(range(19)))]
    repeated_and_empty = [(5, 604, [1]), (5, 604, [1]), (5, 605, [])]
    rows = (
        templated_pages
        + near_duplicates
        + at_threshold
        + below_threshold
        + repeated_and_empty
    )
    expected = dict.fromkeys(range(300, 600), 450) | {600: 600, 601: 600}
    assert get_group_representatives(spark, rows, "0.85") == expected


def test_disjoint_sets_return_no_rows(spark):
    assert get_group_representatives(spark, [(1, 1, [1]), (1, 2, [2])], "0.85") == {}
