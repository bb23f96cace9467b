from itertools import combinations
from random import Random

import numpy as np
import pytest

from claimlake.llm import hyperminhash, queries
from claimlake.llm.linking import link_within_groups
from claimlake.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from claimlake.operators.shaping import create_literal_df
from claimlake.plain_sql import build_plain_sql
from tests.llm.corpus import (
    replace_random_words,
    label_connected_components,
    build_near_duplicate_report,
    generate_text,
)
from tests.support import assert_same_rows, fetch_sql_rows


def sketch_pairs(n_shared: int, n_extra: int, n_pairs: int) -> np.ndarray:
    """Build sketches for pairs of random sets, where the second has `n_extra` more elements."""
    hashes = np.random.default_rng(1).integers(
        2**64, size=(n_pairs, n_shared + n_extra), dtype=np.uint64
    )
    sets = [np.sort(elements) for row in hashes for elements in (row[:n_shared], row)]
    return hyperminhash.build_sketches(sets).reshape(n_pairs, 2, -1)


@pytest.mark.parametrize("scale", [1, 10, 200])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_estimate_filter(scale):
    pairs = sketch_pairs(17 * scale, 3 * scale, 1_000)
    size = np.array([20 * scale])
    estimates = [
        hyperminhash.estimate_jaccard(a, 17 * scale, b[None], size) for a, b in pairs
    ]
    assert np.mean(estimates) == pytest.approx(0.85, abs=0.003)
    assert np.min(estimates) >= hyperminhash.min_plausible_estimate(0.85)
    width = hyperminhash.choose_band_width(0.85)
    left_keys, right_keys = (
        hyperminhash.compute_band_keys(pairs[:, side], width) for side in (0, 1)
    )
    assert (left_keys == right_keys).any(axis=1).all() and not (
        left_keys[1:] == right_keys[:-1]
    ).any()


def test_expected_collisions_match_observed_for_disjoint_sets():
    hashes = np.random.default_rng(1).integers(
        2**64, size=(300, 3_000), dtype=np.uint64
    )
    sketches = hyperminhash.build_sketches(list(np.sort(hashes)))
    observed = np.mean(
        [np.sum(left == right) for left, right in combinations(sketches, 2)]
    )
    assert observed == pytest.approx(
        hyperminhash.expected_collisions(3_000, np.array([3_000]))[0], 0.1
    )


def test_query_matches_reference_sql(spark, sample):
    actual = queries.near_duplicates(spark, sample).collect()
    assert_same_rows(actual, fetch_sql_rows(sample, build_plain_sql("near_duplicates")))


def test_groups_spanning_many_blocks_match_brute_force(docs_of):
    rng = Random(1)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 150_000)
    texts = [replace_random_words(rng, original, rng.randint(0, 6)) for _ in range(200)]
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 20))}" for _ in range(60)]
    chain = [generate_text(rng, 100)]
    while len(chain) < 25:
        chain.append(replace_random_words(rng, chain[-1], 1))
    words = [f"w{i}" for i in range(24)]
    at_and_below_threshold = [" ".join(part) for part in (words, words[:21], words[4:])]
    texts += [
        *chain,
        *at_and_below_threshold,
        "One two",
        "one\tTWO ",
        "É",
        "é",
        None,
        "",
        " ",
        "",
    ]
    rng.shuffle(texts)
    long_texts = {
        -1: long_text,
        -2: replace_random_words(rng, long_text, 50),
        -3: long_text[: len(long_text) // 2],
    }
    result_df = find_near_duplicate_groups(
        docs_of([*enumerate(texts), *long_texts.items()]), 0.85, block_rows=24
    )
    expected = build_near_duplicate_report(dict(enumerate(texts)), "0.85")
    assert_same_rows(
        result_df.collect(), expected + build_near_duplicate_report(long_texts, "0.85")
    )


def test_dense_cluster_uses_linear_comparisons_and_bounded_task_size(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def build_matcher(tile):
        assert tile.num_rows < 400
        cluster_ids = tile["size"].to_numpy()

        def is_similar(index, candidates):
            comparisons.add(len(candidates))
            return cluster_ids[candidates] == cluster_ids[index]

        return is_similar

    cluster_ids = {node: 0 for node in range(10_000)} | {0: 1, 5_000: 1, 77: 2}
    rows = [(1, node, cluster_id, b"") for node, cluster_id in cluster_ids.items()]
    members = create_literal_df(
        spark, rows, "group long, node long, size long, content binary"
    )
    representatives = dict(
        link_within_groups(members, build_matcher, block_rows=200).collect()
    )
    assert representatives.pop(5_000) == 0 and not representatives.keys() & {0, 77}
    assert len(set(representatives.values())) == 1 and len(representatives) == 9_996
    assert comparisons.value < 20 * len(cluster_ids)


def test_star_shaped_cluster_uses_linear_comparisons(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def build_matcher(tile):
        is_original = tile["size"].to_numpy() == 1

        def is_similar(index, candidates):
            comparisons.add(len(candidates))
            return is_original[candidates] | is_original[index]

        return is_similar

    rows = [(777, node, int(node == 777), b"") for node in range(5_000)]
    members = create_literal_df(
        spark, rows, "group long, node long, size long, content binary"
    )
    representatives = dict(
        link_within_groups(members, build_matcher, block_rows=500).collect()
    )
    assert (
        len(set(representatives.values())) == 1
        and len(representatives) == len(rows) - 1
    )
    assert comparisons.value < 40 * len(rows)


def test_preserves_connected_components_across_blocks(spark):
    def build_matcher(tile):
        values = tile["size"].to_numpy()
        return lambda index, candidates: abs(values[candidates] - values[index]) <= 2

    values = dict(enumerate(Random(1).sample(range(500), 300)))
    rows = [(1, node, value, b"") for node, value in values.items()]
    members = create_literal_df(
        spark, rows, "group long, node long, size long, content binary"
    )
    actual = link_within_groups(members, build_matcher, block_rows=40).collect()
    expected = [
        (a, b) for a, b in combinations(values, 2) if abs(values[a] - values[b]) <= 2
    ]
    assert label_connected_components(values, actual) == label_connected_components(
        values, expected
    )


def test_dedup_preserves_null_ids_repeated_rows_and_all_columns(docs_of):
    rng = Random(1)
    text = generate_text(rng, 100)
    expected = [
        (1, text, "a", "b"),
        (1, text, "a", "b"),
        (None, text, None, ""),
        (3, None, "", ""),
    ]
    docs = docs_of(
        [*expected, (2, replace_random_words(rng, text, 1), "", "")], "kept", "node"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(deduped_df.collect(), expected)
