from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import numpy as np
import pytest

from claimlake.llm import queries
from claimlake.llm.mixing import mix_sources, pivotal_sample, plan_mix
from tests.llm.corpus import generate_text, split_words
from tests.support import assert_same_rows


def reference_mixing_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sources, cycle([3, 1, 2]))), {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        newly_capped = {
            s: 2 * sizes[s] for s in uncapped if scale * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def assert_plan_matches_targets(plan: list) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_mixing_targets(sizes).items():
        rows = by_source[source]
        (reported,) = {(row.source_size, row.target) for row in rows}
        assert reported == pytest.approx((sizes[source], target))
        assert all(abs(row.copies - target / (sizes[source] or 1)) < 1 for row in rows)
        abs_error = abs(sum(row.size * row.copies for row in rows) - target)
        assert abs_error <= max(row.size for row in rows) / 2 + 1e-6


def test_query_meets_every_target_within_half_a_document(spark, sample, sample_texts):
    plan = queries.source_mix(spark, sample).collect()
    sizes = [(doc_id, len(split_words(text))) for doc_id, text in sample_texts.items()]
    assert_same_rows([(row.doc_id, row.size) for row in plan], sizes)
    assert all(row.taken == row.size * row.copies <= 2 * row.size for row in plan)
    assert_plan_matches_targets(plan)


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(docs_of):
    rng = Random(1)
    sources = ["hot"] * 6 + ["Z", "a", "é", "", None]
    rows = [
        (i, generate_text(rng, rng.randint(0, 9)), rng.choice(sources))
        for i in range(900)
    ]
    rows += [
        (900, None, "only null"),
        (None, "no id", "a"),
        (901, generate_text(rng, 3), "tiny"),
    ]
    rows += [(902, "twice", "hot")] * 2
    docs = docs_of([(*row, "clash") for row in rows], "source", "size")
    plan, coalesced_plan = (
        plan_mix(df, **queries.MIX_PARAMS, fan_in=8).collect()
        for df in (docs, docs.coalesce(1))
    )
    assert len(plan) == len(rows)
    assert_plan_matches_targets(plan)
    assert_same_rows(plan, coalesced_plan)


def test_pivotal_sampling_preserves_weighted_total_and_inclusion_probabilities():
    rng = Random(1)
    probabilities = [0.2, 0.5, 0.9, 0.4, 0.7]
    weights = [1, 40, 7, 7, 3]
    trials = ([rng.random() for _ in probabilities] for _ in range(20_000))
    outcomes = np.array(
        [pivotal_sample(probabilities, weights, draws) for draws in trials]
    )
    assert outcomes @ weights == pytest.approx(np.dot(probabilities, weights))
    assert outcomes.mean(axis=0) == pytest.approx(probabilities, abs=0.01)
    assert ((outcomes % 1 != 0).sum(axis=1) <= 1).all()


def test_explicit_source_weights_upsample_and_downsample_whole_rows(docs_of):
    long_text = generate_text(Random(1), 100_000)
    rows = [(i, "ten " * 10_000, "big", "kept") for i in range(40)]
    rows += [(40, long_text, None, None), (41, "not wanted", "unlisted", "")]
    docs = docs_of(rows, "source", "copies")
    mixed_df = mix_sources(docs, {"big": 1, None: 3}, budget=400_000 / 500_002)
    assert mixed_df.dtypes == docs.dtypes
    actual = mixed_df.collect()
    assert set(map(tuple, actual)) <= set(rows)
    assert Counter(row.source for row in actual) == {"big": 10, None: 3}


def test_empty_input_returns_no_rows(docs_of):
    assert plan_mix(docs_of([], "source"), **queries.MIX_PARAMS).collect() == []
