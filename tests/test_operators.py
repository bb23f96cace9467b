"""Test the DataFrame operators against brute-force reference implementations."""

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import desc, lit, zeroifnull

from claimlake.operators import joins
from claimlake.operators.components import connected_components
from claimlake.operators.joins import lookup_join, materialize_for_join
from claimlake.operators.medians import exact_medians
from claimlake.operators.ranking import rank_descending, add_running_totals, top_n
from claimlake.operators.shaping import create_literal_df, repeat_rows
from claimlake.operators.sieve import split_by_bloom_filter
from claimlake.operators.trimming import trim_outliers
from tests import brute_force
from tests.support import assert_same_rows, get_final_plan, settings

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("match_nulls, label_of_null", [(False, None), (True, "none")])
def test_lookup_join_matches_null_keys_only_when_enabled(
    spark, match_nulls, label_of_null
):
    df = create_literal_df(spark, zip(["a", "", None, "z"]), "key string")
    labels = [("a", "first"), ("", "empty"), (None, "none")]
    lookup_df = create_literal_df(spark, labels, "key string, label string")
    actual = dict(
        lookup_join(df, lookup_df, ["key"], match_nulls=match_nulls).collect()
    )
    assert actual == {"a": "first", "": "empty", None: label_of_null, "z": None}


def test_lookup_join_on_aggregated_table_uses_skew_join(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    counts_df = df.groupBy("key").count()
    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, NO_AUTO_BROADCAST_CONF | skew_conf):
        assert "skew=true" in get_final_plan(lookup_join(df, counts_df, ["key"]))


@pytest.mark.parametrize("text_length, is_broadcast", [(10, True), (1_000, False)])
def test_table_is_broadcast_only_if_measured_size_fits_budget(
    spark, monkeypatch, text_length, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BUDGET_BYTES", 5_000)
    lookup_df = spark.range(10).withColumn("text", lit("x" * text_length))
    opposing_planner_conf = NO_AUTO_BROADCAST_CONF if is_broadcast else {}
    with settings(spark, opposing_planner_conf):
        joined_df = lookup_join(
            spark.range(20), materialize_for_join(lookup_df), ["id"], "inner"
        )
        assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 10


@pytest.mark.parametrize(
    "word_bits, most_candidates", [(20, 510), (5, 2_000), (1, 5_000)]
)
def test_bloom_filter_split_preserves_rows_at_any_saturation(
    spark, word_bits, most_candidates
):
    df = spark.range(5_000).selectExpr("id", "nullif(id, 0) AS key")
    keys_df = spark.range(500).selectExpr("int(nullif(id, 0)) AS key")
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()]
        for split_df in split_by_bloom_filter(df, keys_df, ["key"], word_bits)
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(5_000))
    assert set(range(500)) <= set(candidate_ids)
    assert len(candidate_ids) <= most_candidates


def test_running_totals_and_ranks_span_range_partitions(spark):
    rng = Random(1)
    values = [rng.choice([None, *range(-20, 20)]) for _ in range(500)]
    df = create_literal_df(spark, enumerate(values), "id int, value int")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals = (
            add_running_totals(df, ["id"], total=zeroifnull("value"))
            .orderBy("id")
            .collect()
        )
        ranks = rank_descending(df, "value", "rank").orderBy("id").collect()
    assert [row.total for row in totals] == list(
        accumulate(value or 0 for value in values)
    )
    sort_keys = [-99 if value is None else value for value in values]
    assert [row.rank for row in ranks] == [
        1 + sum(k > key for k in sort_keys) for key in sort_keys
    ]


def test_top_n_ranks_rows_without_global_sort(spark):
    df = spark.range(1_000).selectExpr("id", "id % 7 AS value")
    top_df = top_n(df, [desc("value"), "id"], 200, "rank")
    expected = sorted(range(1_000), key=lambda row_id: (-(row_id % 7), row_id))[:200]
    assert "TakeOrdered" in get_final_plan(top_df)
    assert [(row.rank, row.id) for row in top_df.collect()] == list(
        enumerate(expected, 1)
    )


def test_repeat_rows_handles_counts_spanning_multiple_chunks(spark):
    copies = {
        "none": 0,
        "negative": -2,
        "one": 1,
        "full": 5,
        "over": 6,
        "two runs": 10,
        "many": 23,
    }
    df = create_literal_df(spark, copies.items(), "name string, copies bigint")
    assert Counter(
        row.name for row in repeat_rows(df, "copies", 5).collect()
    ) == +Counter(copies)


def test_exact_medians_match_statistics_median(spark):
    rng = Random(1)
    groups = {None: [1, 2], "no values": [None], "far apart": [-(10**12), 10**20]}
    groups["equal"] = [7] * 50
    for size in range(1, 40):
        bound = 10 ** rng.randint(1, 8)
        groups[f"size {size}"] = [
            None,
            *(rng.randint(-bound, bound) for _ in range(size)),
        ]
    groups["one band"] = [10**9 + rng.randint(0, 99) for _ in range(300)]
    rows, expected = [], []
    for key, cents in groups.items():
        values = [Decimal(amount).scaleb(-2) for amount in cents if amount is not None]
        rows += [(key, value) for value in values] + [(key, None)] * cents.count(None)
        expected.append(
            (key, len(cents), len(values), median(values) if values else None)
        )
    df = create_literal_df(spark, rows, "key string, value decimal(28,2)")
    assert_same_rows(exact_medians(df, ["key"], "value").collect(), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(1)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(100)]
    edges += [("hub", f"spoke{n}") for n in range(100)] + [("", "é"), ("é", "")]
    edges += [tuple(map(str, rng.sample(range(150), 2))) for _ in range(80)]
    edges_df = create_literal_df(spark, edges, "node string, neighbour string")
    components = defaultdict(list)
    for node, component_id in connected_components(edges_df).collect():
        components[component_id].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, brute_force.find_connected_components(edges))
    )
    assert all(component_id == min(nodes) for component_id, nodes in components.items())


def test_trim_outliers_matches_brute_force(spark):
    rng = Random(1)
    groups = {
        "single": [5],
        "equal": [7] * 20,
        "on the bound": [-3, 3] + [0] * 17,
        "nested outliers": [rng.randint(-50, 50) for _ in range(80)]
        + [-4_000, 10**6, 10**11],
        None: [1] * 30 + [900],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_literal_df(
        spark, [*rows, ("no values", None)], "key string, value bigint"
    )
    actual = {row.key: row for row in trim_outliers(df, 3).collect()}
    assert actual.keys() == groups.keys()
    for key, row in actual.items():
        stats = row.input_values, row.kept_values, row.trims, row.mean, row.stddev
        assert stats == pytest.approx(
            brute_force.compute_sigma_clipped_stats(groups[key])
        )


def test_trim_outliers_planning_scales_to_many_distributed_iterations(spark):
    values = [0, 1] * 50 + [8**power for power in range(1, 19)]
    df = create_literal_df(
        spark, [("hot", value) for value in values], "key string, value bigint"
    )
    (row,) = trim_outliers(df, 3).collect()
    assert (
        (row.kept_values, row.trims)
        == brute_force.compute_sigma_clipped_stats(values)[1:3]
        == (100, 18)
    )
