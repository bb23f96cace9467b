"""Test benchmarks and networks against brute-force results, and ML models on holdout data."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from claimlake.insights import queries
from tests import brute_force, made_up, odd_rows
from tests.made_up import claim, make_delivery, make_provider
from tests.support import assert_same_rows, settings, fetch_sql_rows

ALTERNATE_PARTITIONING_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.enabled": "false",
}


def to_sorted_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(sorted(df.collect(), key=repr), columns=df.columns)


def run_with_determinism_check(query, spark, tables_path) -> pd.DataFrame:
    """Return the query result after asserting that it does not depend on partitioning."""
    result = to_sorted_pandas(query(spark, str(tables_path)))
    with settings(spark, ALTERNATE_PARTITIONING_CONF):
        assert to_sorted_pandas(query(spark, str(tables_path))).equals(result)
    return result


def test_benchmarks_match_brute_force_sigma_clipping(spark, odd_tables, data_dir):
    for tables_path in (odd_tables, str(data_dir / "sf0.001")):
        amounts_sql = """SELECT hcpcs_cd, list(avg_mdcr_stdzd_amt) FROM raw_claims
                     WHERE avg_mdcr_stdzd_amt IS NOT NULL GROUP BY ALL"""
        assert_same_rows(
            queries.trimmed_cost_benchmarks(spark, tables_path).collect(),
            [
                (code, *brute_force.compute_sigma_clipped_stats(values))
                for code, values in fetch_sql_rows(tables_path, amounts_sql)
            ],
        )


def test_address_networks_match_brute_force_connected_components(
    spark, odd_tables, data_dir
):
    for tables_path in (odd_tables, str(data_dir / "sf0.01")):
        npis_by_address = defaultdict(set)
        addresses_sql = (
            "SELECT rndrng_npi, rndrng_prvdr_st1, rndrng_prvdr_zip5 FROM raw_providers"
        )
        for npi, street, zip5 in fetch_sql_rows(tables_path, addresses_sql):
            address = (street or "").strip(" ").upper(), zip5
            npis_by_address[address if all(address) else npi].add(npi)
        networks = brute_force.find_connected_components(npis_by_address.values())
        assert_same_rows(
            queries.provider_address_networks(spark, tables_path).collect(),
            [
                (npi, min(network), len(network))
                for network in networks
                for npi in network
            ],
        )


def compute_segment_to_quadrant_spread_ratio(points: pd.DataFrame) -> float:
    features = points[["log_services", "log_cost"]]

    def compute_inertia(groups) -> float:
        return (
            ((features - features.groupby(groups).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    return compute_inertia(points.segment) / compute_inertia(
        [features[col] > features[col].median() for col in features]
    )


@pytest.mark.parametrize("skew, bound", [(1, 1.01), (2, 0.95)], ids=["even", "skewed"])
def test_segments_resolve_tight_well_separated_clusters(spark, tmp_path, skew, bound):
    """With uniformly distributed costs, the quadrants are already the optimal four segments."""
    costs = 99 + 2 * np.random.default_rng(1).random(600) ** skew
    claims = [
        claim(f"{i}", services=[20, 200_000][i % 2], paid=round(cost, 2))
        for i, cost in enumerate(costs)
    ]
    segments_df = queries.provider_segments(
        spark, made_up.write_tables(tmp_path, raw_claims=claims)
    )
    assert (
        compute_segment_to_quadrant_spread_ratio(to_sorted_pandas(segments_df)) <= bound
    )


def test_segments_fit_better_than_quadrants_and_are_ordered_by_volume(spark, data_dir):
    points = run_with_determinism_check(
        queries.provider_segments, spark, data_dir / "sf0.01"
    )
    assert compute_segment_to_quadrant_spread_ratio(points) <= 0.95
    volumes = points.groupby("segment").log_services.mean()
    assert list(volumes.sort_values().index) == [1, 2, 3, 4]


@pytest.mark.parametrize(
    "services, segments",
    [([], []), ([5, 5], [1, 1]), ([900, 5, 5, 0, -1, None], [2, 1, 1])],
)
def test_segment_count_is_limited_by_distinct_points(
    spark, tmp_path, services, segments
):
    claims = [claim(f"{i}", services=count) for i, count in enumerate(services)]
    segments_df = queries.provider_segments(
        spark, made_up.write_tables(tmp_path, raw_claims=claims)
    )
    assert [row.segment for row in sorted(segments_df.collect())] == segments


def test_payment_model_beats_median_baseline_on_holdout_year(spark, data_dir):
    tables_path = data_dir / "sf0.01"
    predictions = run_with_determinism_check(
        queries.expected_payment_model, spark, tables_path
    )
    training_sql = "FROM raw_claims WHERE data_year < 2022 AND avg_mdcr_pymt_amt > 0"
    [(median,)] = fetch_sql_rows(
        tables_path, f"SELECT median(avg_mdcr_pymt_amt::DOUBLE) {training_sql}"
    )
    model_error, baseline_error = (
        np.log(predicted / predictions.actual_payment).abs().mean()
        for predicted in (predictions.expected_payment, median)
    )
    assert model_error <= 0.4 * baseline_error


def test_expected_payments_are_finite_and_have_no_target_leakage(
    spark, odd_tables, tmp_path
):
    tables = odd_rows.generate_edge_case_tables()
    for row in tables["raw_claims"]:
        if row["data_year"] == 2022 and (row["avg_mdcr_pymt_amt"] or 0) > 0:
            row.update({name: Decimal(7) for name in row if name.startswith("avg_")})
    original, altered = (
        to_sorted_pandas(
            queries.expected_payment_model(spark, path).drop("actual_payment")
        )
        for path in (odd_tables, made_up.write_tables(tmp_path, **tables))
    )
    assert original.equals(altered)
    assert (
        len(original) and original.expected_payment.between(0, np.inf, "neither").all()
    )


def test_payment_model_scores_first_release_without_training_data(spark, tmp_path):
    claims = [claim(place=None, paid=10), claim(place=None, paid=15), claim(paid=0)]
    tables_path = made_up.write_tables(
        tmp_path, raw_claims=claims, raw_providers=[make_provider()]
    )
    (row,) = queries.expected_payment_model(spark, tables_path).collect()
    assert (row.place_of_service, row.actual_payment) == (
        None,
        12.5,
    ) and row.expected_payment > 0


def test_denial_model_meets_min_auc_on_holdout_claims(spark, data_dir):
    labeled = run_with_determinism_check(
        queries.claim_denial_model, spark, data_dir / "sf0.01"
    ).dropna()
    is_denied = labeled.denied.astype(bool)
    mean_rank = labeled.denial_score.rank()[is_denied].mean()
    area_under_curve = (mean_rank - (is_denied.sum() + 1) / 2) / (~is_denied).sum()
    assert area_under_curve >= 0.70


def test_denial_scores_use_only_first_delivery_features(spark, tmp_path):
    holdout_fields = {"service_date": date(2023, 7, 1), "billed_amount": 100}
    feed = odd_rows.generate_edge_case_tables()["payer_claims"] + [
        make_delivery(
            1_001,
            "paid",
            **holdout_fields,
            claim_status="PAID",
            paid_amount=80,
            allowed_amount=90,
        ),
        make_delivery(1_002, "open", **holdout_fields, claim_status="PENDING"),
        make_delivery(1_003, "refused", **holdout_fields),
        make_delivery(1_004, "refused", billed_amount=9_000, claim_status=" denied "),
        make_delivery(1_005, "undated", service_date=None),
    ]
    tables_path = made_up.write_tables(tmp_path, payer_claims=feed)
    predictions = to_sorted_pandas(
        queries.claim_denial_model(spark, tables_path)
    ).set_index("claim_id")
    same_feature_claims = predictions.loc[["paid", "open", "refused"]]
    assert (
        list(same_feature_claims.denied) == [False, None, True]
        and same_feature_claims.denial_score.nunique() == 1
    )
    assert (
        predictions.denial_score.between(0, 1).all()
        and "undated" not in predictions.index
    )


def test_denial_model_scores_claims_without_labeled_data(spark, tmp_path):
    feed = [make_delivery(1, "first", service_date=date(2023, 8, 1))]
    predictions_df = queries.claim_denial_model(
        spark, made_up.write_tables(tmp_path, payer_claims=feed)
    )
    assert predictions_df.collect() == [("first", None, 0.5)]
