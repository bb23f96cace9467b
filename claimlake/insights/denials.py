"""Predict payer claim denials with logistic regression trained on adjudicated claims."""

from datetime import date
from string import ascii_uppercase

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    exp,
    expr,
    find_in_set,
    flatten,
    floor,
    least,
    lit,
    log2,
    trim,
    upper,
    when,
    zeroifnull,
)

from claimlake.operators.lineage import checkpoint, checkpoint_with_metrics
from claimlake.plans.payer import convert_feed_to_claims, merge_claim_versions

ACCEPTED_STATUSES = ("PAID", "ADJUSTED", "REVERSED")

# Each feature is a bucket index from 0 to 26, with one coefficient per bucket; 0 means missing.
NUM_BUCKETS = 27

# L2 regularization strength as a claim count; its effect shrinks as the training set grows.
PRIOR_CLAIMS = 2.0


def score_denial_risk(feed_df: DataFrame, cutoff: date) -> DataFrame:
    """Train on claims with a service date before `cutoff` and score those on or after it.

    `denied` is the current outcome, or null if the claim has not been adjudicated.
    """
    status = upper(trim("claim_status"))
    is_denied = when(status == "DENIED", True).when(
        status.isin(*ACCEPTED_STATUSES), False
    )
    features = _build_features()
    claims_df = checkpoint(
        merge_claim_versions(
            convert_feed_to_claims(feed_df), updatable=["claim_status"]
        ).select(
            "claim_id",
            (col("service_date") < cutoff).alias("is_earlier"),
            is_denied.alias("denied"),
            *(
                zeroifnull(bucket).cast("int").alias(name)
                for name, bucket in features.items()
            ),
        )
    )
    score = _fit_denial_model(
        claims_df.filter("is_earlier AND denied IS NOT NULL"), list(features)
    )
    return claims_df.filter("NOT is_earlier").select(
        "claim_id", "denied", score.alias("denial_score")
    )


def _build_features() -> dict[str, Column]:
    """Build features only from fields known when a claim first arrives, to avoid target leakage."""
    chapter = upper(trim("icd10_primary")).substr(1, 1)
    days_to_file = datediff(col("loaded_at").cast("date"), "service_date")
    return {
        "diagnosis_chapter": find_in_set(chapter, lit(",".join(ascii_uppercase))),
        "billed_band": _log2_bucket(col("billed_amount")),
        "filing_band": _log2_bucket(days_to_file),
        "names_provider": (trim("provider_npi") != "").cast("int"),
    }


def _log2_bucket(value: Column) -> Column:
    """Bucket by powers of two: [1, 2) maps to 1, [2, 4) to 2, and so on up to the last bucket."""
    return when(value >= 1, least(floor(log2(value)) + 1, lit(NUM_BUCKETS - 1)))


def _fit_denial_model(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit the model and return the denial probability as an expression over the feature columns.

    Claims with identical features and label are aggregated into one weighted row. Bucketing keeps
    this under 80,000 rows at any scale, so training iterations do not rescan the claims. Using a
    single sorted partition makes the fit deterministic.
    """
    encoded_features = flatten(array(*(_one_hot(name) for name in feature_cols)))
    weighted_df, metrics = checkpoint_with_metrics(
        train_df.groupBy(*feature_cols, col("denied").cast("double").alias("label"))
        .count()
        .repartition(1)
        .sortWithinPartitions(*feature_cols, "label")
        .select(array_to_vector(encoded_features).alias("features"), "label", "count"),
        claims=zeroifnull(F.sum("count")),
        denials=zeroifnull(F.sum(col("count") * col("label"))),
    )
    if metrics["denials"] in (0, metrics["claims"]):
        return lit((metrics["denials"] + 1) / (metrics["claims"] + 2))
    model = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_CLAIMS / metrics["claims"],
        standardization=False,
        tol=1e-4,
    ).fit(weighted_df)
    coefficients = model.coefficients.toArray().reshape(len(feature_cols), NUM_BUCKETS)
    logit_terms = (lit(row)[col(name)] for name, row in zip(feature_cols, coefficients))
    return 1 / (1 + exp(-sum(logit_terms, lit(model.intercept))))


def _one_hot(bucket_col: str) -> Column:
    return expr(
        f"transform(sequence(0, {NUM_BUCKETS - 1}), slot -> double(slot = {bucket_col}))"
    )
