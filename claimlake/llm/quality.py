"""Quality filtering by importance resampling towards a target set (Xie et al., NeurIPS 2023).

Two bag-of-n-grams generative models are fitted on hashed n-gram counts, one for the target and one
for the raw corpus. A document's importance weight is the ratio of its likelihoods under the two.
Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement.

The features are token unigrams, token bigrams and token shape bigrams. Shapes let the models
recognise all-caps text, lists and repeated words, even for unseen vocabulary.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    floor,
    lit,
    log,
    struct,
)

from claimlake.llm.batches import (
    Batches,
    Columns,
    flatten_to_bytes,
    map_batches,
    map_partitions,
    splitmix64,
)
from claimlake.llm.documents import (
    long_id,
    pack_documents,
    sample_labels,
    text_bytes,
    text_hash,
    deterministic_uniform,
    unpack_documents,
    anti_join,
)
from claimlake.operators.joins import fits_broadcast, lookup_join, estimate_row_bytes
from claimlake.operators.lineage import checkpoint
from claimlake.operators.ranking import number_rows

BUCKETS = 10_000

# Small enough to broadcast, so joining the labels does not shuffle the texts.
MAX_LABELS = 1_000_000

# Log weights of longer documents are normalised to this many n-grams (128 tokens), so that
# length alone cannot determine the rank.
EXAMPLE_NGRAMS = 384

_SPACE, _WORD, _SYMBOL = range(3)
_ALL_BYTES = [bytes([value]) for value in range(256)]
_BYTE_CLASS_TABLE = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASS_TABLE[[byte.isspace() for byte in _ALL_BYTES]] = _SPACE
_BYTE_CLASS_TABLE[[byte.isalnum() or not byte.isascii() for byte in _ALL_BYTES]] = _WORD
_BYTE_CASE_TABLE = np.array(
    [1 if b.isupper() else 2 if b.isdigit() else 0 for b in _ALL_BYTES], np.uint8
)
_LOWERCASE_TABLE = np.frombuffer(b"".join(_ALL_BYTES).lower(), np.uint8)
# Case-insensitive tabulation hashing: a random value per byte at each of 256 positions in a token.
_BYTE_HASHES = (
    splitmix64(np.arange(256**2, dtype=np.uint64))
    .reshape(256, 256)[:, _LOWERCASE_TABLE]
    .ravel()
)


def fit_log_ratios(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Return the log ratio of target to raw model probability for each hash bucket.

    `texts` has a `text` column and the flags `in_target` and `in_raw`, so one pass fits both models
    even when the target is a subset of the corpus. If either side has no tokens, all ratios are 0.
    """
    flags = (coalesce(name, lit(False)).alias(name) for name in ("in_target", "in_raw"))
    partition_counts = map_partitions(
        texts.select(text_bytes(), *flags),
        partial(_count_ngrams, buckets),
        "bucket int, target long, raw long",
    )
    counts = np.zeros((2, buckets))
    for bucket, *sums in (
        partition_counts.groupBy("bucket").sum("target", "raw").collect()
    ):
        counts[:, bucket] = sums
    if not counts.any(axis=1).all():
        return np.zeros(buckets)
    target_log_probs, raw_log_probs = np.log(
        (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    )
    return target_log_probs - raw_log_probs


def compute_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return `doc_id`, `text_hash` and `log_weight` (null if the text has no tokens) per row."""
    return map_batches(
        docs.select(long_id(), text_hash(), text_bytes()),
        partial(_compute_batch_weights, log_ratios),
        "doc_id long, text_hash long, log_weight double",
    )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add `gumbel_key`, a 1-based `rank` and a `selected` flag to each row.

    The noise depends only on the seed and the document, so sampling is deterministic across retries
    and reruns. Rows with a null weight rank last and are never selected.
    """
    keyed = weights.withColumn("gumbel_key", _gumbel_key(seed))
    ranked = number_rows(
        keyed, [desc_nulls_last("gumbel_key"), "doc_id", "text_hash"], "rank"
    )
    return ranked.withColumn(
        "selected", (col("rank") <= k) & col("log_weight").isNotNull()
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    seed: int = 0,
    buckets: int = BUCKETS,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `log_weight`, `gumbel_key`, `rank` and `selected` per row.

    The target model is fitted on documents with `quality` 1 among up to `max_labels` labels, and
    the raw model on all of `docs`. `k` defaults to the estimated number of high-quality documents,
    or to all documents with a token if there are no positive labels or no negative labels.

    Null, empty and blank texts are rejected. Rows with a null `doc_id` are unlabelled but scored
    normally. Ties go to the smaller `doc_id`, duplicate rows get consecutive ranks, and other
    columns are ignored. Texts are never truncated. Empty input returns no rows.
    """
    _, weights, k = _prepare_sampling(docs, labels, k, buckets, max_labels)
    return gumbel_top_k(weights, k, seed)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    seed: int = 0,
    buckets: int = BUCKETS,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Return the rows of `docs` selected by `classify_quality`, preserving all columns.

    The last selected row is an inclusive cutoff, so all of its duplicates are kept. Texts are never
    shuffled: if the rejected keys are too large to broadcast, weights are recomputed map-side.
    """
    log_ratios, weights, k = _prepare_sampling(docs, labels, k, buckets, max_labels)
    cutoff_row = (
        gumbel_top_k(weights, k, seed).filter("selected").orderBy(desc("rank")).first()
    )
    if cutoff_row is None:
        return docs.limit(0)
    sort_key = _sampling_sort_key(_gumbel_key(seed), col("doc_id"), col("text_hash"))
    cutoff_key = _sampling_sort_key(
        *map(lit, (cutoff_row.gumbel_key, cutoff_row.doc_id, cutoff_row.text_hash))
    )
    is_selected = col("log_weight").isNotNull() & (sort_key <= cutoff_key)
    rejected = weights.filter(~is_selected).select("doc_id", "text_hash")
    if fits_broadcast(rejected.agg(F.sum(estimate_row_bytes(rejected))).first()[0]):
        return anti_join(docs, rejected, long_id(), text_hash())

    @arrow_udf("double")
    def log_weight_udf(texts: pa.Array) -> pa.Array:
        return _compute_log_weights(log_ratios, texts)

    packed = pack_documents(
        docs, long_id(), text_hash(), log_weight_udf(text_bytes()).alias("log_weight")
    )
    return unpack_documents(packed.filter(is_selected))


def _gumbel_key(seed: int) -> Column:
    return col("log_weight") - log(
        -log(deterministic_uniform(lit(seed), "doc_id", "text_hash"))
    )


def _sampling_sort_key(gumbel_key: Column, doc_id: Column, hash_col: Column) -> Column:
    """Build a sort key whose ascending order matches the ranking of `gumbel_top_k`."""
    fields = {
        "key": -gumbel_key,
        "doc_id": doc_id.cast("long"),
        "text_hash": hash_col.cast("long"),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _prepare_sampling(
    docs: DataFrame, labels: DataFrame, k: int | None, buckets: int, max_labels: int
) -> tuple[np.ndarray, DataFrame, int]:
    """Return the fitted log ratios, the per-row importance weights and the sample size."""
    sampled_labels = sample_labels(labels, "quality", max_labels)
    texts = lookup_join(docs.select(long_id(), "text"), sampled_labels, ["doc_id"])
    flags = {"in_target": col("label") == 1, "in_raw": lit(True)}
    log_ratios = fit_log_ratios(texts.withColumns(flags), buckets)
    weights = checkpoint(compute_importance_weights(docs, log_ratios))
    if k is None:
        k = _estimate_high_quality_count(
            lookup_join(weights, sampled_labels, ["doc_id"])
        )
    return log_ratios, weights, k


def _estimate_high_quality_count(weights: DataFrame) -> int:
    """Count the documents above the weight threshold that best separates the two label classes.

    Log weights are bounded by the example length, so their histogram has at most a few thousand
    bins. If thresholds tie, the middle one leaves a margin for unlabelled documents on both sides.
    """
    histogram = (
        weights.dropna(subset="log_weight")
        .groupBy(floor("log_weight"))
        .agg(count("*"), count_if(col("label") == 1), count_if(col("label") != 1))
        .collect()
    )
    bins, doc_counts, positives, negatives = (
        np.array(histogram, np.int64).reshape(-1, 4).T
    )
    if not (positives.any() and negatives.any()):
        return int(doc_counts.sum())
    bins -= bins.min()
    extra_errors = np.cumulative_sum(
        np.bincount(bins, positives - negatives), include_initial=True
    )
    best_thresholds = np.flatnonzero(extra_errors == extra_errors.min())
    return int(doc_counts[bins >= best_thresholds[len(best_thresholds) // 2]].sum())


def _count_ngrams(buckets: int, batches: Batches) -> Iterator[Columns]:
    counts = {name: np.zeros(buckets, np.int64) for name in ("in_target", "in_raw")}
    for batch in batches:
        row_indices, ngrams = hash_ngrams(batch["text"], buckets)
        for name, total in counts.items():
            mask = batch[name].to_numpy(zero_copy_only=False)[row_indices]
            total += np.bincount(ngrams[mask], minlength=buckets)
    nonempty_buckets = np.flatnonzero(sum(counts.values()))
    yield nonempty_buckets, *(total[nonempty_buckets] for total in counts.values())


def _compute_batch_weights(log_ratios: np.ndarray, batch: pa.RecordBatch) -> Columns:
    return (
        batch["doc_id"],
        batch["text_hash"],
        _compute_log_weights(log_ratios, batch["text"]),
    )


def _compute_log_weights(log_ratios: np.ndarray, texts: pa.Array) -> pa.Array:
    """Compute log weights, summing in a fixed order so results are bit-identical in any batch."""
    row_indices, ngrams = hash_ngrams(texts, len(log_ratios))
    ngram_counts = np.bincount(row_indices, minlength=len(texts))
    totals = np.bincount(row_indices, log_ratios[ngrams], minlength=len(texts))
    return pa.array(
        totals * EXAMPLE_NGRAMS / np.maximum(ngram_counts, EXAMPLE_NGRAMS),
        mask=ngram_counts == 0,
    )


def hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every n-gram in `texts`.

    A token is a run of letters and digits, or a run of symbols.
    """
    data, text_offsets = flatten_to_bytes(texts)
    byte_classes = _BYTE_CLASS_TABLE[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    positions = np.arange(len(data), dtype=np.uint32) - np.repeat(
        starts.astype(np.uint32), lengths
    )
    tokens = splitmix64(
        np.add.reduceat(_BYTE_HASHES[positions.astype(np.uint16) << 8 | data], starts)
    )

    is_token = byte_classes[starts] != _SPACE
    tokens, starts, lengths = tokens[is_token], starts[is_token], lengths[is_token]
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
    )
    has_previous = np.diff(row_indices, prepend=-1) == 0
    shape_features = (
        byte_classes[starts],
        _BYTE_CASE_TABLE[data[starts]],
        _BYTE_CASE_TABLE[data[starts + lengths - 1]],
        np.minimum(lengths // 3, 2),
        has_previous & (tokens == np.roll(tokens, 1)),
    )
    shapes = splitmix64(
        np.ravel_multi_index(shape_features, (3, 3, 3, 3, 2)).astype(np.uint64)
    )
    bigrams = (
        splitmix64(3 * np.roll(hashes, 1) + hashes)[has_previous]
        for hashes in (tokens, shapes)
    )
    ngrams = (np.concatenate([tokens, *bigrams]) >> 32) * buckets >> 32
    return np.concatenate(
        [row_indices, row_indices[has_previous], row_indices[has_previous]]
    ), ngrams.astype(np.intp)
