"""Mixing sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998).

If a source must supply 1.4 times its size, each document gets one copy, plus a second with
probability 0.4. Sampling documents independently would miss the target by a random amount. Instead,
two documents with fractional probabilities are paired, and probability is shifted between them in a
random direction until one reaches 0 or 1. Each step preserves both the expected copies of each
document and the pair's combined word count. Blocks of documents are rounded in parallel, each
leaving at most one fractional probability. These are resolved by a tree reduction, so a source of
any size misses its target by at most half a document.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from claimlake.llm.batches import Columns, map_groups
from claimlake.llm.documents import (
    long_id,
    pack_documents,
    text_hash,
    deterministic_uniform,
    unpack_documents,
    word_count,
)
from claimlake.operators.joins import lookup_join, materialize_for_join
from claimlake.operators.lineage import checkpoint, checkpoint_with_metrics
from claimlake.operators.ranking import number_rows
from claimlake.operators.shaping import repeat_rows, union_all

FAN_IN = 4096

Weights = Mapping[str | None, float] | Sequence[float]
"""A weight per source (0 if unlisted), or a list of weights cycled over the sorted sources."""

_DOCUMENT_KEY = ["doc_id", "source", "text_hash"]
_ROUNDING_SCHEMA = "doc_id long, source string, text_hash long, size long, rows long, node long, chance double"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size`, `source_size`, `target` and `copies`.

    Sizes are word counts. A total of `budget` times the corpus size is allocated to sources by
    weight. Each source is capped at `max_epochs` times its own size, and any excess is
    redistributed to the others. Sources are ordered by code point; null is a source and sorts last.

    Null and empty texts have size 0 and get one copy per full epoch of their source. A null
    `doc_id` is treated like any other. Rows with the same ID, source and text are rounded together
    and get the same number of copies. Other columns are ignored. The result is deterministic for
    the same rows and seed, regardless of partitioning or retries. Texts are never truncated, and
    empty input returns no rows.
    """
    copy_counts = _compute_document_copies(
        docs, weights, budget, max_epochs, seed, fan_in
    )
    return repeat_rows(copy_counts.drop("text_hash"), "rows")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs` according to the copy counts from `plan_mix`, preserving all columns."""
    copy_counts = _compute_document_copies(
        docs, weights, budget, max_epochs, seed, FAN_IN
    )
    sampled = materialize_for_join(
        copy_counts.filter("copies > 0").select(*_DOCUMENT_KEY, "copies")
    )
    rows = lookup_join(
        pack_documents(docs, *_document_key_columns()),
        sampled,
        _DOCUMENT_KEY,
        "inner",
        match_nulls=True,
    )
    return unpack_documents(
        rows.withColumn("copy", explode(sequence(lit(1), "copies")))
    )


def compute_source_targets(
    sources: DataFrame, weights: Weights, budget: float, epoch_cap: float
) -> DataFrame:
    """Add a `target` word count to a DataFrame with `source` and `source_size` columns.

    Uses water-filling: the words per unit of weight increase as the excess from capped sources is
    redistributed, until no more sources reach the cap. Only aggregates are collected to the driver,
    so any number of sources is supported.
    """
    weighted = checkpoint(_with_weights(sources, weights))
    size = col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = epoch_cap * size <= words_per_weight * weight
        remaining_words, uncapped_weight = weighted.agg(
            budget * F.sum(size)
            - epoch_cap * F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight.cast("decimal(28,14)"))).cast("double"),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            target = least(epoch_cap * size, words_per_weight * weight).cast("double")
            return weighted.select(*sources.columns, target.alias("target"))
        words_per_weight = remaining_words / uncapped_weight


def pivotal_sample(
    probs: list[float], sizes: list[int], draws: list[float]
) -> list[float]:
    """Round all but at most one probability to 0 or 1, preserving their size-weighted sum."""
    probs, pivot = list(probs), None
    for i, draw in enumerate(draws):
        if pivot is None:
            pivot = i
            continue
        pair_total = probs[pivot] * sizes[pivot] + probs[i] * sizes[i]
        lower = max(pair_total - sizes[i], 0)
        upper = min(pair_total, sizes[pivot])
        pivot_wins = draw * (upper - lower) < probs[pivot] * sizes[pivot] - lower
        winner, loser = (pivot, i) if pivot_wins else (i, pivot)
        probs[winner] = min(pair_total / sizes[winner], 1.0)
        probs[loser] = min(max(pair_total - sizes[winner], 0) / sizes[loser], 1.0)
        pivot = next((j for j in (winner, loser) if 0 < probs[j] < 1), None)
    return probs


def _document_key_columns() -> list[Column]:
    return [long_id(), col("source").cast("string").alias("source"), text_hash()]


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative one")
    weight_array = lit([float(value) for value in values])
    if isinstance(weights, Mapping):
        matches = array(*(col("source").eqNullSafe(name) for name in weights))
        weight = get(weight_array, array_position(matches, True).cast("int") - 1)
        return sources.withColumn("weight", zeroifnull(weight))
    numbered = number_rows(sources, [asc_nulls_last("source")], "source_no")
    return numbered.withColumn(
        "weight", weight_array[(col("source_no") - 1) % len(values)]
    )


def _compute_document_copies(
    docs: DataFrame,
    weights: Weights,
    budget: float,
    max_epochs: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("A node of the tree must take at least two documents")
    doc_sizes = docs.select(*_document_key_columns(), word_count().alias("size"))
    unique_docs = checkpoint(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("rows"))
    )
    sources = unique_docs.groupBy("source").agg(
        F.sum(col("size") * col("rows")).alias("source_size"),
        ceil(count("*") / fan_in).alias("leaves"),
    )
    targets = materialize_for_join(
        compute_source_targets(sources, weights, budget, max_epochs)
    )
    epochs = zeroifnull(try_divide("target", "source_size"))

    tree_level = lookup_join(unique_docs, targets, ["source"], match_nulls=True).select(
        *unique_docs.columns,
        pmod(xxhash64(lit(seed), *_DOCUMENT_KEY), "leaves").alias("node"),
        when(col("size") > 0, epochs % 1).otherwise(0.0).alias("chance"),
    )
    is_fractional = (col("chance") > 0) & (col("chance") < 1)
    rounded_dfs = []
    while True:
        rounded_dfs.append(tree_level.filter(~is_fractional))
        random_columns = {
            name: deterministic_uniform(
                lit(f"{name} {seed} {len(rounded_dfs)}"), *_DOCUMENT_KEY
            )
            for name in ("turn", "draw")
        }
        pending_docs = tree_level.filter(is_fractional).withColumns(random_columns)
        tree_level, metrics = checkpoint_with_metrics(
            map_groups(
                pending_docs,
                ["source", "node"],
                _round_node_probabilities,
                _ROUNDING_SCHEMA,
            ),
            below_root=count_if(is_fractional & (col("node") > 0)),
        )
        if not metrics["below_root"]:
            break
        tree_level = tree_level.withColumn("node", expr(f"node div {fan_in}"))

    # Round any fractional probability left at the root to the nearest integer.
    copies = floor(epochs) + F.round("chance").cast("long")
    return lookup_join(
        union_all([*rounded_dfs, tree_level]), targets, ["source"], match_nulls=True
    ).select(*unique_docs.columns, "source_size", "target", copies.alias("copies"))


def _round_node_probabilities(node: pa.Table) -> Columns:
    node = node.sort_by([("turn", "ascending"), ("draw", "ascending")])
    sizes = node["size"].to_numpy() * node["rows"].to_numpy()
    probs = pivotal_sample(
        node["chance"].to_pylist(), sizes.tolist(), node["draw"].to_pylist()
    )
    return *node.select([*_DOCUMENT_KEY, "size", "rows", "node"]).columns, np.array(
        probs
    )
