"""Training of the toxicity lexicon, allowlist and model coefficients from labelled documents."""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, explode, left, lit, sqrt

from claimlake.llm.batches import Batches, Columns, map_batches, map_partitions
from claimlake.llm.documents import long_id, sample_labels, text_bytes
from claimlake.llm.lexicon import SUFFIX_WILDCARD, FuzzyLexicon, get_max_edit_distance
from claimlake.llm.toxicity import (
    ToxicityModel,
    extract_features,
    lowercase_texts,
    get_allowlist_forms,
    strip_quotations,
    words_of,
)
from claimlake.operators.joins import lookup_join
from claimlake.operators.lineage import staged

MAX_EXAMPLES = 50_000
MAX_CANDIDATES = 100_000

# Minimum count and fraction of toxic examples among those containing a candidate term.
MIN_SUPPORT = 2
MIN_PRECISION = 0.6

# Stems match inflections and compounds, including ones not seen in training.
STEM_LENGTHS = range(4, 11)
MIN_WORDS_PER_STEM = 3

# Allowlist a match only if at least this many non-toxic examples use it outside quotations.
MIN_NON_TOXIC_EXAMPLES = 3

# Maximum number of words each toxic example can contribute to the lexicon.
HITS_TO_EXPLAIN = 2

# Regularisation strength towards the initial model's coefficients, in units of examples.
PRIOR_STRENGTH = 2.0

_WORD_COUNTS_SCHEMA = "word string, toxic long, total long"


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    initial_model: ToxicityModel | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on up to `max_examples` documents whose `toxic` value in `labels` is 0 or 1.

    Examples are sampled by id hash. Null ids and labels are ignored, and a document with
    conflicting labels is treated as toxic. With no examples, `initial_model` is returned unchanged.
    """
    initial_model = initial_model or ToxicityModel()
    sampled_labels = sample_labels(labels, "toxic", max_examples)
    sampled_labels = sampled_labels.select(
        "doc_id", (col("label") > 0).alias("is_toxic")
    )
    labelled = lookup_join(
        docs.select(long_id(), text_bytes()), sampled_labels, ["doc_id"], "inner"
    )
    with staged(labelled) as (examples, _):
        batch_counts = map_batches(examples, _count_words, _WORD_COUNTS_SCHEMA)
        with staged(batch_counts.groupBy("word").agg(*_word_count_aggregates())) as (
            word_counts,
            _,
        ):
            terms = initial_model.terms | _learn_terms(
                examples.filter("is_toxic"), word_counts
            )
        # Never allowlist an exact lexicon term; its context determines its weight.
        allowlist = (initial_model.innocent | _learn_allowlist(examples, terms)) - terms
        model = ToxicityModel(terms, allowlist, initial_model.coefficients)
        features = lookup_join(
            extract_features(examples, model), sampled_labels, ["doc_id"], "inner"
        )
        per_example = features.groupBy("doc_id", "is_toxic").agg(
            F.max("features").alias("features")
        )
        samples = per_example.groupBy("features", "is_toxic").count().collect()
    return model._replace(
        coefficients=_fit_logistic(sorted(samples), initial_model.coefficients)
    )


def _learn_terms(toxic_examples: DataFrame, word_counts: DataFrame) -> frozenset[str]:
    """Select the words and stems that rank highest in at least one toxic example.

    Every rare word in a heavily duplicated toxic text looks toxic. The word that is actually toxic
    occurs both in those duplicates and in other examples, so it ranks higher.
    """
    stems = (
        word_counts.withColumn("letters", explode(lit(list(STEM_LENGTHS))))
        .filter("letters < length(word)")
        .groupBy(concat(left("word", "letters"), lit(SUFFIX_WILDCARD)).alias("word"))
        .agg(*_word_count_aggregates(), count_if(col("toxic") > 0).alias("words"))
        .filter(col("words") >= MIN_WORDS_PER_STEM)
    )
    ranked = (
        word_counts.unionByName(stems.drop("words"))
        .filter(f"toxic >= {MIN_SUPPORT} AND toxic >= {MIN_PRECISION} * total")
        .orderBy(_precision_lower_bound().desc(), "word")
        .limit(MAX_CANDIDATES)
    )
    ranks = {row.word: rank for rank, row in enumerate(ranked.collect())}
    broadcast_ranks = word_counts.sparkSession.sparkContext.broadcast(ranks)
    best_terms = map_batches(
        toxic_examples, partial(_select_best_terms, broadcast_ranks), "word string"
    )
    return frozenset(row.word for row in best_terms.distinct().collect())


def _word_count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("toxic", "total")]


def _precision_lower_bound() -> Column:
    """Return the lower bound of the Wilson score interval with z = 2."""
    toxic, total = col("toxic"), col("total")
    return (toxic + 2 - 2 * sqrt(toxic * (total - toxic) / total + 1)) / (total + 4)


def _learn_allowlist(examples: DataFrame, terms: frozenset[str]) -> frozenset[str]:
    """Find words and prefixes that match the lexicon but mostly occur in non-toxic examples."""
    batch_counts = map_partitions(
        examples, partial(_count_matches, terms), _WORD_COUNTS_SCHEMA
    )
    word_counts = batch_counts.groupBy("word").agg(*_word_count_aggregates())
    allowlist = word_counts.filter(
        f"2 * toxic < total AND total - toxic >= {MIN_NON_TOXIC_EXAMPLES}"
    )
    return frozenset(row.word for row in allowlist.collect())


def _fit_logistic(samples: list, prior: tuple[float, ...]) -> tuple[float, ...]:
    """Fit count-weighted logistic regression with a Gaussian prior; the updates cannot diverge."""
    if not samples:
        return prior
    features, labels, counts = (np.array(column, float) for column in zip(*samples))
    rhs = features.T @ (counts * (labels - 0.5)) + PRIOR_STRENGTH * np.array(prior)
    weights = np.array(prior)
    for _ in range(2000):
        # Use the quadratic bound of Jaakkola and Jordan (2000).
        margins = np.maximum(np.abs(features @ weights), 1e-9)
        curvature = (
            features.T * (counts * np.tanh(margins / 2) / (2 * margins)) @ features
        )
        previous_weights = weights
        weights = np.linalg.solve(curvature + PRIOR_STRENGTH * np.eye(len(prior)), rhs)
        if np.allclose(weights, previous_weights, rtol=0, atol=1e-4):
            break
    return tuple(weights.tolist())


def _count_words(batch: pa.RecordBatch) -> Columns:
    return _count_document_frequencies(
        batch, (set(words_of(text)) for text in lowercase_texts(batch))
    )


def _count_document_frequencies(
    batch: pa.RecordBatch, word_sets: Iterable[set[str]]
) -> Columns:
    toxic, total = Counter(), Counter()
    for words, is_toxic in zip(word_sets, batch["is_toxic"].to_pylist()):
        total.update(words)
        if is_toxic:
            toxic.update(words)
    return list(total), [toxic.get(word, 0) for word in total], list(total.values())


def _select_best_terms(shared: Broadcast, batch: pa.RecordBatch) -> Columns:
    ranks = shared.value
    word_lists = list(map(words_of, lowercase_texts(batch)))
    term_by_word = {}
    for word in set().union(*word_lists):
        stems = (
            word[:length] + SUFFIX_WILDCARD
            for length in STEM_LENGTHS
            if length < len(word)
        )
        if candidates := ranks.keys() & [word, *stems]:
            term_by_word[word] = min(candidates, key=ranks.get)
    rank_by_word = {word: ranks[term] for word, term in term_by_word.items()}
    ranked_lists = (
        sorted(filter(term_by_word.get, words), key=rank_by_word.get)
        for words in word_lists
    )
    top_words = {word for words in ranked_lists for word in words[:HITS_TO_EXPLAIN]}
    # Also keep the full word if it qualifies by itself and its stem is too short to match fuzzily.
    full_words = (
        word
        for word in top_words
        if word in ranks and not get_max_edit_distance(term_by_word[word])
    )
    return [[*map(term_by_word.get, top_words), *full_words]]


def _count_matches(terms: frozenset[str], batches: Batches) -> Iterator[Columns]:
    lexicon = FuzzyLexicon(terms)
    for batch in batches:
        word_sets = [
            set(words_of(text if is_toxic else strip_quotations(text)))
            for text, is_toxic in zip(
                lowercase_texts(batch), batch["is_toxic"].to_pylist()
            )
        ]
        matches = ((word, lexicon.match(word)) for word in set().union(*word_sets))
        forms = {
            word: get_allowlist_forms(word, match) for word, match in matches if match
        }
        doc_forms = (
            set().union(*map(forms.get, forms.keys() & words)) for words in word_sets
        )
        yield _count_document_frequencies(batch, doc_forms)
