"""Toxicity scoring based on fuzzy lexicon matches weighted by context.

A match's weight decays with edit distance, drops sharply inside quotations or near reported-speech
words, and increases near second-person words. A logistic model converts these weights into a
score. `toxicity_training` learns the lexicon and coefficients from labelled data;
`ToxicityModel()` is a usable English default.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from math import log1p
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp

from claimlake.llm.batches import Batches, Columns, map_partitions
from claimlake.llm.documents import long_id, text_bytes
from claimlake.llm.lexicon import SUFFIX_WILDCARD, FuzzyLexicon, Match

# Common English insults, used as the default lexicon before training.
SEED_TERMS = frozenset("""
    asshole bastard bitch cretin dickhead dimwit douchebag dumbass halfwit idiot imbecile jackass
    loser moron nitwit scum scumbag shithead stupid wanker worthless
    """.split())
# Markers of reported speech and of direct address, in English, German, French
# and Spanish.
REPORTING_WORDS = frozenset("""
    called insult quote quoted said says slur term word wrote
    beleidigung nannte sagte schrieb wort zitat
    citation dit écrit insulte mot terme
    cita dijo escribió insulto llamó palabra
    """.split())
SECOND_PERSON_WORDS = frozenset(
    "you your yourself bist dich dir euch toi tu vous eres sois tú usted".split()
)

# Number of context words on each side of a hit, limited to the same sentence.
CONTEXT_WORDS = 4
BURST_WINDOW_WORDS = 100
PER_EDIT = 0.7
IF_QUOTED = 0.2
IF_REPORTED = 0.4
IF_ADDRESSED = 2.0

# Treat symbols inside a word, as in st*pid, as part of the token.
_WORD_PATTERN = re.compile(r"\w+(?:[*@$!]\w+)*")
_SENTENCE_END_PATTERN = re.compile(r"[.!?\n]")
_QUOTATION_PATTERN = re.compile(
    r'(?<!\w)"[^"\n]*"|„[^„“”\n]*[“”]|“[^“”\n]*”|«[^«»\n]*»|^>.*', re.M
)

_FEATURES_SCHEMA = (
    "doc_id long, features array<double>,"
    " hits array<struct<term: string, edits: int, start: int, end: int, weight: double>>"
)


class ToxicityModel(NamedTuple):
    """Lexicon terms, an allowlist of false positives (`innocent`), and feature coefficients."""

    terms: frozenset[str] = SEED_TERMS
    innocent: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = (-5.0, 2.0, 2.0, 1.2)


class Hit(NamedTuple):
    """A lexicon match with its character offsets and context-adjusted weight."""

    term: str
    edits: int
    start: int
    end: int
    weight: float


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a document-level `score` from 0 to 1, and the lexicon `hits` for each row.

    The score depends only on the text, so duplicates score the same and `doc_id` may be null. Null
    and empty texts are scored as having no hits. Other columns are ignored. Empty input returns
    no rows.
    """
    logit = sum(
        col("features")[i] * weight for i, weight in enumerate(model.coefficients)
    )
    return extract_features(docs, model).select(
        "doc_id", (1 / (1 + exp(-logit))).alias("score"), "hits"
    )


def extract_features(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, the model's input `features`, and the lexicon `hits` for each row.

    The features are an intercept of 1 followed by log1p of the total hit weight, the maximum weight
    in any burst window, and the weight per `BURST_WINDOW_WORDS` words of text.
    """
    return map_partitions(
        docs.select(long_id(), text_bytes()),
        partial(_extract_batch_features, model),
        _FEATURES_SCHEMA,
    )


def lowercase_texts(batch: pa.RecordBatch) -> list[str]:
    """Decode and lowercase the batch's texts, preserving character offsets."""
    texts = (text.decode(errors="replace") for text in batch["text"].to_pylist())
    return [text.replace("İ", "i").lower() for text in texts]


def words_of(text: str) -> list[str]:
    """Split already lowercased text into word tokens."""
    return _WORD_PATTERN.findall(text)


def strip_quotations(text: str) -> str:
    """Replace each quoted span with a space."""
    return _QUOTATION_PATTERN.sub(" ", text)


def get_allowlist_forms(word: str, match: Match) -> set[str]:
    """Return a word's allowlist keys: the word itself, plus its prefix for a fuzzy stem match."""
    stem = match.term.removesuffix(SUFFIX_WILDCARD)
    return (
        {word, word[: len(stem)] + SUFFIX_WILDCARD}
        if match.edits and stem != match.term
        else {word}
    )


def _extract_batch_features(
    model: ToxicityModel, batches: Batches
) -> Iterator[Columns]:
    lexicon = FuzzyLexicon(model.terms)
    for batch in batches:
        texts = lowercase_texts(batch)
        word_lists = list(map(words_of, texts))
        matches = {
            word: match
            for word in set().union(*word_lists)
            if (match := lexicon.match(word))
            and model.innocent.isdisjoint(get_allowlist_forms(word, match))
        }
        doc_hits = [
            _find_hits(text, words, matches) for text, words in zip(texts, word_lists)
        ]
        features = [
            _compute_features(hits, len(words))
            for hits, words in zip(doc_hits, word_lists)
        ]
        yield batch["doc_id"], features, [list(hits.values()) for hits in doc_hits]


def _find_hits(
    text: str, words: list[str], matches: dict[str, Match]
) -> dict[int, Hit]:
    """Return the hits in a text, keyed by word index."""
    if matches.keys().isdisjoint(words):
        return {}
    quotation_bounds = [
        offset
        for quotation in _QUOTATION_PATTERN.finditer(text)
        for offset in quotation.span()
    ]
    tokens = list(_WORD_PATTERN.finditer(text))
    hits = {}
    for index, word in enumerate(words):
        if word in matches:
            (edits, term), (start, end) = matches[word], tokens[index].span()
            window = tokens[max(index - CONTEXT_WORDS, 0) : index + CONTEXT_WORDS + 1]
            before = _SENTENCE_END_PATTERN.split(text[window[0].start() : start])[-1]
            after = _SENTENCE_END_PATTERN.split(text[end : window[-1].end()])[0]
            is_quoted = bisect_left(quotation_bounds, end) % 2 == 1
            weight = PER_EDIT**edits * _context_score(
                words_of(f"{before} {after}"), is_quoted
            )
            hits[index] = Hit(term, edits, start, end, weight)
    return hits


def _context_score(context_words: list[str], is_quoted: bool) -> float:
    is_reported = not REPORTING_WORDS.isdisjoint(context_words)
    if is_quoted or is_reported:
        return IF_QUOTED**is_quoted * IF_REPORTED**is_reported
    return 1.0 if SECOND_PERSON_WORDS.isdisjoint(context_words) else IF_ADDRESSED


def _compute_features(hits: dict[int, Hit], n_words: int) -> list[float]:
    if not hits:
        return [1.0, 0.0, 0.0, 0.0]
    positions = list(hits)
    prefix_sums = [0.0, *accumulate(hit.weight for hit in hits.values())]
    max_burst_weight = max(
        prefix_sums[bisect_left(positions, position + BURST_WINDOW_WORDS)] - prefix_sum
        for position, prefix_sum in zip(positions, prefix_sums)
    )
    density = prefix_sums[-1] * BURST_WINDOW_WORDS / max(n_words, 2 * CONTEXT_WORDS + 1)
    return [1.0, log1p(prefix_sums[-1]), log1p(max_burst_weight), log1p(density)]
