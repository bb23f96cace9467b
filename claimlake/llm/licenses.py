"""Detection of short license notices in full texts, tolerating typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds; by the pigeonhole principle, every match
contains at least one seed exactly. A single Aho-Corasick pass finds all seeds, and only a small
window around each is verified with the regex library's fuzzy matching. Both steps run on text
normalized to lowercase words, so punctuation and line breaks do not count as edits.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from claimlake.llm.batches import Batches, Columns, lengths_to_offsets, map_partitions
from claimlake.llm.documents import long_id, text_bytes

CHARACTERS_PER_EDIT = 10


class LicenseNotice(NamedTuple):
    """A lowercase, single-spaced phrase and the license `label` it identifies.

    The `marker` must match exactly, because a different name or version is a different license.
    """

    label: str
    phrase: str
    marker: str = ""


# Standard short notices for common licenses.
LICENSE_NOTICES = (
    LicenseNotice("agpl", "gnu affero general public license"),
    LicenseNotice("all-rights-reserved", "all rights reserved"),
    LicenseNotice("apache-2", "apache license version 2", "2"),
    LicenseNotice("apache-2", "spdx license identifier apache 2", "2"),
    LicenseNotice("bsd", "under the bsd license", "bsd"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms"),
    LicenseNotice("cc-by", "cc by 4 0"),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial", "non"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike"),
    LicenseNotice("cc0", "cc0 1 0 universal", "cc0"),
    LicenseNotice("gfdl", "gnu free documentation license"),
    LicenseNotice("gpl", "gnu general public license", "gnu"),
    LicenseNotice("lgpl", "gnu lesser general public license"),
    LicenseNotice("mit", "under the mit license", "mit"),
    LicenseNotice("mit", "spdx license identifier mit", "mit"),
    LicenseNotice("mit", "permission is hereby granted free of charge"),
    LicenseNotice("mpl", "mozilla public license"),
    LicenseNotice("public-domain", "released into the public domain"),
)

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
# Lowercases A-Z and replaces every non-word byte with a space.
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_SCAN_RESULT_SCHEMA = (
    "doc_id long, n_words long, notices array<struct<label: string, phrase: string, edits: int,"
    " word: long, start: long, end: long>>"
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and all `notices` found in its full text, in order.

    Each notice has a `label`, `phrase`, number of `edits` (at most one per ten characters), index
    of its first `word`, and `start` and `end` character offsets. All positions are zero-based.
    Words are runs of ASCII letters, digits and non-ASCII characters; a notice spans whole words.

    Null and empty texts have no words and no notices. A null `doc_id` stays null, duplicate rows
    are each scanned, and other columns are ignored. No shuffle is needed. Empty input returns no
    rows.
    """
    texts = docs.select(long_id(), text_bytes())
    return map_partitions(
        texts, partial(_scan_batches, tuple(notices)), _SCAN_RESULT_SCHEMA
    )


class _NoticeMatch(NamedTuple):
    start: int
    end: int
    edits: int
    notice: LicenseNotice


class _NoticeMatcher:
    """Finds notices in normalized text: lowercase words with a single space on either side."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self._patterns = {}
        seeds = defaultdict(list)
        for notice in notices:
            phrase = notice.phrase
            num_seeds = len(phrase) // CHARACTERS_PER_EDIT + 1
            self._patterns[notice] = [
                regex.compile(f" (?:{regex.escape(phrase)}){{e<={edits}}} ")
                for edits in range(num_seeds)
            ]
            for seed_idx in range(num_seeds):
                start, end = (
                    len(phrase) * i // num_seeds for i in (seed_idx, seed_idx + 1)
                )
                seeds[phrase[start:end]].append((notice, end - 1))
        self._seeds = ahocorasick.Automaton()
        for seed, postings in seeds.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def find(self, normalized: str) -> list[_NoticeMatch]:
        """Return all exact matches and the best of overlapping fuzzy matches, sorted by offset."""
        seed_hits = self._seeds.iter(normalized) if self._patterns else ()
        candidates = {
            (notice, pos - offset)
            for pos, postings in seed_hits
            for notice, offset in postings
        }
        verified = {
            self._verify(normalized, *candidate) for candidate in candidates
        } - {None}
        matches, covered = [], set()
        for match in sorted(verified, key=lambda match: (match.edits, match)):
            positions = {(match.notice, pos) for pos in range(match.start, match.end)}
            if not match.edits or covered.isdisjoint(positions):
                matches.append(match)
                covered |= positions
        return sorted(matches)

    def _verify(
        self, normalized: str, notice: LicenseNotice, start: int
    ) -> _NoticeMatch | None:
        for edits, pattern in enumerate(self._patterns[notice]):
            margin = edits + 1
            match = pattern.search(
                normalized, max(start - margin, 0), start + len(notice.phrase) + margin
            )
            if match and notice.marker in match[0]:
                return _NoticeMatch(
                    match.start() + 1, match.end() - 1, sum(match.fuzzy_counts), notice
                )
        return None


def _scan_batches(
    notices: Sequence[LicenseNotice], batches: Batches
) -> Iterator[Columns]:
    matcher = _NoticeMatcher(notices)
    for batch in batches:
        word_counts, results = [], []
        for text in batch["text"].to_pylist():
            words = text.translate(_NORMALIZATION_TABLE).split()
            matches = matcher.find(
                b" ".join([b"", *words, b""]).decode(errors="replace")
            )
            word_counts.append(len(words))
            results.append(
                _resolve_match_offsets(matches, text.decode(errors="replace"))
                if matches
                else []
            )
        yield batch["doc_id"], word_counts, results


def _resolve_match_offsets(matches: list[_NoticeMatch], text: str) -> list[tuple]:
    """Map offsets in the normalized text to word indices and offsets in the original text."""
    starts, ends = np.array([word.span() for word in _WORD_PATTERN.finditer(text)]).T
    space_offsets = lengths_to_offsets(ends - starts + 1)
    results = []
    for start, end, edits, notice in matches:
        start_word, end_word = np.searchsorted(space_offsets, [start - 1, end])
        results.append(
            (
                notice.label,
                notice.phrase,
                edits,
                start_word,
                starts[start_word],
                ends[end_word - 1],
            )
        )
    return results
