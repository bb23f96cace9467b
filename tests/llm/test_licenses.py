"""Tests for license notice detection. The corrupted notices are synthetic."""

import re
from random import Random

from claimlake.llm import queries
from claimlake.llm.licenses import LicenseNotice, scan_licenses
from tests.llm.corpus import edit_distance, lower_ascii, generate_text
from tests.support import assert_same_rows

BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_license_matches(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = [
        (pos, label)
        for phrase, label in BASE_LICENSE_PHRASES.items()
        for pos in range(len(words))
        if " ".join(words[pos : pos + len(phrase.split())]) == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def test_exact_match_positions_agree_with_brute_force(
    spark, docs_of, sample_texts, tmp_path
):
    rng = Random(1)
    fragments = [
        *BASE_LICENSE_PHRASES,
        *" ".join(BASE_LICENSE_PHRASES).upper().split(),
        *" -_\n\x00é2",
        " ",
        " ",
        ", ",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1_500)]
    texts += [*sample_texts.values(), None, "", "cc by nc cc by nc", "CC BY NC"]
    texts += [generate_text(rng, 200_000) + " Under the MIT\nLicense"]
    rows = [*enumerate(texts), (0, texts[0]), (None, "cc-by-nc")]
    docs = docs_of([(*row, "clash") for row in rows], "labels")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.license_notices(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:6] for row in actual], [reference_license_matches(*row) for row in rows]
    )
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (
            row.score == 1 if row.n_base else (0 < row.score <= 1) == bool(row.labels)
        )


def test_fuzzy_matching_respects_max_edit_distance(docs_of):
    rng = Random(1)
    notice = LicenseNotice("bsd", "redistribution and use in source")
    corrupted = []
    for _ in range(400):
        text = notice.phrase
        for _ in range(rng.randint(0, 5)):
            pos = rng.randrange(len(text))
            text = text[:pos] + rng.choice(["", "q", "é" + text[pos]]) + text[pos + 1 :]
        corrupted.append(" ".join(text.split()))
    texts = [f"Zzzzzz: “ {text.title()}, zzzzzz." for text in corrupted]
    for row in scan_licenses(docs_of(enumerate(texts)), [notice]).collect():
        distance = edit_distance(corrupted[row.doc_id], notice.phrase)
        assert [match.edits for match in row.notices] == (
            [distance] if distance <= 3 else []
        )
        for match in row.notices:
            assert (
                texts[row.doc_id][match.start : match.end].lower()
                == corrupted[row.doc_id]
            )


def test_different_license_name_or_version_is_not_treated_as_typo(docs_of):
    cases = {
        "Released undr the MIT Licence.": [("mit", 2, 1)],
        "Released under the MPL License.": [],
        "Apache License, Version 1.1": [],
        "GNU Lesser General Public License": [("lgpl", 0, 0)],
        "All right reserved; Apache Licence Version 2.0": [
            ("all-rights-reserved", 1, 0),
            ("apache-2", 1, 3),
        ],
    }
    for row in scan_licenses(docs_of(enumerate(cases))).collect():
        actual = [(notice.label, notice.edits, notice.word) for notice in row.notices]
        assert actual == list(cases.values())[row.doc_id]


def test_empty_input_returns_no_rows(docs_of):
    assert scan_licenses(docs_of([])).collect() == []
