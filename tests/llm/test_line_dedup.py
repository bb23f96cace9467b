from collections import Counter
from random import Random

import pytest

from claimlake.llm import queries
from claimlake.llm.line_dedup import MIN_WORDS, remove_repeated_runs, winnow
from tests.llm.corpus import generate_text, split_words
from tests.support import assert_same_rows


def reference_line_dedup(texts: dict[int, str], min_words: int) -> list[tuple]:
    """Deduplicate by brute force, checking each run of lines against a trie of all earlier runs."""
    trie, results = {}, []
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        word_counts = [len(split_words(line)) for line in lines]
        removed = set()
        for start, first in enumerate(nonblank_indices):
            node, run_words = trie, 0
            for last in nonblank_indices[start:]:
                line, run_words = (
                    lines[last].strip(" \t\r"),
                    run_words + word_counts[last],
                )
                if line in node and run_words >= min_words:
                    removed.update(range(first, last + 1))
                node = node.setdefault(line, {})
        for prev_index, next_index in zip(nonblank_indices, nonblank_indices[1:]):
            if {prev_index, next_index} <= removed:
                removed.update(range(prev_index, next_index))
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append((doc_id, deduped_text, len(removed)))
    return results


def test_query_matches_brute_force(spark, sample, sample_texts):
    actual = (
        queries.repeated_lines_removed(spark, sample).drop("removed_runs").collect()
    )
    assert_same_rows(actual, reference_line_dedup(sample_texts, MIN_WORDS))
    assert 0 < sum(row.removed_lines > 0 for row in actual) < len(actual) / 2


def test_keeps_only_first_occurrence_of_frequent_boilerplate(
    spark, sample, sample_texts
):
    def get_nonblank_lines(texts) -> list[tuple[str, int]]:
        lines = (
            (line.strip(), i) for i, text in sorted(texts) for line in text.split("\n")
        )
        return [(line, i) for line, i in lines if line]

    input_lines = get_nonblank_lines(sample_texts.items())
    first_occurrences = {}
    for line, doc_id in input_lines:
        first_occurrences.setdefault(line, doc_id)
    ((most_common_line, count),) = Counter(line for line, _ in input_lines).most_common(
        1
    )
    assert count > 100 and len(split_words(most_common_line)) < 10
    actual = (
        queries.repeated_lines_removed(spark, sample).select("doc_id", "text").collect()
    )
    assert get_nonblank_lines(actual) == list(first_occurrences.items())


def test_removes_short_lines_and_runs_after_first_occurrence(docs_of):
    texts = [
        "Home\nfirst\nSign in\nHelp",
        "second\nHome\nthird\nthird",
        "Sign in\n\nHelp\nfourth",
    ]
    expected = [
        (0, texts[0], 0, []),
        (1, "second\nthird", 2, [(1, 1), (3, 3)]),
        (2, "fourth", 3, [(0, 2)]),
    ]
    assert_same_rows(
        remove_repeated_runs(docs_of(enumerate(texts))).collect(), expected
    )


@pytest.mark.parametrize("min_words", [1, 9, 25])
def test_low_cardinality_lines_match_brute_force(docs_of, min_words):
    rng = Random(min_words)
    line_pool = [
        "",
        " ",
        "hot",
        "hot",
        "hot\r",
        *(generate_text(rng, size) for size in (1, 2, 2, 3, 5, 12)),
    ]
    texts = {
        i: "\n".join(rng.choices(line_pool, k=rng.randint(1, 25))) for i in range(120)
    }
    result_df = remove_repeated_runs(docs_of(texts.items()), min_words).drop(
        "removed_runs"
    )
    assert_same_rows(result_df.collect(), reference_line_dedup(texts, min_words))


def test_handles_edge_case_rows_and_duplicate_run_at_end_of_long_text(docs_of):
    passage = "one two three\n\nfour five"
    long_text = "\n".join(f"line {i}" for i in range(60_000))
    rows = [
        (1, passage),
        (1, passage),
        (None, f"top\n{passage}"),
        (2, f"{long_text}\n{passage}"),
    ]
    rows += [(3, None), (4, ""), (5, "one two three")]
    docs = docs_of([(*row, "extra", "old") for row in rows], "matches", "removed_lines")
    deduped_df = remove_repeated_runs(docs, 5)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "matches",
        "removed_lines",
        "removed_runs",
    ]
    edits = {
        None: ("top", "extra", 3, [(1, 3)]),
        2: (long_text, "extra", 3, [(60_000, 60_002)]),
    }
    expected = [
        (doc_id, *edits.get(doc_id, (text, "extra", 0, []))) for doc_id, text in rows
    ]
    assert_same_rows(deduped_df.collect(), expected)


def test_empty_input_returns_no_rows(docs_of):
    assert remove_repeated_runs(docs_of([])).collect() == []


def test_winnowing_covers_every_window_at_expected_density():
    rng = Random(1)
    selected = sorted(
        winnow([rng.randbytes(16) for _ in range(5_000)], [1] * 5_000, 19)
    )
    assert max(b - a for a, b in zip([-1, *selected], [*selected, 5_000])) <= 19
    assert len(selected) == pytest.approx(5_000 * 2 / 20, rel=0.1)
