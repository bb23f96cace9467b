"""Corpus-wide deduplication of runs of lines, using winnowing over line hashes.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) selects the line with the minimum hash in
each window. Here a window is a minimal run of lines containing `min_words` words, so a repeated run
of that size has the same fingerprints in every copy, whether it is one long line or many short
ones. The default window is a single line, as a wider one would miss a header between unique lines.

Only fingerprints that occur at multiple positions are extended to the windows that selected them.
Identical windows are matches. Each is compared with its first occurrence rather than with all
others, and overlapping matches are merged into whole runs.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    isnull,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from claimlake.llm.batches import Columns, map_batches
from claimlake.llm.documents import (
    long_id,
    pack_documents,
    text_bytes,
    text_hash,
    unpack_documents,
)
from claimlake.operators.joins import lookup_join, materialize_for_join
from claimlake.operators.lineage import checkpoint, staged

# Consider every non-blank line, since a header or footer can be a single word.
MIN_WORDS = 1

_HASH_BYTES = 16
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_LINE_FINGERPRINT_SCHEMA = (
    "doc_id long, text_hash long, line_numbers array<int>, word_counts array<int>, hashes binary,"
    " fingerprints array<struct<fingerprint: long, position: int>>"
)
_CANDIDATE_RUN_SCHEMA = (
    "doc_id long, text_hash long, digest binary, first_line int, last_line int"
)
_EDIT_RESULT_SCHEMA = (
    "struct<text: string, removed_lines: long,"
    " removed_runs: array<struct<first_line: int, last_line: int>>>"
)


def remove_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove duplicate runs from `text`, adding `removed_lines` and zero-based `removed_runs`.

    A line is removed if it is in a run of at least `min_words` words that also starts earlier,
    either in a document with a smaller `doc_id` or higher up in the same one. Lines are split on
    line feeds and compared with surrounding whitespace stripped. Blank lines are ignored in
    comparisons and removed only from inside a run. By default, only the first occurrence of each
    non-blank line is kept.

    All rows are returned, and other columns are preserved unless they share a name with a new one.
    Null and empty texts are unchanged. A null `doc_id` sorts last, texts with the same `doc_id` are
    ordered by hash, and rows equal in both are treated as one document and get the same edits.
    Texts are never truncated, and empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("A run must have at least one word")
    texts = docs.select(long_id(), text_hash(), text_bytes())
    with staged(
        map_batches(
            texts, partial(_fingerprint_batch, min_words), _LINE_FINGERPRINT_SCHEMA
        )
    ) as (fingerprinted_docs, _):
        shared_positions = materialize_for_join(
            _find_shared_fingerprint_positions(fingerprinted_docs)
        )
        candidate_docs = lookup_join(
            fingerprinted_docs.drop("fingerprints"),
            shared_positions,
            _DOCUMENT_KEY,
            "inner",
            match_nulls=True,
        )
        candidate_runs = checkpoint(
            map_batches(
                candidate_docs,
                partial(_extend_candidate_runs, min_words),
                _CANDIDATE_RUN_SCHEMA,
            )
        )

    rows = pack_documents(docs, long_id(), text_hash())
    rows = lookup_join(
        rows,
        materialize_for_join(_find_duplicate_runs(candidate_runs)),
        _DOCUMENT_KEY,
        match_nulls=True,
    )
    text_to_edit = when(col("matches").isNotNull(), text_bytes("row.text"))
    edited = rows.select(
        "row",
        arrow_udf(_remove_matched_lines, _EDIT_RESULT_SCHEMA)(
            text_to_edit, "matches"
        ).alias("edit"),
    )
    updated_row = col("row").withField("text", coalesce("edit.text", "row.text"))
    return unpack_documents(
        edited.select(
            updated_row.alias("row"), "edit.removed_lines", "edit.removed_runs"
        ),
        "removed_lines",
        "removed_runs",
    )


def winnow(
    hashes: list[bytes], word_counts: list[int], min_words: int
) -> dict[int, list[tuple[int, int]]]:
    """Map each minimum-hash position to the (start, end) bounds of the windows that select it.

    Windows extend both forward and backward from every line, so those inside a run cover all of it.
    """
    prefix_sums = [0, *accumulate(word_counts)]
    windows = {
        (start, bisect_left(prefix_sums, n + min_words))
        for start, n in enumerate(prefix_sums)
    }
    windows |= {
        (bisect_right(prefix_sums, n - min_words) - 1, end)
        for end, n in enumerate(prefix_sums)
    }
    windows_by_position = defaultdict(list)
    for start, end in sorted(windows):
        if start >= 0 and end <= len(hashes):
            windows_by_position[min(range(start, end), key=hashes.__getitem__)].append(
                (start, end)
            )
    return windows_by_position


def _find_shared_fingerprint_positions(fingerprinted_docs: DataFrame) -> DataFrame:
    fingerprints = fingerprinted_docs.select(*_DOCUMENT_KEY, inline("fingerprints"))
    shared = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matched = lookup_join(
        fingerprints, materialize_for_join(shared), ["fingerprint"], "inner"
    )
    return matched.groupBy(*_DOCUMENT_KEY).agg(
        collect_set("position").alias("positions")
    )


def _find_duplicate_runs(candidate_runs: DataFrame) -> DataFrame:
    sort_key = struct(isnull("doc_id").alias("unnamed"), *_DOCUMENT_KEY, "first_line")
    keyed_runs = candidate_runs.withColumn("place", sort_key)
    first_occurrences = (
        keyed_runs.groupBy("digest")
        .agg(F.min("place").alias("earliest"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = lookup_join(
        keyed_runs, materialize_for_join(first_occurrences), ["digest"], "inner"
    ).filter("place > earliest")
    return duplicates.groupBy(*_DOCUMENT_KEY).agg(
        collect_set(array("first_line", "last_line")).alias("matches")
    )


def _fingerprint_batch(min_words: int, batch: pa.RecordBatch) -> Columns:
    records = []
    for text in batch["text"].to_pylist():
        lines = {
            i: line
            for i, line in enumerate(map(bytes.strip, text.split(b"\n")))
            if line
        }
        word_counts = [len(line.split(maxsplit=min_words)) for line in lines.values()]
        hashes = list(map(xxh3_128_digest, lines.values()))
        fingerprints = [
            (int.from_bytes(hashes[position][8:], signed=True), position)
            for position in winnow(hashes, word_counts, min_words)
        ]
        records.append((list(lines), word_counts, b"".join(hashes), fingerprints))
    return batch["doc_id"], batch["text_hash"], *zip(*records)


def _extend_candidate_runs(min_words: int, batch: pa.RecordBatch) -> Columns:
    row_indices = []
    digests = []
    first_lines = []
    last_lines = []
    for row_idx, record in enumerate(batch.to_pylist()):
        packed_hashes, line_numbers = record["hashes"], record["line_numbers"]
        hashes = [
            packed_hashes[i : i + _HASH_BYTES]
            for i in range(0, len(packed_hashes), _HASH_BYTES)
        ]
        windows = winnow(hashes, record["word_counts"], min_words)
        for position in record["positions"]:
            for start, end in windows[position]:
                row_indices.append(row_idx)
                digests.append(xxh3_128_digest(b"".join(hashes[start:end])))
                first_lines.append(line_numbers[start])
                last_lines.append(line_numbers[end - 1])
    document_keys = batch.select(_DOCUMENT_KEY).take(pa.array(row_indices, pa.int64()))
    return *document_keys.columns, digests, first_lines, last_lines


def _remove_matched_lines(texts: pa.Array, matches: pa.Array) -> pa.Array:
    edits = []
    for text, spans in zip(texts.to_pylist(), matches.to_pylist()):
        lines, runs = (text or b"").split(b"\n"), []
        for first, last in sorted(spans or []):
            if runs and not any(map(bytes.strip, lines[runs[-1][1] + 1 : first])):
                runs[-1] = runs[-1][0], max(runs[-1][1], last)
            else:
                runs.append((first, last))
        removed = {i for first, last in runs for i in range(first, last + 1)}
        remaining_text = b"\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        edits.append(
            (
                remaining_text.decode(errors="replace") if runs else None,
                len(removed),
                runs,
            )
        )
    run_type = pa.struct({"first_line": pa.int32(), "last_line": pa.int32()})
    fields = {
        "text": pa.string(),
        "removed_lines": pa.int64(),
        "removed_runs": pa.list_(run_type),
    }
    return pa.array(edits, pa.struct(fields))
