import base64
import os
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
import tiktoken

from claimlake.errors import MissingInputError
from claimlake.llm import bpe, queries
from claimlake.operators.shaping import create_literal_df
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, get_final_plan

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = [*" \t\n\r\x00\x1c\x85\xa0\u2003\u3000", *"  aZ7.'é€中🙂"]
EDGE_CASE_CHARS += ["'s", "'ll", "the", "<|endoftext|>"]


def build_tiktoken_encoding(ranks_file: str) -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], ranks_file).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        ranks_file,
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer()


def test_query_matches_tiktoken_and_round_trips(spark, sample, sample_texts):
    encoding = build_tiktoken_encoding(bpe.DEFAULT_RANKS_FILE)
    expected = []
    for doc_id, text in sample_texts.items():
        token_ids = encoding.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    report_df = queries.bpe_round_trip(spark, sample)
    assert_same_rows(report_df.collect(), expected)


@pytest.mark.parametrize(
    "name", [bpe.DEFAULT_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(docs_of, name):
    rng = Random(1)
    texts = [
        None,
        "",
        " ",
        "x",
        " x",
        "a" * 5_000,
        " " * 3_000,
        generate_text(rng, 250_000),
    ]
    texts += [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randint(1, 12)))
        for _ in range(3_000)
    ]
    rows = [(doc_id, text, "clash") for doc_id, text in enumerate(texts)]
    rows += [rows[3], (None, "no id", None)]
    tokenizer = bpe.load_tokenizer(Path(os.environ["TOKENIZER_DIR"], name))
    encoded_df = bpe.encode(docs_of(rows, "token_ids"), tokenizer)
    actual_df = encoded_df.select(
        "doc_id", "token_ids", bpe.decode_to_text("token_ids", tokenizer)
    )
    encode = build_tiktoken_encoding(name).encode_ordinary
    expected = [(doc_id, encode(text or ""), text or "") for doc_id, text, _ in rows]
    assert_same_rows(actual_df.collect(), expected)


def test_offsets_match_tokenizers_library(docs_of, tokenizer):
    texts = ["Héllo  wörld 🙂中\n", "", "🙂", " it's 42"]
    for row in bpe.encode(docs_of(enumerate(texts)).coalesce(1), tokenizer).collect():
        expected = tokenizer.encode(texts[row.doc_id]).offsets
        assert list(zip(row.token_starts, row.token_ends)) == expected


def test_decode_uses_replacement_char_for_truncated_utf8_and_unknown_ids(
    spark, tokenizer
):
    emoji_ids = tokenizer.encode("a🙂").ids
    assert len(emoji_ids) > 2
    cases = [
        (emoji_ids, "a🙂"),
        (emoji_ids[:2], "a\ufffd"),
        ([-1, 10**6, None], "\ufffd" * 3),
    ]
    cases_df = create_literal_df(
        spark, [*cases, ([], ""), (None, None)], "ids array<int>, wanted string"
    )
    for expected, actual in cases_df.select(
        "wanted", bpe.decode_to_text("ids", tokenizer)
    ).collect():
        assert actual == expected


def test_empty_input_returns_no_rows_without_shuffle(spark, tokenizer):
    encoded_df = bpe.encode(
        create_literal_df(spark, [], "doc_id long, text string"), tokenizer
    )
    assert "Exchange" not in get_final_plan(encoded_df) and encoded_df.collect() == []


def test_missing_ranks_file_error_names_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(MissingInputError, match="TOKENIZER_DIR"):
        bpe.load_tokenizer()
