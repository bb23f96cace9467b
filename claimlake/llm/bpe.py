"""Byte-level BPE: encode text to token ids with offsets, and decode token ids back to text.

The tokenizers library works on characters, so each byte is mapped to one printable character.
A rank file is converted to a vocabulary and merges using that mapping, and decoding inverts it.
Most words in a corpus are repeats, so each task caches the token ids of the words it has seen.
"""

import base64
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from claimlake.errors import MissingInputError
from claimlake.llm.batches import (
    Batches,
    Columns,
    lengths_to_offsets,
    flatten_to_bytes,
    map_partitions,
)
from claimlake.llm.documents import long_id, text_bytes

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Printable Latin-1 bytes map to themselves; the rest map to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_TO_CHAR = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(0x100 + index) for index, byte in enumerate(_UNPRINTABLE)
}
CHAR_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHAR.items()}

# Bytes that can start a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# Size above which a task clears its word cache, and the estimated overhead per cache entry.
_MAX_CACHE_BYTES = 96 * 1024**2
_BYTES_PER_CACHE_ENTRY = 140

_ENCODED_SCHEMA = (
    "doc_id long, token_ids array<int>, token_starts array<int>, token_ends array<int>"
)


def load_tokenizer(ranks_file: str | Path | None = None) -> Tokenizer:
    """Load a tokenizer from a file of `<token in base64> <rank>` lines, by default in TOKENIZER_DIR.

    Text is pre-tokenized with the GPT-2 pattern, and there are no special tokens. In a rank file,
    any two adjacent tokens can merge if their concatenation is a token, lowest rank first, so every
    split of a token into two tokens becomes a merge rule.
    """
    if ranks_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise MissingInputError(
                "Name a rank file, or set TOKENIZER_DIR to the folder that holds it"
            )
        ranks_file = Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    fields = Path(ranks_file).read_bytes().split()
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(BYTE_TO_CHAR): int(rank)
        for token, rank in zip(fields[::2], fields[1::2], strict=True)
    }
    merges = [
        (token[:split_index], token[split_index:])
        for token in sorted(ranks, key=ranks.get)
        for split_index in range(1, len(token))
        if token[:split_index] in ranks and token[split_index:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=True
    )
    return tokenizer


def encode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each full text, returning `doc_id`, `token_ids`, `token_starts` and `token_ends`.

    Offsets are zero-based, end-exclusive character positions. If a character is split across
    tokens, each of them covers that character. Null or empty text has no tokens, a null `doc_id`
    stays null, duplicate rows are each encoded, and other columns are ignored. No shuffle is
    needed. Empty input returns no rows.
    """
    token_lengths = np.diff(flatten_to_bytes(_token_bytes(tokenizer))[1])
    shared = docs_df.sparkSession.sparkContext.broadcast((tokenizer, token_lengths))
    valid_text = make_valid_utf8(text_bytes().cast("string")).alias("text")
    return map_partitions(
        docs_df.select(long_id(), valid_text), partial(_encode, shared), _ENCODED_SCHEMA
    )


def decode_to_bytes(token_ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode an array of token ids to bytes; null arrays stay null, unknown ids become U+FFFD."""
    tokens = _token_bytes(tokenizer)
    unknown_id = len(tokens) - 1

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        data, token_offsets = flatten_to_bytes(
            tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        text_offsets = token_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [data[start:end].tobytes() for start, end in pairwise(text_offsets)]
        return pa.array(
            texts, pa.binary(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    return decode(token_ids)


def decode_to_text(token_ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode an array of token ids to text.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    A partial character at the start or end of the array becomes U+FFFD.
    """
    return make_valid_utf8(decode_to_bytes(token_ids, tokenizer).cast("string"))


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return each token's bytes indexed by id, with the replacement character as the last entry."""
    vocabulary = tokenizer.get_vocab()
    tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        tokens[token_id] = bytes(map(CHAR_TO_BYTE.get, token))
    return pa.array(tokens, pa.large_binary())


def _encode(shared: Broadcast, batches: Batches) -> Iterator[Columns]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer, token_lengths = shared.value
    cache, cache_bytes = {}, 0
    for batch in batches:
        if cache_bytes > _MAX_CACHE_BYTES:
            cache, cache_bytes = {}, 0
        data, text_offsets = flatten_to_bytes(batch["text"])
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = _to_string_array(data, word_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        uncached_words = [word for word in distinct_words if word not in cache]
        encoded_words = _encode_words(
            tokenizer, token_lengths, pa.array(uncached_words, pa.large_string())
        )
        cache.update(zip(uncached_words, encoded_words))
        cache_bytes += (
            len(uncached_words) * _BYTES_PER_CACHE_ENTRY
            + sum(map(len, uncached_words))
            + sum(map(len, encoded_words))
        )

        packed_ids = pa.array(list(map(cache.get, distinct_words)), pa.large_binary())
        id_bytes, id_offsets = flatten_to_bytes(packed_ids.take(words.indices))
        ids = id_bytes.view(np.int32)
        row_offsets = (
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ids.itemsize
        )
        char_offsets = _character_offsets(
            data, text_offsets, lengths_to_offsets(token_lengths[ids])
        )
        yield batch["doc_id"], *(
            pa.ListArray.from_arrays(row_offsets, values)
            for values in (ids, *char_offsets)
        )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that no token crosses: text boundaries and spaces before visible characters."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[~_WHITESPACE_LEAD_BYTE_MASK[data[spaces + 1]]]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _encode_words(
    tokenizer: Tokenizer, token_lengths: np.ndarray, words: pa.Array
) -> list[bytes]:
    """Return each word's token ids as packed int32 bytes.

    Words whose leading space guarantees a token boundary are concatenated and encoded together.
    """
    data, word_offsets = flatten_to_bytes(words)
    starts = word_offsets[1:-1][np.diff(word_offsets[1:]) > 1]
    joinable_starts = starts[
        (data[starts] == ord(" ")) & ~_WHITESPACE_LEAD_BYTE_MASK[data[starts + 1]]
    ]
    chunks = _to_string_array(
        data, np.setdiff1d(word_offsets, joinable_starts, assume_unique=True)
    ).to_pylist()
    encodings = tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )
    id_offsets = (
        np.searchsorted(lengths_to_offsets(token_lengths[ids]), word_offsets)
        * ids.itemsize
    ).tolist()
    packed_ids = ids.tobytes()
    return [packed_ids[start:end] for start, end in pairwise(id_offsets)]


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def _character_offsets(
    data: np.ndarray, text_offsets: np.ndarray, token_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert token byte offsets to start and end character offsets within each text.

    The tokens must cover the texts with no gaps or overlaps.
    """
    cumulative_chars = np.cumulative_sum(
        (data & 0xC0) != 0x80, dtype=np.int32, include_initial=True
    )
    tokens_per_text = np.diff(np.searchsorted(token_offsets, text_offsets))
    text_starts = np.repeat(cumulative_chars[text_offsets[:-1]], tokens_per_text)
    return (
        cumulative_chars[token_offsets[:-1] + 1] - 1 - text_starts,
        cumulative_chars[token_offsets[1:]] - text_starts,
    )
