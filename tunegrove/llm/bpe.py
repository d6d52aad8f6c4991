"""Byte-level BPE encoding and decoding, with token ids that match the tokenizers library.

No shuffle is needed. Each task splits a few megabytes of text into words, inserts the distinct
words into a trie, encodes them in one traversal (``kernels.word_trie``), and emits the results in
text order. The vocabulary has a fixed size and is serialized with the task closure.
"""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tunegrove.llm.kernels.batches import (
    Array,
    Batches,
    to_binary_column,
    sizes_to_offsets,
    split_ranges_by_bytes,
    get_text_buffers,
    rebatch_by_text_bytes,
)
from tunegrove.llm.kernels.pretokenizer import Pretokenizer
from tunegrove.llm.kernels.word_trie import TrieEncoder, Vocabulary

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Approximate number of text bytes encoded per trie.
TRIE_TEXT_BYTES = 8 << 20
# Bytes that map to themselves in a tokenizer file. The others map to U+0100 and up.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a byte-level BPE file in the tokenizers format, by default from ``TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    settings = json.loads(tokenizer_path.read_text("utf-8"))
    if not _is_plain_byte_bpe(settings):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    ids = settings["model"]["vocab"]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), start=0x100)
    )
    special_tokens = {
        token["content"].encode(): token["id"] for token in settings["added_tokens"]
    }
    id_to_token = {token_id: token for token, token_id in special_tokens.items()}
    for token_text, token_id in ids.items():
        if token_id not in id_to_token:
            id_to_token[token_id] = token_text.translate(unicode_to_byte).encode(
                "latin-1"
            )
    merges = (
        m.split(" ") if isinstance(m, str) else m for m in settings["model"]["merges"]
    )
    return Vocabulary(
        [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)],
        [(ids[left], ids[right], ids[left + right]) for left, right in merges],
        special_tokens,
    )


def _is_plain_byte_bpe(settings: dict) -> bool:
    model = settings["model"]
    pretokenizer = settings["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pretokenizer.get("type")) == ("BPE", "ByteLevel")
        and pretokenizer.get("use_regex", True)
        and not (settings["normalizer"] or pretokenizer["add_prefix_space"])
        and not any(model.get(option) for option in unsupported_model_options)
        and not any(
            token[option]
            for token in settings["added_tokens"]
            for option in unsupported_token_options
        )
    )


def encode(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode every row as ``doc_id, ids``, including duplicate rows and null document ids.

    Null or empty text produces no tokens. Special tokens in the text map to their ids, but none are
    added. Invalid UTF-8 is read as U+FFFD. Texts are never truncated, other columns are dropped,
    and empty input produces an empty result.
    """

    def encode_partition(batches: Batches) -> Batches:
        for doc_ids, ids, offsets in encode_batches(batches, vocabulary):
            yield pa.record_batch(
                {"doc_id": doc_ids, "ids": pa.ListArray.from_arrays(offsets, ids)}
            )

    return select_encoder_input(documents_df).mapInArrow(
        encode_partition, "doc_id bigint, ids array<int>"
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``doc_id, ids`` rows into ``doc_id, text``.

    Special tokens are included in the text, and invalid UTF-8 becomes U+FFFD. Null and unknown
    token ids are skipped, and a null array is treated as empty.
    """

    def decode_partition(batches: Batches) -> Batches:
        tokens = pa.array(vocabulary.tokens)
        for batch in batches:
            ids = batch["ids"].flatten()
            counts = batch["ids"].value_lengths().fill_null(0)
            texts = _decode(tokens, ids.to_numpy(), sizes_to_offsets(counts.to_numpy()))
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    valid_ids = F.filter(
        "ids", lambda token_id: token_id.between(0, len(vocabulary.tokens) - 1)
    )
    token_ids_df = encoded_df.select(
        col("doc_id").cast("bigint"), valid_ids.alias("ids")
    )
    return token_ids_df.mapInArrow(decode_partition, "doc_id bigint, text string")


def encode_and_decode(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single pass, returning ``doc_id, packed_ids, decoded``.

    Token ids are packed as little-endian unsigned 32-bit integers, the format trainers expect.
    """

    def round_trip_partition(batches: Batches) -> Batches:
        tokens = pa.array(vocabulary.tokens)
        for doc_ids, ids, offsets in encode_batches(batches, vocabulary):
            packed = to_binary_column(ids.astype("<u4"), offsets)
            decoded = _decode(tokens, ids, offsets)
            yield pa.record_batch(
                {"doc_id": doc_ids, "packed_ids": packed, "decoded": decoded}
            )

    return select_encoder_input(documents_df).mapInArrow(
        round_trip_partition, "doc_id bigint, packed_ids binary, decoded string"
    )


def select_encoder_input(documents_df: DataFrame) -> DataFrame:
    """Select the columns that ``encode_batches`` expects, replacing invalid UTF-8."""
    return documents_df.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )


def encode_batches(
    batches: Batches, vocabulary: Vocabulary
) -> Iterator[tuple[pa.Array, Array, Array]]:
    """Encode a task's batches, yielding document ids, flat token ids and per-document offsets."""
    pretokenizer = Pretokenizer(vocabulary.special)
    encoder = None
    for batch in rebatch_by_text_bytes(batches, TRIE_TEXT_BYTES):
        encoder = encoder or TrieEncoder(vocabulary)
        chunks = [
            batch[start:end]
            for start, end in split_ranges_by_bytes(batch["text"], 1 << 20)
        ]
        words, counts = zip(*(pretokenizer.split(chunk["text"]) for chunk in chunks))
        indexed_words = pa.concat_arrays(words).dictionary_encode()
        encodings = encoder.encode(indexed_words.dictionary)
        word_start = 0
        for chunk, word_counts in zip(chunks, counts):
            word_offsets = sizes_to_offsets(word_counts)
            chunk_encodings = encodings.take(
                indexed_words.indices.slice(word_start, word_offsets[-1])
            )
            token_offsets = chunk_encodings.offsets.to_numpy()[word_offsets].astype(
                np.int64
            )
            yield chunk["doc_id"], chunk_encodings.values.to_numpy(), token_offsets
            word_start += word_offsets[-1]


def _decode(tokens: pa.Array, ids: Array, token_offsets: Array) -> pa.Array:
    data, byte_offsets = get_text_buffers(tokens.take(ids))
    texts = to_binary_column(data, byte_offsets[token_offsets]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())
