"""Test that the trie encoder matches the tokenizers library and that decoding restores the text."""

import json
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    reference_token_ids,
    library_tokenizer,
    needs_tokenizer,
    make_edge_case_rows,
    read_stored_rows,
    get_cached_vocabulary,
)
from tests.support import assert_rows_equal
from tunegrove.llm import bpe
from tunegrove.llm.kernels import word_trie
from tunegrove.llm.kernels.pretokenizer import Pretokenizer
from tunegrove.llm.kernels.word_trie import TrieEncoder, WordTrie
from tunegrove.llm.queries import token_digests
from tunegrove.session import create_small_table

pytestmark = needs_tokenizer

FRAGMENTS = [
    *"'  \n\t\x1c\x85\xa0\u3000strevmldaé0١½!.-=🙂",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|end",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@cache
def encoder() -> TrieEncoder:
    return TrieEncoder(get_cached_vocabulary())


@given(st.lists(TEXTS, min_size=1, max_size=5))
@settings(deadline=None, max_examples=500)
def test_pretokenization_and_encoding_match_library(texts):
    words, counts = Pretokenizer(get_cached_vocabulary().special).split(pa.array(texts))
    words, distinct_words = words.to_pylist(), words.unique()
    encodings = dict(
        zip(distinct_words.to_pylist(), encoder().encode(distinct_words).to_pylist())
    )
    for text, count in zip(texts, counts):
        text_words, words = words[:count], words[count:]
        assert [
            token for word in text_words for token in encodings[word]
        ] == reference_token_ids(text)


def test_trie_stores_shared_prefix_once():
    trie = WordTrie(pa.array([b"dog", b"card", b"car", b"cat", b"care"]))
    assert [word[depth:] for depth, word in trie.branches] == [
        b"car",
        b"d",
        b"e",
        b"t",
        b"dog",
    ]


def test_round_trips_edge_case_rows(odd, monkeypatch):
    monkeypatch.setattr(bpe, "TRIE_TEXT_BYTES", 500)
    monkeypatch.setattr(word_trie, "REMEMBERED_BYTES", 5_000)
    encoded_df = bpe.encode(odd, get_cached_vocabulary())
    assert_rows_equal(
        encoded_df,
        [(doc_id, reference_token_ids(text)) for doc_id, text in make_edge_case_rows()],
    )
    assert_rows_equal(
        bpe.decode(encoded_df, get_cached_vocabulary()),
        [(i, text or "") for i, text in make_edge_case_rows()],
    )


def test_decode_handles_invalid_token_ids(spark):
    partial_char_ids = reference_token_ids("🙂")[:1]
    rows = [(1, [*partial_char_ids, 64]), (2, None), (3, [64, None, -1, 10**6, 65])]
    decoded_df = bpe.decode(
        create_small_table(spark, rows, "doc_id bigint, ids array<int>"),
        get_cached_vocabulary(),
    )
    assert_rows_equal(
        decoded_df,
        [(1, library_tokenizer().decode([*partial_char_ids, 64])), (2, ""), (3, "ab")],
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    tokenizer_path = tmp_path / "lowercasing.json"
    config = json.loads(library_tokenizer().to_str()) | {
        "normalizer": {"type": "Lowercase"}
    }
    tokenizer_path.write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.load_vocabulary(str(tokenizer_path))


def test_handles_empty_input(no_documents):
    assert bpe.encode_and_decode(no_documents, get_cached_vocabulary()).isEmpty()


def test_job_matches_reference(spark, tiny):
    expected = []
    for doc_id, text in read_stored_rows(tiny):
        ids = np.array(reference_token_ids(text), "<u4")
        digests = (sha256(data).hexdigest() for data in (ids, text.encode()))
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(token_digests(spark, tiny), expected)
