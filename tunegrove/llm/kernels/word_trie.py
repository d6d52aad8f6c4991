"""Byte-pair encoding (BPE) of a batch of words in a single depth-first trie traversal.

Removing the last token of an encoding gives the encoding of the remaining prefix, so storing each
trie node's last token is enough to recover the encodings of all words. It is the only token ending
at that node that BPE would keep separate from the preceding token (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023).
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunegrove.llm.kernels.batches import Array, get_text_buffers
from tunegrove.llm.kernels.words import lanes

# Per-task cache limits for token pair checks and encoded words, about 40 MB each.
PAIR_CACHE_SIZE = 500_000
REMEMBERED_BYTES = 40 << 20


class Vocabulary(NamedTuple):
    """Token bytes by ID, ``(left, right, result)`` merges in rank order, and special tokens."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    special: dict[bytes, int]


class WordTrie:
    """A trie built from sorted words and stored in depth-first order.

    Each word adds one branch: the depth at which it diverges from the previous word, and one new
    node for each of its remaining bytes.
    """

    def __init__(self, words: pa.Array):
        self.words = words.sort()
        data, offsets = get_text_buffers(self.words)
        self.height = int(np.diff(offsets).max(initial=0))
        self._forks = _common_prefix_lengths(lanes(data), offsets)

    @property
    def branches(self) -> Iterator[tuple[int, bytes]]:
        return zip(self._forks.tolist(), self.words.to_numpy(zero_copy_only=False))


def _common_prefix_lengths(windows: Array, offsets: Array) -> Array:
    """Return each word's common prefix length with the previous word, 8 bytes per comparison."""
    lengths = np.diff(offsets)
    limits = np.minimum(lengths, np.r_[0, lengths][:-1])
    lcp = np.zeros_like(lengths)
    active = np.flatnonzero(limits)
    while len(active):
        diff = (
            windows[offsets[active] + lcp[active]]
            ^ windows[offsets[active - 1] + lcp[active]]
        )
        lcp[active] += np.bitwise_count(~diff & (diff - 1)) // 8
        active = active[(diff == 0) & (lcp[active] < limits[active])]
    return np.minimum(lcp, limits)


class _SuffixState(dict):
    """Automaton state for the longest suffix that is a token prefix; maps bytes to next states."""

    __slots__ = ("text", "tokens")


class TrieEncoder:
    """Encodes batches of words, with bounded caches for encodings and token pair checks."""

    def __init__(self, vocabulary: Vocabulary):
        self._special = vocabulary.special
        self._sizes = [len(token) for token in vocabulary.tokens]
        self._ids = {
            token: idx for idx, token in enumerate(vocabulary.tokens) if len(token) == 1
        }
        self._made_by = dict.fromkeys(self._ids.values(), (-1, None, None))
        self._ranks = {}
        for rank, (left, right, result) in enumerate(vocabulary.merges):
            if (
                left in self._made_by
                and right in self._made_by
                and self._stay_apart(left, right)
            ):
                self._made_by[result] = rank, left, right
                self._ids[vocabulary.tokens[result]] = result
            self._ranks.setdefault((left, right), rank)
        prefixes = (
            token[:size] for token in self._ids for size in range(len(token) + 1)
        )
        self._suffixes = dict.fromkeys(prefixes)
        self._checked = {}
        self._known = pa.schema(
            {"word": pa.binary(), "ids": pa.list_(pa.int32())}
        ).empty_table()

    def encode(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word, building a new trie for cache misses."""
        if self._known.nbytes > REMEMBERED_BYTES:
            self._known = self._known.schema.empty_table()
        is_cached = pc.is_in(distinct_words, self._known["word"])
        trie = WordTrie(distinct_words.filter(pc.invert(is_cached)))
        new_entries = pa.table(
            [trie.words, self._walk(trie)], schema=self._known.schema
        )
        self._known = pa.concat_tables([self._known, new_entries])
        indices = pc.index_in(distinct_words, self._known["word"])
        return self._known["ids"].take(indices).combine_chunks()

    def _walk(self, trie: WordTrie) -> pa.ListArray:
        """Return the token IDs of each word in trie order, encoding shared prefixes only once."""
        pair_cache = self._checked
        sizes = self._sizes
        vocab_size = len(self._sizes)
        last_tokens = [0] * (trie.height + 1)
        states = [self._suffix(b"")] * (trie.height + 1)
        reversed_ids, bounds = [], [0]
        for depth, word in trie.branches:
            state = states[depth]
            for byte in word[depth:]:
                depth += 1
                if byte not in state:
                    state[byte] = self._suffix(state.text + bytes([byte]))
                state = states[depth] = state[byte]
                for token, size in state.tokens:
                    if size == depth or size == 1:
                        break
                    prev_token = last_tokens[depth - size]
                    is_valid_pair = pair_cache.get(
                        pair_key := prev_token * vocab_size + token
                    )
                    if is_valid_pair is None:
                        is_valid_pair = pair_cache[pair_key] = self._stay_apart(
                            prev_token, token
                        )
                    if is_valid_pair:
                        break
                last_tokens[depth] = token
            if word in self._special:
                reversed_ids.append(self._special[word])
                depth = 0
            while depth:
                reversed_ids.append(token := last_tokens[depth])
                depth -= sizes[token]
            bounds.append(len(reversed_ids))
            if len(pair_cache) > PAIR_CACHE_SIZE:
                pair_cache.clear()
        bounds = np.array(bounds)
        order = np.repeat(bounds[:-1] + bounds[1:] - 1, np.diff(bounds)) - np.arange(
            bounds[-1]
        )
        return pa.ListArray.from_arrays(bounds, np.array(reversed_ids, np.int32)[order])

    def _suffix(self, text: bytes) -> _SuffixState:
        """Return the state after ``text``, with all tokens that end there, longest first."""
        while text not in self._suffixes:
            text = text[1:]
        if self._suffixes[text] is None:
            state = self._suffixes[text] = _SuffixState()
            suffixes = (text[start:] for start in range(len(text)))
            state.text = text
            state.tokens = [(self._ids[s], len(s)) for s in suffixes if s in self._ids]
        return self._suffixes[text]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE keeps two adjacent tokens separate.

        Undoes their merges, latest first, checking that no merge across the boundary has priority.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._made_by[left]
            right_rank, right_prefix, _ = self._made_by[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False
