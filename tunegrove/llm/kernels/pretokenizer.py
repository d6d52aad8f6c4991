"""Pre-tokenization: split text into the words that byte-level BPE encodes independently.

A word is an English contraction; a run of letters, numbers or other symbols, with an optional
leading space; or a run of whitespace. The rules are vectorized over all bytes of a batch.
"""

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tunegrove.llm.kernels.batches import Array, to_binary_column, get_text_buffers

# One example per class: letter, number, symbol. A character that groups with none is whitespace.
CHAR_CLASS_EXAMPLES = "a0!"
WHITESPACE_CLASS = len(CHAR_CLASS_EXAMPLES)
CONTRACTION_PATTERN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


class Pretokenizer:
    """Splits texts into words, always treating each special token as a separate word."""

    def __init__(self, special_tokens: Iterable[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._known_kinds = {}
        self._byte_kinds = bytes(self._kind(byte % 128) for byte in range(256))

    def split(self, texts: pa.Array) -> tuple[pa.Array, Array]:
        """Return the words of all ``texts`` in order, and the word count of each text."""
        data, offsets = get_text_buffers(texts)
        raw = data.tobytes()
        special_spans = self._special_spans(raw, offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[np.array(special_spans, int)] = (
            True
        )

        char_classes = self._kinds(raw, data)
        is_start = is_hard_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        # Split off the last whitespace character before a word; a space becomes the word's prefix.
        is_whitespace = char_classes == WHITESPACE_CLASS
        last_ws = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
        )
        is_start[last_ws + 1] = data[last_ws] != ord(" ")
        while (is_continuation_byte := data[last_ws] >> 6 == 0b10).any():
            last_ws -= is_continuation_byte
        is_start[last_ws] = True

        for start, end in (match.span() for match in CONTRACTION_PATTERN.finditer(raw)):
            if is_start[start] and not (
                is_hard_boundary[start + 1] or is_hard_boundary[end - 1]
            ):
                is_start[start + 1], is_start[end] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        bounds = np.flatnonzero(is_start)
        return to_binary_column(data, bounds), np.diff(np.searchsorted(bounds, offsets))

    def _special_spans(self, raw: bytes, offsets: Array) -> list[tuple[int, int]]:
        text_spans = pairwise(offsets.tolist())
        return [
            match.span()
            for span in text_spans
            for match in self._special.finditer(raw, *span)
        ]

    def _kinds(self, raw: bytes, data: Array) -> Array:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = np.frombuffer(raw.translate(self._byte_kinds), np.uint8).copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        codes = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        distinct, inverse = np.unique(codes, return_inverse=True)
        lookup = np.array(
            [self._kind(code_point) for code_point in distinct.tolist()], np.uint8
        )
        char_classes[non_ascii] = np.repeat(
            lookup[inverse], 2 + (codes >= 0x800) + (codes >= 0x10000)
        )
        return char_classes

    def _kind(self, code_point: int) -> int:
        """Classify a code point with tokenizers, whose Unicode version may differ from Python's."""
        if code_point not in self._known_kinds:
            split = ByteLevel(add_prefix_space=False).pre_tokenize_str
            matches = [
                len(split(char + chr(code_point))) == 1 for char in CHAR_CLASS_EXAMPLES
            ]
            self._known_kinds[code_point] = [*matches, True].index(True)
        return self._known_kinds[code_point]
