"""The three Arrow batch passes of the repeated substring search."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tunegrove.llm.kernels.anchors import split_at_anchors
from tunegrove.llm.kernels.batches import (
    Batches,
    to_bigint_batch,
    rebatch_by_text_bytes,
    rebatch_by_group,
)
from tunegrove.llm.kernels.suffix_array import (
    SuffixArray,
    find_covered_spans,
    find_maximal_repeats,
)

ANCHORS_SCHEMA = "row_id bigint, repeated boolean, start int, anchor bigint"
PIECES_SCHEMA = f"{ANCHORS_SCHEMA}, crowded boolean, lead bigint, text binary"
MATCH_COLUMNS = ("row_id", "start", "length", "group_id")

# Converts a bucket's suffix arrays to ``(piece_idx, offset, length, group_id)`` tuples.
MatchReporter = Callable[[Iterator[SuffixArray]], Iterator[tuple[int, int, int, int]]]


def report_cover(arrays: Iterator[SuffixArray]) -> Iterator[tuple]:
    """Yield the spans of each piece covered by any repeat, with a placeholder group ID of 0."""
    return ((*span, 0) for span in find_covered_spans(arrays))


def report_occurrences(arrays: Iterator[SuffixArray]) -> Iterator[tuple]:
    """Yield every occurrence of each repeat, using a hash of the repeat as the group ID."""
    for suffixes, repeats in arrays:
        for length, start, end in repeats:
            digest = blake2b(suffixes[start][0][:length], digest_size=8).digest()
            group_id = int.from_bytes(digest, "big", signed=True)
            yield from (
                (idx, offset, length, group_id)
                for _, idx, offset in suffixes[start:end]
            )


@dataclass(frozen=True)
class RepeatScanner:
    """Finds repeated substrings of at least ``min_bytes`` using anchors of ``anchor_bytes``."""

    min_bytes: int
    anchor_bytes: int
    report: MatchReporter

    def with_longer_anchors(self) -> "RepeatScanner":
        """Return a copy whose windows have one sixth as many bytes outside the anchor."""
        non_anchor_bytes = (self.min_bytes - self.anchor_bytes) // 6
        return replace(self, anchor_bytes=self.min_bytes - non_anchor_bytes)

    def list_anchors(self, batches: Batches) -> Batches:
        """Map ``row_id, text, repeated`` rows to one ``ANCHORS_SCHEMA`` row per piece."""
        for batch in rebatch_by_text_bytes(batches):
            pieces = split_at_anchors(batch["text"], self.min_bytes, self.anchor_bytes)
            rows = batch.select(["row_id", "repeated"]).take(pieces.owners)
            starts = pa.array(pieces.starts, pa.int32())
            yield rows.append_column("start", starts).append_column(
                "anchor", pieces.anchors
            )

    def cut_out(self, batches: Batches) -> Batches:
        """Extract the requested pieces as ``PIECES_SCHEMA`` rows.

        Takes the input of ``list_anchors`` plus a ``wanted`` list of ``start, crowded`` structs.
        """
        for batch in rebatch_by_text_bytes(batches):
            pieces = split_at_anchors(batch["text"], self.min_bytes, self.anchor_bytes)
            row_idx = np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths())
            starts, crowded = batch["wanted"].flatten().flatten()
            selected = np.searchsorted(
                (pieces.owners << 32) + pieces.starts,
                (row_idx << 32) + starts.to_numpy(),
            )
            texts = batch["text"].to_pylist()
            spans = zip(
                row_idx.tolist(),
                starts.to_numpy().tolist(),
                pieces.ends[selected].tolist(),
            )
            yield pa.record_batch(
                {
                    "row_id": batch["row_id"].take(row_idx),
                    "repeated": batch["repeated"].take(row_idx),
                    "start": starts,
                    "anchor": pieces.anchors[selected],
                    "crowded": crowded,
                    "lead": pieces.leads[selected],
                    "text": pa.array(
                        [texts[idx][start:end] for idx, start, end in spans]
                    ),
                }
            )

    def scan(self, batches: Batches) -> Batches:
        """Yield batches of ``MATCH_COLUMNS``. The input pieces must be sorted by anchor."""
        columns = ("text", "lead", "row_id", "start", "repeated")
        for batch, bounds in rebatch_by_group(batches, "anchor"):
            rows = list(
                zip(*(batch[column].to_numpy(False).tolist() for column in columns))
            )
            matches = []
            for start, end in pairwise(bounds):
                matches.extend(self._scan_bucket(rows[start:end]))
            yield to_bigint_batch(matches, *MATCH_COLUMNS)

    def _scan_bucket(self, rows: list[tuple]) -> Iterator[tuple]:
        """Yield the matches within one anchor bucket.

        Identical pieces are added to the suffix array at most twice. Matches in the first copy are
        reported for every occurrence of the piece.
        """
        locations, duplicates = {}, {}
        for text, anchor_offset, row_id, start, repeated in rows:
            if repeated or (text, anchor_offset) in locations:
                duplicates[text, anchor_offset] = []
            locations.setdefault((text, anchor_offset), []).append((row_id, start))
        occurrences = [*locations.values(), *duplicates.values()]
        arrays = find_maximal_repeats([*locations, *duplicates], self.min_bytes)
        for piece_idx, offset, length, group_id in self.report(arrays):
            for row_id, start in occurrences[piece_idx]:
                yield row_id, start + offset, length, group_id
