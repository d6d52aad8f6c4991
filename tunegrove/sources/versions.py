"""Versioned Parquet tables with atomic commits.

Every write goes to a new directory and is committed by an empty marker file of the same name::

    TABLE/000000000007-whole-5f0c.../part-*.parquet
    TABLE/_done/000000000007-whole-5f0c...

A write is a full snapshot (``whole``), a single delta (``change``), or a compaction of all changes
from a given version onward (``since``). A failed write leaves the table unchanged, and replaying a
committed version is a no-op. Files are never overwritten. Concurrent writers are not supported.
"""

import math
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from tunegrove.sources.files import Location

# Minimum number of similarly sized writes that triggers a compaction.
FOLDED_WRITES = 8
# Append-only tables gain nothing from compacting writes larger than this.
COMPACTED_BYTES = 2**30
# Default number of recent versions to retain for in-flight readers.
KEEP_VERSIONS = 10


class _Write(NamedTuple):
    """A data directory holding the changes for versions ``first`` through ``last``."""

    first: int
    last: int
    name: str

    @classmethod
    def named(cls, name: str) -> "_Write":
        last, kind, _ = name.split("-")
        first = {"whole": "0", "change": last}.get(kind, kind.removeprefix("since"))
        return cls(int(first), int(last), name)


def _active_writes(writes: list[_Write], as_of: float = math.inf) -> list[_Write]:
    """Return the writes needed to reconstruct version ``as_of``, oldest first."""
    active = []
    for write in reversed(writes):
        if write.last <= as_of:
            active.insert(0, write)
            as_of = write.first - 1
    return active


class VersionedTable:
    """A table that supports full replacement and versioned incremental merges.

    ``combine_fn`` reduces the union of existing and changed rows to the new table contents, e.g.
    by summing per ID. It must preserve the input columns and give the same result whether applied
    once or incrementally. Without it, the table is append-only. A writer deletes its own writes
    once none of the last ``keep_versions`` versions needs them, but never those of an earlier run.
    """

    def __init__(
        self,
        location: Location,
        combine_fn: Callable[[DataFrame], DataFrame] | None = None,
        keep_versions: int = KEEP_VERSIONS,
    ):
        if keep_versions < 2:
            raise ValueError("A restart needs the last two versions")
        self.location = location
        self.keep_versions = keep_versions
        self._combine = combine_fn or (lambda rows: rows)
        self._settled_bytes = math.inf if combine_fn else COMPACTED_BYTES
        self._written_schema = None
        self._own_writes = set()

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((write.last for write in self._writes()), default=-1)

    def read(self, where: Column | None = None, as_of: float = math.inf) -> DataFrame:
        """Read the table as of a version, defaulting to the latest.

        ``where`` is a predicate on the merge keys, applied before rows are combined.
        """
        writes = _active_writes(self._writes(), as_of)
        if not writes or writes[0].first > 0:
            raise FileNotFoundError(f"{self.location.path} has no such version")
        rows = self._rows(writes) if where is None else self._rows(writes).where(where)
        return rows if len(writes) == 1 else self._combine(rows)

    def replace(self, rows: DataFrame) -> None:
        """Commit ``rows`` as a full snapshot at the next version."""
        self._write(rows, self.version() + 1, "whole")

    def merge(self, changes_df: DataFrame, version: int) -> None:
        """Commit ``changes_df`` as ``version``, unless the table is already at or past it.

        Earlier writes are read only for size-tiered compaction, so both the number of times a row
        is rewritten and the number of directories a reader opens grow logarithmically.
        """
        writes = _active_writes(self._writes())
        if writes and writes[-1].last >= version:
            return
        kind = "change" if writes else "whole"
        if to_compact := self._worth_folding(writes):
            rows = self._combine(self._rows(to_compact).unionByName(changes_df))
            self._write(rows, version, f"since{to_compact[0].first}")
        else:
            self._write(self._combine_change(changes_df), version, kind)

    def superseded(self) -> list[str]:
        """Return the names of directories (and their markers) that no retained version needs."""
        writes = self._writes()
        retained = (
            _active_writes(writes, write.last)
            for write in writes[-self.keep_versions :]
        )
        return sorted(write.name for write in set(writes).difference(*retained))

    def _combine_change(self, changes_df: DataFrame) -> DataFrame:
        return self._combine(changes_df)

    def _worth_folding(self, writes: list[_Write]) -> list[_Write]:
        """Select writes to compact: the longest suffix where none holds over 25% of the bytes."""
        if len(writes) < FOLDED_WRITES:
            return []
        sizes = [(self.location / write.name).size() for write in writes]
        for start in range(len(writes) - FOLDED_WRITES + 1):
            if max(sizes[start:]) <= min(sum(sizes[start:]) / 4, self._settled_bytes):
                return writes[start:]
        return []

    def _writes(self) -> list[_Write]:
        return [_Write.named(name) for name in (self.location / "_done").names()]

    def _rows(self, writes: list[_Write]) -> DataFrame:
        paths = [(self.location / write.name).path for write in writes]
        return self.location.spark.read.load(paths, "parquet", self._written_schema)

    def _write(self, rows: DataFrame, version: int, kind: str) -> None:
        name = f"{version:012d}-{kind}-{uuid.uuid4().hex}"
        rows.write.parquet((self.location / name).path)
        (self.location / "_done" / name).touch()
        self._written_schema = rows.schema
        self._own_writes.add(name)
        for expired_name in self._own_writes.intersection(self.superseded()):
            for target in (
                self.location / "_done" / expired_name,
                self.location / expired_name,
            ):
                fs, path = target.hadoop
                fs.delete(path, True)
            self._own_writes.remove(expired_name)
