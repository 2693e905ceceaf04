"""Exact duplicates through a cuckoo-filter index of text digests.

The index keeps a 16-bit print per digest in one of two buckets, beside the digest itself.  A print that
matches is a hit, which counts only once the stored digest is equal.  A full index is doubled and filled again
from the stored digests.  Each task first indexes its own rows, so a text that fills the corpus reaches the
shuffle once per task.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS, MOST_MOVES = 4, 200


class CuckooIndex:
    """Digests (bytes of 16 or more) with a value each; supports live insertion and deletion."""

    def __init__(self, buckets: int = 256) -> None:
        self.clear(buckets)

    def clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.prints = array("H", bytes(2 * SLOTS * buckets))
        self.entries: list = [None] * (SLOTS * buckets)
        self.size = 0

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = (digest[0] << 8 | digest[1]) or 1
        first = int.from_bytes(digest[2:10], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def _find(self, digest: bytes) -> int:
        mark, *buckets = self._places(digest)
        for b in buckets:
            for slot in range(b * SLOTS, b * SLOTS + SLOTS):
                if self.prints[slot] == mark and self.entries[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes):
        slot = self._find(digest)
        return None if slot < 0 else self.entries[slot][1]

    def put(self, digest: bytes, value) -> None:
        """Insert a digest, or give one that is there a new value."""
        slot = self._find(digest)
        if slot >= 0:
            self.entries[slot] = (digest, value)
            return
        entry, (mark, bucket, other) = (digest, value), self._places(digest)
        for move in range(MOST_MOVES):
            for b in (bucket, other):
                for slot in range(b * SLOTS, b * SLOTS + SLOTS):
                    if not self.prints[slot]:
                        self.prints[slot], self.entries[slot] = mark, entry
                        self.size += 1
                        return
            slot = other * SLOTS + move % SLOTS  # push an entry out to its other bucket
            self.prints[slot], mark = mark, self.prints[slot]
            self.entries[slot], entry = entry, self.entries[slot]
            bucket, other = other, self._other(other, mark)
        stored = [*self.items(), entry]
        self.clear(2 * (self.mask + 1))
        for kept in stored:
            self.put(*kept)

    def delete(self, digest: bytes) -> bool:
        slot = self._find(digest)
        if slot >= 0:
            self.prints[slot], self.entries[slot] = 0, None
            self.size -= 1
        return slot >= 0

    def items(self) -> Iterator[tuple]:
        return (e for e in self.entries if e is not None)


def normalized(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\v\f\r", "")


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per digest: how many rows it has, and the longest text's row, then the smallest id."""
    index = CuckooIndex()
    for batch in batches:
        for digest, length, doc, n in zip(*(c.to_pylist() for c in batch.columns)):
            seen, rank = index.get(digest), (-length, doc is None, doc or 0)
            index.put(digest, (rank, n) if seen is None else (min(seen[0], rank), seen[1] + n))
    entries = list(index.items())
    for at in range(0, len(entries), 50_000):
        part = entries[at: at + 50_000]
        yield pa.RecordBatch.from_arrays([
            pa.array([d for d, _ in part], pa.binary()), pa.array([-v[0][0] for _, v in part], pa.int32()),
            pa.array([None if v[0][1] else v[0][2] for _, v in part], pa.int64()), pa.array([v[1] for _, v in part], pa.int64())],
            ["digest", "length", "doc_id", "n"])


def exact_groups(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row; other columns are ignored.

    Texts are equal if they are identical without white space.  Of equal texts the longest stays, then the
    smallest ``doc_id``; one without an id only if there is no other.  Rows that repeat the kept id are kept.
    """
    rows = docs.select(F.unhex(F.sha2(normalized(F.col("text")), 256)).alias("digest"),
                       F.char_length(F.coalesce("text", F.lit(""))).alias("length"), "doc_id", F.lit(1).cast("long").alias("n"))
    schema = "digest binary, length int, doc_id long, n long"
    groups = rows.mapInArrow(_grouped, schema).repartition("digest").mapInArrow(_grouped, schema)
    return rows.select("digest", "doc_id").join(groups.select("digest", F.col("doc_id").alias("keep_id"), F.col("n").alias("group_size")), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def _live(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = CuckooIndex()
    for batch in batches:
        for digest, n in zip(*(c.to_pylist() for c in batch.columns)):
            left = (index.get(digest) or 0) + n
            index.put(digest, left) if left else index.delete(digest)
    entries = [(digest, n) for digest, n in index.items() if n > 0]
    yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in entries], pa.binary()), pa.array([n for _, n in entries], pa.int64())], ["digest", "n"])


def update_digests(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply insertions (``n`` above 0) and deletions (below 0) to the stored digests, both ``(digest, n)``.

    The order of changes does not matter; a digest whose rows are all deleted is gone.
    Deleting more rows than there are, or a digest that isn't stored, leaves nothing behind.
    """
    rows = stored.select("digest", "n").union(changes.groupBy("digest").agg(F.sum("n").alias("n")))
    return rows.repartition("digest").mapInArrow(_live, "digest binary, n long")
