"""Removing passages of several lines that other documents already hold.

Chunks of lines end where a rolling hash over the last lines' hashes says so, so that copies are cut alike
whatever stands before them.  A shared passage that is too short to hold a whole chunk is found by its runs: from
each line on, and back from it, as many lines as together have ``WORDS`` words.  So the text around a shared
passage doesn't matter.  Passages of fewer words, such as short answers or closing lines of code, always stay.
Lookups go by hash first.  Only passages whose hash occurs again are then compared by their whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import parts

WORDS = 40
#: Lines under the rolling hash, and one in how many of them ends a chunk.
WINDOW, ONE_IN = 3, 4
PRIME, BASE = (1 << 61) - 1, 0x1F3D5B79_2468ACE1 % ((1 << 61) - 1)


def _filled(line: str) -> bool:
    return bool(line) and not line.isspace()


def passages(text: str, words: int = WORDS) -> tuple[list[str], list[int], list[tuple[int, int]]]:
    """A text's lines, the numbers of those that aren't blank, and the ranges of these that go if they are repeated."""
    lines = text.split("\n")
    filled = [i for i, line in enumerate(lines) if _filled(line)]
    total, found, end, start = [0], set(), 0, 0
    for i in filled:
        total.append(total[-1] + len(lines[i].split()))
    if total[-1] < words:
        return lines, filled, []
    for at in range(len(filled)):
        while end < len(filled) and total[end] - total[at] < words:
            end += 1
        if total[end] - total[at] >= words:
            found.add((at, end))
        while total[at + 1] - total[start + 1] >= words:
            start += 1
        if total[at + 1] - total[start] >= words:
            found.add((start, at + 1))
    return lines, filled, sorted(found | set(chunks(line_hashes(lines, filled), total, words)))


def line_hashes(lines: list[str], filled: list[int]) -> list[int]:
    return [int.from_bytes(blake2b(lines[i].encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little") % PRIME for i in filled]


def chunks(hashes: list[int], total: list[int], words: int) -> Iterator[tuple[int, int]]:
    """Ranges of lines between the places where the rolling hash is a multiple of ``ONE_IN``, each of ``words`` words or more."""
    start, rolling, leaving = 0, 0, pow(BASE, WINDOW, PRIME)
    for at, line in enumerate(hashes):
        rolling = (rolling * BASE + line - (hashes[at - WINDOW] * leaving if at >= WINDOW else 0)) % PRIME
        if rolling % ONE_IN == 0 and total[at + 1] - total[start] >= words:
            yield start, at + 1
            start = at + 1


def range_hashes(hashes: list[int], ranges: list[tuple[int, int]]) -> list[int]:
    """One hash per range, from sums over the lines' hashes, so that overlapping ranges aren't read again."""
    sums, power = [0], [1]
    for line in hashes:
        sums.append((sums[-1] * BASE + line + 1) % PRIME)
        power.append(power[-1] * BASE % PRIME)
    return [(sums[b] - sums[a] * power[b - a]) % PRIME for a, b in ranges]


def cut(text: str, kept: Iterable[int], words: int = WORDS) -> tuple[str, int]:
    """``text`` without the passages whose numbers are not in ``kept``, and the number of lines cut.

    Blank lines go with the line before them, those at the start with the first line.
    """
    (lines, filled, ranges), kept = passages(text, words), set(kept)
    gone = {filled[i] for no, lines_of in enumerate(ranges) if no not in kept for i in range(*lines_of)}
    if not gone:
        return text, 0
    left, going = [], filled[0] in gone
    for i, line in enumerate(lines):
        going = i in gone if _filled(line) else going
        if not going:
            left.append(line)
    return "\n".join(left), len(lines) - len(left)


def _batch(rows: list[tuple], last: str, kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
        list(zip(*rows)) or [[]] * 4, (pa.int64(), pa.int64(), pa.int32(), kind))], ["doc_id", "mark", "no", last])


def _hashes(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches):
        rows = []
        for doc, mark, text in zip(*(c.to_pylist() for c in batch.columns)):
            lines, filled, ranges = passages(text, words)
            if ranges:
                rows += [(doc, mark, no, value) for no, value in enumerate(range_hashes(line_hashes(lines, filled), ranges))]
        yield _batch(rows, "hash", pa.int64())


def _shared(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches):
        rows = []
        for doc, mark, text, single in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "mark", "text", "single"))):
            lines, filled, ranges = passages(text or "", words)
            single = set(single or ())
            rows += [(doc, mark, no, "\n".join(lines[i] for i in filled[a:b])) for no, (a, b) in enumerate(ranges) if no not in single]
        yield _batch(rows, "passage", pa.string())


def remove_repeated_lines(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``docs`` with repeated passages of ``words`` words or more cut from ``text``, and the cut lines counted as ``removed_lines``.

    The first place of a passage, by ``doc_id`` and place in the text, keeps it.  Where passages overlap, a line goes
    if one of them is repeated; the first place of a line always stays.  Blank lines don't count.  All rows and other
    columns stay; null texts stay null, and a text that repeats others throughout becomes empty.  Rows that repeat a
    document whole are one document.
    """
    columns = [c for c in docs.columns if c != "removed_lines"]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("mark"), F.struct(*[c for c in columns if c != "text"]).alias("row"))
    first = F.min(F.struct("doc_id", "mark", "no")).alias("first")

    def with_numbers(rows: DataFrame, places: DataFrame, name: str) -> DataFrame:
        numbers = places.select("first.*").groupBy(F.col("doc_id").alias("_doc"), F.col("mark").alias("_mark")).agg(F.collect_list("no").alias(name))
        return rows.join(numbers, F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("mark").eqNullSafe(F.col("_mark")), "left").drop("_doc", "_mark")

    hashes = rows.where("text is not null").select("doc_id", "mark", "text").mapInArrow(
        lambda batches: _hashes(batches, words), "doc_id long, mark long, no int, hash long")
    seen = with_numbers(rows, hashes.groupBy("hash").agg(first, F.count("*").alias("n")).where("n = 1"), "single")
    # All columns are passed on, so that both uses of the joined documents can share one shuffle.
    shared = seen.mapInArrow(lambda batches: _shared(batches, words), "doc_id long, mark long, no int, passage string")
    firsts = shared.groupBy(F.xxhash64("passage").alias("hash"), "passage").agg(first)

    def left(texts: pa.Array, kept: pa.Array) -> pa.Array:
        done = [(None, 0) if text.as_py() is None else cut(text.as_py(), numbers.as_py(), words) for text, numbers in zip(texts, kept)]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int32())], ["text", "removed_lines"])
    kept = F.concat(*[F.coalesce(c, F.array().cast("array<int>")) for c in ("single", "first")])
    done = with_numbers(seen, firsts, "first").withColumn("left", F.arrow_udf(left, "text string, removed_lines int")("text", kept))
    return done.select(*[F.col("left.text") if c == "text" else F.col("row")[c].alias(c) for c in columns], "left.removed_lines")
