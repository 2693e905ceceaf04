"""Repairing the structure of conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Turns are kept (K), given another role (R), deleted (D) or inserted (I).  A path through a graph of the states
that a conversation can be in stands for one way to edit it.  A path has one integer as its weight: the cost in the
high digits, and below it one digit per edit, the first edit highest, the digits after the last one zero.  So the
smallest integer is the cheapest way, and of equally cheap ones that whose letters come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COST = {"D": 4, "I": 3, "K": 0, "R": 3}
CUT_OFF = 3  # a kept turn whose text was cut off costs so much more
DIGIT = {letter: n for n, letter in enumerate("DIKR", 1)}
BITS = 3
#: Turns after which the letters that all paths have passed are set aside, so that weights stay short.
BLOCK = 128
ROLES = {"u": "user", "a": "assistant"}
#: Role initials that may follow each state: the initial of the last turn, or none.
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
RESULT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


@dataclass
class Path:
    """One way to edit the turns so far: its weight, how many of its letters the weight holds, those before, and the repaired text."""

    weight: int
    used: int
    head: tuple
    text: object


class Repair:
    """The best path into each state, while the turns of one conversation pass by."""

    def __init__(self, block: int = BLOCK) -> None:
        self.turns, self.block, self.width = 0, block, 3 * block + 2
        self.paths = {"": Path(0, 0, (), sha256())}
        self._insert()

    def _weight(self, path: Path, cost: int, letter: str) -> int:
        """A path's weight after one more edit.  One digit between cost and letters orders what was set aside."""
        return path.weight + (cost << BITS * (self.width + 1)) + (DIGIT[letter] << BITS * (self.width - 1 - path.used))

    def _best(self, moves: list[tuple]) -> dict[str, Path]:
        """The lightest path into each state, of moves ``(state, path, cost, letter, text to add)``."""
        best: dict[str, tuple] = {}
        for state, path, cost, letter, line in moves:
            weight = self._weight(path, cost, letter)
            if state not in best or weight < best[state][0]:
                best[state] = weight, path, line
        out = {}
        for state, (weight, path, line) in best.items():
            text = path.text
            if line:
                text = text.copy()
                text.update(line.encode("utf-8", "surrogatepass"))
            out[state] = Path(weight, path.used + 1, path.head, text)
        return out

    @staticmethod
    def _line(state: str, role: str, text: str) -> str:
        return f"{chr(10) if state else ''}{role}:{text}"

    def _insert(self) -> None:
        # Two insertions reach every state that more could reach.
        for _ in range(2):
            self.paths |= self._best([(r, p, COST["I"], "I", self._line(s, ROLES[r], "")) for s, p in self.paths.items() for r in AFTER[s]
                                      if r in ROLES and (r not in self.paths or self._weight(p, COST["I"], "I") < self.paths[r].weight)])

    def add(self, role: str, text: str, fault: str | None) -> None:
        moves = [(s, p, COST["D"], "D", "") for s, p in self.paths.items()]
        if fault not in ("blank", "duplicate"):
            more = CUT_OFF if fault == "truncated" else 0
            for s, p in self.paths.items():
                if role and role[0] in AFTER[s]:
                    moves.append((role[0], p, COST["K"] + more, "K", self._line(s, role, text)))
                moves += [(r, p, COST["R"] + more, "R", self._line(s, ROLES[r], text)) for r in AFTER[s] if r in ROLES]
        self.paths = self._best(moves)
        self._insert()
        self.turns += 1
        if self.turns % self.block == 0:
            self._set_aside()

    def _letters(self, path: Path, end: int) -> str:
        return "".join("?DIKR"[path.weight >> BITS * (self.width - 1 - n) & 7] for n in range(end))

    def _set_aside(self) -> None:
        """Move the first letters of all paths, as many of each, into their heads, and note the heads' order above the other letters.

        Paths over the same turns never continue one another at equal cost, so this order decides as the letters would.
        """
        paths, low, old = self.paths.values(), (1 << BITS * (self.width + 1)) - 1, self.width
        cut = min(p.used for p in paths)
        self.width = max(p.used for p in paths) - cut + 3 * self.block + 2
        heads = [(p.weight & low) >> BITS * (old - cut) for p in paths]
        ranks = {head: n for n, head in enumerate(sorted(set(heads)))}
        for p, head in zip(paths, heads):
            cost, rest = p.weight >> BITS * (old + 1), p.weight & ((1 << BITS * (old - cut)) - 1)
            p.head = (p.head, "".join("?DIKR"[head >> BITS * n & 7] for n in reversed(range(cut))))
            shift = self.width - (old - cut)
            rest = rest << BITS * shift if shift >= 0 else rest >> BITS * -shift
            p.weight, p.used = (cost << BITS * (self.width + 1)) + (ranks[head] << BITS * self.width) + rest, p.used - cut

    def result(self) -> tuple[int, str, str]:
        """(cost, edits, digest of the repaired conversation)."""
        best = min((self.paths[s] for s in ENDS if s in self.paths), key=lambda p: p.weight)
        parts, head = [self._letters(best, best.used)], best.head
        while head:
            head, letters = head
            parts.append(letters)
        return best.weight >> BITS * (self.width + 1), "".join(reversed(parts)), best.text.hexdigest()


class Audit:
    """Counts and repair of one conversation whose turns come in order."""

    def __init__(self) -> None:
        self.repair, self.faults = Repair(), {"blank": 0, "duplicate": 0, "truncated": 0}
        self.low = self.last = None
        self.numbers = self.illegal = 0
        self.before: str | None = None

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None:
            self.low = turn if self.low is None else self.low
            self.numbers += turn != self.last
            self.last = turn
        if fault:
            self.faults[fault] += 1
        self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        self.repair.add(role, text, fault)

    def row(self, key: int | None) -> tuple:
        gaps = 0 if self.low is None else self.last - self.low + 1 - self.numbers
        return key, gaps, *self.faults.values(), self.illegal, *self.repair.result()


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split(" ")[0] for part in RESULT.split(", ")]
    kinds = [pa.int64()] * 7 + [pa.string()] * 2
    made = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
    key, audit, done = None, None, []
    for batch in batches:
        for conv_id, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))):
            if audit is None or conv_id != key:
                done += [audit.row(key)] if audit else []
                key, audit = conv_id, Audit()
            audit.add(*turn)
        if done:
            yield made(done)
            done = []
    if audit:
        yield made([audit.row(key)])


def with_faults(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, fault)``: each turn's first fault of blank, duplicate and truncated, else null.

    A duplicate has the role and text of an earlier turn of its conversation.  A truncated text doesn't end in a
    full stop, exclamation or question mark.  Null roles and texts count as one space.
    """
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    return rows.repartition("conv_id").withColumn("last", last).withColumn("nth", nth).withColumn(
        "fault", F.when(F.col("last") == "", "blank").when(F.col("nth") > 1, "duplicate").when(~F.col("last").isin(*".!?"), "truncated")).drop("last", "nth")


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what is wrong with it, the cheapest repair, and the digest of the repaired one.

    Turns are taken by number, missing numbers first, then by role and text.  ``gaps`` counts missing turn numbers, ``illegal``
    neighbours whose roles may not follow each other.  ``audit`` has one letter per edit.  The digest covers the lines
    ``role:text``; an inserted turn has no text.  ``conversations`` may name more ids, whose conversations have lost
    all turns: they get zeros and the digest of nothing.  Turns without an id form one conversation.

    A conversation passes through one task as a sorted stream.  That task keeps a few paths and two bits of letters
    per turn, never the texts, so the length of a conversation isn't limited by memory.
    """
    rows = with_faults(turns).sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    done = rows.select("conv_id", "turn", "role", "text", "fault").mapInArrow(_audits, RESULT)
    if conversations is None:
        return done
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    zeros = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in done.columns[1:7]]
    return ids.join(done, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *zeros, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
