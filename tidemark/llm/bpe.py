"""Byte-level BPE encoding and decoding of whole texts.

A piece's encoding is the one sequence of tokens in which every two neighbours would stay apart if encoded
alone.  So the last token of each prefix follows from the last tokens of shorter prefixes, and the merges
compile into a finite-state transducer.  A state holds every place where a token may have begun, with the token
before it.  States are made when first met and then reused, so a byte costs one lookup.  A token is final once
all those places agree on it, and they never lie further back than the vocabulary's longest token.
"""

from __future__ import annotations

import base64
import codecs
import struct
import sys
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.llm.batches import give_back

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces and states kept per worker process; beyond that, the tables start anew.
MOST_PIECES, MOST_STATES = 200_000, 250_000
#: Bytes of one piece read before its final tokens are emitted.
HELD = 4096
#: Texts whose ids and decoded characters are in memory at once.
ROWS = 256
DECODED_AT_ONCE = 65_536
ENCODED = "doc_id long, ids binary, n_tokens long"


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class Transducer:
    """Encodes pieces of text by the ranks of a byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.bytes = ranks, {i: t for t, i in ranks.items()}
        #: The tokens' common beginnings as a tree: node and byte give the next node; a node has a depth and maybe a rank.
        self.child: dict[int, int] = {}
        self.depth, self.rank = [0], [-1]
        for token, rank in ranks.items():
            node = 0
            for depth, byte in enumerate(token, 1):
                after = self.child.setdefault(node << 8 | byte, len(self.depth))
                if after == len(self.depth):
                    self.depth.append(depth)
                    self.rank.append(-1)
                node = after
            self.rank[node] = rank
        self.size = {i: len(t) for t, i in ranks.items()}
        self.whole: dict[int, bool] = {}
        self.edges: dict[int, tuple[list, list]] = {}
        self.clear()

    def clear(self) -> None:
        # A state holds each place where a token may have begun, as the node read to since and the token before it.
        self.states: list[tuple[int, ...]] = [(0, -1)]
        self.number = {self.states[0]: 0}
        self.ends = [-1]  # the last entry of each state
        self.moves: dict[int, int] = {}  # state and byte to the next state

    def merged(self, data: bytes, least: int = 1) -> list[int]:
        """The definition: join the neighbours of lowest rank, the first of them, until none can be joined.

        Stops early once only ``least`` parts are left.
        """
        parts, none = [data[i: i + 1] for i in range(len(data))], 1 << 60
        rank = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while len(parts) > least and (lowest := min(rank)) < none:
            i = rank.index(lowest)
            parts[i: i + 2] = [parts[i] + parts[i + 1]]
            del rank[i]
            for k in range(max(0, i - 1), min(i + 1, len(rank))):
                rank[k] = self.ranks.get(parts[k] + parts[k + 1], none)
        return [self.ranks[p] for p in parts]

    def _edges(self, token: int) -> tuple[list, list]:
        """The parts at a token's left and at its right end while it is merged, from a byte to the token itself."""
        if token not in self.edges:
            own = [(self.bytes[token], token)]
            first, last = self.merged(self.bytes[token], 2) if self.size[token] > 1 else (None, None)
            self.edges[token] = (own, own) if first is None else (self._edges(first)[0] + own, self._edges(last)[1] + own)
        return self.edges[token]

    def apart(self, before: int, token: int) -> bool:
        """Whether two tokens stay apart: neither's parts ever join across the border before they join inside."""
        left, right, none = self._edges(before)[1], self._edges(token)[0], 1 << 60
        i = j = 0
        while True:
            inside = left[i + 1][1] if i + 1 < len(left) else none
            after = right[j + 1][1] if j + 1 < len(right) else none
            across = self.ranks.get(left[i][0] + right[j][0], none)
            if across < inside and across <= after and across < none:
                return False
            if inside == after == none:
                return True
            if inside <= after:
                i += 1
            else:
                j += 1

    def _fits(self, before: int, token: int) -> bool:
        """Whether merging ever makes the token, and leaves it beside the one before (-1: none)."""
        if token not in self.whole:
            self.whole[token] = self.merged(self.bytes[token]) == [token]
        return self.whole[token] and (before < 0 or self.apart(before, token))

    def _move(self, state: int, byte: int) -> int:
        """The next state; its last entry is the token that ends the encoding of what is read so far."""
        token, new, old = -1, [], self.states[state]
        for k in range(0, len(old), 2):
            node = self.child.get(old[k] << 8 | byte)
            if node is not None:
                new += (node, old[k + 1])
                if self.rank[node] >= 0 > token and self._fits(old[k + 1], self.rank[node]):
                    token = self.rank[node]
        key = (*new, 0, token)
        after = self.number.setdefault(key, len(self.states))
        if after == len(self.states):
            self.states.append(key)
            self.ends.append(token)
        self.moves[state << 8 | byte] = after
        return after

    def _back(self, last: list[int], at: int) -> list[tuple[int, int]]:
        """The tokens that lead to a place, from the last one, each with the place where it ends."""
        path = []
        while at:
            token = last[at - 1]
            path.append((at, token))
            at -= self.size[token]
        return path

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.states) > MOST_STATES:
            self.clear()
        state, last, out = 0, [], []
        moves, ends = self.moves, self.ends
        for start in range(0, len(piece), HELD):
            if start:  # emit what all places where a token may have begun have in common
                paths = [set(self._back(last, len(last) - self.depth[node])) for node in self.states[state][::2]]
                shared = sorted(set.intersection(*paths))
                out += [t for _, t in shared]
                last = last[shared[-1][0] if shared else 0:]
            for byte in piece[start: start + HELD]:
                state = moves.get(state << 8 | byte) or self._move(state, byte)
                last.append(ends[state])
        return out + [t for _, t in reversed(self._back(last, len(last)))]


def _shared_machine(ranks: dict[bytes, int]) -> tuple[Transducer, dict[str, bytes]]:
    """The transducer and encoded pieces of this worker process, which its tasks go on compiling."""
    held = sys.modules.setdefault("tidemark_encoders", ModuleType("tidemark_encoders")).__dict__
    vocabulary = hash(frozenset(ranks.items()))
    if held.get("vocabulary") != vocabulary:
        held.update(vocabulary=vocabulary, machine=(Transducer(ranks), {}))
    return held["machine"]


def _encoded(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int], pattern: str, keep: bool = True) -> Iterator[pa.RecordBatch]:
    split, (machine, known) = regex.compile(pattern), _shared_machine(ranks)
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part, out = batch.slice(at, ROWS), []
            for text in part["text"].to_pylist():
                pieces = split.findall(text or "")
                if len(known) > MOST_PIECES:
                    known.clear()
                for piece in set(pieces).difference(known):
                    ids = machine.encode(piece.encode())
                    known[piece] = struct.pack(f"<{len(ids)}I", *ids)
                out.append(b"".join(map(known.__getitem__, pieces)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(out, pa.binary()), pa.array([len(i) // 4 for i in out], pa.int64())],
                                             ["doc_id", "ids", "n_tokens"])
    if not keep:
        machine.clear()
        known.clear()
        give_back()


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """``(doc_id, ids, n_tokens)`` for every row and whole text; other columns are ignored.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers.  Every match of the split pattern
    is encoded by itself, and text like a special token is ordinary text.  Null texts count as empty.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _encoded(batches, ranks, pattern), ENCODED)


def decode_stream(ids: Iterator[np.ndarray], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text as it becomes complete: a character cut between tokens waits for its last byte.

    Bytes that are no UTF-8 become replacement characters.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for part in ids:
        yield machine.decode(b"".join(map(tokens.__getitem__, part.tolist())))
    yield machine.decode(b"", True)


def _decoded(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    tokens = {i: t for t, i in ranks.items()}
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            some, out = batch.slice(start, ROWS), []
            for data in some["ids"].to_pylist():
                ids = np.frombuffer(data or b"", "<u4")
                parts = (ids[at: at + DECODED_AT_ONCE] for at in range(0, len(ids), DECODED_AT_ONCE))
                out.append(None if data is None else "".join(decode_stream(parts, tokens)))
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(out, pa.string())], [*some.schema.names, "text"])


def decode_texts(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds the ``text`` that ``ids`` stand for; null ids give null."""
    rest = encoded.drop("text")
    return rest.mapInArrow(lambda batches: _decoded(batches, ranks), StructType([*rest.schema.fields, StructField("text", StringType())]))


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN, keep: bool = True) -> DataFrame:
    """What ``decode_texts`` gives for the result of ``encode_texts``, in one pass with one Python process per task.

    With ``keep``, a Python process keeps the states and pieces it has compiled for the next tasks.  Without, it gives their
    memory back after each, which suits a job that does other things before and after.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _decoded(_encoded(batches, ranks, pattern, keep), ranks), ENCODED + ", text string")
