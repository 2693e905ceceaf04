"""Word shingles of whole texts as sorted arrays of 64-bit hashes, computed over Arrow string buffers.

Words are runs of bytes other than space and tab to carriage return, with A-Z lower-cased.  A text's
set holds its distinct shingles of ``WIDTH`` consecutive words; a text with fewer words is one shingle,
and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
PIECE = 1 << 20  # bytes hashed at once; longer texts are cut between words

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_PLACE = _rng.integers(1, 2**63, WIDTH, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]), dtype=np.uint64)


class WordHasher:
    """Hashes the words of UTF-8 buffers; keeps the tables of powers between batches."""

    def __init__(self) -> None:
        self.up, self.down = _powers(_BASE, PIECE), _powers(_INVERSE, PIECE)

    def _piece(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) >= len(self.up):
            self.up, self.down = _powers(_BASE, 2 * len(data)), _powers(_INVERSE, 2 * len(data))
        word = np.concatenate([[False], ~_SPACE[data], [False]])
        edge = np.flatnonzero(word[1:] != word[:-1])
        start, end = edge[::2], edge[1::2]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * self.up[: len(data)], dtype=np.uint64)])
        return start, mix((total[end] - total[start]) * self.down[start])

    def words(self, data: np.ndarray) -> np.ndarray:
        """Hashes of one text's words, in order."""
        if len(data) <= PIECE:
            return self._piece(data)[1]
        out, at = [], 0
        while at < len(data):
            to = min(at + PIECE, len(data))
            while to < len(data) and not len(cut := np.flatnonzero(_SPACE[data[max(at, to - PIECE): to]])):
                to = min(to + PIECE, len(data))
            if to < len(data):
                to = max(at, to - PIECE) + int(cut[-1]) + 1
            out.append(self._piece(data[at:to])[1])
            at = to
        return np.concatenate(out)

    def shingles(self, data: np.ndarray, width: int = WIDTH) -> np.ndarray:
        """One text's distinct shingle hashes, ascending."""
        w = self.words(data)
        if not len(w):
            return w
        n = min(width, len(w))
        s = np.full(len(w) - n + 1, n, np.uint64)
        for k in range(n):
            s += w[k: len(w) - n + 1 + k] * _PLACE[k]
        s = np.sort(mix(s))
        return s[np.concatenate([[True], s[1:] != s[:-1]])]


def text_bytes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's UTF-8 bytes as a view of the column's buffer; null is empty."""
    texts = texts.cast(pa.large_binary()) if not pa.types.is_large_binary(texts.type) else texts
    texts = texts.fill_null(b"") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    for a, b in zip(at[:-1], at[1:]):
        yield raw[a:b]
