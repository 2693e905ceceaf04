"""Finding secrets in texts, by their usual forms and by character Markov models.

Two models tell how likely each character follows the one before it, in random strings and in ordinary words and
identifiers.  Both learn from labelled samples.  A long string that the first model explains much better than the
second is reported, whatever surrounds it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import parts

#: Forms of secrets: values assigned to a telling name, access keys, and long hexadecimal numbers.
ASSIGNED = re.compile(r"""(?=[past])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
FORMS = {"assign": ASSIGNED, "access": re.compile(r"AKIA[A-Z0-9]{16,}"), "hex": re.compile(r"[0-9a-f]{24,}")}
LEAST_ASSIGNED = 6
STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: How much likelier, as a natural logarithm per character, a string must be under the model of random strings.
SURE = 1.0
PRIOR = 20  # pairs that a character's share counts for
SPANS = "array<struct<kind:string,start:long,end:long>>"

ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
SIZE = len(ALPHABET) + 1  # 0 stands for all other characters
_CODE = np.zeros(256, np.int64)
for _n, _c in enumerate(ALPHABET, 1):
    _CODE[[ord(_c), ord(_c.upper())]] = _n


def pairs(text: str) -> np.ndarray:
    """One number for each character of the alphabet and the one before it; upper and lower case are alike."""
    code = _CODE[np.frombuffer((" " + text).encode("latin-1", "replace").replace(b"?", b" "), np.uint8)]
    return (code[:-1] * SIZE + code[1:])[code[1:] > 0]


def usual_forms(text: str) -> list[tuple[int, int, str, str]]:
    """``(start, end, kind, value)`` of all secrets of a usual form, by start; of equal ones, in the order of ``FORMS``."""
    found = []
    for kind, form in FORMS.items():
        for m in form.finditer(text):
            value = m.group(2) if kind == "assign" else m.group()
            if kind != "assign" or len(value) >= LEAST_ASSIGNED:
                found.append((m.start(), m.end(), kind, value))
    return sorted(found, key=lambda x: x[0])


def labelled_strings(docs: DataFrame) -> DataFrame:
    """``(text, secret)`` from ``text``: the values of secrets of a usual form (1), and each text without them (0)."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            values, rest = [], []
            for text in batch["text"].to_pylist():
                at, kept = 0, []
                for start, end, _, value in usual_forms(text or ""):
                    values.append(value)
                    kept.append(text[at:start])
                    at = max(at, end)
                rest.append(" ".join([*kept, (text or "")[at:]]))
            yield pa.RecordBatch.from_arrays([pa.array(values + rest, pa.string()), pa.array([1] * len(values) + [0] * len(rest), pa.int32())], ["text", "secret"])
    return docs.select("text").mapInArrow(split, "text string, secret int")


def fit(samples: DataFrame) -> np.ndarray:
    """The log-likelihood ratio of every pair of characters, from all samples (``text``, ``secret`` 0 or 1).

    Other labels and null texts are left out.  Without samples, all ratios are 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(2 * SIZE * SIZE, np.int64)
        for batch in parts(batches):
            for text, secret in zip(batch["text"].to_pylist(), batch["secret"].to_pylist()):
                seen[secret * SIZE * SIZE: (secret + 1) * SIZE * SIZE] += np.bincount(pairs(text), minlength=SIZE * SIZE)
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["pair", "n"])

    known = samples.where("secret in (0, 1) and text is not null").select("text", "secret")
    seen = np.zeros(2 * SIZE * SIZE)
    for r in known.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        seen[r.pair] = r.n
    return ratios(*seen.reshape(2, SIZE, SIZE))


def ratios(ordinary: np.ndarray, random: np.ndarray) -> np.ndarray:
    """How much likelier each character is after another in random strings, as a logarithm, from counts of pairs.

    Where few pairs were seen, the character's share of all characters decides, which is never quite nothing.
    """
    def chances(seen: np.ndarray) -> np.ndarray:
        share = 0.99 * seen.sum(0) / max(1, seen.sum()) + 0.01 / SIZE
        return (seen + PRIOR * share) / (seen.sum(1, keepdims=True) + PRIOR)
    return np.log(chances(random)) - np.log(chances(ordinary))


def find_secrets(docs: DataFrame, model: np.ndarray, sure: float = SURE) -> DataFrame:
    """``(doc_id, spans)`` for every row: where secrets start and end in characters, and their kinds.

    A string of kind ``random`` never overlaps a secret of a usual form.  Null and empty texts have no spans.
    """
    flat = model.ravel()

    def spans(text: str) -> list[dict]:
        found = usual_forms(text)
        free = lambda m: all(m.end() <= start or end <= m.start() for start, end, *_ in found)
        more = [(m.start(), m.end(), "random", "") for m in STRING.finditer(text) if free(m) and flat[pairs(m.group())].mean() >= sure]
        return [{"kind": kind, "start": start, "end": end} for start, end, kind, _ in sorted(found + more, key=lambda x: x[0])]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in parts(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([spans(t or "") for t in batch["text"].to_pylist()], kind)], ["doc_id", "spans"])
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
