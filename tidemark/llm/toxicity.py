"""Toxicity scores from a linear classifier over character n-grams scaled by naive Bayes ratios.

A text's features are the distinct hashed n-grams of its lower-cased characters.  Each is scaled by the log of
how much likelier it is in texts labelled toxic, and a logistic regression learns the weights of the most telling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import parts

SIZES, BINS = (4, 5, 6), 1 << 18
#: The classifier is fitted on at most so many labelled rows, chosen by a hash of their id.
FIT_ROWS = 20_000
#: The classifier weighs at most so many bins, those surest to differ between the labels.  More bins fit the training texts
#: better and new ones worse: with 4,096, 108 of 144 held-out toxic texts were found, with 32,768 or all only 81.
FEATURES = 4096
PIECE = 1 << 20  # characters hashed at once


def grams(text: str) -> Iterator[np.ndarray]:
    """Bins of all n-grams of a text, repeats included, in arrays of bounded size."""
    for at in range(0, max(1, len(text)), PIECE):
        code = np.frombuffer(text[at: at + PIECE + max(SIZES) - 1].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        for n in SIZES:
            if len(code) >= n:
                h = np.full(len(code) - n + 1, n, np.uint32)
                for k in range(n):
                    h = h * np.uint32(0x01000193) + code[k: len(code) - n + 1 + k]
                yield (h * np.uint32(0x9E3779B1)) >> np.uint32(14)


def present(text: str | None, chosen: np.ndarray) -> np.ndarray:
    """The distinct bins of a text among the chosen ones (a mask)."""
    found = [g[chosen[g]] for g in grams(text or "")]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint32)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count, every = np.zeros((2, BINS), np.int64), np.ones(BINS, bool)
    for batch in parts(batches):
        for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()):
            count[toxic, present(text, every)] += 1
    bins = np.flatnonzero(count.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(bins, pa.int64()), pa.array(count[1, bins]), pa.array(count[0, bins])], ["bin", "toxic", "clean"])


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> tuple[np.ndarray, float]:
    """Weights per bin and an intercept, from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of at most ``rows`` documents.

    Without labels of both kinds, all weights are 0 and the intercept gives the share of toxic labels.
    """
    chosen = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    train = docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text")
    kinds = {r.toxic: r["count"] for r in train.groupBy("toxic").count().collect()}
    weights, toxic, clean = np.zeros(BINS), kinds.get(1, 0), kinds.get(0, 0)
    if not toxic or not clean:
        return weights, float(np.log((toxic + 0.5) / (clean + 0.5)))

    # Naive Bayes ratios, and the features that are surest to differ.
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2.0)) - F.log((F.col("clean") + 1) / (clean + 2.0))
    sure = F.abs(F.col("ratio")) / F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    best = (train.mapInArrow(_counts, "bin long, toxic long, clean long").groupBy("bin").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .withColumn("ratio", ratio).orderBy(sure.desc(), "bin").limit(FEATURES).select("bin", "ratio").collect())
    scale, mask = np.zeros(BINS), np.zeros(BINS, bool)
    for r in best:
        scale[r.bin], mask[r.bin] = r.ratio, True

    def features(batches):
        for batch in parts(batches):
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array([present(t, mask) for t in batch["text"].to_pylist()], pa.list_(pa.int32()))], ["toxic", "bins"])
    sample = train.mapInArrow(features, "toxic int, bins array<int>").toArrow()
    bins = sample["bins"].combine_chunks()
    column = np.full(BINS, -1)
    column[[r.bin for r in best]] = np.arange(len(best))
    flat = column[bins.flatten().to_numpy()]
    row = np.repeat(np.arange(len(bins)), bins.value_lengths().to_numpy())
    learned, bias = _logistic(row, flat, scale[[r.bin for r in best]], sample["toxic"].to_numpy().astype(float))
    weights[[r.bin for r in best]] = learned
    return weights, bias


def _logistic(row: np.ndarray, column: np.ndarray, scale: np.ndarray, y: np.ndarray, steps: int = 300, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Regularised logistic regression over scaled yes-or-no features, by Adam over all rows."""
    w, bias = np.zeros(len(scale) + 1), float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    w[-1] = bias
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        margin = np.bincount(row, (w[:-1] * scale)[column], len(y)) + w[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) / len(y)
        slope = np.append(np.bincount(column, error[row], len(scale)) * scale + decay * w[:-1], error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w[:-1] * scale, float(w[-1])


def scorer(model: tuple[np.ndarray, float]) -> Callable[[Column], Column]:
    """A function from a text column to its score, from 0 to 1; null and empty texts have no features."""
    weights, bias = model[0].astype(np.float32), model[1]

    def scores(texts: pa.Array) -> pa.Array:
        mask = weights != 0
        margin = np.array([weights[present(t.as_py(), mask)].sum(dtype=float) + bias for t in texts], float)
        return pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
    return F.arrow_udf(scores, "double")
