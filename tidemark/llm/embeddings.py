"""Near-duplicate embeddings, compared through randomly rotated binary codes.

A vector's code holds the signs of its coordinates after random rotations.  With the stored inner product of
vector and code, a code gives an unbiased estimate of any cosine, and the estimate's spread gives a bound.
Only pairs that the bound leaves open are computed again, in double precision; those alone become links.

Pairs come from buckets: vectors of one label that agree in one of several runs of code bits.  The runs get longer
as vectors get more, so buckets don't grow with the table, and there are as many runs as it takes for two vectors at the least cosine
to share a bucket with a probability of 0.9999.  Equal vectors travel as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.session import checkpointed

KEY_BITS = 12  # the fewest
CROWD = 8.0  # vectors that share a bucket by chance
MISSED = 1e-4  # share of the pairs at the least cosine that meet in no bucket
LARGE_BUCKET = 2_000  # larger buckets are compared in pairs of parts
SPREADS = 4.0  # standard deviations that the bound allows an estimate


class Runs(NamedTuple):
    """The runs of code bits that serve as bucket keys."""

    tables: int
    bits: int


def runs(vectors: int, least: float, crowd: float = CROWD) -> Runs:
    """How many runs of how many bits a number of vectors needs."""
    bits = min(62, max(KEY_BITS, math.ceil(math.log2(max(1, vectors) / crowd))))
    together = (1 - math.acos(min(1.0, max(-1.0, least))) / math.pi) ** bits
    return Runs(1 if together == 1 else math.ceil(math.log(MISSED) / math.log1p(-together)), bits)


def rotations(size: int, keys: Runs) -> np.ndarray:
    """Random orthogonal matrices, as many as the codes need, the same in every task."""
    random = np.random.default_rng(size)
    return np.stack([np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(-(-keys.tables * keys.bits // size))])


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(1, keepdims=True))


def _keys(turned: np.ndarray, keys: Runs) -> np.ndarray:
    """Each vector's bucket in each table, from its rotated coordinates (rotation, vector, coordinate)."""
    bits = np.concatenate(list(turned > 0), axis=1)[:, : keys.tables * keys.bits]
    return bits.reshape(len(bits), keys.tables, keys.bits) @ (1 << np.arange(keys.bits))


def _turned(unit: np.ndarray, keys: Runs) -> np.ndarray:
    return unit @ rotations(unit.shape[1], keys).transpose(0, 2, 1)


def _with_keys(batches, runs: Runs):
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        keys = np.zeros((len(lengths), runs.tables), np.int64)
        for size in np.unique(lengths):
            some = lengths == size
            flat = batch["embedding"].filter(pa.array(some)).flatten().to_numpy()
            keys[some] = _keys(_turned(_unit(flat.reshape(-1, size)), runs), runs)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))], [*batch.schema.names, "keys"])


def compare(vectors: np.ndarray, bucket: np.ndarray, table: np.ndarray, part: np.ndarray, across: np.ndarray,
            least: float, runs: Runs) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yields pairs of positions with a cosine of ``least`` or more, in rows sorted by bucket.

    A pair that meets in several tables counts in the first.  ``across`` buckets pair different parts only.
    """
    unit = _unit(vectors)
    size = unit.shape[1]
    turned = _turned(unit, runs)
    keys, signs = _keys(turned, runs), np.where(turned > 0, 1.0, -1.0) / np.sqrt(size)
    held = np.einsum("rvi,rvi->rv", signs, turned)  # the stored correction factors
    spread = np.sqrt((1 / held**2 - 1).mean(0) / max(1, size - 1) / len(held))
    # An estimate errs in proportion to the part of one vector that is orthogonal to the other.
    floor = least - SPREADS * spread * np.sqrt(1 - least**2) - 1e-9
    signs = signs / held[:, :, None]
    earlier = np.arange(runs.tables)
    for step in range(1, len(bucket)):
        i = np.flatnonzero(bucket[step:] == bucket[:-step])
        if not len(i):
            return
        j = i + step
        keep = ~across[i] | (part[i] != part[j])
        i, j = i[keep], j[keep]
        first = ~((keys[i] == keys[j]) & (earlier < table[i][:, None])).any(1)
        i, j = i[first], j[first]
        guess = np.einsum("rvi,rvi->v", signs[:, i], turned[:, j]) / len(held)
        open_ = guess >= floor[i]
        i, j = i[open_], j[open_]
        exact = np.einsum("vi,vi->v", unit[i], unit[j]) >= least
        yield i[exact], j[exact]


def _link(table: pa.Table, least: float, runs: Runs) -> pa.Table:
    """A bin's links: ``(a, a, n)`` counts a's partners, ``(a, b, 0)`` rows span the groups."""
    table = table.sort_by([("bucket", "ascending"), ("id", "ascending")])
    ids, copies = table["id"].to_numpy(), table["n"].to_numpy()
    sizes = table["embedding"].combine_chunks().value_lengths().to_numpy()
    count, root, spans = np.zeros(len(ids), np.int64), {}, []

    def find(x):
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        some = table.take(rows)
        column = lambda name: some[name].to_numpy()
        vectors = some["embedding"].combine_chunks().flatten().to_numpy().astype(float).reshape(-1, size)
        for i, j in compare(vectors, column("bucket"), column("table"), column("part"), column("across"), least, runs):
            i, j = rows[i], rows[j]
            np.add.at(count, i, copies[j])
            np.add.at(count, j, copies[i])
            for a, b in zip(ids[i].tolist(), ids[j].tolist()):
                x, y = find(a), find(b)
                if x != y:
                    root[max(x, y)] = min(x, y)
                    spans.append((a, b))
    some, spans = np.flatnonzero(count), np.array(spans, np.int64).reshape(-1, 2)
    return pa.table({"a": np.concatenate([ids[some], spans[:, 0]]), "b": np.concatenate([ids[some], spans[:, 1]]),
                     "links": np.concatenate([count[some], np.zeros(len(spans), np.int64)])})


def near_embeddings(vectors: DataFrame, least: float = 0.98, large: int = LARGE_BUCKET, crowd: float = CROWD) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Two vectors link if their labels are equal and not null, and their cosine is ``least`` or more.  Null, empty
    and zero vectors, and those with null, infinite or NaN components, link with nothing; so do vectors of
    different length.  Rows that repeat a ``vec_id`` count as vectors of their own.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = (F.col("label").isNotNull() & (F.size("embedding") > 0) & F.exists("embedding", lambda x: x != 0)
             & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    same = rows.where("sound").groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
    same = checkpointed(same)
    n = same.count()
    keys = runs(n, least, crowd)
    coded = checkpointed(same.mapInArrow(lambda batches: _with_keys(batches, keys), "label int, embedding array<double>, id long, n long, keys array<long>"))

    places = coded.select("id", "n", "label", "embedding", F.posexplode("keys").alias("table", "key")).withColumn(
        "bucket", F.xxhash64("label", F.size("embedding"), "table", "key"))
    held = places.groupBy("bucket").agg(F.count("*").alias("m")).where("m > 1").select(
        "bucket", F.ceil(F.col("m") / large).cast("int").alias("parts"))
    bins = max(1, n * keys.tables // 20_000)
    dealt = (places.join(held, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("across", F.col("part") != F.col("other"))
             .withColumn("pair", F.when(F.col("parts") > 1, F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))))
             .withColumn("bin", F.coalesce("pair", F.pmod("bucket", F.lit(bins)))))
    return _summed(rows, same, dealt, least, keys)


def _summed(rows: DataFrame, same: DataFrame, dealt: DataFrame, least: float, keys: Runs) -> DataFrame:
    columns = ["bin", "bucket", "table", "part", "across", "id", "n", "embedding"]
    links = checkpointed(dealt.select(*columns).groupBy("bin").applyInArrow(lambda t: _link(t, least, keys), "a long, b long, links long"))
    groups = components(links.select("a", "b"))
    count = links.groupBy("a").agg(F.sum("links").alias("links"))
    known = (same.join(count, F.col("id") == F.col("a"), "left").drop("a").join(groups, "id", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    alone = rows.where("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = rows.where("sound").join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return found.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
