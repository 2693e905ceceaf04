"""Documents linked by word-shingle Jaccard similarity, found by T-occurrence search (DivideSkip).

Two sets of sizes ``a`` and ``b`` reach the similarity only if they share at least ``T`` shingles, so a
partner of a document occurs ``T`` times in the inverted lists of its shingles.  Of a document's lists the
longest ``L`` are set aside: a partner must still occur ``T - L`` times in the short ones.  Short lists are
merged, and only what they yield is probed in the long lists by binary search.

The search runs in two steps:

1. *Division.*  Shingles are ordered by hash.  Of each set, a leading part goes to the inverted index,
   long enough that linked sets share a known number of its entries.  Sets that share too few entries
   with anything drop out.  The rest let go of their longest lists; what the short lists still connect
   forms closed blocks that no link leaves.
2. *Search.*  Blocks are packed into bins of bounded size, each searched exactly with whole sets.
   A block beyond that size is cut into chunks: chunks are searched alone, then the representatives of
   the groups found, then the pairs of chunks that still hold different groups.

Equal sets travel as one.  No pair of documents is ever emitted except a spanning forest of the links.
Sets are known by a 64-bit hash, so among N different sets about N^2 / 2^65 are confused.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import parts
from tidemark.llm.components import components
from tidemark.llm.shingles import WordHasher, mix, text_bytes
from tidemark.session import checkpointed

PERCENT = 75
BIN_SHINGLES = 2_000_000  # searched together in one task; a longer document has a bin of its own


def _least(n, percent: int):
    """Shingles that a set of ``n`` shares with any partner, at least."""
    return -(-n * percent // 100)


def _fingerprint(s: np.ndarray) -> int:
    return int(mix(np.array([s.sum(dtype=np.uint64) ^ np.uint64(len(s))])).view(np.int64)[0])


def _lead(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Each text's set size, fingerprint and, once per fingerprint and task, its indexed part."""
    hasher, sent = WordHasher(), set()
    for batch in parts(batches):
        size, print_, lead = [], [], []
        for data in text_bytes(batch["text"]):
            s = hasher.shingles(data)
            n, f = len(s), _fingerprint(s)
            size.append(n)
            print_.append(f)
            lead.append(None if not n or f in sent else s[: n - _least(n, percent) + -(-n // 8)].view(np.int64))
            sent.add(f)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["mark"], pa.array(size, pa.int64()), pa.array(print_, pa.int64()), pa.array(lead, pa.list_(pa.int64()))],
            ["doc_id", "mark", "n", "print", "lead"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in parts(batches):
        sets = [hasher.shingles(data).view(np.int64) for data in text_bytes(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["print"], batch["block"], pa.array(sets, pa.list_(pa.int64()))],
                                         ["print", "block", "shingles"])


def search(sets: list[np.ndarray], group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join different groups of ``sets``: a spanning forest of them, as pairs of positions."""
    size = np.array([len(s) for s in sets])
    order = np.argsort(size, kind="stable")
    owner = np.repeat(np.arange(len(sets)), size[order])  # in order of size, so that lists are too
    token = np.concatenate([sets[i] for i in order]) if len(order) else np.zeros(0, np.int64)
    _, which, length = np.unique(token, return_inverse=True, return_counts=True)
    by = np.argsort(which, kind="stable")
    lists, first = owner[by], np.concatenate([[0], np.cumsum(length)])
    begin = np.concatenate([[0], np.cumsum(size[order])])
    root = {g: g for g in np.unique(group).tolist()}

    def find(g: int) -> int:
        while root[g] != g:
            root[g] = root[root[g]]
            g = root[g]
        return g

    ranked = size[order]
    label = group[order].copy()
    found = []
    for q in range(len(order)):
        n = int(ranked[q])
        mine = which[begin[q]: begin[q + 1]]
        mine = mine[length[mine] > 1]
        need = _least(n, percent)  # of the larger set's shingles, which the query is here
        if len(mine) < need or not need:
            continue
        mine = mine[np.argsort(length[mine], kind="stable")]
        aside = min(need - 1, int(need / (0.0085 * np.log2(int(length[mine[-1]]) + 1) + 1)))
        short, long = mine[: len(mine) - aside], mine[len(mine) - aside:]
        smallest = np.searchsorted(ranked, _least(n, percent))
        # Merge: count how often each smaller set occurs in the short lists.
        merged = np.concatenate([lists[first[t]: first[t + 1]] for t in short])
        merged = merged[(merged < q) & (merged >= smallest)]
        count = np.bincount(merged - smallest, minlength=1)
        near = np.flatnonzero(count >= max(1, need - aside))
        count, near = count[near], near + smallest
        other = label[near] != label[q]
        count, near = count[other], near[other]
        if not len(near):
            continue
        # Probe: look the few that remain up in the long lists.
        for t in long:
            part = lists[first[t]: first[t + 1]]
            at = np.searchsorted(part, near)
            count = count + (part[np.minimum(at, len(part) - 1)] == near)
        hit = near[100 * count >= percent * (n + ranked[near] - count)]
        for y in hit.tolist():
            a, b = find(int(label[q])), find(int(label[y]))
            if a != b:
                root[max(a, b)] = min(a, b)
                found.append((int(order[q]), int(order[y])))
        if len(hit) and len(found) % 8 == 0:
            label = np.array([find(g) for g in label.tolist()])
    return found


def _search_bin(table: pa.Table, percent: int) -> pa.Table:
    names, sets = table["print"].to_numpy(), table["shingles"].combine_chunks()
    at, flat = sets.offsets.to_numpy(), sets.values.to_numpy()
    found = search([flat[a:b].view(np.uint64) for a, b in zip(at[:-1], at[1:])], table["label"].to_numpy(), percent)
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.table({"a": names[pairs[:, 0]], "b": names[pairs[:, 1]]})


def _search_bins(sets: DataFrame, percent: int, *keys: str) -> DataFrame:
    return sets.groupBy(*keys).applyInArrow(lambda t: _search_bin(t, percent), "a long, b long")


def _labelled(sets: DataFrame, links: DataFrame) -> DataFrame:
    found = components(links).select(F.col("id").alias("print"), F.col("component").alias("_c"))
    return sets.drop("label").join(found, "print", "left").withColumn("label", F.coalesce("_c", "print")).drop("_c")


def _blocks(postings: DataFrame, percent: int) -> DataFrame:
    """``(print, block)`` of sets that may have a partner; linked sets are always in one block."""
    token = "partition by token"
    shared = (postings.selectExpr("print", "n", "token", f"min(print) over ({token}) lo", f"max(print) over ({token}) hi",
                                  f"count(*) over ({token}) df")
              .where("lo < hi").select("print", "n", "token", "df"))
    # Partners share `need` indexed entries.  The need - 1 longest lists can go: the rarest shared one stays.
    need = F.ceil(F.ceil(F.col("n") * percent / 100) / 8)
    lists = (shared.groupBy("print", "n").agg(F.array_sort(F.collect_set(F.struct("df", "token"))).alias("lists"))
             .where(F.size("lists") >= need)
             .select("print", F.explode(F.slice("lists", F.lit(1), (F.size("lists") - need + 1).cast("int"))).alias("l"))
             .select("print", F.col("l.token").alias("token")))
    links = lists.selectExpr("print a", f"min(print) over ({token}) b").where("a <> b").distinct()
    return components(links).toDF("print", "block")


def jaccard_groups(docs: DataFrame, percent: int = PERCENT, bin_shingles: int = BIN_SHINGLES) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs`` (``doc_id``, ``text``; others ignored).

    Two documents link when ``100 * common >= percent * union`` over their distinct shingles.
    ``component_id`` is the smallest ``doc_id`` reachable by links, itself included.  Null, empty and blank
    texts have no shingles and link with nothing.  Rows repeated under one ``doc_id`` are returned as often, and
    each is grouped by its own text; so are rows without an id, whose ``component_id`` is null if no id is reachable.
    """
    read = docs.select("doc_id", F.xxhash64("text").alias("mark"), "text")  # an id may repeat with another text
    lead = checkpointed(read.mapInArrow(lambda batches: _lead(batches, percent), "doc_id long, mark long, n long, print long, lead array<long>"))
    postings = lead.where("lead is not null").select("print", F.col("n").cast("int").alias("n"), F.explode("lead").alias("token"))
    blocks = checkpointed(_blocks(postings, percent))

    one = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("_id"), F.col("mark").alias("_mark")))
    chosen = lead.join(blocks, "print").groupBy("print", "block").agg(one.alias("one")).select("print", "block", "one._id", "one._mark")
    sets = read.join(chosen, (F.col("mark") == F.col("_mark")) & F.col("doc_id").eqNullSafe(F.col("_id"))).select("print", "block", "text").mapInArrow(_sets, "print long, block long, shingles array<long>")
    sets = checkpointed(sets.dropDuplicates(["print"]).withColumn("label", F.col("print")))
    links = _find_links(sets, percent, bin_shingles)

    found = components(links).select(F.col("id").alias("print"), F.col("component").alias("group"))
    named = lead.drop("lead", "mark").join(found, "print", "left").withColumn(
        "group", F.when(F.col("n") > 0, F.coalesce("group", "print")))
    least = named.where("n > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    return named.join(least, "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def _find_links(sets: DataFrame, percent: int, bin_shingles: int) -> DataFrame:
    """Links that connect every group of linked sets, from sets in closed blocks."""
    weight = sets.groupBy("block").agg(F.sum(F.size("shingles")).alias("w"), F.count("*").alias("m"))
    weight = weight.select("block", F.ceil(F.col("w") / bin_shingles).cast("int").alias("chunks"))
    total = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    bins = int(-(-total // bin_shingles)) + 1
    cut = sets.join(weight, "block")
    chunk = F.pmod(F.xxhash64("print"), F.col("chunks"))
    binned = cut.withColumn("bin", F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("block"), F.lit(bins)))
                            .otherwise(F.xxhash64("block", chunk)))
    links = checkpointed(_search_bins(binned, percent, "bin"))
    large = cut.where("chunks > 1").drop("chunks")
    if large.isEmpty():
        return links

    # Blocks beyond one bin.  First the groups' representatives, in ever fewer bins ...
    groups = None
    while True:
        large = checkpointed(_labelled(large, links))
        heads = large.where("print = label")
        left = heads.count()
        if groups is not None and left > 0.9 * groups:
            break
        groups = left
        size = heads.groupBy("block").agg(F.ceil(F.sum(F.size("shingles")) / bin_shingles).alias("chunks"))
        dealt = heads.join(size, "block").withColumn("bin", F.pmod(F.xxhash64("print", F.lit(left)), F.col("chunks")))
        links = checkpointed(links.union(_search_bins(dealt, percent, "block", "bin")))

    # ... then every two chunks that hold different groups.  A chunk holds one large group's sets, or small groups.
    size = large.groupBy("block", "label").agg(F.sum(F.size("shingles")).alias("w"))
    small = size.where(F.col("w") <= bin_shingles / 2).groupBy("block").agg(F.ceil(F.sum("w") * 2 / bin_shingles).alias("mixed"))
    placed = (large.join(size, ["block", "label"]).join(small, "block", "left")
              .withColumn("of", F.when(F.col("w") > bin_shingles / 2, F.col("label")))
              .withColumn("chunk", F.when(F.col("of").isNull(), F.xxhash64(F.pmod(F.xxhash64("label"), F.col("mixed"))))
                          .otherwise(F.xxhash64("of", F.pmod(F.xxhash64("print"), F.ceil(F.col("w") * 2 / bin_shingles)))))
              .drop("w", "mixed"))
    placed = checkpointed(placed)
    chunks = placed.select("block", "of", "chunk").distinct()
    other = chunks.select("block", F.col("of").alias("of2"), F.col("chunk").alias("chunk2"))
    pairs = (chunks.join(other, "block").where("chunk <= chunk2 and (of is null or of2 is null or of <> of2)")
             .select("block", F.explode(F.array_distinct(F.array("chunk", "chunk2"))).alias("chunk"),
                     F.xxhash64("chunk", "chunk2").alias("bin")))
    return links.union(_search_bins(placed.join(pairs, ["block", "chunk"]), percent, "block", "bin"))
