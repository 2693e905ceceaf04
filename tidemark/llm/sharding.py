"""Placing documents in shards by a hierarchical weighted hash tree.

A tree is ``{region: {rack: {shard: weight}}}``.  On each level a document draws one exponential number
per child, scaled by the child's total weight, and descends into the smallest.  A change of weights moves
documents only out of or into the subtrees whose weights change.  A shard added as a branch of its own
takes documents only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Tree = dict[str, dict[str, dict[int, float]]]
ROWS_PER_RUN = 5_000  # documents of one shard that are numbered together


def even_tree(shards: int, racks: int = 2, per_rack: int = 4, planned: int = 24) -> Tree:
    """Shards 0 to ``shards - 1`` of equal weight; the ``planned`` ones fill racks and regions in order.

    Every further shard is a branch of its own, so the number of shards alone tells where a document belongs, and
    one more shard takes documents only into itself.  Keep ``planned`` as it was when the first document was placed.
    """
    tree: Tree = {}
    for s in range(min(shards, planned)):
        rack = s // per_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack}", {})[s] = 1.0
    for s in range(planned, shards):
        tree = with_shard(tree, s)
    return tree


def with_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region and rack of its own."""
    return tree | {f"region of shard {shard}": {f"rack of shard {shard}": {shard: weight}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else float(node)


def _draw(children: dict, level: str, key: Column) -> Column:
    """The child with the smallest scaled draw; equal draws go to the first by name."""
    def scored(name, node):
        unit = (F.shiftrightunsigned(F.xxhash64(F.lit(f"{level}/{name}"), key), 11) + 0.5) / float(2**53)
        return F.struct((-F.log(unit) / _weight(node)).alias("score"), F.lit(name).alias("name"))
    live = [scored(name, node) for name, node in children.items() if _weight(node) > 0]
    return (F.least(*live) if len(live) > 1 else live[0])["name"]


def place(docs: DataFrame, tree: Tree, name: str = "shard", key: str = "doc_id") -> DataFrame:
    """Adds each row's shard, which only its key and the tree decide."""
    racks = {rack: shards for region in tree.values() for rack, shards in region.items()}
    return (docs.withColumn("_region", _draw(tree, "region", F.col(key)))
            .withColumn("_rack", F.coalesce(*[F.when(F.col("_region") == r, _draw(k, r, F.col(key))) for r, k in tree.items()]))
            .withColumn(name, F.coalesce(*[F.when(F.col("_rack") == k, _draw(s, k, F.col(key))) for k, s in racks.items()]))
            .drop("_region", "_rack"))


def numbered(placed: DataFrame, rows: int, shards: int) -> DataFrame:
    """Adds ``slot``, counting from 0 without gaps in each shard.

    A shard is numbered in many runs at once: rows are counted per run first, and each run starts
    where the ones before it end.  Repeated rows get different slots.
    """
    runs = max(1, -(-rows // (shards * ROWS_PER_RUN)))
    dealt = placed.withColumn("_run", F.pmod(F.xxhash64("doc_id", F.lit("run")), F.lit(runs)))
    start = (dealt.groupBy("shard", "_run").agg(F.count("*").alias("_n"))
             .withColumn("_start", F.sum("_n").over(Window.partitionBy("shard").orderBy("_run")) - F.col("_n")).drop("_n"))
    order = Window.partitionBy("shard", "_run").orderBy(*[c for c in ("doc_id", "size", "text_crc32") if c in placed.columns])
    return (dealt.withColumn("_at", F.row_number().over(order)).join(start, ["shard", "_run"])
            .withColumn("slot", (F.col("_start") + F.col("_at") - 1).cast("long")).drop("_run", "_start", "_at"))


def shard_documents(docs: DataFrame, tree: Tree) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, grown_shard, slot)`` for every row; other columns are ignored.

    ``size`` is the text's UTF-8 bytes plus 8; a null text counts as empty.  ``grown_shard`` is the shard
    after one more is added.  Rows that repeat a ``doc_id``, or lack one, share a shard.
    """
    text = F.coalesce("text", F.lit(""))
    shards = [s for region in tree.values() for rack in region.values() for s in rack]
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = place(place(rows, tree), with_shard(tree, max(shards) + 1), "grown_shard")
    return numbered(placed, docs.count(), len(shards))
