"""A Merkle manifest of a dataset, with a proof for every row.

The rows of a source, in the order of their ids, are the leaves of its tree; runs of ``fan`` neighbours
become their parent until one node is left, and the sources' last nodes form a tree of their own in the
same way.  Proofs come from pointer jumping: each node first knows the siblings on its way to its parent.
Joining the table with itself doubles the way, and joins both parts' siblings, until every leaf reaches
the root.  So a tree of any height needs as many self-joins as its height has binary digits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpointed

ALL = ""  # name of the tree over all sources; those of the sources start with "-" or "="
BYTES = 32
#: Ancestor tables of at most so many rows are broadcast, and so many nodes are joined to parents in one task.
FEW = 10_000


def record_digest(*values: Column) -> Column:
    """Digest of a row's values: each is ``-`` if null, else its count of UTF-8 bytes, a colon and itself."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Adds each row's place ``pos`` in its ``tree``, from 0, and the tree's size ``left``.

    Rows are sorted over the cluster; only one count per tree and partition goes through a window.
    """
    key = ["tree", *order]
    rows = checkpointed(rows.repartitionByRange(*key).sortWithinPartitions(*key).withColumn("at", F.monotonically_increasing_id()))
    rows, tree = rows.withColumn("part", F.shiftright("at", 33)), Window.partitionBy("tree")
    starts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("left"))
    return rows.join(starts, ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _climb(nodes: DataFrame, fan: int) -> tuple[list[DataFrame], DataFrame]:
    """(the steps of all nodes to their parents, level by level; the last node of each tree)."""
    steps, last, level = [], [], 0
    most, count, trees = nodes.agg(F.max("left"), F.count("*"), F.count_if(F.col("pos") == 0)).first()
    while (most or 1) > 1:
        last.append(nodes.where("left = 1"))
        level, most, count = level + 1, -(-most // fan), count // fan + trees
        runs = nodes.where("left > 1").groupBy("tree", F.floor(F.col("pos") / fan).alias("pos")).agg(
            F.ceil(F.max("left") / fan).alias("left"), (F.max("height") + 1).alias("height"),
            F.sort_array(F.collect_list(F.struct("pos", "id", "digest", "height"))).alias("kids")).coalesce(1 + count // FEW)
        runs = checkpointed(runs.select("tree", "pos", "left", "height", "kids", F.struct("tree", F.lit(level).alias("level"), "pos").alias("id"),
                                        F.aggregate("kids", F.unhex(F.lit("")), lambda all_, kid: F.concat(all_, kid["digest"])).alias("digests")))
        nth, kid = F.col("nth"), F.col("kid")
        subroot = F.when((F.col("up.tree") == ALL) & (kid["id"]["tree"] != ALL), kid["digest"])
        steps.append(runs.select(F.col("id").alias("up"), "digests", F.size("kids").alias("n"), F.posexplode("kids").alias("nth", "kid")).select(
            kid["id"].alias("id"), "up", kid["height"].alias("height"), subroot.alias("subroot"),
            F.concat(nth.cast("string"), (F.col("n") - nth - 1).cast("string")).alias("shape"),
            F.concat(F.substring("digests", F.lit(1), nth * BYTES), F.substring("digests", (nth + 1) * BYTES + 1, F.col("n") * BYTES)).alias("siblings")))
        nodes = runs.select("tree", "pos", "left", "height", "id", F.unhex(F.sha2(F.lower(F.hex("digests")), 256)).alias("digest"))
    return steps, reduce(DataFrame.unionByName, [*last, nodes])


def _to_root(steps: DataFrame, root, height: int) -> DataFrame:
    """Each leaf's way to the root, from the steps of all nodes to their parents."""
    ways, reach = steps, 1
    while reach < height:
        # An ancestor ``reach`` levels up is at least that high, so lower nodes are of no more use.
        on = ways.where(F.col("height") >= reach).select(F.col("id").alias("up"), *[F.col(c).alias(f"next_{c}") for c in ("up", "subroot", "shape", "siblings")])
        there = (F.col("up.tree") == root.tree) & (F.col("up.level") == root.level)
        further = ways.where(~there).join(F.broadcast(on) if on.count() <= FEW else on, "up").select(
            "id", F.col("next_up").alias("up"), "height", F.coalesce("subroot", "next_subroot").alias("subroot"),
            F.concat("shape", "next_shape").alias("shape"), F.concat("siblings", "next_siblings").alias("siblings"))
        reach *= 2
        ways = ways.where(there).unionByName(further).where((F.col("height") == 0) | (F.col("height") >= reach))
        ways = checkpointed(ways) if reach < height else ways
    return ways.where("height = 0")


def manifest(leaves: DataFrame, fan: int = 3) -> DataFrame:
    """Adds ``subroot``, ``root``, ``shape`` and ``siblings`` to rows with ``source``, ``doc_id`` and ``leaf``.

    ``leaf`` is a row's digest in hex.  ``shape`` has two digits per level: how many siblings stand before the
    node and after it.  ``siblings`` holds their digests in bytes, level by level.  Null ids come first, and rows
    that repeat an id follow each other by digest.  A null source is the first of the sources.  A lone row is its
    own root and has an empty proof; no rows give no rows.  Other columns are kept, but those of the four names.
    """
    if not 2 <= fan <= 10:
        raise ValueError("fan must be from 2 to 10")
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "shape", "siblings")]
    rows = _placed(checkpointed(leaves.select(tree.alias("tree"), "doc_id", "leaf", F.struct(*kept).alias("row"))), "doc_id", "leaf")
    rows = rows.select("row", "tree", "pos", "left", F.struct("tree", F.lit(0).alias("level"), "pos").alias("id"), F.unhex("leaf").alias("digest"))
    steps, subroots = _climb(rows.drop("row").withColumn("height", F.lit(0)), fan)
    subroots = _placed(subroots.select(F.lit(ALL).alias("tree"), F.col("tree").alias("source"), "id", "digest", "height"), "source")
    more, last = _climb(subroots.drop("source"), fan)
    root = last.select("id", "height", F.lower(F.hex("digest")).alias("digest")).first()
    digest, none = F.lit(root.digest if root else None).cast("string"), F.unhex(F.lit(""))
    if not steps + more:
        return rows.select("row.*", digest.alias("subroot"), digest.alias("root"), F.lit("").alias("shape"), none.alias("siblings"))
    ways = _to_root(reduce(DataFrame.unionByName, steps + more), root.id, root.height)
    return rows.select("row", "id").join(ways, "id").select(
        "row.*", F.coalesce(F.lower(F.hex("subroot")), digest).alias("subroot"), digest.alias("root"), "shape", "siblings")


def proof_digest(siblings: Column) -> Column:
    """One digest for a whole proof."""
    return F.sha2(F.lower(F.hex(siblings)), 256)


def fold(leaf: Column, shape: Column, siblings: Column) -> Column:
    """The root that a leaf's digest and its proof lead to; it is the manifest's only if the row is unchanged."""
    def parent(state: Column, counts: Column) -> Column:
        before, after = [F.substring(counts, n, 1).cast("int") * BYTES for n in (1, 2)]
        part = lambda start, length: F.lower(F.hex(F.substring(siblings, start, length)))
        digest = F.sha2(F.concat(part(state["at"], before), state["digest"], part(state["at"] + before, after)), 256)
        return F.struct(digest.alias("digest"), (state["at"] + before + after).alias("at"))
    return F.aggregate(F.regexp_extract_all(shape, F.lit(".."), 0), F.struct(leaf.alias("digest"), F.lit(1).alias("at")), parent, lambda state: state["digest"])
