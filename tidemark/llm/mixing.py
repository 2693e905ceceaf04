"""Mixing sources to target weights by exact word budgets.

Every document gets a hash-random key.  Within a source, documents are sorted by key; distributed prefix
sums of their word counts tell where the source's budget ends.  A budget beyond the source's size repeats
it in whole epochs first, and the last document may be cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpointed

WEIGHTS = (5, 2, 1)
ROWS_PER_RANGE = 5_000


def words(text: Column) -> Column:
    """Number of words between ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``(source, source_size)`` -> each source's ``target``.

    Sources by code point, null last, take the weights in turn and divide ``share`` times all sizes.  No
    target passes ``most`` times its source's size: what is over is shared again by weight.  So each target
    is the smaller of that limit and a common level times its weight.  The table has one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    t = sizes.withColumn("w", weight).withColumn("limit", most * F.col("source_size")).withColumn("ratio", F.col("limit") / F.col("w"))
    rising = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    budget = share * F.sum("source_size").over(Window.partitionBy())
    full = F.sum("limit").over(rising) - F.col("limit")
    open_ = F.sum("w").over(Window.partitionBy()) - F.sum("w").over(rising) + F.col("w")
    t = t.withColumn("level", (budget - full) / open_).withColumn("nth", F.row_number().over(rising))
    level = F.min_by(F.when(F.col("level") <= F.col("ratio"), F.col("level")), F.when(F.col("level") <= F.col("ratio"), F.col("nth")))
    return t.withColumn("level", level.over(Window.partitionBy())).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("w"), "limit")).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """``(doc_id, source, size, source_size, target, taken)`` for every row; other columns are ignored.

    ``taken`` counts the words that the mix takes of a document, repeats included.  A null source is a source
    of its own.  Texts without words have size 0 and give none.  Reruns take the same documents.
    """
    sized = checkpointed(docs.select("doc_id", "source", words(F.col("text")).alias("size"))
                         .withColumn("key", F.xxhash64("doc_id", F.lit(seed))))
    of = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    goal = targets(of.select("source", "source_size"), weights, share, most)
    goal = checkpointed(goal.join(of.select(F.col("source").alias("_s"), "n"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
                        .withColumn("ranges", F.ceil(F.col("n") / ROWS_PER_RANGE)).withColumnRenamed("source", "_s"))
    # Keys are uniform, so equal steps of the key cut a source into even ranges.
    unit = F.shiftrightunsigned("key", 11) / float(2**53)
    rows = (sized.join(F.broadcast(goal) if goal.count() <= 10_000 else goal, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
            .withColumn("range", F.floor(unit * F.col("ranges"))))
    before = (rows.groupBy("source", "range").agg(F.sum("size").alias("s"))
              .withColumn("before", F.sum("s").over(Window.partitionBy("source").orderBy("range")) - F.col("s"))
              .select(F.col("source").alias("_s"), F.col("range").alias("_r"), "before"))
    run = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.floor("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor("target") - epochs * F.col("source_size")
    return (rows.withColumn("at", F.coalesce(F.sum("size").over(run), F.lit(0)))
            .join(before, F.col("source").eqNullSafe(F.col("_s")) & (F.col("range") == F.col("_r")))
            .withColumn("taken", (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before") - F.col("at")))).cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "taken"))
