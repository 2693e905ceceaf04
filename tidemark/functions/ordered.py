"""Order-dependent scans (running counts, running maxima) at scale.

A scan of a whole log, or of a hot group, cannot run as one window.  These
helpers cut the order column, a unique log position, into ranges of fixed
width, aggregate each (group, range) into a table, scan that table, and
join it back.  Rows then only need a window inside their (group, range), which
holds at most as many rows as a range is wide.  Positions may lie far apart, so
that there are as many ranges as rows; ranges are therefore scanned in the same way, in wider ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpointed

BUCKET = "_range"
WIDTH = 1 << 16


def _with_ranges(df: DataFrame, order_col: str, width: int) -> DataFrame:
    """Add ``_range``; rows without a position come first."""
    return df.withColumn(BUCKET, F.coalesce(F.floor(F.col(order_col) / width), F.lit(-(1 << 62))))


def _wider_cuts(width: int) -> int:
    """How often ranges must be cut into ranges of ``WIDTH`` until at most that many are left of all 64-bit positions."""
    return max(0, -(-(63 - width.bit_length()) // (WIDTH.bit_length() - 1)) - 1)


def _over_earlier(ranges: DataFrame, groups: Sequence[str], fold: Callable[[str], Column], both: Callable[[Column, Column], Column],
                  cuts: int) -> DataFrame:
    """``_before``: ``_v`` folded over all earlier ranges of the same group, null if there are none.  No window holds more than ``WIDTH`` ranges."""
    earlier = lambda *part: fold("_v").over(Window.partitionBy(*groups, *part).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1))
    if not cuts:
        return ranges.select(*groups, BUCKET, earlier().alias("_before"))
    cut = ranges.withColumn("_wide", F.shiftright(BUCKET, WIDTH.bit_length() - 1))
    wide = cut.groupBy(*groups, "_wide").agg(fold("_v").alias("_v")).withColumnRenamed("_wide", BUCKET)
    wide = _over_earlier(wide, groups, fold, both, cuts - 1).withColumnsRenamed({BUCKET: "_wide", "_before": "_outer"})
    return (cut.withColumn("_inner", earlier("_wide")).join(wide.hint("merge"), [*groups, "_wide"])
            .select(*groups, BUCKET, both(F.col("_outer"), F.col("_inner")).alias("_before")))


def positions(df: DataFrame, order_col: str, groups: Sequence[str] = (), name: str = "position", width: int = WIDTH) -> DataFrame:
    """0-based, gap-free position of each row within its group in ``order_col`` order."""
    b, key = _with_ranges(df, order_col, width), [*groups, BUCKET]
    total = lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    offsets = _over_earlier(b.groupBy(*key).agg(F.count(F.lit(1)).alias("_v")), groups, F.sum, total, _wider_cuts(width))
    local = F.row_number().over(Window.partitionBy(*key).orderBy(order_col)) - 1
    return (b.withColumn("_local", local).join(offsets.hint("merge"), key)
            .withColumn(name, total(F.col("_before"), F.col("_local")).cast("long")).drop("_local", "_before", BUCKET))


def running_max_before(df: DataFrame, order_col: str, value_col: str, groups: Sequence[str] = (),
                       name: str = "max_before", width: int = WIDTH) -> DataFrame:
    """Largest ``value_col`` among rows of the same group strictly earlier in order (null if none)."""
    b, key = _with_ranges(df, order_col, width), [*groups, BUCKET]
    maxima = _over_earlier(b.groupBy(*key).agg(F.max(value_col).alias("_v")), groups, F.max, F.greatest, _wider_cuts(width))
    local = F.max(value_col).over(Window.partitionBy(*key).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1))
    return (b.withColumn("_local", local).join(maxima.hint("merge"), key)
            .withColumn(name, F.greatest("_before", "_local")).drop("_local", "_before", BUCKET))


def numbered(df: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """0-based, gap-free number of each row of a ``group``, for orders with any ties and gaps.

    Rows are sorted over the whole cluster; only one count per group and sorted part goes through a window.
    """
    key = [group, *order]
    rows = checkpointed(df.repartitionByRange(*key).sortWithinPartitions(*key).withColumn("_at", F.monotonically_increasing_id()))
    rows = rows.withColumn("_part", F.shiftright("_at", 33))
    before = F.sum("_n").over(Window.partitionBy(group).orderBy("_part")) - F.col("_n")
    starts = rows.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n")).select(
        group, "_part", (before - F.col("_first")).alias("_shift"))
    return rows.join(starts, [group, "_part"]).withColumn(name, F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")
