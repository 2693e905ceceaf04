"""Audits over the decoded change history: moves, diffs, lineage, redelivery and lag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ordered import WIDTH
from tidemark.operators.replay import HOLDER, feature_entries, holder_keys
from tidemark.schemas import ASSIGNMENT_FIELDS


def _changed_fields(left: str | Column, right_prefix: str, left_prefix: str | None = None) -> Column:
    """Names of fields whose values differ (null-safe), in schema order."""
    names = []
    for f in ASSIGNMENT_FIELDS:
        lhs = F.col(f"{left_prefix}_{f}") if left_prefix else left[f]
        rhs = F.col(f"{right_prefix}_{f}")
        names.append(F.when(~lhs.eqNullSafe(rhs), F.lit(f)))
    return F.array_compact(F.array(*names))


def changed_columns_per_update(events: DataFrame) -> DataFrame:
    ups = events.where((F.col("op") == "u") & F.col("has_before") & F.col("has_after"))
    return ups.select("seq", F.col("after_id").alias("id"),
                      _changed_fields(None, "after", left_prefix="before").alias("changed"))


def pool_moves(events: DataFrame) -> DataFrame:
    ups = events.where((F.col("op") == "u") & F.col("has_before") & F.col("has_after")
                       & ~F.col("before_poolKey").eqNullSafe(F.col("after_poolKey")))
    return ups.select("seq", F.col("after_id").alias("id"), F.col("before_poolKey").alias("from_pool"),
                      F.col("after_poolKey").alias("to_pool"), "ts_ms")


def _with_id(events: DataFrame) -> DataFrame:
    return events.withColumn("id", F.coalesce("after_id", "before_id")).where(F.col("id").isNotNull())


def assignment_history(events: DataFrame) -> DataFrame:
    """Per id: counts by operation, first/last position, final operation and pools touched."""
    e = _with_id(events)
    stats = e.groupBy("id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("op") == "c", 1)).alias("creates"),
        F.count(F.when(F.col("op") == "u", 1)).alias("updates"),
        F.count(F.when(F.col("op") == "d", 1)).alias("deletes"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.max_by("op", "seq").alias("last_op"))
    pools = (e.select("id", F.explode(F.array("before_poolKey", "after_poolKey")).alias("pool"))
             .where(F.col("pool").isNotNull()).distinct()
             .groupBy("id").agg(F.count(F.lit(1)).alias("pools")))
    return (stats.join(pools, "id", "left")
            .select("id", "changes", "creates", "updates", "deletes", "first_seq", "last_seq", "last_op",
                    F.coalesce("pools", F.lit(0)).cast("long").alias("pools")))


def change_chain_breaks(events: DataFrame) -> DataFrame:
    """Updates and deletes whose before image differs from the previous change's after image.

    One assignment has few changes, so a window per id stays small.
    """
    e = _with_id(events)
    prev_value = F.struct(F.col("seq").alias("seq"), F.col("op").alias("op"),
                          F.struct(*[F.col(f"after_{f}").alias(f) for f in ASSIGNMENT_FIELDS]).alias("img"))
    withprev = e.withColumn("prev", F.lag(prev_value).over(Window.partitionBy("id").orderBy("seq")))
    cand = withprev.where(F.col("op").isin("u", "d") & F.col("prev").isNotNull())
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"before_{f}").eqNullSafe(F.col("prev.img")[f]), F.lit(f)) for f in ASSIGNMENT_FIELDS]))
    prev_deleted = F.col("prev.op") == "d"
    fields = F.when(prev_deleted, F.array().cast("array<string>")).otherwise(diffs)
    return (cand.withColumn("fields", fields)
            .where(prev_deleted | (F.size("fields") > 0))
            .select("seq", "id", F.col("prev.seq").alias("prev_seq"), "fields"))


def dedupe_redelivered_changes(raw: DataFrame) -> DataFrame:
    """Log positions delivered more than once, how often, when, and whether the copies agree.

    Copies are compared through two independent hashes and the length of the
    text, so the aggregation keeps fixed-width buffers and never shuffles the
    JSON text itself.
    """
    h1, h2, ln = F.xxhash64("value"), F.hash("value"), F.length("value")
    agree = ((F.min(h1) == F.max(h1)) & (F.min(h2) == F.max(h2)) & (F.min(ln) == F.max(ln)))
    return (raw.groupBy("seq")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("arrived_at").alias("first_arrival"),
                 F.max("arrived_at").alias("last_arrival"), agree.alias("same_value"))
            .where(F.col("copies") > 1)
            .select("seq", "copies", "first_arrival", "last_arrival", "same_value"))


def change_lag_quantiles(events_with_arrival: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per commit hour: events and approximate p50/p95/p99 of first-arrival lag in ms."""
    e = events_with_arrival.where(F.col("ts_ms").isNotNull())
    lag = F.floor(F.unix_micros("first_arrival") / 1000).cast("long") - F.col("ts_ms")
    hour = F.date_trunc("hour", F.timestamp_millis("ts_ms"))
    q = F.percentile_approx(F.col("lag"), [0.5, 0.95, 0.99], accuracy)
    return (e.select(hour.alias("hour"), lag.alias("lag"))
            .groupBy("hour").agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
            .select("hour", "events", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                    F.col("_q")[2].alias("p99_ms")))


def versions(events: DataFrame, fields: Sequence[str] = ASSIGNMENT_FIELDS) -> DataFrame:
    """Every state of each row, with the log positions between which it held; takes snapshot and change events.

    Only the named ``fields`` are kept.  A delete ends a version and opens none.  ``valid_to`` is null while the version holds.
    """
    order = Window.partitionBy("id").orderBy("seq")
    known = events.where(F.col("id").isNotNull()).withColumn("valid_to", F.lead("seq").over(order))
    return known.where((F.col("op") != "d") & F.col("has_after")).select(
        "id", F.col("seq").alias("valid_from"), "valid_to", "op",
        *[F.col(f"after_{f}").alias(f) for f in fields if f != "id"])


def _starts_and_ends(held: DataFrame) -> DataFrame:
    """Two rows per version: +1 where it begins and -1 where it ends, if it does."""
    at = lambda seq, step: F.struct(F.col(seq).alias("seq"), F.lit(step).alias("step"))
    both = F.explode(F.array(at("valid_from", 1), at("valid_to", -1))).alias("_at")
    return held.select("*", both).select("*", "_at.seq", "_at.step").where("seq is not null").drop("_at", "valid_from", "valid_to")


def pool_peaks(held: DataFrame, width: int = WIDTH) -> DataFrame:
    """The most enabled assignments each pool held at one log position, the first such position, and how many it holds now.

    A pool's count is summed within ranges of the log.  Each range then gives its own peak and sum, so
    that only one row per range is scanned over a whole pool.
    """
    steps = (_starts_and_ends(held.where("enabled").select("poolKey", "valid_from", "valid_to"))
             .groupBy("poolKey", "seq").agg(F.sum("step").alias("step")).withColumn("_range", F.floor(F.col("seq") / width)))
    count = F.sum("step").over(Window.partitionBy("poolKey", "_range").orderBy("seq"))
    first_peak = lambda count: F.max(F.struct(count.alias("count"), (-F.col("seq")).alias("seq")))
    ranges = (steps.withColumn("_count", count).groupBy("poolKey", "_range")
              .agg(first_peak(F.col("_count")).alias("_top"), F.sum("step").alias("_sum")))
    before = F.sum("_sum").over(Window.partitionBy("poolKey").orderBy("_range")) - F.col("_sum")
    tops = ranges.select("poolKey", "_sum", (before + F.col("_top.count")).alias("_count"), F.col("_top.seq").alias("_back"))
    return (tops.groupBy("poolKey").agg(F.max(F.struct("_count", "_back")).alias("_top"), F.sum("_sum").alias("current"))
            .select("poolKey", F.col("_top._count").alias("peak"), (-F.col("_top._back")).alias("peak_seq"), "current"))


def access_periods(held: DataFrame) -> DataFrame:
    """Ranges of the log in which each subject had each feature in each pool: some entry, and none that denies.

    The entries of one subject, pool and feature are counted along the log; a position at which access stays as it was splits nothing.
    """
    entries = feature_entries(held.where("enabled"), (*HOLDER, "valid_from", "valid_to"))
    key, deny = [*[f"_{c}" for c in HOLDER], "feature_id"], F.coalesce(F.col("grant_type") == "deny", F.lit(False))
    steps = (_starts_and_ends(entries).select("*", *holder_keys()).groupBy(*key, "seq")
             .agg(F.sum("step").alias("_held"), F.sum(F.when(deny, F.col("step")).otherwise(0)).alias("_denied"), *[F.min(c).alias(c) for c in HOLDER]))
    whole, along = Window.partitionBy(*key), Window.partitionBy(*key).orderBy("seq")
    access = (F.sum("_held").over(along) > 0) & (F.sum("_denied").over(along) == 0)
    states = steps.select(*key, "seq", access.alias("_access"), *[F.min(c).over(whole).alias(c) for c in HOLDER])
    turns = (states.withColumn("_turns", F.col("_access") != F.lag("_access", 1, False).over(along)).where("_turns")
             .withColumn("to_seq", F.lead("seq").over(along)))
    return turns.where("_access").select(*HOLDER, "feature_id", F.col("seq").alias("from_seq"), "to_seq")


def net_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """At most one create, update or delete per id, which together turn ``old`` into ``new``."""
    side = lambda t, prefix: t.select(*[F.col(f).alias(f"{prefix}_{f}") for f in ASSIGNMENT_FIELDS])
    both = side(old, "before").join(side(new, "after"), F.col("before_id") == F.col("after_id"), "full")
    op = F.when(F.col("before_id").isNull(), "c").when(F.col("after_id").isNull(), "d").otherwise("u")
    changed = both.where(F.size(_changed_fields(None, "after", left_prefix="before")) > 0)
    return changed.select(F.coalesce("after_id", "before_id").alias("id"), op.alias("op"), *both.columns)


def snapshot_drift(snapshot_rows: DataFrame, events: DataFrame, position: int) -> DataFrame:
    """Ids whose snapshot row disagrees with their last change up to the snapshot's ``position``."""
    images = [f"after_{f}" for f in ASSIGNMENT_FIELDS]
    last = (events.where(F.col("seq") <= position)
            .withColumn("id", F.when(F.col("has_after"), F.col("after_id")).otherwise(F.col("before_id")))
            .where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.max("seq").alias("seq"), F.max_by(F.struct("op", "has_after", *images), "seq").alias("_e"))
            .select("id", "seq", "_e.*"))
    held = snapshot_rows.select(F.col("id").alias("held_id"), *[F.col(f).alias(f"held_{f}") for f in ASSIGNMENT_FIELDS if f != "id"])
    both = last.join(held, F.col("id") == F.col("held_id"), "left")
    deleted, there = (F.col("op") == "d") | ~F.col("has_after"), F.col("held_id").isNotNull()
    fields = F.when(~deleted & there, _changed_fields(None, "after", left_prefix="held")).otherwise(F.array().cast("array<string>"))
    problem = (F.when(~deleted & ~there, "missing").when(deleted & there, "not_deleted").when(F.size("fields") > 0, "differs"))
    return both.withColumn("fields", fields).select("id", "seq", problem.alias("problem"), "fields").where("problem is not null")
