"""Snapshot hand-over, keys and routing of change events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import message_key, partition_for, routing_key
from tidemark.functions.normalize import flag_from_tinyint, floor_to_millis
from tidemark.functions.ordered import positions
from tidemark.schemas import ASSIGNMENT_FIELDS, EVENT_COLUMNS, TIMESTAMP_FIELDS, UNKNOWN_ROUTING_KEY


def snapshot_position(snapshot: DataFrame) -> int:
    """The single log position the snapshot was read at (recorded before the scan)."""
    row = snapshot.agg(F.min("captured_seq").alias("lo"), F.max("captured_seq").alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("snapshot has no captured_seq")
    if row["lo"] != row["hi"]:
        raise ValueError("snapshot rows carry different captured_seq values")
    return int(row["lo"])


def table_as_image(table: DataFrame, prefix: str) -> list:
    """A stored table row as normalised ``<prefix>_<field>`` image columns."""
    cols = []
    for f in ASSIGNMENT_FIELDS:
        if f == "enabled":
            c = flag_from_tinyint(F.col(f))
        elif f in TIMESTAMP_FIELDS:
            c = floor_to_millis(F.col(f))
        else:
            c = F.col(f)
        cols.append(c.alias(f"{prefix}_{f}"))
    return cols


def snapshot_events(snapshot: DataFrame, read_ts_ms=None) -> DataFrame:
    """Every snapshot row as an 'r' event at the snapshot's log position (no before image)."""
    ts = F.lit(read_ts_ms).cast("long") if read_ts_ms is not None else F.unix_millis(F.current_timestamp())
    return snapshot.select(
        F.col("id"), F.col("captured_seq").cast("long").alias("seq"), F.lit("r").alias("op"),
        ts.alias("ts_ms"), *table_as_image(snapshot, "after"))


def snapshot_then_changes(snapshot: DataFrame, events: DataFrame, position: int | None = None,
                          read_ts_ms=None) -> DataFrame:
    """The snapshot's 'r' events followed by every decoded change after its log position.

    Changes at or before the position are already reflected in the snapshot, so
    the union has neither a gap nor an overlap.  Event columns that ``events`` lacks are left out.
    """
    pos = snapshot_position(snapshot) if position is None else position
    snap = snapshot_events(snapshot, read_ts_ms).select(
        "seq", "op", "ts_ms", F.lit(False).alias("has_before"), F.lit(True).alias("has_after"),
        *[F.lit(None).cast("boolean" if f == "enabled" else "timestamp" if f in TIMESTAMP_FIELDS else "string")
          .alias(f"before_{f}") for f in ASSIGNMENT_FIELDS],
        *[F.col(f"after_{f}") for f in ASSIGNMENT_FIELDS])
    shown = [c for c in EVENT_COLUMNS if c in events.columns]
    out = snap.select(*shown).unionByName(events.where(F.col("seq") > F.lit(pos)).select(*shown))
    return out.withColumn("id", F.when(F.col("has_after"), F.col("after_id")).otherwise(F.col("before_id")))


def event_id(df: DataFrame) -> F.Column:
    return F.coalesce(F.col("after_id"), F.col("before_id"))


def with_routing_key(events: DataFrame, field: str = "poolKey", fallback: str = UNKNOWN_ROUTING_KEY) -> DataFrame:
    return events.withColumn("routing_key", routing_key(F.col(f"after_{field}"), F.col(f"before_{field}"), fallback))


def with_message_key(events: DataFrame, field: str = "poolKey") -> DataFrame:
    return events.withColumn("message_key", message_key(F.col(f"after_{field}"), F.col(f"before_{field}")))


def keyless_changes(events: DataFrame, field: str = "poolKey") -> DataFrame:
    """Events that would be published without a message key (neither image names a pool)."""
    return events.where(F.col(f"after_{field}").isNull() & F.col(f"before_{field}").isNull())


def route_by_key(events: DataFrame, n: int = 3) -> DataFrame:
    """Partition per routing key and a gap-free position within the partition in log order.

    Positions are computed over ranges of the log, so a hot key (and each of the
    few partitions) is spread over many tasks instead of one window.
    """
    routed = with_routing_key(events).select(
        "seq", "routing_key", partition_for(F.col("routing_key"), n).alias("partition"))
    return positions(routed, "seq", groups=["partition"]).select(
        "seq", "routing_key", "partition", "position")


def pool_change_counts(events: DataFrame) -> DataFrame:
    """Events per routing key and operation (partial aggregation absorbs hot pools)."""
    return with_routing_key(events).groupBy("routing_key", "op").agg(F.count(F.lit(1)).alias("events"))


def progress_milestones(events: DataFrame, every: int = 10000) -> DataFrame:
    """Running event count and elapsed seconds at every ``every``-th event in log order."""
    numbered = positions(events.select("seq", "first_arrival"), "seq")
    start = events.agg(F.min("first_arrival").alias("t0"))
    marks = numbered.withColumn("events", F.col("position") + 1).where(F.col("events") % every == 0)
    return (marks.join(F.broadcast(start), how="inner")
            .select("events", "seq",
                    ((F.unix_micros("first_arrival") - F.unix_micros("t0")) / 1e6).alias("elapsed_s")))
