"""Keeping a keyed table current from its change events.

The latest change per id (by log position) decides: a create or update sets
the row to its after image, a delete removes it.  The per-id state keeps the
last position and delete markers, so a replayed older change arriving later
cannot bring a deleted row back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import collated
from tidemark.operators.cdc import snapshot_position, table_as_image
from tidemark.schemas import ASSIGNMENT_FIELDS

STATE_COLUMNS = ["id", "last_seq", "deleted"] + [f for f in ASSIGNMENT_FIELDS if f != "id"]


def snapshot_state(snapshot: DataFrame) -> DataFrame:
    """Initial per-id state from a snapshot read at its captured position."""
    return snapshot.select(
        F.col("id"), F.col("captured_seq").cast("long").alias("last_seq"), F.lit(False).alias("deleted"),
        *[c.alias(f) for c, f in zip(table_as_image(snapshot, "after"), ASSIGNMENT_FIELDS) if f != "id"])


def change_state(events: DataFrame) -> DataFrame:
    """Changes as candidate state rows: deletes become markers, others carry the after image."""
    rid = F.coalesce("after_id", "before_id")
    deleted = (F.col("op") == "d") | ~F.col("has_after")
    return events.where(rid.isNotNull()).select(
        rid.alias("id"), F.col("seq").alias("last_seq"), deleted.alias("deleted"),
        *[F.when(~deleted, F.col(f"after_{f}")).alias(f) for f in ASSIGNMENT_FIELDS if f != "id"])


def merge_state(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Newest row per id across the old state and new changes (delete markers included)."""
    both = state.select(*STATE_COLUMNS).unionByName(changes.select(*STATE_COLUMNS))
    payload = [c for c in STATE_COLUMNS if c != "id"]
    return (both.groupBy("id")
            .agg(F.max_by(F.struct(*payload), F.col("last_seq")).alias("_s"))
            .select("id", "_s.*"))


def live_rows(state: DataFrame) -> DataFrame:
    return state.where(~F.col("deleted")).select(*ASSIGNMENT_FIELDS)


def apply_changes(snapshot: DataFrame, events: DataFrame, position: int | None = None) -> DataFrame:
    """Per-id state after applying every change later than the snapshot's position."""
    pos = snapshot_position(snapshot) if position is None else position
    later = events.where(F.col("seq") > F.lit(pos))
    return merge_state(snapshot_state(snapshot), change_state(later))


def pool_usage(current: DataFrame) -> DataFrame:
    """Live, enabled, group and user assignments per pool."""
    st = collated(F.col("subjectType"))
    return current.groupBy("poolKey").agg(
        F.count(F.lit(1)).alias("live"),
        F.count(F.when(F.col("enabled"), 1)).alias("enabled"),
        F.count(F.when(st == collated(F.lit("group")), 1)).alias("groups"),
        F.count(F.when(st == collated(F.lit("user")), 1)).alias("users"))


def approx_distinct_subjects_per_pool(current: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct subjects per pool from mergeable HLL sketches (exact for small counts)."""
    return current.groupBy("poolKey").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("subjectId", lg_k)).alias("subjects"))


def feature_entries(current: DataFrame, keep: tuple[str, ...] = ("id", "poolKey")) -> DataFrame:
    """Feature grant entries of each row, with the columns to ``keep``: elements of an array document, or an object document."""
    doc = F.try_parse_json("features")
    arr = F.try_variant_get(doc, "$", "array<variant>")
    kind = F.schema_of_variant(doc)
    entries = F.when(arr.isNotNull(), arr).when(kind.startswith("OBJECT"), F.array(doc))
    e = current.select(*keep, F.explode(entries).alias("entry"))
    fid = F.try_variant_get("entry", "$.id", "variant")
    gt = F.try_variant_get("entry", "$.grant_type", "variant")
    return (e.where(F.schema_of_variant(fid) == "STRING")
            .select(*keep, F.variant_get(fid, "$", "string").alias("feature_id"),
                    F.when(F.schema_of_variant(gt) == "STRING", F.variant_get(gt, "$", "string")).alias("grant_type")))


def feature_grant_summary(current: DataFrame) -> DataFrame:
    """Entries and distinct holders per pool, feature and grant type (two-stage aggregation)."""
    per_row = feature_entries(current).groupBy("poolKey", "feature_id", "grant_type", "id") \
        .agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("poolKey", "feature_id", "grant_type").agg(
        F.sum("n").cast("long").alias("entries"), F.count(F.lit(1)).alias("assignments"))


HOLDER = ("subjectType", "subjectId", "poolKey")


def holder_keys() -> list[Column]:
    """A subject and pool under the table's key collation, as ``_subjectType``, ``_subjectId`` and ``_poolKey``."""
    return [collated(F.col(c)).alias(f"_{c}") for c in HOLDER]


def feature_access(current: DataFrame) -> DataFrame:
    """Whether each subject holds each feature in each pool, over all its enabled assignments.

    One denial beats all grants.  Subjects and pools that differ in case, accents or trailing spaces are the same; each
    column shows its smallest spelling.
    """
    entries = feature_entries(current.where("enabled"), ("id", *HOLDER))
    denied = F.coalesce(F.col("grant_type") == "deny", F.lit(False))
    key, spellings = [*[f"_{c}" for c in HOLDER], "feature_id"], [F.min(c).alias(c) for c in HOLDER]
    per_row = (entries.select("*", *holder_keys()).groupBy(*key, "id").agg(*spellings, F.max(denied).alias("denied")))
    return (per_row.groupBy(*key).agg(*spellings, (~F.max("denied")).alias("granted"), F.count("*").alias("assignments"))
            .select(*HOLDER, "feature_id", "granted", "assignments"))
