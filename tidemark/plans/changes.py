"""Jobs over the captured change log and the assignments snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cdc, envelopes, history, replay
from tidemark.schemas import ASSIGNMENT_FIELDS, CAPTURED_DB, CAPTURED_TABLE, EVENT_COLUMNS
from tidemark.session import run_dir
from tidemark.sources.changes import filter_captured as _filter_captured
from tidemark.sources.tables import read_table

POOLS, IDS = ("before_poolKey", "after_poolKey"), ("before_id", "after_id")


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_changes")


def _events(spark: SparkSession, root: str, *columns: str, with_arrival: bool = False) -> DataFrame:
    """Decoded changes with ``seq`` and the named columns, or all."""
    return envelopes.decode_envelopes(_raw(spark, root), with_arrival, columns or EVENT_COLUMNS[1:])


def _snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "assignments_snapshot")


def filter_captured(spark: SparkSession, root: str, databases=(CAPTURED_DB,),
                    tables=(f"{CAPTURED_DB}.{CAPTURED_TABLE}",)) -> DataFrame:
    """Raw change rows of the captured databases and tables, unchanged."""
    return _filter_captured(_raw(spark, root), list(databases), list(tables)).select("seq", "value", "arrived_at")


def decode_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Valid captured change events, one per log position, flattened and normalised."""
    return _events(spark, root)


def split_valid_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rejected change rows with every reason found."""
    return envelopes.split_valid_changes(_raw(spark, root))


def normalize_flags(spark: SparkSession, root: str) -> DataFrame:
    """The enabled flag of every present image, as JSON text and normalised boolean."""
    return envelopes.normalize_flags_report(_raw(spark, root))


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """createdAt/updatedAt of every present image, normalised, with validity."""
    return envelopes.normalize_timestamps_report(_raw(spark, root))


def message_keys(spark: SparkSession, root: str) -> DataFrame:
    return cdc.with_message_key(_events(spark, root, *POOLS)).select("seq", "message_key")


def routing_keys(spark: SparkSession, root: str) -> DataFrame:
    return cdc.with_routing_key(_events(spark, root, *POOLS)).select("seq", "routing_key")


def keyless_changes(spark: SparkSession, root: str) -> DataFrame:
    """Side audit of keyless events; written beside the topic and returned."""
    out = cdc.keyless_changes(_events(spark, root, "op", "ts_ms", *POOLS)).select("seq", "op", "ts_ms")
    path = run_dir(spark, "keyless_changes") + "/audit"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def route_by_key(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return cdc.route_by_key(_events(spark, root, *POOLS), n)


def cdc_snapshot_events(spark: SparkSession, root: str) -> DataFrame:
    return cdc.snapshot_events(_snapshot(spark, root))


def snapshot_then_changes(spark: SparkSession, root: str) -> DataFrame:
    out = cdc.snapshot_then_changes(_snapshot(spark, root), _events(spark, root))
    return out.select("seq", "id", *[c for c in out.columns if c not in ("seq", "id", "ts_ms")])


def pool_change_counts(spark: SparkSession, root: str) -> DataFrame:
    events = cdc.snapshot_then_changes(_snapshot(spark, root), _events(spark, root, "op", "has_after", *IDS, *POOLS))
    return cdc.pool_change_counts(events)


def pool_moves(spark: SparkSession, root: str) -> DataFrame:
    return history.pool_moves(_events(spark, root, "op", "ts_ms", "has_before", "has_after", "after_id", *POOLS))


def changed_columns_per_update(spark: SparkSession, root: str) -> DataFrame:
    return history.changed_columns_per_update(_events(spark, root))


def dedupe_redelivered_changes(spark: SparkSession, root: str) -> DataFrame:
    return history.dedupe_redelivered_changes(_raw(spark, root))


def assignment_history(spark: SparkSession, root: str) -> DataFrame:
    return history.assignment_history(_events(spark, root, "op", *IDS, *POOLS))


def change_chain_breaks(spark: SparkSession, root: str) -> DataFrame:
    return history.change_chain_breaks(_events(spark, root))


def change_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return history.change_lag_quantiles(_events(spark, root, "ts_ms", with_arrival=True))


def progress_milestones(spark: SparkSession, root: str, every: int = 10000) -> DataFrame:
    return cdc.progress_milestones(_events(spark, root, "op", with_arrival=True), every)


def replay_state(spark: SparkSession, root: str) -> DataFrame:
    """Per-id state (last seq, delete marker, row) written as a new table version."""
    state = replay.apply_changes(_snapshot(spark, root), _events(spark, root))
    path = run_dir(spark, "assignments_state") + "/state"
    state.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def replay_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Current assignments table rebuilt from the snapshot plus all later changes."""
    return replay.live_rows(replay_state(spark, root))


def _current(spark: SparkSession, root: str) -> DataFrame:
    state = replay.apply_changes(_snapshot(spark, root), _events(spark, root))
    return replay.live_rows(state)


def pool_usage(spark: SparkSession, root: str) -> DataFrame:
    return replay.pool_usage(_current(spark, root))


def approx_distinct_subjects_per_pool(spark: SparkSession, root: str) -> DataFrame:
    return replay.approx_distinct_subjects_per_pool(_current(spark, root))


def feature_grant_summary(spark: SparkSession, root: str) -> DataFrame:
    return replay.feature_grant_summary(_current(spark, root))


def feature_access_report(spark: SparkSession, root: str) -> DataFrame:
    """Which features each user or group holds or is denied in each pool."""
    return replay.feature_access(_current(spark, root))


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("DataFrame", "SparkSession", "F",
                                                                    "ASSIGNMENT_FIELDS")]


def _snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot's rows, normalised as change images are."""
    return replay.live_rows(replay.snapshot_state(_snapshot(spark, root)))


def assignment_versions(spark: SparkSession, root: str) -> DataFrame:
    """Write and return every state each assignment had since the snapshot."""
    path = run_dir(spark, "assignment_versions") + "/versions"
    history.versions(cdc.snapshot_then_changes(_snapshot(spark, root), _events(spark, root))).write.parquet(path)
    return spark.read.parquet(path)


def _versions(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    """The version history with the named fields only, so that no other is decoded or shuffled."""
    columns = [f"after_{f}" for f in fields if f != "poolKey"]
    events = cdc.snapshot_then_changes(_snapshot(spark, root), _events(spark, root, "op", "has_after", *IDS, *POOLS, *columns))
    return history.versions(events, fields)


def pool_peak_usage(spark: SparkSession, root: str) -> DataFrame:
    """The most enabled assignments each pool held at the same time since the snapshot, and when."""
    return history.pool_peaks(_versions(spark, root, "poolKey", "enabled"))


def feature_access_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each user or group had each feature in each pool since the snapshot."""
    return history.access_periods(_versions(spark, root, *replay.HOLDER, "enabled", "features"))


def net_changes(spark: SparkSession, root: str) -> DataFrame:
    """Write and return one net change per assignment, which bring a copy of the snapshot up to date."""
    path = run_dir(spark, "net_changes") + "/changes"
    history.net_changes(_snapshot_rows(spark, root), _current(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def snapshot_log_drift(spark: SparkSession, root: str) -> DataFrame:
    """Check the hand-over: assignments whose snapshot row disagrees with the log at the snapshot's position."""
    position = cdc.snapshot_position(_snapshot(spark, root))
    return history.snapshot_drift(_snapshot_rows(spark, root), _events(spark, root), position)
