"""Jobs over built rows and over the smallest landed tables."""

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F

from tidemark.operators import metrics, replay
from tidemark.plans import topics
from tidemark.schemas import ASSIGNMENT_FIELDS, EVENT_COLUMNS


def _event(spark, seq, op, after_id=None, before_id=None, pool="p"):
    vals = {c: None for c in EVENT_COLUMNS}
    vals.update(seq=seq, op=op, has_after=after_id is not None, has_before=before_id is not None)
    if after_id:
        vals.update(after_id=after_id, after_poolKey=pool, after_enabled=True)
    if before_id:
        vals.update(before_id=before_id, before_poolKey=pool)
    return vals


def test_late_older_update_cannot_revive_a_delete(spark):
    rows = [_event(spark, 10, "d", before_id="a"), _event(spark, 5, "u", after_id="a"),
            _event(spark, 20, "c", after_id="b"), _event(spark, 30, "d", before_id="b"),
            _event(spark, 40, "c", after_id="b")]
    from pyspark.sql import types as T
    from tidemark.schemas import image_type
    img = {f.name: f.dataType for f in image_type().fields}
    schema = T.StructType([T.StructField(c, T.LongType() if c in ("seq", "ts_ms") else T.BooleanType()
                                         if c.startswith("has_") else T.StringType() if c == "op"
                                         else img[c.split("_", 1)[1]]) for c in EVENT_COLUMNS])
    events = spark.createDataFrame([tuple(r[c] for c in EVENT_COLUMNS) for r in rows], schema)
    state = replay.merge_state(replay.change_state(events.limit(0)), replay.change_state(events))
    live = sorted(r["id"] for r in replay.live_rows(state).collect())
    assert live == ["b"]


def test_rule_nan_and_count_edges(spark):
    t = dt.datetime(2026, 3, 4, 0, 1)
    lab = lambda b, p: {"kafka_cluster_id": "c", "kafka_broker_id": b, "topic": "t", "partition": p}
    rows = [(t, "kafka_server_log_tier_size", lab("0", "0"), t, 10.0),
            (t, "kafka_server_log_tier_size", lab("1", "0"), t, 12.0),
            (t, "kafka_server_log_tier_size", lab("2", "0"), t, float("nan")),
            (t, "kafka_server_partition_replicas_count", lab("0", "0"), t, 3.0),
            (t, "kafka_server_partition_replicas_count", lab("1", "0"), t, 0.0),
            (t, "kafka_server_partition_replicas_count", lab("2", "0"), t, float("nan"))]
    inst = spark.createDataFrame(rows, "eval_ts timestamp, metric string, labels map<string,string>, sample_ts timestamp, value double")
    assert metrics.rule_series(inst, "tier_size_by_cluster").first()["value"] == 12.0
    assert metrics.rule_series(inst, "partition_count_by_topic").first()["value"] == 1.0
    assert str(metrics.rule_series(inst, "tier_size_by_broker").agg(F.sum("value")).first()[0]) == "nan"


def test_instant_window_boundaries(spark):
    base = dt.datetime(2026, 3, 4, 0, 10)
    rows = [(1, "m", {"a": "1"}, {}, base, 1.0), (2, "m", {"a": "2"}, {}, base - dt.timedelta(minutes=5), 2.0)]
    s = spark.createDataFrame(rows, "seq bigint, metric string, labels map<string,string>, resource map<string,string>, ts timestamp, value double")
    inst = metrics.sample_instants(metrics.classify_late_samples(s)).where(F.col("eval_ts") == base).collect()
    assert sorted(r["value"] for r in inst) == [1.0]


def test_delivery_counts_matches_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = sorted(tuple(r) for r in topics.delivery_counts(spark, root).select("topic", "partition", "records", "keyless", "min_offset", "max_offset").collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW topic_records AS SELECT * FROM '{root}/topic_records.parquet'")
    want = sorted(tuple(r[:6]) for r in con.execute(topics.DELIVERY_COUNTS_SQL).fetchall())
    assert got == want


def test_decode_runs_on_landed_tables(spark, data_dir):
    from tidemark.plans import changes
    root = os.path.join(data_dir, "sf0.001")
    events = changes.decode_envelopes(spark, root)
    assert events.columns == EVENT_COLUMNS
    assert events.count() == events.select("seq").distinct().count()
    current = changes.replay_assignments(spark, root)
    assert current.columns == list(ASSIGNMENT_FIELDS)
