"""Version history, net changes, drift, resumed streams and topic order over a small log whose outcome is written out here."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.plans import changes, streams, topics
from tidemark.schemas import ASSIGNMENT_FIELDS

POSITION = 10
TIME = dt.datetime(2026, 3, 1)


def row(id_, pool="p"):
    text = dict.fromkeys(ASSIGNMENT_FIELDS) | {"id": id_, "poolKey": pool, "poolType": "seat", "subjectId": "s",
                                               "subjectType": "user", "subscriberContextId": "c"}
    return text | {"enabled": 1, "createdAt": TIME, "updatedAt": TIME}


def change(seq, op, before=None, after=None):
    image = lambda r: r and r | {"enabled": True, "createdAt": "2026-03-01T00:00:00Z", "updatedAt": "2026-03-01T00:00:00Z"}
    text = {"before": image(before), "after": image(after), "op": op, "ts_ms": seq, "source": {"db": "entitlement_db", "table": "assignments"}}
    return seq, json.dumps(text), TIME + dt.timedelta(seconds=seq)


# Up to the snapshot: a agrees, b differs in its pool, c was deleted but is there, gone was created but is missing.
EARLIER = [change(1, "c", after=row("a")), change(2, "c", after=row("b", "old")), change(3, "d", before=row("c")),
           change(4, "c", after=row("gone"))]
# After it: a moves twice, b goes, new comes, brief comes and goes, c changes and changes back.
LATER = [change(11, "u", row("a"), row("a", "q")), change(12, "u", row("a", "q"), row("a", "r")), change(13, "d", before=row("b")),
         change(14, "c", after=row("new")), change(15, "c", after=row("brief")), change(16, "d", before=row("brief")),
         change(17, "u", row("c"), row("c", "x")), change(18, "u", row("c", "x"), row("c"))]


def write(spark, root, rows, mode="append"):
    spark.createDataFrame(rows, "seq long, value string, arrived_at timestamp").coalesce(1).write.mode(mode).parquet(f"{root}/raw_changes.parquet")


@pytest.fixture
def root(spark, tmp_path):
    kinds = {"enabled": "int", "createdAt": "timestamp", "updatedAt": "timestamp"}
    schema = ", ".join(f"{f} {kinds.get(f, 'string')}" for f in ASSIGNMENT_FIELDS) + ", captured_seq long"
    rows = [(*row(i).values(), POSITION) for i in "abc"]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/assignments_snapshot.parquet")
    return str(tmp_path)


def test_versions_net_changes_and_drift(spark, root):
    write(spark, root, EARLIER + LATER + LATER[:3])
    versions = {(r.id, r.valid_from, r.valid_to, r.op, r.poolKey) for r in changes.assignment_versions(spark, root).collect()}
    assert versions == {("a", 10, 11, "r", "p"), ("a", 11, 12, "u", "q"), ("a", 12, None, "u", "r"), ("b", 10, 13, "r", "p"),
                        ("new", 14, None, "c", "p"), ("brief", 15, 16, "c", "p"), ("c", 10, 17, "r", "p"), ("c", 17, 18, "u", "x"),
                        ("c", 18, None, "u", "p")}
    net = {(r.id, r.op, r.before_poolKey, r.after_poolKey) for r in changes.net_changes(spark, root).collect()}
    assert net == {("a", "u", "p", "r"), ("b", "d", "p", None), ("new", "c", None, "p")}
    drift = {(r.id, r.seq, r.problem, *r.fields) for r in changes.snapshot_log_drift(spark, root).collect()}
    assert drift == {("b", 2, "differs", "poolKey"), ("c", 3, "not_deleted"), ("gone", 4, "missing")}


def test_streams_go_on_where_they_stopped(spark, root):
    """New files, late changes and repeated deliveries after a stop give what one batch over everything gives."""
    jobs = {"table": (streams.replay_assignments_stream, changes.replay_assignments),
            "events": (streams.cdc_stream_decode, changes.decode_envelopes)}
    # Position 11 arrives after 12, and 13 twice.
    for part in (EARLIER + LATER[1:3], [LATER[0]] + LATER[2:6], LATER[6:]):
        write(spark, root, part)
        for name, (stream, batch) in jobs.items():
            got = stream(spark, root, f"{root}/jobs/{name}")
            want = batch(spark, root).select(got.columns)
            assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert {r.id: r.poolKey for r in streams.maintained_assignments(spark, f"{root}/jobs/table").collect()} == {
        "a": "r", "c": "p", "new": "p"}
    # Each version holds only the buckets that its batch changed.
    state = spark.read.parquet(f"{root}/jobs/table/state/rows").groupBy("v").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    assert {r.v: r.ids for r in state.collect()} == {0: ["a", "b", "c"], 1: ["a", "b"], 2: ["a", "brief", "new"], 3: ["c"]}


def test_late_samples_are_dropped_within_and_across_batches(spark, tmp_path):
    schema = "seq long, metric string, labels map<string,string>, resource map<string,string>, ts timestamp, value double"
    for part in ({1: 60, 2: 45, 3: 55}, {4: 52, 5: 40, 6: 61}):  # minutes by seq; 2 and 5 trail by more than ten
        rows = [(seq, "m", {}, {}, TIME + dt.timedelta(minutes=m), 1.0) for seq, m in part.items()]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/metric_samples.parquet")
        got = streams.stream_late_samples(spark, str(tmp_path), f"{tmp_path}/job")
    assert sorted(r.seq for r in got.collect()) == [1, 3, 4, 6]


def test_published_topic_keeps_log_order_over_files(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        topic = topics.cdc_publish_changes(spark, f"{data_dir}/sf0.001", partitions=2)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = {}
    for r in topic.select("partition", "seq", F.input_file_name().alias("file")).collect():
        files.setdefault((r.partition, r.file), []).append(r.seq)
    assert len(files) > 2
    for partition in (0, 1):
        log = [seq for key in sorted(files) if key[0] == partition for seq in files[key]]
        assert log and log == sorted(log)


def test_published_changes_read_back_as_they_were(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    want = changes.snapshot_then_changes(spark, root)
    got = topics.change_topic_roundtrip(spark, root).select(want.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
