import json

from pyspark.sql import functions as F

from tidemark.operators import envelopes
from tidemark.plans import streams

# Change events made up for the test.
IMAGE = {"id": "a", "poolKey": "p", "poolType": "t", "subjectId": "s", "subjectType": "user", "subscriberContextId": "c", "enabled": 1,
         "createdAt": 1704067200000, "updatedAt": "2024-01-01T00:00:00Z"}


def event(**more):
    return json.dumps({"before": None, "after": IMAGE, "op": "c", "ts_ms": 5, "source": {"db": "entitlement_db", "table": "assignments"}} | more)


TEXTS = [event(ts_ms="1704067200000"), event(ts_ms=1704067200000.0), event(ts_ms=[1]), event(before=[]), event(before=7, op=None), event() + " tail", event() + "] {",
         event() + "," + event(), event()[:-1], "[]", "", " " + event() + "\n", event(source="x"), event(after=IMAGE | {"createdAt": 1704067200000.0, "enabled": "no"})]


def test_only_whole_json_objects_are_events(spark):
    raw = spark.createDataFrame(list(enumerate(TEXTS)), "seq long, value string").withColumn("arrived_at", F.timestamp_seconds(F.lit(0)))
    good = {r.seq: r for r in envelopes.decode_envelopes(raw).collect()}
    assert {n: r.ts_ms for n, r in good.items()} == {0: 1704067200000, 1: 1704067200000, 2: None, 11: 5, 13: 5}
    bad = {r.seq: r.reasons for r in envelopes.split_valid_changes(raw).collect()}
    assert bad == {3: ["bad_timestamp", "missing_required"], 4: ["bad_timestamp", "missing_op", "missing_required"], **{n: ["unparseable"] for n in (5, 6, 7, 8, 9, 10)}}
    times = {(r.seq, r.image, r.field): (r.raw, r.valid) for r in envelopes.normalize_timestamps_report(raw).collect()}
    assert times[13, "after", "createdAt"] == ("1704067200000.0", True) and times[0, "after", "updatedAt"] == ('"2024-01-01T00:00:00Z"', True)
    assert times[3, "before", "createdAt"] == (None, False) and len(times) == 2 * 9
    flags = {(r.seq, r.image): (r.raw, r.enabled) for r in envelopes.normalize_flags_report(raw).collect()}
    assert flags[13, "after"] == ('"no"', True) and flags[0, "after"] == ("1", True) and len(flags) == 9


def test_streams_count_the_first_copy_whatever_batch_it_comes_in(spark, tmp_path):
    at = lambda seq, text, second: (seq, text, second)
    pool = lambda name: event(after=IMAGE | {"poolKey": name})
    batches = [[at(1, pool("late"), 50), at(2, pool("b"), 10), at(3, "broken", 1)], [at(1, pool("first"), 5), at(2, pool("c"), 20), at(3, pool("d"), 9)], [at(4, pool("b"), 60), at(1, pool("x"), 70)]]
    folder, counts = str(tmp_path / "run"), str(tmp_path / "counts")
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, "seq long, value string, second long").select("seq", "value", F.timestamp_seconds("second").alias("arrived_at")).coalesce(1) \
            .write.mode("append").parquet(str(tmp_path / "raw_changes.parquet"))
        # Both jobs stop after every batch and go on from their folders.
        got = streams.cdc_stream_decode(spark, str(tmp_path), folder)
        pools = streams.stream_pool_change_counts(spark, str(tmp_path), counts)
    whole = envelopes.decode_envelopes(spark.read.parquet(str(tmp_path / "raw_changes.parquet")))
    assert sorted(map(str, got.collect())) == sorted(map(str, whole.collect())) and {r.after_poolKey for r in got.collect()} == {"first", "b"}
    assert {tuple(r) for r in pools.collect()} == {("first", "c", 1), ("b", "c", 2)}
