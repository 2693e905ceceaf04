"""Metric jobs over a few samples, made up for the test, whose rollups are written out here."""

import datetime as dt
from math import isnan, nan

import pytest
from pyspark.sql import functions as F

from tidemark.operators.metrics import RULES
from tidemark.plans import metrics, streams

TICK = dt.datetime(2026, 3, 4, 0, 10)
SCHEMA = "seq long, metric string, labels map<string,string>, resource map<string,string>, ts timestamp, value double"
META = "__cluster_metadata"
SAMPLES = [("log_tier_size", "0", "t", 10.0), ("log_tier_size", "1", "t", 12.0), ("log_tier_size", "2", "t", nan), ("log_tier_size", "0", META, 5.0),
           ("partition_replicas_count", "0", "t", 3.0), ("partition_replicas_count", "1", "t", 0.0), ("partition_replicas_count", "2", "t", nan),
           ("log_size", "0", "t", 1.0), ("log_size", "0", "u", 2.0), ("log_size", "0", META, 100.0), ("partition_under_min_isr", "0", "t", 1.0),
           ("partition_in_sync_replicas_count", "0", "t", 2.0), ("broker_topic_total_fetch_requests_rate_1_min", "0", "t", 3.0),
           ("partition_under_replicated", "0", "t", 4.0), ("partition_observer_replicas_count", "0", "t", 5.0),
           ("partition_caught_up_replicas_count", "0", "t", 6.0)]
#: Each rule's value per broker or topic.
WANT = {"log_size_by_broker": {"0": 3.0}, "log_size_by_topic": {"t": 1.0, "u": 2.0}, "under_min_isr_by_broker": {"0": 1.0},
        "tier_size_by_broker": {"0": 10.0, "1": 12.0, "2": nan}, "replicas_by_topic": {"t": nan}, "in_sync_replicas_by_topic": {"t": 2.0},
        "fetch_rate_by_topic": {"t": 3.0}, "fetch_rate_by_broker": {"0": 3.0}, "under_replicated_by_broker": {"0": 4.0},
        "observer_replicas_by_topic": {"t": 5.0}, "under_replicated_by_topic": {"t": 4.0}, "tier_size_by_cluster": {None: 17.0},
        "partition_count_by_topic": {"t": 1.0}, "caught_up_replicas_by_topic": {"t": 6.0}, "tier_size_by_topic": {"t": 12.0, META: 5.0}}


def write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/metric_samples.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def brokers(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("brokers"), [
        (seq, f"kafka_server_{metric}", {"topic": topic, "partition": "0"}, {"kafka.cluster.id": "c", "kafka.broker.id": broker}, TICK, value)
        for seq, (metric, broker, topic, value) in enumerate(SAMPLES)])


def plain(values):
    return {k: "NaN" if isnan(v) else v for k, v in values.items()}


@pytest.mark.parametrize("name", [r.name for r in RULES])
def test_rule(spark, brokers, name):
    got = getattr(metrics, name)(spark, brokers).where(F.col("eval_ts") == TICK).collect()
    assert {r.kafka_cluster_id for r in got} == {"c"}
    assert plain({r[2] if len(r) > 3 else None: r.value for r in got}) == plain(WANT[name])


def test_rollup_holds_all_rules(spark, brokers):
    got = {}
    for r in metrics.metric_rollup_job(spark, brokers).where(F.col("eval_ts") == TICK).collect():
        got.setdefault(r.rule, {})[r.topic if r.kafka_broker_id is None else r.kafka_broker_id] = r.value
    assert {k: plain(v) for k, v in got.items()} == {k: plain(v) for k, v in WANT.items()}


def test_late_samples_labels_and_series(spark, tmp_path):
    minutes = {1: 60, 2: 45, 3: 55, 4: 61, 5: 61}
    root = write(spark, tmp_path, [(seq, "m", {"type": "own"}, {"type": "other", "kafka.version": "4", "os": "x"},
                                    TICK + dt.timedelta(minutes=m), float(seq)) for seq, m in minutes.items()])
    assert {tuple(r) for r in metrics.classify_late_samples(spark, root).collect()} == {
        (1, "in_order"), (2, "too_old"), (3, "out_of_order"), (4, "in_order"), (5, "out_of_order")}
    assert {tuple(r) for r in metrics.late_sample_summary(spark, root).collect()} == {
        ("", "m", "in_order", 2, 0.0), ("", "m", "out_of_order", 2, 300.0), ("", "m", "too_old", 1, 900.0)}
    labels = {"type": "own", "kafka_version": "4"}
    assert all(r.labels == labels for r in metrics.promote_attributes(spark, root).collect())
    assert [tuple(r) for r in metrics.metric_series_cardinality(spark, root).collect()] == [("m", "", 1, 5, 0)]
    # The sample of minute 55 counts until the next one; of the two of minute 61, the first counts.
    got = {int((r.eval_ts - TICK).total_seconds() // 60): r.value for r in metrics.sample_instants(spark, root).collect()}
    assert got == {m: 3.0 for m in range(55, 60)} | {60: 1.0} | {m: 4.0 for m in range(61, 66)}


def test_replication_incidents(spark, tmp_path):
    lacking, few = "kafka_server_partition_under_replicated", "kafka_server_partition_under_min_isr"
    # Samples count for five ticks.  Broker 0 reports from minute 0 to 2, broker 1 at 1; the next reports follow after a gap.
    reports = [(lacking, "0", 0, 1.0), (lacking, "0", 3, 0.0), (lacking, "1", 1, 2.0), (lacking, "1", 2, nan), (lacking, "0", 20, 1.0), (lacking, "0", 21, nan),
               (few, "0", 0, 1.0), (few, "0", 1, 0.0), ("kafka_server_log_size", "0", 0, 1.0)]
    rows = [(metric, {"topic": "t", "partition": "0"}, {"kafka.cluster.id": "c", "kafka.broker.id": broker}, TICK + dt.timedelta(minutes=m), v)
            for metric, broker, m, v in sorted(reports, key=lambda r: r[2])]
    root = write(spark, tmp_path, [(seq, *r) for seq, r in enumerate(rows + rows)])
    got = {(r.metric, (r.start_ts - TICK).seconds // 60, (r.end_ts - TICK).seconds // 60, r.ticks, *r.brokers)
           for r in metrics.replication_incidents(spark, root).collect()}
    assert got == {(lacking, 0, 2, 3, "0", "1"), (lacking, 20, 20, 1, "0"), (few, 0, 0, 1, "0")}


def test_storage_forecast(spark, tmp_path):
    # Log sizes by broker, topic and minute: broker 0 grows by 2 and falls by 1 a minute, broker 1 has one sample, broker 2 fell silent.
    sizes = [("0", "t", 0, 10.0), ("0", "t", 1, 12.0), ("0", "t", 2, 14.0), ("0", "u", 1, 9.0), ("0", "u", 2, 8.0), ("0", "u", 6, nan), ("1", "t", 4, 5.0),
             ("0", META, 4, 99.0), ("2", "t", -1, 7.0)]
    rows = [("kafka_server_log_size", {"topic": topic}, {"kafka.cluster.id": "c", "kafka.broker.id": broker}, TICK + dt.timedelta(minutes=m), v)
            for broker, topic, m, v in sizes]
    root = write(spark, tmp_path, [(seq, *r) for seq, r in enumerate(rows + rows)])
    got = {r.kafka_broker_id: (r.end_ts, r.size, round(r.forecast, 3)) for r in metrics.storage_forecast(spark, root, 600).collect()}
    end = TICK + dt.timedelta(minutes=4)
    assert got == {"0": (end, 22.0, 14.0 + 2 * 12 + 8.0 - 12), "1": (end, 5.0, 5.0)}


def test_rollup_stream_equals_the_job(spark, tmp_path):
    """Stops, late and resent samples and a value that falls to 0 leave what one evaluation of all samples gives."""
    name, seq = "kafka_server_partition_replicas_count", 0
    # Minutes and values by file: 57 comes late twice (once too late), 61 is resent, 62 turns to 0, broker 1 was silent since 40.
    for part in ([("0", 55, 3.0), ("1", 40, 1.0), ("0", 61, 2.0)], [("0", 57, 5.0), ("0", 61, 9.0), ("0", 62, 0.0), ("1", 45, 4.0)],
                 [("0", 90, 1.0), ("0", 57.5, 7.0), ("1", 70, 2.0)]):
        rows = []
        for broker, minute, value in part:
            seq += 1
            rows.append((seq, name, {"topic": "t"}, {"kafka.cluster.id": "c", "kafka.broker.id": broker}, TICK + dt.timedelta(minutes=minute), value))
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/metric_samples.parquet")
        got = streams.metric_rollup_stream(spark, str(tmp_path), f"{tmp_path}/job")
        want = metrics.metric_rollup_job(spark, str(tmp_path))
        assert want.count() and sorted(map(str, got.collect())) == sorted(map(str, want.select(got.columns).collect()))
    ticks = [r.n for r in spark.read.parquet(f"{tmp_path}/job/ticks").groupBy("batch").agg(F.count("*").alias("n")).orderBy("batch").collect()]
    assert ticks == [15, 15, 10]


@pytest.mark.parametrize("name", ["late_sample_summary", "sample_instants"])
def test_samples_far_apart_are_not_sent_around_whole(spark, tmp_path, name):
    root = write(spark, tmp_path, [(n << 40, "m", {}, {}, TICK + dt.timedelta(minutes=n), 1.0) for n in range(50)])
    got = getattr(metrics, name)(spark, root)
    assert got.count() and got.collect()
    assert "BroadcastHashJoin" not in got._jdf.queryExecution().executedPlan().toString()


def test_samples_are_copied_only_to_ticks_that_they_count_for(spark, tmp_path):
    root = write(spark, tmp_path, [(n, "m", {}, {}, TICK + dt.timedelta(minutes=n), 1.0) for n in range(50)])
    got = metrics.sample_instants(spark, root)
    assert got.count() == 54
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[:plan.index("Generate explode")]
