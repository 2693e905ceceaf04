"""Streams over tables that consist of many small files."""

import os

import pytest

from tidemark.operators import envelopes
from tidemark.plans import changes, streams
from tidemark.streaming.runner import run_available

TABLES = {"consume_purchases": ["topic_records", "registry_schemas"],
          "metric_rollup_stream": ["metric_samples"],
          "replay_assignments_stream": ["raw_changes", "assignments_snapshot"],
          "stream_pool_change_counts": ["raw_changes"],
          "cdc_stream_decode": ["raw_changes"]}


@pytest.mark.parametrize("name", TABLES)
def test_small_files_share_a_batch(spark, tmp_path, data_dir, name):
    for table in TABLES[name]:
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").limit(60)
        rows.repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    assert getattr(streams, name)(spark, str(tmp_path), f"{tmp_path}/job").count() > 0
    assert [f for f in os.listdir(f"{tmp_path}/job/checkpoint/commits") if f.isdigit()] == ["0"]


def test_replay_keeps_no_log_position_in_state(spark, tmp_path, data_dir):
    """Copies of a change in a later batch change nothing, and no state store grows with the log."""
    for table in TABLES["replay_assignments_stream"]:
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").coalesce(1).write.parquet(f"{tmp_path}/{table}.parquet")
    rows = lambda df: sorted(map(str, df.collect()))
    first = rows(streams.replay_assignments_stream(spark, str(tmp_path), f"{tmp_path}/job"))
    spark.read.parquet(f"{data_dir}/sf0.001/raw_changes.parquet").coalesce(1).write.mode("append").parquet(f"{tmp_path}/raw_changes.parquet")
    again = rows(streams.replay_assignments_stream(spark, str(tmp_path), f"{tmp_path}/job"))
    assert first == again == rows(changes.replay_assignments(spark, str(tmp_path)))
    assert not os.path.exists(f"{tmp_path}/job/checkpoint/state")


def test_a_batch_used_once_is_not_stored(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/in")
    stored = []
    run_available(spark.readStream.schema("id long").parquet(f"{tmp_path}/in"), lambda df, batch: stored.append(df.is_cached or df.storageLevel.useMemory), f"{tmp_path}/checkpoint")
    assert stored == [False]


def test_seqs_of_one_batch_are_chosen_once(spark, tmp_path, data_dir, monkeypatch):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/raw_changes.parquet")
    raw.coalesce(1).write.parquet(f"{tmp_path}/raw_changes.parquet")
    choose, calls = envelopes.first_copies, []
    monkeypatch.setattr(envelopes, "first_copies", lambda df: calls.append(1) or choose(df))
    got = streams.cdc_stream_decode(spark, str(tmp_path), f"{tmp_path}/job")
    assert len(calls) == 1
    raw.limit(50).coalesce(1).write.mode("append").parquet(f"{tmp_path}/raw_changes.parquet")
    again = streams.cdc_stream_decode(spark, str(tmp_path), f"{tmp_path}/job")
    assert len(calls) == 3 and sorted(map(str, got.collect())) == sorted(map(str, again.collect()))
