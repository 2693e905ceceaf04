import json

import pytest
from pyspark.sql import functions as F

from tidemark.plans import topics


def changes(spark, seqs):
    """Change events made up for the test."""
    image = lambda n: {"id": f"a{n % 7}", "poolKey": f"p{n % 5}", "poolType": "t", "subjectId": "s", "subjectType": "user", "subscriberContextId": "c",
                       "createdAt": 1, "updatedAt": 2}
    event = lambda n: json.dumps({"after": image(n), "op": "u", "ts_ms": n, "source": {"db": "entitlement_db", "table": "assignments"}})
    return spark.createDataFrame([(n, event(n) if n % 10 else "broken") for n in seqs], "seq long, value string").withColumn("arrived_at", F.timestamp_seconds("seq"))


def test_a_stopped_run_goes_on_without_loss_or_repeat(spark, tmp_path, data_dir, monkeypatch):
    root, folder = str(tmp_path), str(tmp_path / "topic")
    spark.read.parquet(f"{data_dir}/sf0.001/registry_schemas.parquet").write.parquet(f"{root}/registry_schemas.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/assignments_snapshot.parquet").withColumn("captured_seq", F.lit(100).cast("long")).write.parquet(f"{root}/assignments_snapshot.parquet")
    changes(spark, range(90, 200)).write.parquet(f"{root}/raw_changes.parquet")

    number, steps = topics.numbered, []
    def stopping(df, group, order, name):
        steps.append(name)
        if steps.count("events") == 3:  # the third step's rows are written, but the ledger doesn't name them yet
            raise RuntimeError("stopped")
        return number(df, group, order, name)
    monkeypatch.setattr(topics, "numbered", stopping)
    with pytest.raises(RuntimeError):
        topics.cdc_publish_changes(spark, root, folder=folder, events_per_step=60)
    monkeypatch.undo()
    some = topics.published_changes(spark, folder).count()
    whole = spark.read.parquet(f"{root}/assignments_snapshot.parquet").count() + 90
    assert 0 < some < whole
    assert topics.cdc_publish_changes(spark, root, folder=folder, every=10).count() == whole

    changes(spark, range(200, 231)).write.mode("append").parquet(f"{root}/raw_changes.parquet")
    rows = topics.cdc_publish_changes(spark, root, folder=folder, every=10)
    assert rows.count() == rows.select("seq", "row_id").distinct().count() == whole + 27
    by = {}
    for r in topics.published_changes(spark, folder).orderBy("partition", "offset").collect():
        by.setdefault(r.partition, []).append((r.offset, r.seq))
    for records in by.values():
        assert [o for o, _ in records] == list(range(len(records))) and [s for _, s in records] == sorted(s for _, s in records)
    marks = [r.events for r in spark.read.parquet(f"{folder}/run-*/progress-*").collect()]
    assert sorted(marks)[-1] == (whole + 27) // 10 * 10 and len(set(marks)) == len(marks)
    assert topics.cdc_publish_changes(spark, root, folder=folder).count() == whole + 27


def test_events_are_encoded_after_they_are_sorted(spark, tmp_path, data_dir, monkeypatch):
    for table in ("registry_schemas", "assignments_snapshot"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").limit(20).write.parquet(f"{tmp_path}/{table}.parquet")
    changes(spark, range(20)).write.parquet(f"{tmp_path}/raw_changes.parquet")
    number, encoded = topics.numbered, []
    monkeypatch.setattr(topics, "numbered", lambda df, *order: encoded.append("value" in df.columns) or number(df, *order))
    assert topics.cdc_publish_changes(spark, str(tmp_path), folder=f"{tmp_path}/topic").count() == 20
    assert encoded and not any(encoded)
