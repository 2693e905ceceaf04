"""Streaming jobs over the change log, the purchases topic and metric samples.

Each job reads its table as a file stream with an explicit schema, writes every micro-batch under its batch id and checkpoints.  Called
again with the same ``folder``, a job goes on where it stopped, and neither loses
nor repeats output; without one it starts in a new folder.  The returned
DataFrame reads the written result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.ordered import running_max_before
from tidemark.operators import cdc, envelopes, metrics, replay
from tidemark.operators import topics as TP
from tidemark.plans.topics import PURCHASE_V1, audit_lines
from tidemark.schemas import ASSIGNMENT_FIELDS, EVENT_COLUMNS, RAW_CHANGES_SCHEMA, TIMESTAMP_FIELDS, TOPIC_SCHEMA
from tidemark.session import ensure_utc, run_dir
from tidemark.sources.tables import read_table, table_path
from tidemark.streaming.runner import batch_path, read_batches, run_available


def _stream(spark: SparkSession, root: str, name: str, schema, batch_bytes: int = 512 << 20) -> DataFrame:
    """A table as a stream of its files.  A pattern, unlike a plain path, may name a single file or a folder.

    A batch takes files up to ``batch_bytes``, so that many small files don't each pay for a batch of their own.
    """
    ensure_utc(spark)
    path = table_path(root, name)
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(f"{path[:-1]}[{path[-1]}]")


def _publish(table: DataFrame, base: str, version: int) -> None:
    """Write a version of a table, and only then the marker that makes it count."""
    table.write.mode("overwrite").parquet(f"{base}/v={version:012d}")
    table.sparkSession.range(version, version + 1).write.mode("overwrite").parquet(f"{base}-published/{version:012d}")


def _published(spark: SparkSession, base: str, most: int | None = None) -> DataFrame:
    """The newest version of a table, up to version ``most``."""
    marks = spark.read.parquet(f"{base}-published/*")
    newest = marks.where(F.col("id") <= most) if most is not None else marks
    return spark.read.parquet(f"{base}/v={newest.agg(F.max('id')).first()[0]:012d}")


def _raw_stream(spark: SparkSession, root: str) -> DataFrame:
    return _stream(spark, root, "raw_changes", RAW_CHANGES_SCHEMA)


def cdc_stream_decode(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stream the change log into a typed change table and a rejects table.

    Each batch adds the first copy of each of its seqs.  The tables take the first of all batches' copies, so neither
    batch boundaries nor stops matter, and no state has to remember the seqs seen.
    """
    base = folder or run_dir(spark, "cdc_stream_decode")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        envelopes.first_copies(envelopes.classify_changes(df)).write.mode("overwrite").parquet(batch_path(base + "/copies", batch_id))

    run_available(_raw_stream(spark, root), on_batch, base + "/checkpoint")
    copies = spark.read.parquet(base + "/copies")
    # Each batch holds a seq once, so only seqs of several batches are left to choose from.
    repeated = copies.groupBy("seq").agg(F.count("*").alias("n")).where("n > 1").select("seq").persist()
    if repeated.count():
        chosen = envelopes.first_copies(copies.drop("batch").join(repeated, "seq", "left_semi"))
        once = copies.join(repeated, "seq", "left_anti").drop("batch").unionByName(chosen)
    else:
        once = copies.drop("batch")
    events, rejects = envelopes.events_and_rejects(once)
    version = copies.agg(F.max("batch")).first()[0] or 0
    _publish(rejects, base + "/rejects", version)
    _publish(events, base + "/events", version)
    repeated.unpersist()
    return _published(spark, base + "/events")


COUNTED = "seq long, arrived_at timestamp, copy long, valid boolean, routing_key string, op string"


def stream_pool_change_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Running counts per routing key and op: each batch adds what it changes, and the changes are summed on read.

    A copy that arrived before the one counted so far takes its place.  Earlier copies of a batch's seqs are looked up
    in its range of the log only, as old seqs come back rarely.
    """
    base = folder or run_dir(spark, "stream_pool_counts")

    def counts(copies: DataFrame, sign: int) -> DataFrame:
        return copies.where("valid").groupBy("routing_key", "op").agg((sign * F.count("*")).alias("events"))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        c = envelopes.classify_changes(df)
        new = envelopes.first_copies(cdc.with_routing_key(c).select("seq", "arrived_at", "copy", envelopes.is_valid(c).alias("valid"), "routing_key", "op"))
        new.write.mode("overwrite").parquet(batch_path(base + "/copies", batch_id))
        new = spark.read.schema(COUNTED).parquet(batch_path(base + "/copies", batch_id))
        low, high = new.agg(F.min("seq"), F.max("seq")).first()
        old = spark.read.schema(COUNTED + ", batch long").parquet(base + "/copies").where((F.col("batch") < batch_id) & F.col("seq").between(low, high))
        old = envelopes.first_copies(old.drop("batch").join(new.select("seq"), "seq", "left_semi"))
        change = counts(old, -1).union(counts(envelopes.first_copies(new.union(old)), 1))
        change.groupBy("routing_key", "op").agg(F.sum("events").alias("events")).write.mode("overwrite").parquet(batch_path(base + "/counts", batch_id))

    run_available(_raw_stream(spark, root), on_batch, base + "/checkpoint")
    return (spark.read.parquet(base + "/counts").groupBy("routing_key", "op")
            .agg(F.sum("events").cast("long").alias("events")).where(F.col("events") > 0))


ROWS_PER_BUCKET, FEWEST_BUCKETS = 1_000_000, 16
STATE = "id string, last_seq long, deleted boolean, " + ", ".join(
    f"{f} {'boolean' if f == 'enabled' else 'timestamp' if f in TIMESTAMP_FIELDS else 'string'}" for f in ASSIGNMENT_FIELDS if f != "id")


def _bucketed(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int"))


def _buckets(spark: SparkSession, base: str, manifest: list[Row]) -> DataFrame:
    """The rows of the buckets that a manifest lists, each from the version that wrote it last."""
    paths = [f"{base}/rows/v={m.version:012d}/bucket={m.bucket}" for m in manifest]
    return spark.read.schema(STATE).parquet(*paths) if paths else spark.createDataFrame([], STATE)


def _publish_buckets(rows: DataFrame, base: str, version: int, manifest: list[Row]) -> None:
    """Write buckets as a new version, then the manifest that joins them with the untouched ones."""
    folder = f"{base}/rows/v={version:012d}"
    rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)
    spark = rows.sparkSession
    written = [r.bucket for r in spark.read.schema(STATE + ", bucket int").parquet(folder).select("bucket").distinct().collect()]
    kept = [(m.bucket, m.version) for m in manifest if m.bucket not in set(written)]
    listed = spark.createDataFrame(kept + [(b, version) for b in written], "bucket int, version long")
    _publish(listed.coalesce(1), f"{base}/manifest", version)


def maintained_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version of the table that ``replay_assignments_stream`` keeps in ``folder``."""
    state = _buckets(spark, f"{folder}/state", _published(spark, f"{folder}/state/manifest").collect())
    return replay.live_rows(state).select(*ASSIGNMENT_FIELDS)


def replay_assignments_stream(spark: SparkSession, root: str, folder: str | None = None, buckets: int | None = None) -> DataFrame:
    """Keep the table current: snapshot state first, then one new state version per batch.

    The state keeps the last seq and delete markers per id, so late, repeated
    and reordered changes cannot resurrect or roll back a row.  It lies in hash buckets of ids: a batch
    rewrites the buckets it changes, and a manifest, written last, names the version of each.  A restart
    must see the same snapshot, whose size sets the number of buckets unless it is given.  Of a seq's copies in
    several batches the first batch's counts; each batch lists its seqs for that, and reads the others' lists in its range of the log.
    """
    base = folder or run_dir(spark, "replay_stream")
    snapshot = read_table(spark, root, "assignments_snapshot")
    position = cdc.snapshot_position(snapshot)
    buckets = buckets or max(FEWEST_BUCKETS, snapshot.count() // ROWS_PER_BUCKET)
    if read_batches(spark, f"{base}/state/manifest-published/{0:012d}", "id long").isEmpty():
        _publish_buckets(_bucketed(replay.snapshot_state(snapshot), buckets), f"{base}/state", 0, [])

    def on_batch(df: DataFrame, batch_id: int) -> None:
        c = envelopes.classify_changes(df.where(F.col("seq") > F.lit(position)))
        new = envelopes.first_copies(c.select("seq", "arrived_at", "copy", envelopes.is_valid(c).alias("valid"), *EVENT_COLUMNS[1:])).persist()
        new.select("seq").write.mode("overwrite").parquet(batch_path(base + "/seqs", batch_id))
        low, high = spark.read.schema("seq long").parquet(batch_path(base + "/seqs", batch_id)).agg(F.min("seq"), F.max("seq")).first()
        seen = spark.read.schema("seq long, batch long").parquet(base + "/seqs").where((F.col("batch") < batch_id) & F.col("seq").between(low, high))
        events = new.where("valid").join(seen.select("seq"), "seq", "left_anti") if batch_id else new.where("valid")
        changes = _bucketed(replay.change_state(events), buckets)
        touched = {r.bucket for r in changes.select("bucket").distinct().collect()}
        # A batch that runs again starts from the version before it, whatever it published the first time.
        manifest = spark.read.parquet(f"{base}/state/manifest/v={batch_id:012d}").collect()
        current = _buckets(spark, f"{base}/state", [m for m in manifest if m.bucket in touched])
        _publish_buckets(_bucketed(replay.merge_state(current, changes), buckets), f"{base}/state", batch_id + 1, manifest)
        new.unpersist()

    run_available(_raw_stream(spark, root), on_batch, base + "/checkpoint")
    return maintained_assignments(spark, base)


def consume_purchases(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Consume the purchases topic from the earliest offset; rows, rejects and audit lines per batch."""
    base = folder or run_dir(spark, "consume_purchases")
    registry = read_table(spark, root, "registry_schemas")
    stream = (_stream(spark, root, "topic_records", TOPIC_SCHEMA).where(F.col("topic") == "purchases")
              .dropDuplicates(["partition", "offset"]))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        d = TP.decode_topic(df, registry, PURCHASE_V1).persist()
        good = d.where(F.col("reason").isNull()).select(
            "partition", "offset", F.decode("key", "UTF-8").alias("key"), *TP.record_columns(PURCHASE_V1))
        good.write.mode("overwrite").parquet(batch_path(base + "/records", batch_id))
        d.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason") \
            .write.mode("overwrite").parquet(batch_path(base + "/rejects", batch_id))
        audit_lines(d.where(F.col("reason").isNull()).select(
            "partition", "offset", "key", *TP.record_columns(PURCHASE_V1))).select("line") \
            .write.mode("overwrite").text(batch_path(base + "/audit", batch_id))
        d.unpersist()

    run_available(stream, on_batch, base + "/checkpoint")
    return spark.read.parquet(base + "/records").select("partition", "offset", "key", "user", "item", "timestamp")


SAMPLES = "seq long, metric string, labels map<string,string>, resource map<string,string>, ts timestamp, value double"


def _samples_stream(spark: SparkSession, root: str, tolerance: str = "10 minutes") -> DataFrame:
    return _stream(spark, root, "metric_samples", SAMPLES).withWatermark("ts", tolerance).dropDuplicatesWithinWatermark(["seq"])


def stream_late_samples(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Admit samples within a 10-minute event-time allowance of the newest one before them.

    The watermark drops what is late against earlier batches; a running maximum does so within a batch.
    """
    base = folder or run_dir(spark, "stream_late_samples")
    allowance = F.expr(f"INTERVAL {metrics.LATE_TOLERANCE_S} SECONDS")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        seen = running_max_before(df, "seq", "ts", name="_newest")
        in_time = seen.where(F.col("_newest").isNull() | (F.col("ts") >= F.col("_newest") - allowance))
        in_time.select(df.columns).write.mode("overwrite").parquet(batch_path(base + "/admitted", batch_id))
        df.unpersist()

    run_available(_samples_stream(spark, root), on_batch, base + "/checkpoint")
    return spark.read.parquet(base + "/admitted").drop("batch")


SERIES = "series struct<metric: string, entries: array<struct<key: string, value: string>>>"
KEPT = f"{SERIES}, seq long, ts timestamp, value double, labels map<string,string>, status string"
HOUR_US = 3_600_000_000


def metric_rollup_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Recording rules over samples as they arrive, equal to evaluating all samples at once.

    A batch adds its samples to those kept by hour, and evaluates only the ticks whose window one of them falls in, from
    the hours around them.  What it must know of the past is each series' newest sample.  Files must arrive in order of ``seq``.
    """
    base = folder or run_dir(spark, "metric_rollup_stream")
    newest_type = f"{SERIES}, newest timestamp"

    def on_batch(df: DataFrame, batch_id: int) -> None:
        newest = read_batches(spark, f"{base}/newest/v={batch_id:012d}", newest_type)
        judged = metrics.classify_late_samples(df, newest=newest).persist()
        latest = metrics.newest_samples(judged).unionByName(newest).groupBy("series").agg(F.max("newest").alias("newest"))
        latest.write.mode("overwrite").parquet(f"{base}/newest/v={batch_id + 1:012d}")
        # A batch that runs again replaces its own part of each hour.
        kept = judged.where("status <> 'too_old'").select("series", "seq", "ts", "value", "labels", "status")
        (kept.withColumn("hour", F.floor(F.unix_micros("ts") / HOUR_US)).withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(f"{base}/kept"))
        ticks = kept.select(F.explode(metrics.ticks_of(F.col("ts"))).alias("_tick_us")).distinct().persist()
        around = F.explode(F.array(*[F.floor((F.col("_tick_us") - back) / HOUR_US) for back in (metrics.LOOKBACK_S * 1_000_000, 0)]))
        hours = sorted(r[0] for r in ticks.select(around.alias("hour")).distinct().collect())
        samples = (spark.read.schema(KEPT).parquet(f"{base}/kept/hour={{{','.join(map(str, hours))}}}/batch=*")
                   if hours else spark.createDataFrame([], KEPT))
        rules = metrics.evaluate_rules(metrics.instants(metrics.kept_samples(samples), ticks))
        rules.write.mode("overwrite").parquet(batch_path(f"{base}/rollups", batch_id))
        ticks.select(F.timestamp_micros("_tick_us").alias("eval_ts")).write.mode("overwrite").parquet(batch_path(f"{base}/ticks", batch_id))
        ticks.unpersist()
        judged.unpersist()

    run_available(_stream(spark, root, "metric_samples", SAMPLES), on_batch, base + "/checkpoint")
    # Each tick counts as the last batch that touched it left it.
    last = spark.read.parquet(f"{base}/ticks").groupBy("eval_ts").agg(F.max("batch").alias("batch"))
    return spark.read.parquet(f"{base}/rollups").join(last, ["eval_ts", "batch"]).select(
        "rule", "eval_ts", "kafka_cluster_id", "kafka_broker_id", "topic", "value")
