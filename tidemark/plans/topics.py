"""Jobs over typed topics and the published change topic."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.avro import encode, frame_header
from tidemark.functions.keys import partition_for, routing_key
from tidemark.functions.ordered import numbered
from tidemark.operators import cdc, envelopes, ingest
from tidemark.operators import topics as TP
from tidemark.schemas import ASSIGNMENT_FIELDS, TIMESTAMP_FIELDS, image_type
from tidemark.session import run_dir
from tidemark.sources.tables import read_table
from tidemark.streaming.runner import read_batches

PURCHASE_V2 = T.StructType([T.StructField("user", T.StringType()), T.StructField("item", T.StringType()),
                            T.StructField("timestamp", T.LongType()), T.StructField("quantity", T.IntegerType())])
PURCHASE_V1 = T.StructType(PURCHASE_V2.fields[:3])
ACCOUNT = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
                        T.StructField("email", T.StringType()), T.StructField("is_active", T.BooleanType()),
                        T.StructField("signup_timestamp", T.LongType())])
CHANGE_TOPIC = "entitlement-changes"
CHANGE_SCHEMA_ID = 5


def _topic(spark, root):
    return read_table(spark, root, "topic_records")


def _registry(spark, root):
    return read_table(spark, root, "registry_schemas")


# What delivery_counts returns, stated in SQL over the topic_records table.
DELIVERY_COUNTS_SQL = """
SELECT topic, partition, count(*) AS records, count(*) FILTER (WHERE key IS NULL) AS keyless,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM topic_records GROUP BY topic, partition
"""

# What read_partitions returns for topic 'purchases' and partitions 0 and 3.
READ_PARTITIONS_SQL = """
SELECT key, value, topic, partition, "offset", "timestamp" FROM topic_records
WHERE topic = 'purchases' AND partition IN (0, 3)
"""

# What compact_accounts_topic returns: the highest-offset record per partition and key.
COMPACT_ACCOUNTS_SQL = """
SELECT partition, key, "offset", value, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY partition, key ORDER BY "offset" DESC) AS rn
  FROM topic_records WHERE topic = 'accounts' AND key IS NOT NULL) WHERE rn = 1
"""


def delivery_counts(spark: SparkSession, root: str) -> DataFrame:
    return TP.delivery_counts(_topic(spark, root))


def read_partitions(spark: SparkSession, root: str, topic: str = "purchases", partitions=(0, 3)) -> DataFrame:
    return TP.read_partitions(_topic(spark, root), topic, partitions)


def compact_accounts_topic(spark: SparkSession, root: str) -> DataFrame:
    return TP.compact(_topic(spark, root), "accounts")


def decode_rejects(spark: SparkSession, root: str) -> DataFrame:
    d = TP.decode_topic(_topic(spark, root), _registry(spark, root), T.StructType([]))
    return d.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")


def _purchases(spark, root, fields=PURCHASE_V2, defaults=None):
    t = _topic(spark, root).where(F.col("topic") == "purchases")
    return TP.decode_topic(t, _registry(spark, root), fields, defaults)


def decode_purchases(spark: SparkSession, root: str) -> DataFrame:
    d = _purchases(spark, root, PURCHASE_V2, {"quantity": 1})
    return d.where(F.col("reason").isNull()).select("partition", "offset", "schema_id", *TP.record_columns(PURCHASE_V2))


def decode_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = _topic(spark, root).where(F.col("topic") == "accounts")
    d = TP.decode_topic(t, _registry(spark, root), ACCOUNT)
    return d.where(F.col("reason").isNull()).select(
        "partition", "offset", "schema_id", F.decode("key", "UTF-8").alias("key"),
        *TP.record_columns(ACCOUNT))


def enrich_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase with the buyer's account as it stood when the purchase was recorded."""
    accounts = TP.decode_topic(_topic(spark, root).where(F.col("topic") == "accounts"), _registry(spark, root), ACCOUNT)
    shown = lambda d, fields: d.where("reason is null").select("partition", "offset", F.col("timestamp").alias("written_at"), *TP.record_columns(fields))
    return TP.with_account(shown(_purchases(spark, root, PURCHASE_V2, {"quantity": 1}), PURCHASE_V2), shown(accounts, ACCOUNT))


def schema_version_mix(spark: SparkSession, root: str) -> DataFrame:
    d = TP.decode_topic(_topic(spark, root), _registry(spark, root), T.StructType([]))
    return d.groupBy("topic", "schema_id").agg(
        F.first("version", ignorenulls=True).alias("version"), F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected")).select(
        "topic", "schema_id", "version", "records", "rejected")


def top_items(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most purchased items; a distributed top-k, then ranks on k rows."""
    counts = decode_purchases(spark, root).groupBy("item").agg(F.count(F.lit(1)).alias("purchases"))
    top = counts.orderBy(F.col("purchases").desc(), F.col("item").asc()).limit(k)
    from pyspark.sql import Window
    return top.select(F.row_number().over(Window.orderBy(F.col("purchases").desc(), F.col("item").asc())).cast("int").alias("rank"),
                      "item", "purchases")


def _json_text(c) -> F.Column:
    return F.regexp_extract(F.to_json(F.array(c)), r"^\[([\s\S]*)\]$", 1)


def audit_lines(decoded: DataFrame, topic: str = "purchases") -> DataFrame:
    key = F.coalesce(F.decode("key", "UTF-8"), F.lit("null"))
    record = F.concat(F.lit('{"user": '), _json_text(F.col("user")), F.lit(', "item": '), _json_text(F.col("item")),
                      F.lit(', "timestamp": '), F.coalesce(F.col("timestamp").cast("string"), F.lit("null")), F.lit("}"))
    line = F.concat(F.lit(f"Consumed Avro event from topic {topic}: key = "), F.format_string("%-10s", key),
                    F.lit(" value = "), record)
    return decoded.select("partition", "offset", line.alias("line"))


def format_audit_lines(spark: SparkSession, root: str) -> DataFrame:
    """One audit line per consumed purchase record, also written to a text sink."""
    d = _purchases(spark, root, PURCHASE_V1).where(F.col("reason").isNull())
    lines = audit_lines(d.select("partition", "offset", "key", *TP.record_columns(PURCHASE_V1)))
    lines.select("line").write.mode("overwrite").text(run_dir(spark, "purchase_audit") + "/lines")
    return lines


def publish_purchases(spark: SparkSession, root: str, partitions: int = 6) -> DataFrame:
    """Publish purchases keyed by user under schema 1; rejects and delivered counts are written."""
    reg = TP.load_registry(_registry(spark, root))
    purchases = read_table(spark, root, "purchases")
    ok = F.col("user").isNotNull() & F.col("item").isNotNull() & F.col("timestamp").isNotNull()
    good = purchases.where(ok)
    value = F.struct("user", "item", "timestamp")
    records = TP.publish(good, F.col("user"), 1, reg[1]["schema"], value, "purchases", partitions)
    base = run_dir(spark, "publish_purchases")
    purchases.where(~ok).write.mode("overwrite").parquet(base + "/rejects")
    records.write.mode("overwrite").partitionBy("partition").parquet(base + "/topic")
    written = spark.read.parquet(base + "/topic")
    TP.delivery_counts(written.withColumn("offset", F.lit(None).cast("long"))
                       .withColumn("timestamp", F.lit(None).cast("timestamp"))) \
        .write.mode("overwrite").parquet(base + "/delivered")
    return written.select("key", "value", "topic", "partition")


def _envelope_value(events: DataFrame) -> F.Column:
    def image(prefix):
        fields = []
        for f in ASSIGNMENT_FIELDS:
            c = F.col(f"{prefix}_{f}")
            fields.append((F.unix_millis(c) if f in TIMESTAMP_FIELDS else c).alias(f))
        return F.when(F.col(f"has_{prefix}"), F.struct(*fields))
    return F.struct(image("before").alias("before"), image("after").alias("after"),
                    F.col("op").alias("op"), F.col("ts_ms").alias("ts_ms"))


def _encoded_stage(df: DataFrame, name: str, value: F.Column) -> DataFrame:
    """Add an encoded column behind a one-element generator so stages compile separately."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def encode_changes(events: DataFrame, registry: DataFrame, partitions: int = 3, keep: Sequence[str] = ()) -> DataFrame:
    """Events as rows of the change topic, keyed and routed by pool, with the columns to ``keep``.

    The envelope is encoded field group by field group (before image, after
    image, tail) so each generated method stays small.
    """
    schema = TP.load_registry(registry)[CHANGE_SCHEMA_ID]["schema"]
    fields = {f["name"]: f["type"] for f in schema["fields"]}
    env = _envelope_value(events)
    names: dict = {}
    from tidemark.functions.avro import _named_types
    _named_types(schema, names)
    staged = events.select("seq", "id", "op", "ts_ms", "after_poolKey", "before_poolKey", env.alias("_env"), *keep)
    staged = _encoded_stage(staged, "_eb", encode(fields["before"], F.col("_env.before"), names))
    staged = _encoded_stage(staged, "_ea", encode(fields["after"], F.col("_env.after"), names))
    staged = _encoded_stage(staged, "_et", F.concat(encode(fields["op"], F.col("_env.op"), names),
                                                    encode(fields["ts_ms"], F.col("_env.ts_ms"), names)))
    rk = routing_key(F.col("after_poolKey"), F.col("before_poolKey"))
    return staged.select(
        "seq", F.col("id").alias("row_id"), "op", F.lit(CHANGE_TOPIC).alias("topic"),
        partition_for(rk, partitions).alias("partition"), rk.alias("routing_key"),
        F.encode(F.coalesce("after_poolKey", "before_poolKey"), "UTF-8").alias("key"),
        F.concat(frame_header(CHANGE_SCHEMA_ID), "_eb", "_ea", "_et").alias("value"), *keep)


LEDGER = "step int, path string, partition int, next_offset long, events long"
EVENTS_PER_STEP = 20_000_000
TOPIC_COLUMNS = ("seq", "row_id", "op", "topic", "partition", "routing_key", "key", "value")


def published_changes(spark: SparkSession, folder: str) -> DataFrame | None:
    """The change topic in ``folder``, with offsets: the files that its ledger names, or None before the first step."""
    paths = {r.path for r in read_batches(spark, folder + "/ledger/*", LEDGER).select("path").distinct().collect()}
    return spark.read.parquet(*sorted(paths)) if paths else None


def cdc_publish_changes(spark: SparkSession, root: str, partitions: int = 3, folder: str | None = None,
                        every: int = 10_000, events_per_step: int = EVENTS_PER_STEP) -> DataFrame:
    """Publish the snapshot, then all valid changes after it, keyed by pool; go on where ``folder`` stopped.

    The log is decoded once.  Its events are published in steps, in log order.  A step first writes its rows, then an entry in the
    ledger with each partition's next offset and the number of events so far.  Only files that the ledger names
    count, so a step that was cut short leaves nothing behind and is published anew.  Changes that arrive after later ones were published follow
    those.  Every run keeps its rejects, and each step a progress mark at every ``every``-th published event.
    """
    base, run = folder or run_dir(spark, "cdc_publish"), f"run-{uuid.uuid4().hex[:12]}"
    envelopes.first_copies(envelopes.classify_changes(read_table(spark, root, "raw_changes"))).write.parquet(f"{base}/{run}/decoded")
    changes, rejects = envelopes.events_and_rejects(spark.read.parquet(f"{base}/{run}/decoded"))
    rejects.write.parquet(f"{base}/{run}/rejects")
    events = cdc.snapshot_then_changes(read_table(spark, root, "assignments_snapshot"), changes)
    before = published_changes(spark, base)
    if before is not None:
        done = before.select(F.col("seq").alias("_seq"), F.col("row_id").alias("_id"))
        events = events.join(done, (F.col("seq") == F.col("_seq")) & F.col("id").eqNullSafe(F.col("_id")), "left_anti")
    low, high, count = events.agg(F.min("seq"), F.max("seq"), F.count("*")).first()
    width = max(1, -(-(high - low + 1) // -(-count // events_per_step))) if count else 1
    for start in range(low, high + 1, width) if count else ():
        _publish_step(events.where(F.col("seq").between(start, start + width - 1)), read_table(spark, root, "registry_schemas"), base, run, partitions, every)
    topic = published_changes(spark, base)
    return (encode_changes(events, read_table(spark, root, "registry_schemas")) if topic is None else topic).select(*TOPIC_COLUMNS)


def _publish_step(events: DataFrame, registry: DataFrame, base: str, run: str, partitions: int, every: int) -> None:
    spark = events.sparkSession
    ledger = read_batches(spark, base + "/ledger/*", LEDGER).collect()
    step, total = max((r.step for r in ledger), default=0) + 1, max((r.events for r in ledger), default=0)
    offsets = {p: 0 for p in range(partitions)}
    for r in sorted(ledger, key=lambda r: r.step):
        offsets[r.partition] = r.next_offset
    path = f"{base}/{run}/topic-{step}"
    first = F.element_at(F.create_map(*[F.lit(x) for item in offsets.items() for x in item]), F.col("partition"))
    # Sorting reads its input twice, so events are encoded after it.
    routed = events.withColumn("partition", partition_for(routing_key(F.col("after_poolKey"), F.col("before_poolKey")), partitions))
    rows = encode_changes(numbered(routed, "partition", ["seq", "id"], "offset"), registry, partitions, keep=["offset"])
    rows.withColumn("offset", (F.col("offset") + first).cast("long")).sortWithinPartitions("partition", "offset").write.parquet(path)
    written = spark.read.parquet(path)
    marks = numbered(written.select("topic", "seq", "row_id"), "topic", ["seq", "row_id"], "events").withColumn("events", F.col("events") + 1 + total)
    marks.where(F.col("events") % every == 0).select("events", "seq").write.parquet(f"{base}/{run}/progress-{step}")
    counts = {r.partition: r["count"] for r in written.groupBy("partition").count().collect()}
    entry = [(step, path, p, offsets[p] + counts.get(p, 0), total + sum(counts.values())) for p in offsets]
    spark.createDataFrame(entry, LEDGER).coalesce(1).write.parquet(f"{base}/ledger/{step:09d}")


def change_topic_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Decode the published change topic back into flattened events."""
    reg = read_table(spark, root, "registry_schemas")
    events = cdc.snapshot_then_changes(read_table(spark, root, "assignments_snapshot"),
                                       envelopes.decode_envelopes(read_table(spark, root, "raw_changes")))
    out = encode_changes(events, reg)
    img = image_type()
    env_fields = T.StructType([
        T.StructField("before", T.StructType([T.StructField(f.name, T.LongType() if f.name in TIMESTAMP_FIELDS else f.dataType)
                                              for f in img.fields])),
        T.StructField("after", T.StructType([T.StructField(f.name, T.LongType() if f.name in TIMESTAMP_FIELDS else f.dataType)
                                             for f in img.fields])),
        T.StructField("op", T.StringType()), T.StructField("ts_ms", T.LongType())])
    topic = out.select("seq", "key", "value", "topic", "partition", F.lit(None).cast("long").alias("offset"),
                       F.lit(None).cast("timestamp").alias("timestamp"))
    d = TP.decode_topic(topic, reg, env_fields)
    d = d.withColumn("_ok", F.when(F.col("reason").isNull(), F.lit(True))
                     .otherwise(F.raise_error(F.concat(F.lit("undecodable change record: "), F.col("reason")))))

    def flat(prefix):
        cols = []
        for f in ASSIGNMENT_FIELDS:
            c = F.col(prefix)[f]
            cols.append((F.timestamp_millis(c) if f in TIMESTAMP_FIELDS else c).alias(f"{prefix}_{f}"))
        return cols
    d = d.where("_ok").select("seq", *TP.record_columns(env_fields))
    r = d.select("seq", "op", "ts_ms", F.col("before").isNotNull().alias("has_before"),
                 F.col("after").isNotNull().alias("has_after"), *flat("before"), *flat("after"))
    return r.select("seq", F.when(F.col("has_after"), F.col("after_id")).otherwise(F.col("before_id")).alias("id"),
                    *[c for c in r.columns if c != "seq"])


def _judged_batches(spark: SparkSession, root: str) -> DataFrame:
    return ingest.judge_requests(read_table(spark, root, "json_batches"), _registry(spark, root), ACCOUNT)


def ingest_user_batches(spark: SparkSession, root: str) -> DataFrame:
    """Typed account rows from produce requests; accounts and rejects are written."""
    base = run_dir(spark, "ingest_user_batches")
    _judged_batches(spark, root).write.parquet(base + "/judged")
    judged = spark.read.parquet(base + "/judged")
    ingest.rejects(judged).write.parquet(base + "/rejects")
    ingest.accepted_records(judged).write.parquet(base + "/accounts")
    return spark.read.parquet(base + "/accounts")


def user_batch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What became of every produce request and its records."""
    return ingest.outcomes(_judged_batches(spark, root))


def migrate_topics_job(spark: SparkSession, root: str) -> DataFrame:
    """Every topic under its subject's latest schema; the migrated topics and a quarantine with reasons are written."""
    topic, registry, base = _topic(spark, root), _registry(spark, root), run_dir(spark, "migrate_topics")
    for row in topic.select("topic").distinct().collect():
        done = TP.conform_records(topic, registry, row.topic)
        done.write.mode("append").parquet(base + "/judged")
    judged = spark.read.parquet(base + "/judged")
    judged.where("reason is not null").select("topic", "partition", "offset", "key", "value", "timestamp", "reason").write.parquet(base + "/quarantine")
    judged.where("reason is null").select("topic", "partition", "offset", "key", "value", "schema_id", "timestamp").write.parquet(base + "/topics")
    return spark.read.parquet(base + "/topics")
