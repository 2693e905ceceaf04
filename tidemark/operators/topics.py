"""Keyed topics: registry framing, decoding mixed schema versions, compaction and publishing."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.functions.avro import AvroDecodeError, _named_types, decode_body, encode, frame_header, frame_schema_id
from tidemark.functions.avro_batch import Reader, readable, shaped
from tidemark.functions.keys import partition_for
from tidemark.functions.ordered import running_max_before
from tidemark.functions import avro as _avro_module
from tidemark.functions import avro_batch as _avro_batch_module

# Ship the per-batch decoder to executors by value, so workers need no installed package.
from pyspark import cloudpickle as _cloudpickle
import sys as _sys
_cloudpickle.register_pickle_by_value(_avro_module)
_cloudpickle.register_pickle_by_value(_avro_batch_module)
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])


def load_registry(registry: DataFrame) -> dict[int, dict]:
    """schema_id -> {subject, version, schema} from the registry table, which holds metadata only."""
    rows = registry.select("schema_id", "subject", "version", "schema_json").collect()
    return {int(r["schema_id"]): {"subject": r["subject"], "version": r["version"],
                                  "schema": json.loads(r["schema_json"])} for r in rows}


def delivery_counts(topic: DataFrame) -> DataFrame:
    return topic.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("key").isNull(), 1)).alias("keyless"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


def read_partitions(topic: DataFrame, name: str, partitions) -> DataFrame:
    """Only the chosen partitions (the predicate reaches the scan)."""
    return topic.where((F.col("topic") == name) & F.col("partition").isin(list(partitions)))


def compact(topic: DataFrame, name: str) -> DataFrame:
    """Latest record (highest offset) per partition and key; keyless records dropped."""
    t = topic.where((F.col("topic") == name) & F.col("key").isNotNull())
    return (t.groupBy("partition", "key")
            .agg(F.max_by(F.struct("offset", "value", "timestamp"), F.col("offset")).alias("_r"))
            .select("partition", "key", "_r.offset", "_r.value", "_r.timestamp"))


def frame_checks(topic: DataFrame, registry: DataFrame) -> DataFrame:
    """Adds schema_id, version and the first framing reason ('short', 'bad_magic', 'unknown_schema')."""
    reg = registry.select(F.col("schema_id").alias("_sid"), F.col("subject").alias("_subject"), F.col("version"))
    t = topic.withColumn("schema_id", frame_schema_id(F.col("value"))) \
        .withColumn("_subject_of_topic", F.concat(F.col("topic"), F.lit("-value")))
    j = t.join(reg, (F.col("schema_id") == F.col("_sid")) & (F.col("_subject") == F.col("_subject_of_topic")), "left")
    reason = (F.when(F.octet_length("value") < 5, "short")
              .when(F.substring("value", 1, 1) != F.lit(b"\x00"), "bad_magic")
              .when(F.col("_sid").isNull(), "unknown_schema"))
    return j.withColumn("reason", reason).drop("_sid", "_subject", "_subject_of_topic")


@dataclass(frozen=True)
class FieldPlan:
    """How one reader field comes about from records of one writer schema."""

    source: str | None = None   # the writer's field of that name
    default: object = None      # what records without it get
    problem: str | None = None  # why no record, or no value but null, can have it
    required: bool = False      # whether null is a misfit


def _branches(schema) -> tuple[object, bool]:
    """(the type beside null, whether null is allowed)."""
    schema = schema if isinstance(schema, list) else [schema]
    some = [s for s in schema if s != "null"]
    plain = some[0] if len(some) == 1 else some
    return plain["type"] if isinstance(plain, dict) and isinstance(plain["type"], str) and len(plain) == 1 else plain, "null" in schema


# Writer types that a reader's type takes in beside its own.
PROMOTED = {"long": ("int",), "float": ("int", "long"), "double": ("int", "long", "float"), "string": ("bytes",), "bytes": ("string",)}


def resolve(writer: dict, reader: dict) -> dict[str, FieldPlan]:
    """A plan for every field of the reader's record schema: fields match by name, absent ones take the reader's default."""
    have, plans = {f["name"]: f["type"] for f in writer["fields"]}, {}
    for field in reader["fields"]:
        name, (kind, nullable) = field["name"], _branches(field["type"])
        if name in have:
            given = _branches(have[name])[0]
            fits = given == kind or given == [] or (isinstance(kind, str) and given in PROMOTED.get(kind, ()))
            plans[name] = FieldPlan(name, problem=None if fits else "unfit", required=not nullable)
        elif "default" in field:
            plans[name] = FieldPlan(default=field["default"])
        else:
            plans[name] = FieldPlan(problem="missing")
    return plans


def _records(values: pa.Array, schema: dict, names: dict) -> tuple[pa.StructArray, np.ndarray]:
    """(records, which of them can't be read) of framed values that share a writer schema."""
    if readable(schema, names):
        reader = Reader(values, 5, names)
        records = reader.read(schema, np.arange(len(values)))
        reader.finish()
        return records, reader.bad
    out, bad = [], np.zeros(len(values), bool)
    for n, value in enumerate(values.to_pylist()):
        try:
            out.append(decode_body(schema, value[5:], names))
        except (AvroDecodeError, KeyError, IndexError):
            out.append(None)
            bad[n] = True
    return pa.array(out, None if any(r is not None for r in out) else pa.struct([])), bad


def _column(records: pa.StructArray, plan: FieldPlan, kind: pa.DataType) -> tuple[pa.Array, np.ndarray]:
    """(values of one reader field, where they don't fit)."""
    have = [f.name for f in records.type]
    if plan.source is None or plan.source not in have:
        value = pa.nulls(len(records), kind) if plan.default is None else pa.repeat(pa.scalar(plan.default, kind), len(records))
        return value, np.full(len(records), plan.problem is not None)
    given = records.field(have.index(plan.source))
    null = given.is_null().to_numpy(zero_copy_only=False)
    if plan.problem:
        return pa.nulls(len(records), kind), ~null | plan.required
    return shaped(given, kind), null & plan.required


def _decode_batches(batches, schemas: dict, plans: dict, out_schema: pa.Schema):
    fields = [f for f in out_schema if f.name.startswith("_rec_")]
    names = {sid: {} for sid in schemas}
    for sid, schema in schemas.items():
        _named_types(schema, names[sid])
    for batch in batches:
        reason = np.array(batch["reason"].to_pylist(), object)
        ids = batch["schema_id"].fill_null(-1).to_numpy(zero_copy_only=False)
        todo = np.array([r is None for r in reason], bool)
        order, parts = [np.flatnonzero(~todo)], [[pa.nulls(int((~todo).sum()), f.type)] for f in fields]
        for sid in np.unique(ids[todo]).tolist():
            rows = np.flatnonzero(todo & (ids == sid))
            records, bad = _records(batch["value"].take(pa.array(rows)), schemas[sid], names[sid])
            unfit = np.full(len(rows), None, object)
            for part, f in zip(parts, fields):
                name = f.name.removeprefix("_rec_")
                value, wrong = _column(records, plans[sid][name], f.type)
                part.append(value)
                unfit[wrong & np.array([u is None for u in unfit], bool)] = f"unfit_{name}"
            reason[rows] = np.where(bad, "bad_body", unfit)
            order.append(rows)
        back = pa.array(np.argsort(np.concatenate(order), kind="stable"))
        good = pa.array([r is None for r in reason])
        done = {f.name: pc.if_else(good, pa.concat_arrays(part).take(back), pa.scalar(None, f.type)) for f, part in zip(fields, parts)}
        done["reason"] = pa.array(reason.tolist(), pa.string())
        yield pa.RecordBatch.from_arrays([done[n] if n in done else batch[n].cast(out_schema.field(n).type) for n in out_schema.names], schema=out_schema)


def _decoded(topic: DataFrame, registry: DataFrame, fields: T.StructType, plans: dict, keep: tuple[str, ...] = ()) -> DataFrame:
    schemas = {sid: r["schema"] for sid, r in load_registry(registry).items()}
    checked = frame_checks(topic, registry)
    out = T.StructType([f for f in checked.schema if f.name != "value" or "value" in keep] + [T.StructField(f"_rec_{f.name}", f.dataType) for f in fields])
    arrow = to_arrow_schema(out)
    return checked.mapInArrow(lambda batches: _decode_batches(batches, schemas, plans, arrow), out)


def decode_topic(topic: DataFrame, registry: DataFrame, fields: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Decode framed values with each record's writer schema, resolved by field name to ``fields``.

    Reader fields the writer lacks take ``defaults`` (else null).  The values make way for
    ``schema_id``, ``version``, ``reason`` (null for a valid record) and one
    ``_rec_<field>`` column per reader field.
    Whole Arrow batches are decoded field by field on the executors.
    """
    plans = {}
    for sid, entry in load_registry(registry).items():
        have = {f["name"] for f in entry["schema"].get("fields", [])}
        plans[sid] = {f.name: FieldPlan(f.name) if f.name in have else FieldPlan(default=(defaults or {}).get(f.name)) for f in fields}
    return _decoded(topic, registry, fields, plans)


SPARK_TYPES = {"string": T.StringType(), "bytes": T.BinaryType(), "boolean": T.BooleanType(), "int": T.IntegerType(), "long": T.LongType()}


def conform_records(topic: DataFrame, registry: DataFrame, name: str) -> DataFrame:
    """Records of topic ``name`` rewritten under its subject's latest registered schema.

    Adds ``reason`` to the topic's columns: null, or why a record can't be read, or can't be held by the new schema
    (``unfit_<field>``).  ``schema_id`` is the new schema's.  Records that are under it already keep their bytes.
    Fields of strings, bytes, booleans, ints and longs are rewritten, with or without null.
    """
    entries = {sid: r for sid, r in load_registry(registry).items() if r["subject"] == f"{name}-value"}
    if not entries:
        return frame_checks(topic.where(F.col("topic") == name), registry).select(*topic.columns, "schema_id", "reason")
    target = max(entries, key=lambda sid: entries[sid]["version"])
    schema = entries[target]["schema"]
    fields = T.StructType([T.StructField(f["name"], SPARK_TYPES[_branches(f["type"])[0]]) for f in schema["fields"]])
    plans = {sid: resolve(r["schema"], schema) for sid, r in entries.items()}
    done = _decoded(topic.where(F.col("topic") == name), registry, fields, plans, keep=("value",))
    new = F.concat(frame_header(target), encode(schema, F.struct(*record_columns(fields))))
    value = F.when((F.col("schema_id") == target) | F.col("reason").isNotNull(), F.col("value")).otherwise(new)
    return done.select(*[value.alias(c) if c == "value" else c for c in topic.columns], F.lit(target).alias("schema_id"), "reason")


def publish(df: DataFrame, key: Column, schema_id: int, schema: dict, value: Column, topic: str,
            partitions: int) -> DataFrame:
    """Rows as topic records: key bytes, registry-framed Avro value, topic and partition by key."""
    k = F.encode(key, "UTF-8")
    return df.select(k.alias("key"), F.concat(frame_header(schema_id), encode(schema, value)).alias("value"),
                     F.lit(topic).alias("topic"), partition_for(k, partitions).alias("partition"))


def record_columns(fields: T.StructType) -> list[Column]:
    return [F.col(f"_rec_{f.name}").alias(f.name) for f in fields.fields]


ACCOUNT_SHOWN = ("name", "email", "is_active")


def with_account(purchases: DataFrame, accounts: DataFrame, width_s: int = 3600) -> DataFrame:
    """Each purchase with its user's latest account record that isn't newer than it; both carry ``written_at``.

    The latest record is the largest by time, partition and offset, so a running maximum over accounts and purchases
    in time order finds it.  It is scanned in ranges of ``width_s`` seconds, which spreads a hot user over many tasks.
    """
    record = F.struct("written_at", F.col("partition").alias("account_partition"), F.col("offset").alias("account_offset"), *ACCOUNT_SHOWN)
    at = F.unix_micros("written_at") * 2  # accounts at even places, purchases of the same time right after them
    known = accounts.where("id is not null").select(F.concat(F.lit("="), "id").alias("_user"), at.alias("_at"), record.alias("_account"))
    bought = purchases.select(F.coalesce(F.concat(F.lit("="), "user"), F.lit("")).alias("_user"), (at + 1).alias("_at"),
                              F.struct("partition", "offset", "user", "item", "timestamp", "quantity").alias("_purchase"))
    both = known.unionByName(bought, allowMissingColumns=True)
    found = running_max_before(both, "_at", "_account", ["_user"], "_latest", width_s * 2_000_000)
    return found.where("_purchase is not null").select(
        "_purchase.*", *[F.col(f"_latest.{c}").alias(c) for c in ("account_partition", "account_offset", *ACCOUNT_SHOWN)])
