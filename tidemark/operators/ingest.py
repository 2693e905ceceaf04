"""Turning produce requests, each with a schema and a list of JSON records, into typed rows.

Every record is checked against the schema that its request brings or names.  No two requests need share one, so
this runs record by record in Arrow batches on the executors; one request's records stay in one row until they are unnested.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.functions import avro, avro_json
from tidemark.operators.topics import load_registry

for _module in (avro, avro_json, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

REQUESTS_AT_ONCE = 64
PYTHON_TYPES = {"string": str, "boolean": bool, "bigint": int}


def _canonical(schema) -> str:
    return json.dumps(schema, sort_keys=True)


class Judge:
    """Judges request bodies; remembers the schemas that it has met."""

    def __init__(self, registry: dict[int, dict], columns: dict[str, type]) -> None:
        self.schemas, self.columns = registry, columns
        self.ids = {_canonical(schema): id_ for id_, schema in sorted(registry.items(), reverse=True)}
        self.parsed: dict[str, dict | None] = {}

    def schema(self, body: dict) -> tuple[int | None, dict | None]:
        """(registry id, schema) of a request; no schema if it has none that is known or can be read."""
        own = body.get("value_schema")
        if isinstance(own, str):
            if own not in self.parsed:
                try:
                    schema = avro_json.strict_json(own)
                except (ValueError, RecursionError):
                    schema = None
                self.parsed = {} if len(self.parsed) > 1000 else self.parsed
                self.parsed[own] = schema if avro_json.is_record_schema(schema) else None
            own = self.parsed[own]
        if avro_json.is_record_schema(own):
            return self.ids.get(_canonical(own)), own
        id_ = body.get("value_schema_id")
        return (id_, self.schemas[id_]) if type(id_) is int and id_ in self.schemas else (None, None)

    def record(self, schema: dict, names: dict, entry) -> dict:
        """``{reason, value}`` of one entry of a request's records."""
        try:
            value = avro_json.read_record(schema, entry.get("value") if isinstance(entry, dict) else None, names)
            row = {}
            for column, kind in self.columns.items():
                row[column] = value.get(column)
                if row[column] is not None and type(row[column]) is not kind:
                    raise avro_json.Misfit(f"no {kind.__name__} in field {column}")
                if kind is str and row[column] is not None:
                    row[column].encode()
            return {"reason": None, "value": row}
        except avro_json.Misfit as e:
            return {"reason": str(e), "value": None}
        except UnicodeEncodeError:
            return {"reason": "broken character", "value": None}

    def request(self, text: str | None) -> tuple[str, int | None, list[dict]]:
        """(status, schema id, judged records) of a request's body."""
        try:
            body = avro_json.strict_json(text or "")
        except (ValueError, RecursionError):
            body = None
        if not isinstance(body, dict) or not isinstance(body.get("records"), list):
            return "unparseable", None, []
        id_, schema = self.schema(body)
        if schema is None:
            return "unknown_schema", None, []
        names: dict = {}
        avro._named_types(schema, names)
        return "ok", id_, [self.record(schema, names, entry) for entry in body["records"]]


def judge_requests(requests: DataFrame, registry: DataFrame, fields: T.StructType) -> DataFrame:
    """``(request_id, status, schema_id, records)``: what becomes of each request, and of each of its records in order.

    ``status`` is 'ok', 'unparseable' (the body is no JSON object with records) or 'unknown_schema' (it brings no record
    schema and names none of the registry's).  A record has a ``value`` with the ``fields`` asked for, null where its schema lacks
    them, or a ``reason`` why it was rejected.
    """
    schemas = {id_: entry["schema"] for id_, entry in load_registry(registry).items()}
    columns = {f.name: PYTHON_TYPES[f.dataType.simpleString()] for f in fields}
    result = T.StructType([requests.schema["request_id"], T.StructField("status", T.StringType()), T.StructField("schema_id", T.IntegerType()),
                           T.StructField("records", T.ArrayType(T.StructType([T.StructField("reason", T.StringType()), T.StructField("value", fields)])))])
    arrow = to_arrow_schema(result)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge_ = Judge(schemas, columns)
        for batch in batches:
            for at in range(0, batch.num_rows, REQUESTS_AT_ONCE):
                part = batch.slice(at, REQUESTS_AT_ONCE)
                done = [judge_.request(text) for text in part["body"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["request_id"], *(pa.array(c, arrow.field(n + 1).type) for n, c in enumerate(zip(*done)))], schema=arrow)
    return requests.select("request_id", "body").mapInArrow(judge, result)


def accepted_records(judged: DataFrame) -> DataFrame:
    """One row per accepted record, with its position in the request."""
    rows = judged.select("request_id", "schema_id", F.posexplode("records").alias("position", "record"))
    return rows.where("record.reason is null").select("request_id", "position", "schema_id", "record.value.*")


def rejects(judged: DataFrame) -> DataFrame:
    """``(request_id, position, reason)`` of rejected records, and of whole requests with a null position."""
    records = judged.select("request_id", F.posexplode("records").alias("position", "record")).where("record.reason is not null")
    whole = judged.where("status <> 'ok'").select("request_id", F.lit(None).cast("int").alias("position"), F.col("status").alias("reason"))
    return whole.union(records.select("request_id", "position", "record.reason"))


def outcomes(judged: DataFrame) -> DataFrame:
    """How many records of each request were accepted and rejected."""
    bad = F.size(F.filter("records", lambda r: r["reason"].isNotNull()))
    return judged.select("request_id", "status", F.size("records").alias("records"), (F.size("records") - bad).alias("accepted"), bad.alias("rejected"))
