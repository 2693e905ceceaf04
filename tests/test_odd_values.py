"""Values at the edge of what decoders and checks accept; all rows are made up for the tests."""

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidemark.functions.avro import AvroDecodeError, _read_long, frame_schema_id
from tidemark.functions.jsondoc import is_json, mentions
from tidemark.operators.envelopes import (decode_envelopes, normalize_flags_report, normalize_timestamps_report,
                                          split_valid_changes)
from tidemark.schemas import REQUIRED_FIELDS

T0 = datetime(2026, 3, 2)


def change(**fields):
    row = {f: "x" for f in REQUIRED_FIELDS} | {"createdAt": 1000, "updatedAt": "2026-03-02T00:00:00Z", "enabled": 1} | fields
    return json.dumps({"before": None, "after": row, "op": "c", "ts_ms": 1, "source": {"db": "entitlement_db", "table": "assignments"}})


def log(spark, rows):
    return spark.createDataFrame([(s, v, T0 + timedelta(seconds=a)) for s, v, a in rows], "seq long, value string, arrived_at timestamp")


def test_one_copy_of_a_seq_counts_everywhere(spark):
    good, bad = change(id="a"), change(id="b", createdAt="never")
    raw = log(spark, [(1, good, 0), (1, bad, 1), (2, bad, 0), (2, good, 1), (3, good, 5), (3, bad, 5), (4, good, 0), (4, good, 9)])
    valid, rejected = {r.seq for r in decode_envelopes(raw).collect()}, {r.seq for r in split_valid_changes(raw).collect()}
    assert valid | rejected == {1, 2, 3, 4} and not valid & rejected
    assert {1, 4} <= valid and 2 in rejected
    assert normalize_flags_report(raw).count() == 4 and normalize_timestamps_report(raw).count() == 8


def test_numbers_of_any_size(spark):
    raw = log(spark, [(1, change(enabled=1e30), 0), (2, change(enabled=4294967296), 0), (3, change(createdAt=1e25), 0), (4, change(createdAt=1e40), 0)])
    assert {r.seq for r in decode_envelopes(raw).collect()} == {1, 2}
    assert {r.seq: r.reasons for r in split_valid_changes(raw).collect()} == {3: ["bad_timestamp"], 4: ["bad_timestamp"]}
    assert {r.seq: r.enabled for r in normalize_flags_report(raw).collect()}[2] is False


def test_whole_json_documents_only(spark):
    texts = {"[1]": True, ' {"a": 1} ': True, "null": True, '"x"': True, "[1] x": False, "[1]]": False, "": False,
             '{"a":1} {"b":2}': False, '{"a":1},"x":2': False, "1,2": False, "1],[2": False}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json(F.col("t")).alias("ok")).collect()
    assert {r.t: r.ok for r in got} == texts


def test_backslashes_are_no_wildcards(spark):
    rows = [(json.dumps(["a\\b"]), "a\\b", True), (json.dumps(["ab"]), "a\\b", False), (json.dumps(["a\\xb"]), "a\\_b", True), (json.dumps(["feature"]), "f%e", True)]
    got = spark.createDataFrame(rows, "d string, p string, want boolean").select(mentions(F.col("d"), F.col("p")).alias("got"), "want").collect()
    assert all(r.got == r.want for r in got)


def test_framing_of_any_bytes(spark):
    rows = [(bytes([0, 255, 255, 255, 255]), -1), (bytes([0, 0, 0, 0, 4, 9]), 4), (b"\1\0\0\0\4", None), (b"\0\0", None)]
    got = spark.createDataFrame(rows, "v binary, want int").select(frame_schema_id(F.col("v")).alias("got"), "want").collect()
    assert all(r.got == r.want for r in got)
    for data in (b"\xff" * 9 + b"\x7f", b"\xff" * 12, b"\xff"):
        try:
            _read_long(data, 0)
            raise AssertionError("an overlong number was read")
        except AvroDecodeError:
            pass
