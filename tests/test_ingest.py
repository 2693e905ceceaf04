import json

from tidemark.operators import ingest
from tidemark.plans.topics import ACCOUNT

# Schemas and requests in this file are made up for the test.
FIRST = {"type": "record", "name": "User", "fields": [
    {"name": "id", "type": "string"}, {"name": "name", "type": "string"}, {"name": "email", "type": ["null", "string"], "default": None},
    {"name": "is_active", "type": "boolean", "default": True}, {"name": "signup_timestamp", "type": ["null", "long"], "default": None}]}
SECOND = {"type": "record", "name": "User", "fields": [{"name": "id", "type": "string"}, {"name": "email", "type": "string"}]}
OWN = {"type": "record", "name": "Tagged", "namespace": "x", "fields": [
    {"name": "id", "type": "string"}, {"name": "kind", "type": {"type": "enum", "name": "Kind", "symbols": ["a", "b"]}, "default": "b"},
    {"name": "other", "type": ["null", "Kind", {"type": "array", "items": "int"}], "default": None}]}


def request(schema, *values, **more):
    return json.dumps({"value_schema": json.dumps(schema), "records": [{"value": v} for v in values]} | more)


def test_judges_every_record_by_its_requests_schema(spark):
    bodies = [
        request(FIRST, {"id": "u1", "name": "A"}, {"id": "u2", "name": "B", "email": {"string": "b@x"}, "is_active": False, "signup_timestamp": {"long": 5}},
                {"id": "u3"}, {"id": "u4", "name": "D", "email": "d@x"}, {"id": 5, "name": "E"}, None, {"id": "u7", "name": "G", "signup_timestamp": {"long": 1.0}},
                {"id": "u8", "name": "H", "signup_timestamp": {"long": 2**63}}, {"id": "u9", "name": "I", "is_active": None, "extra": 1}),
        json.dumps({"value_schema_id": 3, "records": [{"value": {"id": "v", "email": "v@x"}}, {"value": {"id": "w", "email": None}}, {}, 7]}),
        request(OWN, {"id": "t"}, {"id": "t", "kind": "c"}, {"id": "t", "other": {"x.Kind": "a"}}, {"id": "t", "other": {"array": [1, 2]}}, {"id": "\ud800"}),
        request(SECOND), request(SECOND, {"id": "a", "email": "b"})[:-1], request(SECOND) + " tail", "[]", '{"records": {}}', '{"records": [], "value_schema": "string"}',
        '{"records": [1], "value_schema_id": 9}', '{"records": [NaN], "value_schema_id": 3}', "", None]
    batches = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    registry = spark.createDataFrame([(2, "accounts-value", 1, json.dumps(FIRST)), (3, "accounts-value", 2, json.dumps(SECOND, indent=1))],
                                     "schema_id int, subject string, version int, schema_json string")
    judged = ingest.judge_requests(batches, registry, ACCOUNT)
    got = [tuple(r) for r in ingest.outcomes(judged).orderBy("request_id").collect()]
    assert got[:4] == [(0, "ok", 9, 2, 7), (1, "ok", 4, 1, 3), (2, "ok", 5, 3, 2), (3, "ok", 0, 0, 0)]
    assert [g[1] for g in got[4:]] == ["unparseable"] * 4 + ["unknown_schema"] * 2 + ["unparseable"] * 3 and all(g[2:] == (0, 0, 0) for g in got[4:])
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in ingest.accepted_records(judged).collect()}
    assert rows == {(0, 0): (2, "u1", "A", None, True, None), (0, 1): (2, "u2", "B", "b@x", False, 5), (1, 0): (3, "v", None, "v@x", None, None),
                    **{(2, n): (None, "t", None, None, None, None) for n in (0, 2, 3)}}
    why = {tuple(r)[:2]: r.reason for r in ingest.rejects(judged).collect()}
    assert why[0, 2] == "missing field name" and why[0, 3] == "wrong type in field email" and why[0, 5] == why[1, 2] == "null value" and why[4, None] == "unparseable"
    assert len(why) == 12 + 9


def test_no_requests(spark):
    registry = spark.createDataFrame([], "schema_id int, subject string, version int, schema_json string")
    judged = ingest.judge_requests(spark.createDataFrame([], "request_id long, body string"), registry, ACCOUNT)
    assert ingest.outcomes(judged).count() == ingest.accepted_records(judged).count() == ingest.rejects(judged).count() == 0
