"""Change envelope decoding: flags, instants, rejects and first-arrival dedupe on built rows."""

import datetime as dt
import json

from tidemark.operators import envelopes

SRC = {"db": "entitlement_db", "table": "assignments"}


def image(**over):
    base = {"id": "a-1", "poolKey": "p", "poolType": "seat", "subjectId": "s", "subjectType": "user",
            "subscriberContextId": "c", "features": None, "subscriptionIdentifier": None,
            "assignmentType": None, "enabled": True, "createdAt": 1704067200123, "updatedAt": 1704067200123,
            "createdBy": None, "updatedBy": None, "utsMigrationId": None}
    base.update(over)
    return base


def raw_rows(spark, envs):
    t0 = dt.datetime(2026, 3, 2)
    rows = []
    for i, e in enumerate(envs):
        text = e if isinstance(e, str) else json.dumps(e)
        rows.append((i + 1, text, t0 + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, "seq bigint, value string, arrived_at timestamp")


def test_flags_follow_connector_rule(spark):
    cases = [(False, False), (0, False), (0.5, False), (4294967296, False), (True, True), (1, True),
             (2, True), (-1, True), (None, True), ("false", True), ("0", True)]
    envs = [{"before": None, "after": image(enabled=v), "op": "c", "ts_ms": 1, "source": SRC} for v, _ in cases]
    got = {r["seq"]: r["after_enabled"] for r in envelopes.decode_envelopes(raw_rows(spark, envs)).collect()}
    assert [got[i + 1] for i in range(len(cases))] == [want for _, want in cases]


def test_absent_flag_is_true(spark):
    img = image()
    del img["enabled"]
    envs = [{"before": None, "after": img, "op": "c", "ts_ms": 1, "source": SRC}]
    assert envelopes.decode_envelopes(raw_rows(spark, envs)).first()["after_enabled"] is True


def test_instants_and_bad_timestamps(spark):
    good = [(1704067200123, dt.datetime(2024, 1, 1, 0, 0, 0, 123000)),
            ("2024-01-01T00:00:00.123999Z", dt.datetime(2024, 1, 1, 0, 0, 0, 123000)),
            ("1969-12-31T23:59:59.9995Z", dt.datetime(1969, 12, 31, 23, 59, 59, 999000)),
            ("2024-01-01T02:00:00+02:00", dt.datetime(2024, 1, 1))]
    bad = ["2024-01-01", "1704067200123", None]
    envs = [{"before": None, "after": image(createdAt=v), "op": "c", "ts_ms": 1, "source": SRC} for v, _ in good]
    envs += [{"before": None, "after": image(createdAt=v), "op": "c", "ts_ms": 1, "source": SRC} for v in bad]
    raw = raw_rows(spark, envs)
    got = {r["seq"]: r["after_createdAt"] for r in envelopes.decode_envelopes(raw).collect()}
    assert [got[i + 1] for i in range(len(good))] == [want for _, want in good]
    rejects = {r["seq"]: r["reasons"] for r in envelopes.split_valid_changes(raw).collect()}
    assert {len(good) + i + 1 for i in range(len(bad))} == set(rejects)
    assert all(v == ["bad_timestamp"] for v in rejects.values())


def test_reject_reasons_and_other_tables(spark):
    envs = [
        '{"before": {"id": "x"',                                     # truncated text
        {"before": None, "after": image(poolKey=None), "source": SRC},   # no op, missing key column
        {"before": None, "after": image(), "op": "c", "source": {"db": "entitlement_db", "table": "assignment_audit"}},
        {"before": None, "after": image(poolKey=""), "op": "c", "ts_ms": None, "source": SRC},
    ]
    raw = raw_rows(spark, envs)
    rejects = {r["seq"]: r["reasons"] for r in envelopes.split_valid_changes(raw).collect()}
    assert rejects == {1: ["unparseable"], 2: ["missing_op", "missing_required"]}
    valid = envelopes.decode_envelopes(raw).collect()
    assert [(r["seq"], r["after_poolKey"], r["ts_ms"]) for r in valid] == [(4, "", None)]


def test_repeated_seq_counts_once_with_first_arrival(spark):
    env = json.dumps({"before": None, "after": image(), "op": "c", "ts_ms": 5, "source": SRC})
    rows = [(7, env, dt.datetime(2026, 3, 2, 1)), (7, env, dt.datetime(2026, 3, 2, 0))]
    raw = spark.createDataFrame(rows, "seq bigint, value string, arrived_at timestamp")
    out = envelopes.decode_envelopes(raw, with_arrival=True).collect()
    assert len(out) == 1 and out[0]["first_arrival"] == dt.datetime(2026, 3, 2, 0)
