"""Change-log jobs over a small log, made up for the test, whose outcome is written out here."""

import datetime as dt
import json

import pytest

from tidemark.plans import changes
from tidemark.schemas import ASSIGNMENT_FIELDS

TIME = dt.datetime(2026, 3, 1)
POSITION = 3
FEATURES = '[{"id": "f1", "grant_type": "allow"}, {"id": "f1", "grant_type": "allow"}, {"id": "f2"}, "f3"]'


def row(id_, pool="p", **over):
    image = dict.fromkeys(ASSIGNMENT_FIELDS) | {"id": id_, "poolKey": pool, "poolType": "seat", "subjectId": "s", "subjectType": "user",
                                                "subscriberContextId": "c", "enabled": True, "createdAt": 0, "updatedAt": 0}
    return image | over


def change(seq, op, before=None, after=None, table="assignments", arrived=None):
    text = {"before": before, "after": after, "op": op, "ts_ms": seq, "source": {"db": "entitlement_db", "table": table}}
    return seq, json.dumps(text), TIME + dt.timedelta(seconds=arrived or seq)


LOG = [
    change(1, "c", after=row("a")),
    change(4, "u", row("a"), row("a", "q")),
    change(5, "u", row("a", "q"), row("a", "q", subjectId="s2")),
    change(6, "d", before=row("a", "wrong", subjectId="s2")),
    change(7, "c", after=row("b", "")),
    change(8, "d"),
    change(9, "u", row("b", ""), row("b", "")),
    change(9, "u", row("b", ""), row("b", ""), arrived=100),
    change(10, "u", row("a", "q"), row("a", "q")),
    change(11, "c", after=row("x"), table="assignment_audit"),
    (12, '{"op": ', TIME),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("changes"))
    spark.createDataFrame(LOG, "seq long, value string, arrived_at timestamp").write.parquet(f"{folder}/raw_changes.parquet")
    kinds = {"enabled": "int", "createdAt": "timestamp", "updatedAt": "timestamp"}
    held = [row("a", enabled=1), row("f", enabled=0, subjectType="Group ", features=FEATURES)]
    rows = [tuple((r | {"createdAt": TIME, "updatedAt": TIME}).values()) + (POSITION,) for r in held]
    spark.createDataFrame(rows, ", ".join(f"{f} {kinds.get(f, 'string')}" for f in ASSIGNMENT_FIELDS) + ", captured_seq long") \
        .write.parquet(f"{folder}/assignments_snapshot.parquet")
    return folder


def rows(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.collect()), key=str)


def same(df, *want):
    assert rows(df) == sorted(want, key=str)


def test_captured_rows_and_rejects(spark, root):
    assert sorted(r.seq for r in changes.filter_captured(spark, root).collect()) == [1, 4, 5, 6, 7, 8, 9, 9, 10]
    same(changes.split_valid_changes(spark, root), (12, ("unparseable",), '{"op": '))


def test_keys_and_routes(spark, root):
    keys = {1: b"p", 4: b"q", 5: b"q", 6: b"wrong", 7: b"", 8: None, 9: b"", 10: b"q"}
    route = {seq: "unknown-poolKey" if key is None else key.decode() for seq, key in keys.items()}
    same(changes.message_keys(spark, root), *keys.items())
    same(changes.routing_keys(spark, root), *route.items())
    same(changes.keyless_changes(spark, root), (8, "d", 8))
    routed = changes.route_by_key(spark, root, 2).collect()
    assert {r.seq: r.routing_key for r in routed} == route
    assert len({(r.routing_key, r.partition) for r in routed}) == len(set(route.values()))
    for partition in {r.partition for r in routed}:
        some = sorted((r.seq, r.position) for r in routed if r.partition == partition)
        assert [position for _, position in some] == list(range(len(some)))


def test_snapshot_then_changes(spark, root):
    got = changes.snapshot_then_changes(spark, root)
    same(got.select("seq", "id", "op", "has_before", "after_enabled"), (3, "a", "r", False, True), (3, "f", "r", False, False),
         (4, "a", "u", True, True), (5, "a", "u", True, True), (6, "a", "d", True, None), (7, "b", "c", False, True),
         (8, None, "d", False, None), (9, "b", "u", True, True), (10, "a", "u", True, True))
    same(changes.cdc_snapshot_events(spark, root).select("id", "seq", "op", "after_subjectType"), ("a", 3, "r", "user"), ("f", 3, "r", "Group "))
    same(changes.pool_change_counts(spark, root), ("p", "r", 2), ("q", "u", 3), ("wrong", "d", 1), ("", "c", 1), ("", "u", 1),
         ("unknown-poolKey", "d", 1))


def test_history(spark, root):
    same(changes.pool_moves(spark, root), (4, "a", "p", "q", 4))
    same(changes.changed_columns_per_update(spark, root), (4, "a", ("poolKey",)), (5, "a", ("subjectId",)), (9, "b", ()), (10, "a", ()))
    same(changes.assignment_history(spark, root), ("a", 5, 1, 3, 1, 1, 10, "u", 3), ("b", 2, 1, 1, 0, 7, 9, "u", 1))
    same(changes.change_chain_breaks(spark, root), (6, "a", 5, ("poolKey",)), (10, "a", 6, ()))


def test_deliveries_and_progress(spark, root):
    second = lambda n: TIME + dt.timedelta(seconds=n)
    same(changes.dedupe_redelivered_changes(spark, root), (9, 2, second(9), second(100), True))
    same(changes.progress_milestones(spark, root, every=4), (4, 6, 5.0), (8, 10, 9.0))
    start = int(TIME.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    same(changes.change_lag_quantiles(spark, root), (dt.datetime(1970, 1, 1), 8, start + 6 * 999, start + 10 * 999, start + 10 * 999))


def test_current_table(spark, root):
    same(changes.replay_assignments(spark, root).select("id", "poolKey", "subjectId"), ("a", "q", "s"), ("b", "", "s"), ("f", "p", "s"))
    same(changes.pool_usage(spark, root), ("q", 1, 1, 0, 1), ("", 1, 1, 0, 1), ("p", 1, 0, 1, 0))
    same(changes.approx_distinct_subjects_per_pool(spark, root), ("q", 1), ("", 1), ("p", 1))
    same(changes.feature_grant_summary(spark, root), ("p", "f1", "allow", 2, 1), ("p", "f2", None, 1, 1))
