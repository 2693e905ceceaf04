"""Feature access and pool peaks over a few assignments, made up for the test, and changes to them."""

import json
from collections import defaultdict

import pytest

from tidemark.operators import history, replay
from tidemark.plans import changes

GRANT, DENY, OTHER = ({"id": "f", "grant_type": g} for g in ("allow", "deny", None))
VERSION = "id string, valid_from long, valid_to long, subjectType string, subjectId string, poolKey string, enabled boolean, features string"


def held(spark, rows):
    return spark.createDataFrame([(i, a, b, kind, who, pool, on, json.dumps(doc)) for i, a, b, kind, who, pool, on, doc in rows], VERSION)


ROWS = [
    ("1", 10, 20, "user", "ann", "P", True, [GRANT, GRANT, {"id": "F"}, "f", {"id": 1}]),
    ("1", 20, 30, "user", "ann", "P", True, OTHER),               # the same access goes on
    ("2", 25, 27, "User", "Ann ", "p", True, [DENY]),             # and is denied for a while
    ("1", 30, None, "user", "ann", "P", False, [GRANT]),
    ("3", 40, None, "user", "\u00e1nn", "P", True, [GRANT]),
    ("4", 12, None, "group", "g", "P", True, [GRANT, DENY]),
    ("5", 12, None, "group", "g", None, True, None)]


def test_access_periods(spark):
    got = {tuple(r) for r in history.access_periods(held(spark, ROWS)).collect()}
    assert got == {("User", "Ann ", "P", "f", 10, 25), ("User", "Ann ", "P", "f", 27, 30), ("User", "Ann ", "P", "f", 40, None),
                   ("user", "ann", "P", "F", 10, 20)}


def test_feature_access(spark):
    rows = [r for r in ROWS if r[1] in (10, 12, 25, 40)]
    got = {tuple(r) for r in replay.feature_access(held(spark, rows + rows)).collect()}
    assert got == {("User", "Ann ", "P", "f", False, 3), ("user", "ann", "P", "F", True, 1), ("group", "g", "P", "f", False, 1)}


@pytest.mark.parametrize("width", [4, 1000])
def test_pool_peaks(spark, width):
    """Peaks equal those counted position by position, whatever the width of a range."""
    rows = [(str(i), i * 7 % 40, i * 7 % 40 + 1 + i % 9 if i % 5 else None, "user", "u", [None, "a", "b"][i % 3], i % 4 > 0, None) for i in range(60)]
    want = {}
    for pool in (None, "a", "b"):
        counts = defaultdict(int)
        for _, start, end, _, _, p, on, _ in rows:
            for position in range(start, end or 100) if on and p == pool else ():
                counts[position] += 1
        peak = max(counts.values())
        want[pool] = peak, min(k for k, n in counts.items() if n == peak), counts[99]
    assert {r.poolKey: (r.peak, r.peak_seq, r.current) for r in history.pool_peaks(held(spark, rows), width).collect()} == want


def test_jobs_agree_over_a_whole_log(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    now = {(r.subjectType.strip().lower(), r.subjectId.strip().lower(), r.poolKey.strip().lower(), r.feature_id)
           for r in changes.feature_access_report(spark, root).where("granted").collect()}
    lasting = {(r.subjectType.strip().lower(), r.subjectId.strip().lower(), r.poolKey.strip().lower(), r.feature_id)
               for r in changes.feature_access_history(spark, root).where("to_seq is null").collect()}
    assert now and now == lasting
    usage = {r.poolKey: r.enabled for r in changes.pool_usage(spark, root).collect()}
    assert {r.poolKey: r.current for r in changes.pool_peak_usage(spark, root).collect() if r.current} == {p: n for p, n in usage.items() if n}
