import hashlib
import random

from tidemark.llm.exact import CuckooIndex, exact_groups, update_digests


def test_index_agrees_with_a_dict():
    r, index, want = random.Random(3), CuckooIndex(2), {}
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for _ in range(20_000):
        k = r.choice(keys)
        if r.random() < 0.6:
            want[k] = r.random()
            index.put(k, want[k])
        else:
            assert index.delete(k) == (want.pop(k, None) is not None)
    assert dict(index.items()) == want and index.size == len(want)
    assert all(index.get(k) == want.get(k) for k in keys)


def test_groups_equal_brute_force(spark):
    texts = [None, "", " \t", "a b", "ab", "a\nb ", "é", "é ", "AB", "x" * 200_000]
    rows = [(i * 31 % 997, texts[i % 10]) for i in range(300)] + [(None, "ab"), (None, "alone"), (31, "")]
    got = exact_groups(spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, n int").repartition(6)).collect()
    norm = lambda t: "".join(c for c in t or "" if c not in " \t\n\v\f\r")
    groups = {}
    for d, t in rows:
        groups.setdefault(norm(t), []).append((-len(t or ""), d is None, d))
    want = []
    for d, t in rows:
        g = groups[norm(t)]
        keep = min(g)[2]
        want.append((d, keep, len(g), d == keep, hashlib.sha256(norm(t).encode()).hexdigest()))
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in got)


def test_digests_can_be_deleted(spark):
    d = lambda i: hashlib.sha256(bytes([i])).digest()
    stored = spark.createDataFrame([(d(1), 2), (d(2), 1)], "digest binary, n long")
    changes = spark.createDataFrame([(d(1), -1), (d(2), -1), (d(3), 1), (d(3), 1)], "digest binary, n long")
    assert {(bytes(r.digest), r.n) for r in update_digests(stored, changes).collect()} == {(d(1), 1), (d(3), 2)}


def test_empty_table(spark):
    assert exact_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_deleting_absent_digests_leaves_nothing(spark):
    frame = lambda rows: spark.createDataFrame([(bytearray([d]) * 32, n) for d, n in rows], "digest binary, n long")
    once = update_digests(frame([(1, 1)]), frame([(1, -1), (1, -1), (2, -1)]))
    assert once.count() == 0
    assert [r.n for r in update_digests(once, frame([(1, 1)])).collect()] == [1]
