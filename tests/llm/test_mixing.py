import pytest

from tidemark.llm import mixing
from tidemark.llm.mixing import mix


def by_resharing(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Share the budget by weight, stop sources at their limit, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-9 and open_:
        total, excess = sum(weight[s] for s in open_), 0.0
        for s in list(open_):
            target[s] += left * weight[s] / total
            if target[s] >= most * sizes[s]:
                excess += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.discard(s)
        left = excess
    return target


def test_budgets_are_met(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_RANGE", 30)
    rows = [(i, ("hot", "b", "ü", None, "B", "none")[0 if i % 3 else i % 6], " ".join("w" * (1 + i % 17))) for i in range(1200)]
    rows += [(5000 + i, "none", t) for i, t in enumerate([None, "", " \t"])] + [(6000, "single", "word")] + [(3, "hot", "x y")] * 3
    docs = spark.createDataFrame([r + (1,) for r in rows], "doc_id long, source string, text string, size int").repartition(7)
    got = mix(docs).collect()
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert 0 <= r.taken <= 2 * r.size
    want = by_resharing(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert taken == {s: int(t + 1e-6) for s, t in want.items()}
    assert sorted(map(str, got)) == sorted(map(str, mix(docs.repartition(3)).collect()))


def test_empty_tables(spark):
    schema = "doc_id long, source string, text string"
    assert mix(spark.createDataFrame([], schema)).count() == 0
    assert [r.taken for r in mix(spark.createDataFrame([(1, None, None)], schema)).collect()] == [0]
