import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm.jaccard import jaccard_groups


def shingles(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        low = low.replace(c, " ")
    w = [x for x in low.split(" ") if x]
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute(rows):
    sets = {d: shingles(t) for d, t in rows}
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {d: (len(s), find(d)) for d, s in sets.items()}


def corpus(seed=1):
    """Made-up word sequences: chains of edits, shared passages, copies and odd texts."""
    r = random.Random(seed)
    word = lambda: "w" + str(r.randrange(3000))
    passage = [word() for _ in range(40)]
    texts = [None, "", " \t\n", "One", "one", "a b c d", "A  b\tc d", "a b c d e", "a b c d e f", "é à É", "é à é", " ", "x" * 3_000_000]
    for _ in range(25):
        base = [word() for _ in range(r.choice([6, 30, 90, 250]))]
        for _ in range(r.randrange(1, 12)):
            texts.append(" ".join(base))
            base = list(base)
            for _ in range(max(1, len(base) // r.choice([20, 40, 80]))):
                base[r.randrange(len(base))] = word()
    texts += [" ".join([word() for _ in range(r.randrange(5, 120))] + passage) for _ in range(60)]
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("bin_shingles", [2_000_000, 700])
def test_groups_equal_brute_force(spark, bin_shingles):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("print", F.lit("x")).repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(docs, bin_shingles=bin_shingles).collect()}
    assert got == brute(rows)


def test_empty_table(spark):
    assert jaccard_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_and_missing_ids(spark):
    a, b = " ".join(f"a{i}" for i in range(40)), " ".join(f"b{i}" for i in range(40))
    rows = [(1, a), (1, b), (1, b), (2, a + " more"), (3, b + " more"), (None, a + " else"), (None, "alone"), (4, "c d")]
    got = jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, 36, 1), (1, 36, 1), (1, 36, 1), (2, 37, 1), (3, 37, 1), (None, 37, 1), (None, 1, None), (4, 1, 4)], key=str)
