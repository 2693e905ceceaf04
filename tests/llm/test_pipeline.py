from collections import Counter

import corpus_pipeline


def test_repeated_rows_and_missing_ids(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(7, text("a"), "x")] * 3 + [(7, text("a") + " end", "x"), (None, text("a"), "x"), (None, text("b"), "x"), (None, text("b"), "x"),
            (None, text("c"), "x"), (8, text("d"), "x"), (8, text("e"), "x"), (9, "short", "x"), (9, "short", "x")]
    blank = [(9, " ", "x")] * 2
    docs = spark.createDataFrame(rows + blank, "doc_id long, text string, source string")
    left = Counter((r.doc_id, r.text.split(" ")[0]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect())
    assert left == {(7, "a0"): 1, (None, "b0"): 1, (None, "c0"): 1, (8, "d0"): 1, (8, "e0"): 1, (9, "short"): 1, (9, ""): 2}

    # One source is taken one and a half times: every row once, and rows with half of the words again.
    got, once = Counter(map(tuple, corpus_pipeline.mix_sources(spark, docs, "").collect())), Counter(rows)
    assert set(got) == set(once) and all(once[r] <= got[r] <= 2 * once[r] for r in once)
    words = sum(len(r[1].split()) for r in rows)
    assert 1.5 * words <= sum(n * len(r[1].split()) for r, n in got.items()) < 1.5 * words + 41
