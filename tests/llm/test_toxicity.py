import random

from tidemark.llm.toxicity import fit, scorer


def score(docs, model):
    return docs.select("doc_id", scorer(model)("text").alias("score"))


def test_learns_from_labels_and_holds_on_new_texts(spark):
    r = random.Random(2)
    word = lambda: "".join(r.choice("aeioustrnlm") for _ in range(r.randrange(2, 8)))
    # The marker words stand for insults; all texts are made up for the test.
    def text(toxic):
        w = [word() for _ in range(r.randrange(5, 200))]
        for _ in range(2 * toxic):
            w.insert(r.randrange(len(w)), r.choice(["Zorgwit", "quabblek"]))
        return " ".join(w)
    rows = [(i, text(i % 8 == 0), int(i % 8 == 0)) for i in range(1600)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(5000, None, None), (5001, "", None), (5002, "é" * 1_200_000, None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 800] + [(3, None), (9999, 1), (None, 0)], "doc_id long, toxic int")
    model = fit(docs, labels)
    got = {x.doc_id: x.score for x in score(docs, model).collect()}
    assert len(got) == 1603 and all(0 <= s <= 1 for s in got.values())
    right = sum((got[i] >= 0.7) == bool(y) for i, _, y in rows if i >= 800)
    assert right >= 790 and got[5000] == got[5001] < 0.5


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert score(docs, fit(docs, labels)).first().score == 0.5
    assert score(docs.limit(0), fit(docs.limit(0), labels)).count() == 0
