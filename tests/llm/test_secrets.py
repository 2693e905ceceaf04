import random
import re
import string

from tidemark.llm import secrets

# All secrets and texts in this file are made up for the test.


def plain_forms(text):
    """Secrets of a usual form as (start, end, kind), by the patterns alone."""
    found = []
    for m in re.finditer(r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text, re.A):
        found += [(m.start(), m.end(), "assign")] if len(m.group(2)) >= 6 else []
    found += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m.group()) >= 20]
    found += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m.group()) >= 24]
    return sorted(found, key=lambda x: (x[0], ["assign", "access", "hex"].index(x[2])))


def test_usual_forms():
    r, parts = random.Random(3), ["token", "secret", "PassWord", "api_key", "apikey", "toKen", "ſecret", "=", ":", '"', "'", " ", "\t", "abc", "é", "AKIA",
                                  "ABCDEF0123456789", "0123456789abcdef01234567", "deadbeef", "-", ".", "x"]
    cases = ["".join(r.choice(parts) for _ in range(r.randrange(1, 25))) for _ in range(4000)]
    for text in cases + ["secret=token: abcdef", "token==abcde", "AKIA" * 6]:
        assert [x[:3] for x in secrets.usual_forms(text)] == plain_forms(text), text


def test_tells_random_strings_from_words(spark):
    r = random.Random(5)
    syllables = ["con", "fig", "ser", "ver", "time", "out", "read", "er", "max", "count", "ion", "al", "ta", "ble", "name", "in", "dex"]
    word = lambda n: "".join(r.choice(syllables) for _ in range(n))
    key = lambda chars, n: "".join(r.choice(chars) for _ in range(n))
    base64, upper = string.ascii_letters + string.digits, "0123456789ABCDEF"
    learn = [f'{word(2)} {word(3)}_{word(2)} token = "{key("0123456789abcdef", 40)}" api_key: {key(base64, 32)} {word(4)}' for _ in range(300)]
    docs = [f"{word(2)} {key(r.choice([base64, upper]), 40)} {word(2)}" for _ in range(200)] + [f"{word(9)} {word(4)}_{word(4)} {'=' * 30}" for _ in range(200)]
    frame = lambda texts: spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, spans string")
    ratios = secrets.fit(secrets.labelled_strings(frame(learn)))
    got = {x.doc_id: [(s.kind, docs[x.doc_id][s.start:s.end]) for s in x.spans] for x in secrets.find_secrets(frame(docs), ratios).collect()}
    assert sum(got[n] == [("random", docs[n].split()[1])] for n in range(200)) >= 198
    assert sum(got[n] == [] for n in range(200, 400)) >= 198


def test_odd_rows(spark):
    rows = [(1, None), (None, ""), (1, "é" * 500_000 + " secret:abcdef"), (2, "token=abcdef"), (2, "token=abcdef")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ratios = secrets.fit(secrets.labelled_strings(docs))
    got = secrets.find_secrets(docs, ratios).select("doc_id", secrets.spans_text("spans")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, ""), (None, ""), (1, "assign:500001:500014"), (2, "assign:0:12"), (2, "assign:0:12")], key=str)
    none = docs.limit(0)
    assert not secrets.fit(secrets.labelled_strings(none)).any() and secrets.find_secrets(none, ratios).count() == 0
