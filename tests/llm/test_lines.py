import random

from tidemark.llm.lines import WORDS, chunks, cut, line_hashes, passages, remove_repeated_lines


def brute(rows):
    """Lines go where an earlier place holds them within a passage of ``WORDS`` words or more."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        lines, gone = text.split("\n") if text is not None else [], set()
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                part = tuple(lines[i:j])
                if all(part) and sum(len(line.split()) for line in part) >= WORDS:
                    gone |= set(range(i, j)) if part in seen else set()
                    seen.add(part)
        out[doc] = None if text is None else "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return out


def test_repeats_keep_their_first_place(spark):
    r = random.Random(5)
    line = lambda n=6: " ".join(str(r.randrange(10**6)) for _ in range(n))
    shared, long = [line() for _ in range(12)], line(60)
    texts = [None, "", "\n\n", "\n\n", "one", "one", line(), "\n".join(shared), "\n".join(shared)]
    texts += ["\n".join([line() for _ in range(r.randrange(1, 6))] + shared + [line()]) for _ in range(20)]
    texts += [f"{line()}\n{long}\n{line()}" for _ in range(5)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[10:11], "doc_id long, text string, removed_lines string").repartition(5)
    got = remove_repeated_lines(docs).collect()
    assert len(got) == len(rows) + 1
    assert {g.doc_id: g.text for g in got} == brute([x[:2] for x in rows])
    by = {g.doc_id: g for g in got}
    assert by[8].text == "" and by[8].removed_lines == 12
    assert all(by[i].removed_lines == 12 for i in range(9, 29)) and all(by[i].removed_lines == 1 for i in range(30, 34))
    assert all(by[i].removed_lines == 0 for i in range(8))


def test_short_passages_go_in_any_context(spark):
    r = random.Random(7)
    line = lambda: " ".join(str(r.randrange(10**6)) for _ in range(r.choice((3, 12, 30, 37))))
    some = lambda: [line() for _ in range(r.randrange(6))]
    texts, want = [], []
    for size in (2, 3, 4, 5, 6) * 8:
        passage = [line() for _ in range(size)]
        while sum(len(x.split()) for x in passage) < WORDS:
            passage = [line() for _ in range(size)]
        for copy in range(3):
            before, after = some(), some()
            texts.append("\n".join(before + passage + after))
            want.append("\n".join(before + passage * (copy == 0) + after))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert [g.text for g in remove_repeated_lines(docs).orderBy("doc_id").collect()] == want


def test_equal_rows_and_missing_ids(spark):
    rows = [(None, "a\nb"), (None, "a\nb"), (None, "c\nd"), (1, "x\n\na\nb\n\ny"), (1, "w\n\na\nb\n\nz"), (2, "\nc\nd\n\n")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), words=2).collect()
    assert sorted((g.doc_id or 0, g.text) for g in got) == [(0, "a\nb"), (0, "a\nb"), (0, "c\nd"), (1, "w\n\nz"), (1, "x\n\ny"), (2, "")]


def test_texts_without_repeats_stay():
    r = random.Random(1)
    for _ in range(200):
        text = "".join(r.choice("ab \n") for _ in range(r.randrange(60)))
        assert cut(text, range(len(passages(text, 3)[2])), 3) == (text, 0)


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_short_answers_and_code_stay_whole(spark):
    # Made-up dialogue and code.
    texts = ["Did it work?\nYes.\nNo.\nMaybe.", "Yes.\nNo.", "def first(x):\n    y = x + 1\n    print(y)\n    return y", "def second(x, z):\n    y = z\n    print(y)\n    return y"]
    docs = spark.createDataFrame([(n, t, n, "kept") for n, t in enumerate(texts)], "doc_id long, text string, mark int, row string")
    got = remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [g.text for g in got] == texts and [g.mark for g in got] == [0, 1, 2, 3] and {g.row for g in got} == {"kept"}


def test_chunks_end_alike_whatever_stands_before():
    r = random.Random(8)
    line = lambda: " ".join(str(r.randrange(10**6)) for _ in range(10))
    shared = [line() for _ in range(400)]

    def ends(before):
        lines = before + shared
        total = [10 * n for n in range(len(lines) + 1)]
        return {b - len(before) for _, b in chunks(line_hashes(lines, range(len(lines))), total, WORDS)}
    one, other = ends([line() for _ in range(3)]), ends([line() for _ in range(50)])
    assert len(one & other) >= 0.9 * len(one) > 20
