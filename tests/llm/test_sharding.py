import zlib
from collections import Counter

from tidemark.llm import sharding
from tidemark.llm.sharding import even_tree, place, shard_documents, with_shard


def test_slots_sizes_and_growth(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_RUN", 20)
    texts = [None, "", "é", "a", "a"]
    rows = [(i, texts[i % 5], "x") for i in range(3000)] + [(7, "a", "x"), (7, "a", "x"), (None, None, None)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, shard string"), even_tree(24)).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is not None and r.doc_id != 7:
            data = (texts[r.doc_id % 5] or "").encode()
            assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        assert r.grown_shard in (r.shard, 24)
    for s in range(24):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots))) and 70 < len(slots) < 190
    assert 60 < sum(r.grown_shard == 24 for r in got) < 190
    assert len({r.shard for r in got if r.doc_id == 7}) == 1


def test_weights_decide_sizes_and_confine_moves(spark):
    tree = {"a": {"a1": {0: 1.0, 1: 3.0}}, "b": {"b1": {2: 4.0}, "b2": {3: 0.0, 4: 8.0}}}
    heavier = tree | {"b": {"b1": {2: 4.0}, "b2": {3: 0.0, 4: 16.0}}}
    rows = place(place(spark.range(8000).toDF("doc_id"), tree), heavier, "then").collect()
    count = Counter(r.shard for r in rows)
    for shard, share in {0: 1 / 16, 1: 3 / 16, 2: 4 / 16, 3: 0, 4: 8 / 16}.items():
        assert abs(count[shard] - 8000 * share) < 250
    assert all(r.then == r.shard or r.then in (2, 4) for r in rows)
    assert not any(r.shard in (2, 4) and r.then in (0, 1) for r in rows)


def test_every_added_shard_takes_documents_only_into_itself(spark):
    rows = spark.range(5000).toDF("doc_id")
    for shards in range(23, 28):
        rows = place(rows, even_tree(shards), f"of{shards}")
    for r in rows.collect():
        assert all(r[f"of{n + 1}"] in (r[f"of{n}"], n) for n in range(24, 27))
    assert place(rows, with_shard(even_tree(24), 24)).where("shard <> of25").count() == 0


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string"), with_shard(even_tree(3), 3)).count() == 0
