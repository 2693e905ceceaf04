"""Avro bytes, JSON document search and append, and ordered scans against brute force."""

import random

from pyspark.sql import functions as F

from tidemark.functions.avro import decode_body, encode, frame_header
from tidemark.functions.jsondoc import append_entry, deny_entry, mentions
from tidemark.functions.ordered import positions, running_max_before

PURCHASE = {"type": "record", "name": "Purchase", "fields": [
    {"name": "user", "type": "string"}, {"name": "item", "type": "string"}, {"name": "timestamp", "type": "long"}]}


def test_purchase_encoding_matches_known_bytes(spark):
    df = spark.createDataFrame([("u1", "book", 1704067200000)], "user string, item string, timestamp bigint")
    v = df.select(F.concat(frame_header(7), encode(PURCHASE, F.struct("user", "item", "timestamp"))).alias("v")).first()["v"]
    assert bytes(v).hex() == "0000000007" + "04753108626f6f6b80d08fa59863"


def test_encode_decode_round_trip_with_negatives_and_unions(spark):
    schema = {"type": "record", "name": "R", "fields": [
        {"name": "n", "type": "long"}, {"name": "s", "type": ["null", "string"]}, {"name": "b", "type": "boolean"}]}
    rows = [(0, None, True), (-1, "é", False), (2 ** 40, "", True), (-(2 ** 63), "x" * 300, False)]
    df = spark.createDataFrame(rows, "n bigint, s string, b boolean")
    enc = df.select(encode(schema, F.struct("n", "s", "b")).alias("v")).collect()
    assert [tuple(decode_body(schema, bytes(r["v"])).values()) for r in enc] == rows


def test_feature_mentions_and_revocation_text(spark):
    # Documents made up for the test: one per case of the revocation rule.
    docs = [None, "[]", '[{"id":"f1","grant_type":"allow"}]', '[{"id":"f2","grant_type":"deny"}]',
            '[{"id":"f2","tags":["f1"]}]', '{"id":"f3"}', '[{"f1":"x"}]']
    want_mention = [False, False, True, False, True, False, False]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, d string")
    out = df.select("i", mentions(F.col("d"), F.lit("f1")).alias("m"),
                    append_entry(F.col("d"), deny_entry(F.lit('f"1'))).alias("a")).orderBy("i").collect()
    assert [r["m"] for r in out] == want_mention
    import json
    assert json.loads(out[1]["a"]) == [{"id": 'f"1', "grant_type": "deny"}]
    assert json.loads(out[5]["a"]) == [{"id": "f3"}, {"id": 'f"1', "grant_type": "deny"}]


def test_like_wildcards(spark):
    df = spark.createDataFrame([('[{"id":"feat.export-csv"}]',)], "d string")
    r = df.select(mentions(F.col("d"), F.lit("feat.export%")).alias("a"),
                  mentions(F.col("d"), F.lit("feat_export-csv")).alias("b"),
                  mentions(F.col("d"), F.lit("FEAT.export-csv")).alias("c")).first()
    assert (r["a"], r["b"], r["c"]) == (True, True, False)


def test_ordered_scans_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i * 7 + rnd.randint(0, 5), rnd.choice("abc"), rnd.randint(0, 1000)) for i in range(400)]
    df = spark.createDataFrame(rows, "o bigint, g string, v bigint")
    got_pos = {r["o"]: r["position"] for r in positions(df, "o", groups=["g"], width=500).collect()}
    got_max = {r["o"]: r["m"] for r in running_max_before(df, "o", "v", name="m", width=500).collect()}
    srt = sorted(rows)
    seen, best = {}, None
    for o, g, v in srt:
        assert got_pos[o] == seen.get(g, 0)
        seen[g] = seen.get(g, 0) + 1
        assert got_max[o] == best
        best = v if best is None else max(best, v)


def test_positions_far_apart_are_scanned_in_parts(spark):
    """Each row then has a range of its own; their table must neither be sent around whole nor go through one window."""
    rows = [((i * 7919 % 300 - 100) << 48 | i, i * 31 % 97) for i in range(300)]
    df = spark.createDataFrame([*rows], "o bigint, v bigint")
    ranked, highest = positions(df, "o"), running_max_before(df, "o", "v", name="m")
    place, most = {r.o: r.position for r in ranked.collect()}, {r.o: r.m for r in highest.collect()}
    rows.sort()
    assert place == {o: n for n, (o, _) in enumerate(rows)}
    assert most == {o: max((v for _, v in rows[:n]), default=None) for n, (o, _) in enumerate(rows)}
    for scanned in (ranked, highest):
        assert "BroadcastHashJoin" not in scanned._jdf.queryExecution().executedPlan().toString()
