import re

from pyspark.sql import functions as F

from tidemark.llm.pseudonyms import permute, pseudonymize


def valid(card):
    d = [int(c) for c in card if c.isdigit()][::-1]
    return sum(d[::2] + [x * 2 - 9 * (x > 4) for x in d[1::2]]) % 10 == 0


# All personal values below are made up for the test.
def test_values_keep_their_format(spark):
    values = ["4111 1111 1111 1111", "4111111111111111", "+1 (212) 555-0187", "212-555-0187", "192.168.0.77",
              "1984-02-29", "jo.Doe+42@mail.example.com", "078-05-1120"]
    same = ["4111111111111112", "999.1.1.1", "1984-02-30", "12345", "v1.2.3", "a1984-02-28", "@x", "1.2.3.4.5"]
    texts = [None, "", *values, *same, " ".join(values), f"{values[1]}, {values[1]}. {values[5]}", "9" * 100_000, "x1" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("pseudonyms", F.lit("old"))
    got = {r.doc_id: r for r in pseudonymize(docs, "secret").collect()}
    new = {v: got[i + 2].text for i, v in enumerate(values)}
    shape = lambda s: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", s)))
    for old, now in new.items():
        assert now != old
        assert old == values[4] or shape(now) == shape(old)
    assert valid(new[values[0]]) and new[values[0]].replace(" ", "") == new[values[1]]
    assert new[values[2]].startswith("+1 (") and new[values[6]].endswith("@mail.example.com")
    assert all(int(x) < 256 for x in new[values[4]].split("."))
    assert [got[i + 10].text for i in range(len(same))] == same and got[10].pseudonyms == 0
    assert got[18].text == " ".join(new.values()) and got[18].pseudonyms == len(values)
    assert got[19].text == f"{new[values[1]]}, {new[values[1]]}. {new[values[5]]}"
    assert got[0].text is None and [got[i].text for i in (1, 20, 21)] == [texts[i] for i in (1, 20, 21)]
    assert {r.text for r in pseudonymize(docs, "other").collect()} != {r.text for r in got.values()}


# The card numbers and what stands beside them are made up for the test.
def test_cards_beside_other_numbers(spark):
    cards = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111", "3782 822463 10005", "378282246310005", "5500 0055 5555 5559"]
    around = ["{}", "{} 123", "{} 12/27", "{} 12/27 123", "{}-123", "123 {}", "1234 {}", "12/27 {} 1234", "7 {} 8", "{} {}", "2024 {}, 99"]
    rows = [(i * 100 + j, form.replace("{}", card)) for i, card in enumerate(cards) for j, form in enumerate(around)]
    got = {r.doc_id: r.text for r in pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "secret").collect()}
    for i, card in enumerate(cards):
        new = got[i * 100]
        assert new != card and valid(new)
        assert [got[i * 100 + j] for j in range(len(around))] == [form.replace("{}", new) for form in around]
    assert got[0] == got[100].replace(" ", "") == got[200].replace("-", "")


# The dates and numbers are made up for the test.
def test_forms_of_dates_and_phones(spark):
    values = ["1985-03-14", "14.03.1985", "03/14/1985", "555 123 4567", "555.123.4567", "+49 30 1234567", "+44 20 7946 0958", "+493012345678"]
    same = ["31.02.1985", "13/14/1985", "10 555 123 4567", "+12 34", "1985-03-14Test"]
    rows = list(enumerate([*values, *same, "1985-03-14T10:00:00Z", "Born 14.03.1985.", "123 456 4111 1111 1111 1111", "4111 1111 1111 1111"]))
    got = [r.text for r in pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "secret").orderBy("doc_id").collect()]
    new = dict(zip(values, got))
    assert all(a != b and re.sub("[0-9]", "9", a) == re.sub("[0-9]", "9", b) for a, b in new.items())
    year, month, day = new[values[0]].split("-")
    assert new[values[1]] == f"{day}.{month}.{year}" and new[values[2]] == f"{month}/{day}/{year}"
    assert new[values[5]].startswith("+49 ") and new[values[6]].startswith("+44 ")
    assert got[8:13] == same
    assert got[13:16] == [new[values[0]] + "T10:00:00Z", f"Born {new[values[1]]}.", f"123 456 {got[16]}"]


def test_permutation_is_one_to_one(spark):
    pairs = spark.range(7 * 30).select(F.array(F.floor(F.col("id") / 30), F.col("id") % 30).alias("v"))
    out = pairs.select(permute(F.col("v"), F.array(F.lit(7), F.lit(30)), "k").alias("p")).distinct().collect()
    assert len(out) == 210 and all(0 <= r.p[0] < 7 and 0 <= r.p[1] < 30 for r in out)
