"""URL filtering by given rules and by association rules mined from the URLs that they decide.

FP-growth finds URL token combinations that go with a verdict.  Combinations with enough support and
confidence become rules, which an inverted index of their rarest tokens matches against other URLs.
"""

from __future__ import annotations

import json
import string
from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUPPORT, CONFIDENCE = 0.01, 0.8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host, A-Z lower-cased, and the path; empty where there is none."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def given_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule, such as ``example.org/en/``, that fits the host or a parent domain and starts the path."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def tokens(host: Column, path: Column) -> Column:
    """Distinct host labels and path words; numbers tell nothing about a site and are left out."""
    return F.array_distinct(F.concat(
        F.transform(F.filter(F.split(host, r"\."), lambda x: x != ""), lambda x: F.concat(F.lit("host:"), x)),
        F.transform(F.filter(F.split(F.lower(path), r"[^\p{L}]+"), lambda x: x != ""), lambda x: F.concat(F.lit("path:"), x))))


def always_together(judged: DataFrame, support: float = SUPPORT) -> dict[str, str]:
    """Tokens that never occur without each other in the rows -> the first of them, for tokens with enough ``support``.

    Mining lists every subset of such tokens, each with the same support and confidence, so one may stand for all.
    As every token here covers ``support`` of the rows, there are at most as many as a row has tokens, divided by it.
    """
    whole = lambda *c: F.sum(F.xxhash64("tokens", *c).cast("decimal(38,0)"))
    seen = judged.select("tokens", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("n"), whole().alias("rows"), whole(F.lit(1)).alias("again")).where(F.col("n") >= support * judged.count())
    groups = seen.groupBy("n", "rows", "again").agg(F.array_sort(F.collect_list("token")).alias("tokens")).where("size(tokens) > 1")
    return {token: r.tokens[0] for r in groups.collect() for token in r.tokens[1:]}


def mined_rules(judged: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """``(tokens, verdict)`` rows -> ``(antecedent, verdict, confidence, support)``."""
    items = judged.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    found = FPGrowth(minSupport=support, minConfidence=confidence).fit(items).associationRules
    return found.where(F.col("consequent")[0].startswith("verdict:")).select(
        "antecedent", F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"), "confidence", "support")


def judge_urls(pages: DataFrame, rules: Mapping[str, str], default: str = "allow", support: float = SUPPORT,
               confidence: float = CONFIDENCE) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row; other columns are ignored.

    A URL that no given rule fits gets the verdict of the most confident mined rule among its tokens, then of
    the best supported and longest one; without any, ``default``.  Null and malformed URLs have no tokens.
    """
    host, path = host_and_path(F.col("url"))
    read = pages.select("page_id", host.alias("host"), path.alias("path"))
    read = read.withColumn("rule", given_rule(F.col("host"), F.col("path"), rules))
    read = read.withColumn("given", F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()]) if rules else F.lit(None).cast("string"))
    known = read.where("given is not null").select(tokens(F.col("host"), F.col("path")).alias("tokens"), F.col("given").alias("verdict"))
    same = F.from_json(F.lit(json.dumps(always_together(known, support))), "map<string,string>")
    merged = F.array_distinct(F.transform("tokens", lambda t: F.coalesce(same[t], t)))
    mined = mined_rules(known.withColumn("tokens", merged), support, confidence)

    urls = (read.where("given is null").select("host", "path").distinct()
            .withColumn("tokens", tokens(F.col("host"), F.col("path"))).withColumn("tokens", merged))
    # The index holds each rule once, under its rarest token.
    spread = mined.select(F.explode("antecedent").alias("token"), "*")
    common = spread.groupBy("token").agg(F.max("support").alias("seen"))
    index = (spread.join(common, "token").groupBy("antecedent", "verdict", "confidence", "support")
             .agg(F.min_by("token", F.struct("seen", "token")).alias("token")))
    hits = (urls.select("host", "path", "tokens", F.explode("tokens").alias("token")).join(index, "token")
            .where(F.size(F.array_except("antecedent", "tokens")) == 0)
            .groupBy("host", "path").agg(F.max_by("verdict", F.struct("confidence", "support", F.size("antecedent"), "verdict")).alias("mined")))
    return read.join(hits, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("given", "mined", F.lit(default)).alias("verdict"))
