"""Jobs over the corpus tables: functions of ``(spark, root)`` that read ``<root>/<table>.parquet``."""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, embeddings, exact, jaccard, lines, mixing, pseudonyms, secrets, sharding, toxicity, urls
from tidemark.sources.tables import table_path

#: Host and path prefixes with a fixed verdict; the longest that fits a URL decides.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
SHARDS = 24
TOXIC = 0.7
RANKS = "byte_bpe_multi_50k.tiktoken"


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles."""
    return jaccard.jaccard_groups(_read(spark, root, "documents"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every text, decode it again, and return the digests of ids and text."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return bpe.encode_and_decode(_read(spark, root, "documents"), ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Place every document in one of the shards by its id, and show where one more shard would take it."""
    placed = sharding.shard_documents(_read(spark, root, "documents"), sharding.even_tree(SHARDS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), F.col("shard").cast("int"), "slot",
                         F.col("grown_shard").cast("int"))


def texts_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Cut passages of several lines that an earlier document already holds."""
    return lines.remove_repeated_lines(_read(spark, root, "documents"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Group vectors of one label whose cosine is 0.98 or more."""
    return embeddings.near_embeddings(_read(spark, root, "embeddings"))


def learning_labels(labels: DataFrame) -> DataFrame:
    """Labels to learn from: two thirds of the ids by hash; the rest is held out."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every text for toxicity with a classifier that never saw the held-out labels."""
    docs = _read(spark, root, "documents")
    score = toxicity.scorer(toxicity.fit(docs, learning_labels(_read(spark, root, "labels"))))
    return docs.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's URL by fixed rules, else by rules mined from the URLs that those decide."""
    return urls.judge_urls(_read(spark, root, "pages"), URL_RULES)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Tell how many words of each document a mix of its sources takes."""
    return mixing.mix(_read(spark, root, "documents")).drop("source")


def exact_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose texts are equal without white space."""
    return exact.exact_groups(_read(spark, root, "documents"))


def pseudonymous_texts(spark: SparkSession, root: str) -> DataFrame:
    """Replace personal values in every text.

    The secret ``spark.tidemark.pseudonym.key`` links equal values over several runs.  Without one, each run draws its own key.
    """
    key = spark.conf.get("spark.tidemark.pseudonym.key", None) or token_hex(32)
    return pseudonyms.pseudonymize(_read(spark, root, "documents"), key)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Find secrets in every text, with models that learn from the secrets of a usual form."""
    docs = _read(spark, root, "documents")
    found = secrets.find_secrets(docs, secrets.fit(secrets.labelled_strings(docs)))
    usual = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in secrets.FORMS],
                        F.sha2(secrets.spans_text(usual), 256).alias("base_sha256"), secrets.spans_text(F.col("spans")).alias("spans"))
