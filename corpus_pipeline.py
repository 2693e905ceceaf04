"""From raw documents to token ids: filter toxic texts, cut repeated passages, keep one of each group of near
duplicates, mix the sources and encode.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which ``run`` writes before the next reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import bpe, queries
from tidemark.llm.jaccard import jaccard_groups
from tidemark.llm.lines import remove_repeated_lines
from tidemark.llm.mixing import mix
from tidemark.llm.toxicity import fit, scorer
from tidemark.session import run_dir
from tidemark.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    labels = spark.read.parquet(table_path(root, "labels"))
    return docs.where(scorer(fit(docs, queries.learning_labels(labels)))("text") < queries.TOXIC)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that others hold; those of which nothing is left are copies and go."""
    left = remove_repeated_lines(docs).where("text is null or text <> '' or removed_lines = 0")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_key`` that only equal rows share, as ids may repeat or be missing."""
    return docs.withColumn("_key", F.xxhash64(*[part(c) for c in ("doc_id", "source", "text") for part in (F.isnull, F.col)]))


def _nth() -> Column:
    """A row's number among those of its key."""
    return F.row_number().over(Window.partitionBy("_key").orderBy("_key"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near duplicates, with the smallest id; texts without words all stay."""
    rows = _keyed(docs)
    groups = jaccard_groups(rows.select(F.col("_key").alias("doc_id"), "text")).distinct()
    ids = rows.select("_key", F.col("doc_id").alias("_id")).distinct()
    least = F.min(F.struct(F.isnull("_id"), "_id", "doc_id")).alias("least")
    kept = (groups.join(ids, F.col("doc_id") == F.col("_key")).groupBy("component_id").agg(least, (F.max("n_shingles") > 0).alias("_one"))
            .select(F.col("least.doc_id").alias("_key"), "_one"))
    return rows.join(kept, "_key").withColumn("_nth", _nth()).where("_nth = 1 or not _one").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them; one that its budget cuts short counts whole."""
    rows = _keyed(docs)
    taken = mix(rows.select(F.col("_key").alias("doc_id"), "source", "text")).where("size > 0").select(
        F.col("doc_id").alias("_key"), F.ceil(F.col("taken") / F.col("size")).cast("int").alias("times"))
    # Equal rows are taken equally often, or some of them once more.
    times = taken.groupBy("_key").agg(F.min("times").alias("_least"), (F.sum("times") - F.min("times") * F.count("*")).alias("_more"))
    return (rows.join(times.where("_least + _more > 0"), "_key").withColumn("_nth", _nth())
            .withColumn("_times", F.col("_least") + (F.col("_nth") <= F.col("_more")).cast("int")).where("_times > 0")
            .withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS))
    return bpe.encode_and_decode(docs, ranks, keep=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet``; their results stay in a new folder of the shared one."""
    docs, folder = spark.read.parquet(table_path(root, "documents")), run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
