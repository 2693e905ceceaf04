"""Jobs over broker metric samples."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import metrics as M
from tidemark.session import run_dir
from tidemark.sources.tables import read_table


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_samples")


def promote_attributes(spark: SparkSession, root: str) -> DataFrame:
    return M.promote_attributes(_samples(spark, root)).select("seq", "labels")


def classify_late_samples(spark: SparkSession, root: str) -> DataFrame:
    return M.classify_late_samples(_samples(spark, root)).select("seq", "status")


def late_sample_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.late_sample_summary(M.classify_late_samples(_samples(spark, root)))


def _instants(spark: SparkSession, root: str) -> DataFrame:
    return M.sample_instants(M.classify_late_samples(_samples(spark, root)))


def sample_instants(spark: SparkSession, root: str) -> DataFrame:
    return _instants(spark, root)


def replication_incidents(spark: SparkSession, root: str) -> DataFrame:
    """When each topic partition lacked replicas, for how long, and which brokers said so."""
    return M.replication_incidents(_instants(spark, root))


def storage_forecast(spark: SparkSession, root: str, horizon_s: int = 86400) -> DataFrame:
    """Each broker's log size, now and ``horizon_s`` seconds on."""
    return M.storage_forecast(M.kept_samples(M.classify_late_samples(_samples(spark, root))), horizon_s)


def metric_series_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return M.series_cardinality(_samples(spark, root))


def metric_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """All fifteen rules in one pass; each rule's series stored under its name."""
    out = M.evaluate_rules(_instants(spark, root))
    path = run_dir(spark, "metric_rollups") + "/series"
    out.write.mode("overwrite").partitionBy("rule").parquet(path)
    return spark.read.parquet(path).select("rule", "eval_ts", "kafka_cluster_id", "kafka_broker_id", "topic", "value")


def _rule(name: str, spark: SparkSession, root: str) -> DataFrame:
    return M.rule_series(_instants(spark, root), name)


def _rule_job(name: str):
    fn = partial(_rule, name)
    fn.__doc__ = f"Recording rule {name} at every evaluation tick."
    fn.__name__ = name
    return fn


log_size_by_broker = _rule_job("log_size_by_broker")
log_size_by_topic = _rule_job("log_size_by_topic")
under_min_isr_by_broker = _rule_job("under_min_isr_by_broker")
tier_size_by_broker = _rule_job("tier_size_by_broker")
replicas_by_topic = _rule_job("replicas_by_topic")
in_sync_replicas_by_topic = _rule_job("in_sync_replicas_by_topic")
fetch_rate_by_topic = _rule_job("fetch_rate_by_topic")
fetch_rate_by_broker = _rule_job("fetch_rate_by_broker")
under_replicated_by_broker = _rule_job("under_replicated_by_broker")
observer_replicas_by_topic = _rule_job("observer_replicas_by_topic")
under_replicated_by_topic = _rule_job("under_replicated_by_topic")
tier_size_by_cluster = _rule_job("tier_size_by_cluster")
partition_count_by_topic = _rule_job("partition_count_by_topic")
caught_up_replicas_by_topic = _rule_job("caught_up_replicas_by_topic")
tier_size_by_topic = _rule_job("tier_size_by_topic")
