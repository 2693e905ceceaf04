"""Broker metric samples: label promotion, late-sample admission, as-of instants and rollups.

A series is a metric name plus its whole promoted label set; it is keyed by
the sorted label entries so it can be grouped and hashed.  Evaluation ticks
are whole minutes; at each tick a series contributes its newest kept sample
from the previous five minutes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ordered import running_max_before

# Resource attributes copied into labels, dots becoming underscores.
PROMOTED_ATTRIBUTES = ("host.hostname", "java.version", "kafka.broker.id", "kafka.cluster.id",
                       "kafka.version", "type")
METRIC_PREFIX = "kafka_server_"
METADATA_TOPIC = "__cluster_metadata"
LATE_TOLERANCE_S = 600
STEP_S = 60
LOOKBACK_S = 300
REPLICATION_METRICS = ("partition_under_replicated", "partition_under_min_isr")


def promote_attributes(samples: DataFrame, attributes=PROMOTED_ATTRIBUTES) -> DataFrame:
    """Labels plus the listed resource attributes (renamed), an existing label winning."""
    names = list(attributes)
    renamed = lambda k: F.replace(k, F.lit("."), F.lit("_"))
    fresh = F.map_filter("resource", lambda k, v: k.isin(names) & ~F.map_contains_key(F.col("labels"), renamed(k)))
    return samples.withColumn("labels", F.map_concat(F.col("labels"), F.transform_keys(fresh, lambda k, v: renamed(k))))


def series_key() -> Column:
    return F.struct(F.col("metric"), F.sort_array(F.map_entries("labels")).alias("entries"))


def label(name: str) -> Column:
    """A label's value, '' when absent."""
    return F.coalesce(F.col("labels")[name], F.lit(""))


def classify_late_samples(samples: DataFrame, tolerance_s: int = LATE_TOLERANCE_S, newest: DataFrame | None = None) -> DataFrame:
    """Status of every sample in arrival (seq) order, plus how far it trails the newest earlier sample.

    in_order: later than every earlier sample of its series.  out_of_order: not,
    but within the tolerance of the newest earlier sample of any series.
    too_old: otherwise.  A series has one sample a minute, so a window holds it; the
    maximum over all series is scanned in ranges of ``seq``.  ``newest`` holds what came before
    these samples, as ``newest_samples`` gives it.
    """
    s = promote_attributes(samples).withColumn("series", series_key())
    earlier = Window.partitionBy("series").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    s = running_max_before(s, "seq", "ts", name="all_max").withColumn("series_max", F.max("ts").over(earlier))
    if newest is not None:
        s = (s.join(newest, "series", "left").withColumn("series_max", F.greatest("series_max", "newest"))
             .withColumn("all_max", F.greatest("all_max", F.lit(newest.agg(F.max("newest")).first()[0]).cast("timestamp"))).drop("newest"))
    in_order = F.col("series_max").isNull() | (F.col("ts") > F.col("series_max"))
    within = F.col("all_max").isNull() | (F.col("ts") >= F.col("all_max") - F.expr(f"INTERVAL {tolerance_s} SECONDS"))
    status = F.when(in_order, "in_order").when(within, "out_of_order").otherwise("too_old")
    lag = F.greatest(F.lit(0.0), (F.unix_micros("all_max") - F.unix_micros("ts")) / 1e6)
    return s.withColumn("status", status).withColumn("lag_s", F.coalesce(lag, F.lit(0.0)))


def newest_samples(classified: DataFrame) -> DataFrame:
    """The time of each series' newest sample so far."""
    return classified.groupBy("series").agg(F.max(F.greatest("ts", "series_max")).alias("newest"))


def late_sample_summary(classified: DataFrame) -> DataFrame:
    cluster = F.coalesce(F.col("resource")["kafka.cluster.id"], F.lit(""))
    return classified.groupBy(cluster.alias("kafka_cluster_id"), "metric", "status").agg(
        F.count(F.lit(1)).alias("samples"), F.max("lag_s").alias("max_lag_s"))


def kept_samples(samples: DataFrame) -> DataFrame:
    """One row per series and time, the lowest seq of those resent, without what is too old."""
    before = F.lag("ts").over(Window.partitionBy("series").orderBy("ts", "seq"))
    kept = samples.where(F.col("status") != "too_old").select("series", "ts", "value", "labels", before.alias("_before"))
    return kept.where(F.col("_before").isNull() | (F.col("ts") > F.col("_before"))).drop("_before")


def ticks_of(ts: Column, step_s: int = STEP_S, lookback_s: int = LOOKBACK_S) -> Column:
    """The evaluation ticks, in microseconds, whose window (T - lookback, T] holds a time."""
    step, us = step_s * 1_000_000, F.unix_micros(ts)
    first = us + F.lit(step - 1) - F.pmod(us + F.lit(step - 1), F.lit(step))
    return F.filter(F.array(*[first + F.lit(k * step) for k in range(lookback_s // step_s)]),
                    lambda tick: tick - F.lit(lookback_s * 1_000_000) < us)


def instants(kept: DataFrame, ticks: DataFrame | None = None, step_s: int = STEP_S, lookback_s: int = LOOKBACK_S) -> DataFrame:
    """Each series' newest kept sample at every tick with data, or only at the given ``ticks``.

    A sample is the newest from its own time until the series' next one, so it is copied only to the ticks between,
    as long as their window holds it.
    """
    step, us = F.lit(step_s * 1_000_000), F.unix_micros("ts")
    following = F.unix_micros(F.lead("ts").over(Window.partitionBy("series").orderBy("ts")))
    end = F.least(us + F.lit(lookback_s * 1_000_000), F.col("_next")) - 1
    first, last = us + F.pmod(-us, step), end - F.pmod(end, step)
    newest = kept.select("series", "ts", "value", "labels", following.alias("_next")).select(
        "series", "ts", "value", "labels", F.explode(F.when(first <= last, F.sequence(first, last, step))).alias("_tick_us"))
    if ticks is not None:
        newest = newest.join(ticks, "_tick_us", "left_semi")
    return newest.select(F.timestamp_micros("_tick_us").alias("eval_ts"), F.col("series.metric").alias("metric"),
                         "labels", F.col("ts").alias("sample_ts"), "value")


def sample_instants(classified: DataFrame, step_s: int = STEP_S, lookback_s: int = LOOKBACK_S) -> DataFrame:
    """Newest kept sample per series in (T - lookback, T] for every tick T with data."""
    return instants(kept_samples(classified), step_s=step_s, lookback_s=lookback_s)


def replication_incidents(at_ticks: DataFrame, step_s: int = STEP_S) -> DataFrame:
    """Unbroken runs of ticks at which a partition lacked replicas, by the metric that says so.

    A partition is affected where any broker reports a value above 0.  Within a run, a tick's number and its rank
    among the partition's affected ticks grow alike, so their difference names the run.
    """
    partition = ["metric", "kafka_cluster_id", "topic", "partition"]
    labels = [label(name).alias(name) for name in ("kafka_cluster_id", "topic", "partition", "kafka_broker_id")]
    short = F.col("metric").isin(*[METRIC_PREFIX + m for m in REPLICATION_METRICS])
    reports = at_ticks.where(short & ~F.isnan("value") & (F.col("value") > 0)).select("metric", *labels, "eval_ts").distinct()
    number = F.unix_seconds("eval_ts") / step_s
    run = number - F.dense_rank().over(Window.partitionBy(*partition).orderBy("eval_ts"))
    ticks = (F.unix_seconds(F.max("eval_ts")) - F.unix_seconds(F.min("eval_ts"))) / step_s + 1
    return (reports.withColumn("_run", run).groupBy(*partition, "_run")
            .agg(F.min("eval_ts").alias("start_ts"), F.max("eval_ts").alias("end_ts"), ticks.cast("long").alias("ticks"),
                 F.array_sort(F.collect_set("kafka_broker_id")).alias("brokers")).drop("_run"))


def storage_forecast(kept: DataFrame, horizon_s: int = 86400, lookback_s: int = LOOKBACK_S) -> DataFrame:
    """Each broker's log size now and after ``horizon_s``, by a straight line through the samples of every replica.

    Replicas without a sample in the cluster's last ``lookback_s`` are gone and don't count.  One sample alone gives a flat line.
    """
    number = ~F.isnan("value") & (F.abs("value") != float("inf"))
    sizes = kept.where((F.col("series.metric") == METRIC_PREFIX + "log_size") & number & (label("topic") != METADATA_TOPIC))
    x = F.unix_micros("ts") / 1e6
    replicas = (sizes.groupBy("series", label("kafka_cluster_id").alias("kafka_cluster_id"), label("kafka_broker_id").alias("kafka_broker_id"))
                .agg(F.max("ts").alias("last"), F.max_by("value", "ts").alias("size"), F.avg("value").alias("_y"), F.avg(x).alias("_x"),
                     F.coalesce(F.regr_slope("value", x), F.lit(0.0)).alias("_slope")))
    ends = sizes.groupBy(label("kafka_cluster_id").alias("kafka_cluster_id")).agg(F.max("ts").alias("end_ts"))
    then = F.col("_y") + F.col("_slope") * (F.unix_micros("end_ts") / 1e6 + horizon_s - F.col("_x"))
    return (replicas.join(ends, "kafka_cluster_id").where(F.col("last") > F.col("end_ts") - F.expr(f"INTERVAL {lookback_s} SECONDS"))
            .groupBy("kafka_cluster_id", "kafka_broker_id", "end_ts").agg(F.sum("size").alias("size"), F.sum(then).alias("forecast")))


def series_cardinality(samples: DataFrame) -> DataFrame:
    """Distinct series, samples and NaN samples per metric and cluster (two-stage aggregation)."""
    s = promote_attributes(samples).select("metric", label("kafka_cluster_id").alias("kafka_cluster_id"),
                                           series_key().alias("series"), "value")
    per_series = s.groupBy("metric", "kafka_cluster_id", "series").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.isnan("value"), 1)).alias("nan"))
    return per_series.groupBy("metric", "kafka_cluster_id").agg(
        F.count(F.lit(1)).alias("series"), F.sum("n").cast("long").alias("samples"),
        F.sum("nan").cast("long").alias("nan_samples"))


@dataclass(frozen=True)
class Rule:
    name: str
    metric: str
    shape: str          # 'sum', 'count_positive' or 'max_per_partition'
    by: str | None      # 'kafka_broker_id', 'topic' or None (cluster only)
    skip_metadata: bool = False


# The fifteen recording rules: input metric (prefix dropped), shape and grouping label.
RULES = (
    Rule("log_size_by_broker", "log_size", "sum", "kafka_broker_id", True),
    Rule("log_size_by_topic", "log_size", "sum", "topic", True),
    Rule("under_min_isr_by_broker", "partition_under_min_isr", "sum", "kafka_broker_id"),
    Rule("tier_size_by_broker", "log_tier_size", "sum", "kafka_broker_id", True),
    Rule("replicas_by_topic", "partition_replicas_count", "sum", "topic"),
    Rule("in_sync_replicas_by_topic", "partition_in_sync_replicas_count", "sum", "topic"),
    Rule("fetch_rate_by_topic", "broker_topic_total_fetch_requests_rate_1_min", "sum", "topic"),
    Rule("fetch_rate_by_broker", "broker_topic_total_fetch_requests_rate_1_min", "sum", "kafka_broker_id"),
    Rule("under_replicated_by_broker", "partition_under_replicated", "sum", "kafka_broker_id"),
    Rule("observer_replicas_by_topic", "partition_observer_replicas_count", "sum", "topic"),
    Rule("under_replicated_by_topic", "partition_under_replicated", "sum", "topic"),
    Rule("tier_size_by_cluster", "log_tier_size", "max_per_partition", None),
    Rule("partition_count_by_topic", "partition_replicas_count", "count_positive", "topic"),
    Rule("caught_up_replicas_by_topic", "partition_caught_up_replicas_count", "sum", "topic"),
    Rule("tier_size_by_topic", "log_tier_size", "max_per_partition", "topic"),
)
RULES_BY_NAME = {r.name: r for r in RULES}


def _rule_table(spark, rules) -> DataFrame:
    rows = [(r.name, METRIC_PREFIX + r.metric, r.shape, r.by, r.skip_metadata) for r in rules]
    return spark.createDataFrame(rows, "rule string, metric string, shape string, by string, skip_metadata boolean")


def evaluate_rules(instants: DataFrame, rules=RULES) -> DataFrame:
    """Evaluate rules over instants in one pass: (rule, eval_ts, cluster, broker, topic, value).

    The rule table (bounded by the number of rules) is broadcast; groups a rule
    does not use are null.  Sums turn NaN when any input is NaN; per-partition
    maxima skip NaN unless every replica is NaN; counts only take values above 0.
    """
    spark = instants.sparkSession
    table = F.broadcast(_rule_table(spark, rules))
    x = (instants.join(table, on="metric", how="inner")
         .select("rule", "shape", "eval_ts", "value",
                 label("kafka_cluster_id").alias("kafka_cluster_id"),
                 F.when(F.col("by") == "kafka_broker_id", label("kafka_broker_id")).alias("kafka_broker_id"),
                 F.when(F.col("by") == "topic", label("topic")).alias("_topic_key"),
                 label("topic").alias("_topic"), label("partition").alias("_partition"), "skip_metadata")
         .where(~(F.col("skip_metadata") & (F.col("_topic") == METADATA_TOPIC))))
    # Replicas of a partition first, where the rule takes their maximum; then the groups of all rules at once.
    keys, by_partition = ["rule", "shape", "eval_ts", "kafka_cluster_id", "kafka_broker_id", "_topic_key"], F.col("shape") == "max_per_partition"
    number = ~F.isnan("value")
    parts = x.groupBy(*keys, F.when(by_partition, F.struct("_topic", "_partition")).alias("_part")).agg(
        F.sum("value").alias("sum"), F.count(F.when(number & (F.col("value") > 0), 1)).cast("double").alias("positive"),
        F.coalesce(F.max(F.when(number, F.col("value"))), F.lit(float("nan"))).alias("max"))
    value = F.when(by_partition, F.col("max")).when(F.col("shape") == "count_positive", F.col("positive")).otherwise(F.col("sum"))
    return (parts.groupBy(*keys).agg(F.sum(value).alias("value")).where("shape <> 'count_positive' or value > 0")
            .select("rule", "eval_ts", "kafka_cluster_id", "kafka_broker_id", F.col("_topic_key").alias("topic"), "value"))


def rule_series(instants: DataFrame, name: str) -> DataFrame:
    """One rule's result with its own columns."""
    rule = RULES_BY_NAME[name]
    out = evaluate_rules(instants.where(F.col("metric") == METRIC_PREFIX + rule.metric), [rule])
    cols = ["eval_ts", "kafka_cluster_id"] + ([rule.by] if rule.by else []) + ["value"]
    return out.select(*cols)
