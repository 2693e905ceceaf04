"""Session settings and the shared working folder used by jobs that write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC everywhere, adaptive execution with skew
# handling, and Arrow for the few vectorised Python steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Constraint inference explodes on the wide, aliased projections of decoded
    # change images; the jobs push their filters explicitly instead.
    "spark.sql.constraintPropagation.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidemark",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.setdefault("spark.driver.memory", "16g")
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Jobs interpret every instant in UTC and plan without constraint inference."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written table versions.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only a local-mode session without one gets a fresh private
    folder, so tests and single-machine runs work out of the box.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if ctx_dir.isDefined():
        return ctx_dir.get().rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set("spark.checkpoint.dir", local)
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    path = f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def checkpointed(df, eager: bool = True):
    """Cut a long lineage by writing ``df`` to the shared checkpoint folder."""
    spark = df.sparkSession
    shared_dir(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=eager)
