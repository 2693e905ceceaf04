"""Running a stream to completion with idempotent per-batch output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def run_available(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, resuming from ``checkpoint``.

    ``on_batch`` must write its output under the batch id (overwrite), so a
    batch replayed after a failure replaces its own files and nothing doubles.
    A batch is not kept between its uses, so ``on_batch`` persists what it needs more than once.
    """
    q = (stream.writeStream.foreachBatch(on_batch)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def batch_path(base: str, batch_id: int) -> str:
    return f"{base}/batch={batch_id:012d}"


def read_batches(spark: SparkSession, base: str, schema) -> DataFrame:
    """What was written under ``base``; an empty table before the first write."""
    try:
        return spark.read.schema(schema).parquet(base)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
