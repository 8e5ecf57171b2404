"""Intermediate tables, and joins that broadcast only what was counted first."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.session import new_work_dir

#: Tables with so many values, some tens of megabytes, may be sent to every executor.
MAX_BROADCAST_VALUES = 2_000_000

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def short_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Send rows to Python in batches of about ``size`` bytes for the jobs that run inside.

    By default a batch may hold 64 MB of long texts, at once in the JVM and in the Python worker.
    """
    before = spark.conf.get(_BATCH_BYTES)
    spark.conf.set(_BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES, before)


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the cluster's shared folder and read it back, cutting its lineage.

    Lost executors then cost a reread, not a recomputation.
    """
    path = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def small_or_plain(frame: DataFrame, values: Column | None = None) -> DataFrame:
    """The frame, marked for broadcasting if a count shows that it is small.

    ``values`` says how many values a row holds, for rows that are not of a fixed size.
    """
    held = frame.agg(F.sum(F.lit(1) if values is None else 1 + values)).first()[0] or 0
    return F.broadcast(frame) if held <= MAX_BROADCAST_VALUES else frame
