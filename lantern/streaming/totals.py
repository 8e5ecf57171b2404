"""Running totals: streaming aggregates whose changes are appended to a table.

The totals are kept in Spark's own state store, under the stream's checkpoint. Each
micro-batch appends only the totals that it changed, under ``batch=<id>``, so its cost follows
its changes and not the size of the table. A replayed batch replaces its own folder. Readers
take the latest total of each key. Totals never expire, so late rows add to theirs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lantern.streaming.common import start_batches

BATCH = "batch"


def append_changes(changes: DataFrame, table: str, batch_id: int) -> None:
    """Add a micro-batch's changed rows to a table, in place of those of an earlier try."""
    changes.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH}={batch_id}")


def read_changes(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All changes with their ``batch``; none before the first batch."""
    schema = f"{schema}, {BATCH} long"
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_latest(spark: SparkSession, table: str, schema: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The latest row of each key, as of all batches or of those before one."""
    changes = read_changes(spark, table, schema)
    if before is not None:
        changes = changes.where(F.col(BATCH) < before)
    values = [x for x in changes.columns if x not in (*keys, BATCH)]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_latest"))
    return latest.select(*keys, *(F.col("_latest").getField(x).alias(x) for x in values))


def start_totals(
    totals: DataFrame, table: str, checkpoint: str, name: str, available_now: bool = False,
    then: Callable[[SparkSession, int], None] | None = None,
) -> StreamingQuery:
    """Keep ``table`` current with a streaming aggregate; ``then`` runs after each batch's changes are stored."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, table, batch_id)
        if then is not None:
            then(batch.sparkSession, batch_id)

    return start_batches(totals, handle, checkpoint, name, available_now, output_mode="update")
