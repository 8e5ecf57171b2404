"""Numbering rows in a global order without funnelling them through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lantern.session import new_work_dir

# monotonically_increasing_id puts the partition id above bit 33 and the row index below.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def rank_rows(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... following ``order`` over the whole DataFrame.

    A plain ``row_number()`` over an unpartitioned window moves every row into one task.
    Here the rows are range-partitioned and sorted on the order keys, each row learns its
    index within its partition, and a tiny table of per-partition row counts (one row per
    partition, broadcast) turns local indexes into global ranks. Tied rows get distinct
    ranks in an unspecified order, as ``row_number`` gives them.
    """
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = sorted_rows.withColumn("_rid", F.monotonically_increasing_id())
    # written once: computed twice, rows could be cut into other partitions each time
    path = new_work_dir(df.sparkSession, "ranking")
    numbered.write.parquet(path)
    tagged = df.sparkSession.read.schema(numbered.schema).parquet(path)
    tagged = tagged.withColumn("_part", F.shiftrightunsigned("_rid", _ROW_BITS)).withColumn(
        "_idx", F.col("_rid").bitwiseAND(F.lit(_ROW_MASK))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    ranked = tagged.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_idx") + 1).cast("int")).drop(
        "_rid", "_part", "_idx", "_offset"
    )
