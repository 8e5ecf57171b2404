"""Unusual values and large inputs; all rows here are made up for the tests."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from lantern.functions.posts import epoch_millis_ts
from lantern.operators.ranking import rank_rows
from lantern.operators.words import merge_partial_counts


def test_far_times_are_kept_and_line_ends_are_not_digits(spark):
    rows = spark.createDataFrame([("9999999999999",), ("12\n",), ("9223372036854775",), ("9223372036854776",)], "ms string")
    found = [x[0] for x in rows.select(F.unix_millis(epoch_millis_ts("ms"))).collect()]
    assert found == [9999999999999, None, 9223372036854775, None]


def test_counts_near_64_bits_add_up_in_any_order(spark):
    top = str((1 << 63) - 1)
    for order in ([top, "1", "-1"], ["-1", "1", top]):
        rows = spark.createDataFrame([("s", "w", x) for x in order] + [("s", "v", "12\n")], "shard string, word string, count string")
        assert merge_partial_counts(rows.coalesce(1)).collect() == [("w", int(top))]


def test_ranks_of_a_large_join_are_1_to_n(spark):
    left = spark.range(200_000).select("id", F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("pad"))
    joined = left.repartition(64, "key").join(spark.range(200_000).repartition(64), "id")
    ranked = rank_rows(joined, [F.col("key")])
    wrong = ranked.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(wrong) == (200_000, 1, 200_000)
    again = ranked.select("key", F.lead("key").over(Window.partitionBy(F.col("rank") % 1).orderBy("rank")).alias("next"))
    assert again.where("next < key").isEmpty()
