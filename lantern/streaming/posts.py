"""Append-only post streams: the staging ingest and sentiment labelling.

A micro-batch lands exactly once, also when it is retried after a failure: the ingest writes
with Spark's file sink, and each batch of labels replaces its own folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lantern.operators import sentiment as so
from lantern.operators import topics as to
from lantern.streaming.common import DEFAULT_INTERVAL, start_batches
from lantern.streaming.totals import BATCH, append_changes, read_changes

STAGED_POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("language", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("hour", T.IntegerType()),
    ]
)
LABELLED_POSTS = "post_id long, score double, sentiment string"


def utc_wall_time(ts: Column) -> Column:
    """The UTC wall-clock time of a timestamp, whatever the session time zone."""
    return F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz"))


def staged_posts(raw_posts: DataFrame, phrases: Sequence[str] = ()) -> DataFrame:
    """Flattened English posts with an event time and a hashtag that match the keywords.

    Adds dt (UTC date of ts) and hour (its UTC hour), the staging partition columns.
    """
    posts = to.track_keywords(to.timed_eligible_posts(to.project_posts(raw_posts)), list(phrases))
    wall = utc_wall_time(F.col("ts"))
    return posts.withColumn("dt", F.to_date(wall)).withColumn("hour", F.hour(wall).cast("int"))


def _append(df: DataFrame, path: str, checkpoint: str, name: str, partitions: Sequence[str], available_now: bool) -> StreamingQuery:
    writer = df.writeStream.queryName(name).format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=DEFAULT_INTERVAL)
    return writer.outputMode("append").start()


def start_ingest(raw_posts: DataFrame, staging: str, checkpoint: str, phrases: Sequence[str] = (), available_now: bool = False) -> StreamingQuery:
    """Append eligible, keyword-matching posts to ``staging``, partitioned by dt and hour."""
    return _append(staged_posts(raw_posts, phrases), staging, checkpoint, "ingest_posts", ["dt", "hour"], available_now)


def staged_stream(spark: SparkSession, staging: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The staged posts as a stream of its own."""
    return spark.readStream.schema(STAGED_POSTS).option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(staging)


def read_staged(spark: SparkSession, staging: str) -> DataFrame:
    """The staged posts, read with their fixed schema."""
    return spark.read.schema(STAGED_POSTS).parquet(staging)


def start_sentiment(raw_posts: DataFrame, lexicon: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append post_id, score and sentiment of every arriving post row to ``table``.

    A lexicon that fits into the scoring expression is read once, when the stream starts; each
    micro-batch joins a larger one. A replayed batch replaces its own rows.
    """
    inline = so.words_by_score(lexicon)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_changes(so.detect_sentiment(batch, lexicon, inline=inline), table, batch_id)

    return start_batches(raw_posts.select("id", "text"), handle, checkpoint, "sentiment", available_now)


def read_labelled(spark: SparkSession, table: str) -> DataFrame:
    """The labelled posts: post_id, score, sentiment."""
    return read_changes(spark, table, LABELLED_POSTS).drop(BATCH)
