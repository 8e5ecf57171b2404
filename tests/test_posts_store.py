"""Stored topic posts, relay messages and distinct estimates, on rows made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from lantern.operators import movies, topics
from lantern.session import new_work_dir
from lantern.sources import posts as ps


def test_topic_posts_read_back_as_written(spark):
    at = datetime(2026, 3, 2, 10, 5)
    rows = [(at, tag, k, "u", "t", [tag], "en") for k, tag in enumerate(["", "007", "a/b", "Tag"])]
    path = new_work_dir(spark, "test-topic-posts")
    for _ in range(2):
        ps.write_topic_posts(spark.createDataFrame(rows, ps.TOPIC_POSTS), path)
    assert sorted(map(tuple, ps.read_topic_posts(spark, path).collect())) == sorted(rows)


def test_messages_may_repeat_a_key(spark):
    values = [(1, '{"text":"a","x":1,"x":2}'), (2, '{"text":"b"'), (3, '{"user":{"a":1,"a":2},"text":"c"}')]
    found = ps.message_texts(spark.createDataFrame(values, "msg_id long, value string"))
    assert sorted(map(tuple, found.collect())) == [(1, "a"), (3, "c")]


def test_distinct_estimates_are_within_five_percent(spark):
    # movie m has 10 ** m users, each twice; window w has as many tags
    rows = spark.range(20_000).select((F.col("id") % 10_000).alias("user_id")).crossJoin(spark.range(1, 5).toDF("movie_id"))
    rows = rows.where("user_id < pow(10, movie_id)").withColumn("rating", F.lit(3.0))
    users = {r.movie_id: r.distinct_raters for r in movies.approx_distinct_raters(rows).collect()}
    tagged = rows.select(F.col("movie_id").alias("window_start"), F.array(F.col("user_id").cast("string")).alias("hashtags"))
    tags = {r.window_start: r.distinct_tags for r in topics.approx_distinct_tags(tagged).collect()}
    for found in (users, tags):
        assert set(found) == {1, 2, 3, 4}
        assert all(abs(n - 10**k) <= 0.05 * 10**k for k, n in found.items())
