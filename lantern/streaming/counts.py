"""Running counts kept current as rows arrive: words, movie ratings and hashtags.

Each is the batch aggregate of the same name, run as a stream (``lantern.streaming.totals``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lantern.operators import movies as mo
from lantern.operators import topics as to
from lantern.operators import words as wo
from lantern.streaming.totals import read_latest, start_totals

WORD_COUNTS = "word string, count long"
MOVIE_SUMS = "movie_id long, review_count long, rating_sum double"
TAG_COUNTS = "window_start timestamp, tag string, count long"


def start_word_counts(lines: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep ``table`` current with the counts of the ASCII-letter words of streaming lines."""
    return start_totals(wo.letter_word_counts(lines), table, checkpoint, "word_counts", available_now)


def read_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current word counts: word, count."""
    return read_latest(spark, table, WORD_COUNTS, ["word"])


def start_movie_stats(ratings: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep ``table`` current with the number and sum of each movie's streaming ratings."""
    sums = mo.rating_stats(ratings).select("movie_id", "review_count", "rating_sum")
    return start_totals(sums, table, checkpoint, "movie_stats", available_now)


def read_movie_stats(spark: SparkSession, table: str) -> DataFrame:
    """The current statistics: movie_id, review_count, rating_sum, avg_rating."""
    sums = read_latest(spark, table, MOVIE_SUMS, ["movie_id"])
    return sums.withColumn("avg_rating", F.col("rating_sum") / F.col("review_count"))


def tag_counts(posts: DataFrame) -> DataFrame:
    """(window_start, tag, count) of projected posts, eligible ones only."""
    return to.hashtag_counts(to.with_windows(to.timed_eligible_posts(posts)))


def start_hashtag_counts(raw_posts: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep ``table`` current with the hashtag counts per minute of streaming raw posts."""
    return start_totals(tag_counts(to.project_posts(raw_posts)), table, checkpoint, "hashtag_counts", available_now)


def read_hashtag_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current counts: window_start, tag, count."""
    return read_latest(spark, table, TAG_COUNTS, ["window_start", "tag"])
