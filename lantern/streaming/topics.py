"""Emerging topics on a stream: winners, a report of every window, and labelled posts.

The stream's state are the counts of tags per one-minute window (``lantern.streaming.totals``).
After each micro-batch, growth and winners are computed anew from the earliest window
that it changed, each tag starting from its last count before that. Changed winners are appended to
the topics table, and the report, in which a window without posts repeats the topic before
it, is corrected from there on. So late posts change whatever they would have changed in
time, and the result equals the batch result.

Saved posts lie under ``topic=<tag>/window_start=<start>``. A repeat winner never loses earlier
windows; when a window's winner changes, readers keep only the posts of the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lantern.operators import sentiment as so
from lantern.operators import topics as to
from lantern.sources import posts as ps
from lantern.streaming.counts import TAG_COUNTS, read_hashtag_counts, tag_counts
from lantern.streaming.posts import read_staged, utc_wall_time
from lantern.streaming.totals import BATCH, append_changes, read_changes, read_latest, start_totals

TOPICS = "window_start timestamp, topic string, count long, delta long"
REPORT = "window_start timestamp, has_posts boolean, topic string"
LABELLED_TOPIC_POSTS = T.StructType(ps.TOPIC_POSTS.fields + [T.StructField("sentiment", T.StringType())])


class TopicStore:
    """Folders of one emerging-topics stream: counts, topics, the report and posts."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.counts = f"{root}/tag_counts"
        self.topics = f"{root}/topics"
        self.report = f"{root}/report"
        self.posts = f"{root}/topic_posts"


def _earliest(changes: DataFrame, batch_id: int):
    """The first window that a batch changed, as a literal, or None. It travels in microseconds, free of time zones."""
    micros = changes.where(F.col(BATCH) == batch_id).agg(F.unix_micros(F.min("window_start"))).first()[0]
    return None if micros is None else F.timestamp_micros(F.lit(micros))


def _update_topics(spark: SparkSession, store: TopicStore, batch_id: int) -> None:
    """Correct winners and report after a batch's counts are stored."""
    start = _earliest(read_changes(spark, store.counts, TAG_COUNTS), batch_id)
    if start is None:
        return
    counts = read_hashtag_counts(spark, store.counts)
    deltas = to.hashtag_deltas(counts.where(F.col("window_start") >= start), to.last_counts_before(counts, start))
    winners = to.emerging_topics(deltas).select("window_start", "topic", "count", "delta")
    known = read_latest(spark, store.topics, TOPICS, ["window_start"], before=batch_id)
    append_changes(winners.exceptAll(known), store.topics, batch_id)

    start = _earliest(read_changes(spark, store.topics, TOPICS), batch_id)
    if start is None:
        return
    topics = read_topics(spark, store)
    # the window with posts before it fills the gap up to it
    before = topics.where(F.col("window_start") < start).agg(F.unix_micros(F.max("window_start"))).first()[0]
    start = start if before is None else F.timestamp_micros(F.lit(before))
    append_changes(to.current_topic(topics.where(F.col("window_start") >= start)), store.report, batch_id)


def start_emerging_topics(raw_posts: DataFrame, root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep each one-minute window's emerging topic and the topic report current as raw posts stream in."""
    store = TopicStore(root)
    counts = tag_counts(to.project_posts(raw_posts))
    update = lambda spark, batch_id: _update_topics(spark, store, batch_id)
    return start_totals(counts, store.counts, checkpoint, "emerging_topics", available_now, then=update)


def read_topics(spark: SparkSession, store: TopicStore | str) -> DataFrame:
    """Each window's winner after the latest batch: window_start, topic, count, delta."""
    store = store if isinstance(store, TopicStore) else TopicStore(store)
    return read_latest(spark, store.topics, TOPICS, ["window_start"])


def read_topic_report(spark: SparkSession, root: str) -> DataFrame:
    """The stored report, with every window from the first to the last: window_start, has_posts, topic."""
    return read_latest(spark, TopicStore(root).report, REPORT, ["window_start"])


def read_tag_state(spark: SparkSession, root: str) -> DataFrame:
    """Each tag's latest window and count in the stream's state: tag, last_window, last_count."""
    return to.topic_state(read_hashtag_counts(spark, TopicStore(root).counts))


def _save_topic_posts(spark: SparkSession, store: TopicStore, staging: str, lexicon: DataFrame, inline: dict[int, list[str]] | None, batch_id: int) -> None:
    """Write the posts of the windows that a batch touched, or whose winner it changed, anew."""
    changed = [read_changes(spark, table, schema).where(F.col(BATCH) == batch_id).select("window_start") for table, schema in ((store.counts, TAG_COUNTS), (store.topics, TOPICS))]
    windows = changed[0].union(changed[1]).distinct().join(read_topics(spark, store), "window_start")
    # dt and hour are partition columns of the staged posts, so only the hours of these windows are read
    wall = utc_wall_time(F.col("window_start"))
    wanted = windows.select("window_start", F.to_date(wall).alias("dt"), F.hour(wall).cast("int").alias("hour"))
    staged = read_staged(spark, staging).join(wanted.select("dt", "hour").distinct(), ["dt", "hour"], "left_semi")
    labelled = so.detect_sentiment(to.topic_posts(to.with_windows(staged), windows), lexicon, keep=ps.TOPIC_POST_COLUMNS, inline=inline)
    (
        labelled.drop("score").withColumn(ps.TOPIC_FOLDER, F.col("topic"))
        .hint("rebalance", ps.TOPIC_FOLDER, "window_start")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(ps.TOPIC_FOLDER, "window_start")
        .parquet(store.posts)
    )


def start_emerging_topics_job(
    staged_posts: DataFrame, staging: str, lexicon: DataFrame, root: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """The whole job after the ingest: winners, the topic report, and the winners' posts with their sentiment.

    ``staged_posts`` is a stream over ``staging``, the table that ``start_ingest`` fills. The ingest and
    this job run side by side, each with a checkpoint of its own.
    """
    store = TopicStore(root)
    inline = so.words_by_score(lexicon)

    def update(spark: SparkSession, batch_id: int) -> None:
        _update_topics(spark, store, batch_id)
        _save_topic_posts(spark, store, staging, lexicon, inline, batch_id)

    return start_totals(tag_counts(staged_posts), store.counts, checkpoint, "emerging_topics_job", available_now, then=update)


def read_topic_posts(spark: SparkSession, root: str) -> DataFrame:
    """The saved posts of each window's current winner, with their sentiment.

    A window whose winner changed after its posts were saved keeps an older partition;
    the semi-join with the latest winners leaves it out.
    """
    store = TopicStore(root)
    saved = spark.read.schema(f"{LABELLED_TOPIC_POSTS.toDDL()}, {ps.TOPIC_FOLDER} string").parquet(store.posts)
    winners = read_topics(spark, store).select("window_start", "topic")
    return saved.join(winners, ["window_start", "topic"], "left_semi").select(*LABELLED_TOPIC_POSTS.fieldNames())
