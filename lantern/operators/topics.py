"""Emerging topics: per-window hashtag counts, growth, winners and their posts.

The growth of a tag is measured against the last window *in which it appeared*: a tag
absent from a window emits nothing and keeps its count. So deltas come from ``lag``
over the sparse (window, tag) counts, never over zero-filled gaps. After counting, a
tag has at most one row per window, so even a tag on a third of all posts is one
small partition of the ``lag`` window (its number of windows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lantern.functions import posts as pf

ENGLISH = "en"
WINDOW = "1 minute"


def project_posts(raw: DataFrame) -> DataFrame:
    """Flatten raw posts: post_id, ts, user_name, text, hashtags, language."""
    return raw.select(
        F.col("id").alias("post_id"),
        pf.epoch_millis_ts("timestamp_ms").alias("ts"),
        F.col("user.screen_name").alias("user_name"),
        "text",
        pf.hashtag_texts("entities").alias("hashtags"),
        F.col("lang").alias("language"),
    )


def eligible_posts(posts: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Posts whose language is exactly ``language`` and that carry at least one hashtag."""
    return posts.where((F.col("language") == language) & (F.size("hashtags") > 0))


def timed_eligible_posts(posts: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Eligible posts that also have an event time, as windowing needs."""
    return eligible_posts(posts, language).where(F.col("ts").isNotNull())


def with_windows(posts: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Add window_start and window_end of the epoch-aligned tumbling window holding ts."""
    w = F.window("ts", duration)
    return posts.withColumn("window_start", w.start).withColumn("window_end", w.end)


def hashtag_counts(windowed: DataFrame) -> DataFrame:
    """Occurrences of each tag per window (repeats within a post count): window_start, tag, count."""
    tags = windowed.select("window_start", F.explode("hashtags").alias("tag")).where(F.col("tag").isNotNull())
    return tags.groupBy("window_start", "tag").agg(F.count(F.lit(1)).alias("count"))


def hashtag_deltas(counts: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Add delta: count minus the tag's count in its latest earlier window having one, else 0.

    ``earlier`` (tag, earlier_count) gives each tag's last count before the first
    window of ``counts``, when ``counts`` holds only the later windows of a longer
    history; tags absent from it start from 0.
    """
    prev = F.lag("count", 1).over(Window.partitionBy("tag").orderBy("window_start"))
    if earlier is None:
        return counts.withColumn("delta", F.col("count") - F.coalesce(prev, F.lit(0)))
    seeded = counts.join(earlier, "tag", "left")
    delta = F.col("count") - F.coalesce(prev, F.col("earlier_count"), F.lit(0))
    return seeded.withColumn("delta", delta).drop("earlier_count")


def last_counts_before(counts: DataFrame, start: Column) -> DataFrame:
    """Each tag's count in its latest window before ``start``: tag, earlier_count."""
    older = counts.where(F.col("window_start") < start)
    return older.groupBy("tag").agg(F.max_by("count", "window_start").alias("earlier_count"))


def rank_topics(deltas: DataFrame) -> DataFrame:
    """Rank each window's tags by delta descending, then tag descending by UTF-8 bytes."""
    w = Window.partitionBy("window_start").orderBy(F.col("delta").desc(), F.col("tag").desc())
    return deltas.select("window_start", F.row_number().over(w).cast("int").alias("rank"), "tag", "delta")


def emerging_topics(deltas: DataFrame) -> DataFrame:
    """Per window, the tag with greatest (delta, tag): window_start, topic, count, delta.

    A plain aggregate of ``max(struct(delta, tag, count))``: partial maxima per task, no
    sort. Zero or negative deltas can win; ties go to the greater tag.
    """
    best = deltas.groupBy("window_start").agg(F.max(F.struct("delta", "tag", "count")).alias("_best"))
    return best.select(
        "window_start",
        F.col("_best.tag").alias("topic"),
        F.col("_best.count").alias("count"),
        F.col("_best.delta").alias("delta"),
    )


def topic_posts(windowed: DataFrame, topics: DataFrame) -> DataFrame:
    """Each window's posts that carry the window's topic, once per post row.

    One winner per window, so the join never fans out; the winners side has one row per
    window and is broadcast by adaptive execution when small.
    """
    joined = windowed.join(topics.select("window_start", "topic"), "window_start")
    return joined.where(F.array_contains("hashtags", F.col("topic"))).select(
        "window_start", "topic", "post_id", "user_name", "text", "hashtags", "language"
    )


# Windows per block when filling empty windows: one day of one-minute windows.
WINDOWS_PER_BLOCK = 1440


def current_topic(topics: DataFrame, duration: str = WINDOW, block: int = WINDOWS_PER_BLOCK) -> DataFrame:
    """A topic for every window from the first to the last: window_start, has_posts, topic.

    An empty window repeats the latest earlier winner. The windows are generated and
    filled in blocks of ``block`` consecutive windows: each block fills its own gaps
    in a window partitioned by block, and the last winner of earlier blocks comes from
    a running ``last`` over one row per block. No step sees more than one block's
    windows, however long the time span.
    """
    dur = F.unix_micros(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {duration}"))
    bounds = topics.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi")).where(F.col("lo").isNotNull())
    spans = bounds.select(
        F.unix_micros("lo").alias("lo"), dur.alias("dur"),
        ((F.unix_micros("hi") - F.unix_micros("lo")) / dur).cast("long").alias("last"),
    )
    last_block = (F.col("last") / block).cast("long")
    blocks = spans.select("lo", "dur", "last", F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("block"))
    first = F.col("block") * block
    windows = blocks.select(
        "block",
        F.explode(F.sequence(first, F.least(F.col("last"), first + F.lit(block - 1)))).alias("idx"),
        "lo",
        "dur",
    ).select("block", F.timestamp_micros(F.col("lo") + F.col("idx") * F.col("dur")).alias("window_start"))
    filled = windows.join(topics.select("window_start", "topic"), "window_start", "left")
    in_block = F.last("topic", ignorenulls=True).over(
        Window.partitionBy("block").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    )
    block_last = filled.where(F.col("topic").isNotNull()).groupBy("block").agg(
        F.max_by("topic", "window_start").alias("block_topic")
    )
    earlier = (
        blocks.select("block")
        .join(block_last, "block", "left")
        .select(
            "block",
            F.last("block_topic", ignorenulls=True)
            .over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
            .alias("earlier_topic"),
        )
    )
    return (
        filled.select("block", "window_start", "topic", in_block.alias("_filled"))
        .join(earlier, "block")
        .select(
            "window_start",
            F.col("topic").isNotNull().alias("has_posts"),
            F.coalesce("_filled", "earlier_topic").alias("topic"),
        )
    )


def topic_state(counts: DataFrame) -> DataFrame:
    """Per tag, its latest window with a count and that count: tag, last_window, last_count."""
    latest = counts.groupBy("tag").agg(F.max(F.struct("window_start", "count")).alias("_last"))
    return latest.select("tag", F.col("_last.window_start").alias("last_window"), F.col("_last.count").alias("last_count"))


def tag_first_seen(counts: DataFrame) -> DataFrame:
    """Per tag, its earliest window with a count and that count: tag, first_window, first_count."""
    first = counts.groupBy("tag").agg(F.min(F.struct("window_start", "count")).alias("_first"))
    return first.select(
        "tag", F.col("_first.window_start").alias("first_window"), F.col("_first.count").alias("first_count")
    )


def posts_with_tag(posts: DataFrame, tag: str) -> DataFrame:
    """Posts whose hashtags hold exactly ``tag`` (case-sensitive, no '#')."""
    return posts.where(F.array_contains("hashtags", F.lit(tag)))


def track_keywords(posts: DataFrame, phrases: list[str]) -> DataFrame:
    """Posts whose text matches any keyword phrase, ignoring case; no phrases keeps all."""
    return posts.where(pf.matches_keywords("text", phrases))


def approx_distinct_tags(windowed: DataFrame, index_bits: int = 14) -> DataFrame:
    """Estimate the distinct (case-sensitive) tags per window, with sketches that stay small for few tags."""
    tags = windowed.select("window_start", F.explode("hashtags").alias("tag"))
    return tags.groupBy("window_start").agg(F.hll_sketch_estimate(F.hll_sketch_agg("tag", index_bits)).cast("double").alias("distinct_tags"))


def related_hashtags(posts: DataFrame) -> DataFrame:
    """Tags that posts carry together: tag_a, tag_b (the greater), posts_together, similarity.

    A tag counts once per post. ``similarity`` is the share of posts with both tags among those
    with either. Pairs are counted before the shuffle, so a tag on a third of all posts
    costs one row per task and partner.
    """
    tags = posts.select(F.array_sort(F.array_distinct(F.filter("hashtags", lambda t: t.isNotNull()))).alias("tags"))
    counts = tags.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))
    first = tags.where(F.size("tags") > 1).select("tags", F.posexplode("tags").alias("pos", "tag_a"))
    pairs = first.select("tag_a", F.explode(F.expr("slice(tags, pos + 2, size(tags))")).alias("tag_b"))
    together = pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts_together"))
    for side in ("tag_a", "tag_b"):
        together = together.join(counts.select(F.col("tag").alias(side), F.col("posts").alias(f"_{side}")), side)
    either = F.col("_tag_a") + F.col("_tag_b") - F.col("posts_together")
    return together.select("tag_a", "tag_b", "posts_together", (F.col("posts_together") / either).alias("similarity"))
