"""Emerging-topic queries over a tables folder, in batch.

A post is eligible when its language is exactly 'en', it has an event time and at
least one hashtag. Windows are epoch-aligned one-minute tumbling windows. The
``*_SQL`` constants state the same results in DuckDB SQL over views named after the
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.operators import sentiment as so
from lantern.operators import topics as to
from lantern.operators.influence import user_influence
from lantern.session import ensure_checkpoint_dir, new_work_dir
from lantern.sources import posts as ps
from lantern.sources.tables import read_table
from lantern.plans.sentiment import LABEL_EXPR, LEX_CTE, SCORE_OF_TEXT

# Phrases the keyword query tracks by default.
DEFAULT_PHRASES = ["quorvixlive", "love great", "café"]
# Tag the tag filter keeps by default.
DEFAULT_TAG = "QuorvixLive"

POST_COLUMNS = ["post_id", "ts", "user_name", "text", "hashtags", "language"]
TOPIC_POST_COLUMNS = ["window_start", "topic", "post_id", "user_name", "text", "hashtags", "language"]


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to.project_posts(read_table(spark, tables_dir, "posts_raw"))


def _windowed(spark: SparkSession, tables_dir: str, duration: str = to.WINDOW) -> DataFrame:
    return to.with_windows(to.timed_eligible_posts(_posts(spark, tables_dir)), duration)


def _deltas(spark: SparkSession, tables_dir: str, duration: str = to.WINDOW) -> DataFrame:
    return to.hashtag_deltas(to.hashtag_counts(_windowed(spark, tables_dir, duration)))


def project_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw post flattened: post_id, ts, user_name, text, hashtags, language."""
    return _posts(spark, tables_dir)


def eligible_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English posts with at least one hashtag (event time may be null)."""
    return to.eligible_posts(_posts(spark, tables_dir))


def track_keywords(spark: SparkSession, tables_dir: str, phrases: list[str] | None = None) -> DataFrame:
    """Posts whose text matches any phrase, ignoring case: post_id, text."""
    wanted = DEFAULT_PHRASES if phrases is None else phrases
    return to.track_keywords(_posts(spark, tables_dir), wanted).select("post_id", "text")


def posts_with_tag(spark: SparkSession, tables_dir: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Posts carrying exactly ``tag``: post_id, user_name, hashtags."""
    return to.posts_with_tag(_posts(spark, tables_dir), tag).select("post_id", "user_name", "hashtags")


def post_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each eligible post's window: post_id, ts, window_start, window_end."""
    return _windowed(spark, tables_dir).select("post_id", "ts", "window_start", "window_end")


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag occurrences per window: window_start, tag, count."""
    return to.hashtag_counts(_windowed(spark, tables_dir))


def hashtag_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag growth per window against its last appearance: window_start, tag, count, delta."""
    return _deltas(spark, tables_dir)


def rank_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window's tags ranked by growth: window_start, rank, tag, delta."""
    return to.rank_topics(_deltas(spark, tables_dir))


def emerging_topics_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window's fastest-growing tag: window_start, topic, count, delta."""
    return to.emerging_topics(_deltas(spark, tables_dir))


def current_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A topic for every window, empty windows repeating the previous: window_start, has_posts, topic."""
    ensure_checkpoint_dir(spark)
    # The winners (one row per window) are read several times by the fill; a reliable
    # checkpoint computes them once instead of rescanning the posts for each use.
    winners = to.emerging_topics(_deltas(spark, tables_dir)).checkpoint(eager=True)
    return to.current_topic(winners)


def topic_state_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store each tag's latest window and count as a table, and read it: tag, last_window, last_count."""
    out = out_dir or new_work_dir(spark, "topic-state")
    state = to.topic_state(to.hashtag_counts(_windowed(spark, tables_dir)))
    state.write.parquet(out)
    return spark.read.schema(state.schema).parquet(out)


def tag_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tag's first window among eligible posts and its count there: tag, first_window, first_count."""
    return to.tag_first_seen(to.hashtag_counts(_windowed(spark, tables_dir)))


def approx_distinct_tags_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tags per window: window_start, distinct_tags."""
    return to.approx_distinct_tags(_windowed(spark, tables_dir))


def emerging_topic_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window's eligible posts that carry its emerging topic."""
    windowed = _windowed(spark, tables_dir)
    topics = to.emerging_topics(to.hashtag_deltas(to.hashtag_counts(windowed)))
    return to.topic_posts(windowed, topics)


def emerging_topic_posts_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The emerging-topic posts, each with its sentiment label.

    Sentiment is computed after the selection, so only selected posts are scored.
    """
    selected = emerging_topic_posts(spark, tables_dir)
    lexicon = read_table(spark, tables_dir, "lexicon")
    return so.detect_sentiment(selected, lexicon, keep=TOPIC_POST_COLUMNS).drop("score")


def topic_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window and label, the number of selected posts: window_start, topic, label, posts."""
    labelled = emerging_topic_posts_labelled(spark, tables_dir)
    return labelled.groupBy("window_start", "topic", F.col("sentiment").alias("label")).agg(
        F.count(F.lit(1)).alias("posts")
    )


def write_topic_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the emerging-topic posts partitioned by topic and window; return them read back."""
    out = out_dir or new_work_dir(spark, "topic-posts")
    ps.write_topic_posts(emerging_topic_posts(spark, tables_dir), out)
    return ps.read_topic_posts(spark, out).select(*TOPIC_POST_COLUMNS)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_messages")


def parse_post_messages(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Relay JSON messages parsed into posts; every other message goes to a quarantine table.

    Returns msg_id, post_id, ts, user_name, text, hashtags, language for each message
    that is a JSON object with an integer 'id' and a string 'text'. The msg_id and raw
    value of every other message are written as Parquet under ``quarantine_dir`` (a
    fresh folder under the checkpoint root by default). A bad message never fails the job.
    """
    posts, quarantine = ps.message_posts(_messages(spark, tables_dir))
    quarantine.write.mode("errorifexists").parquet(quarantine_dir or new_work_dir(spark, "quarantine"))
    return posts


def post_text_relay_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole relay job: forward the text of every message that carries a string 'text'.

    Messages are taken in arrival order (received_at, then msg_id): the texts are
    range-partitioned and sorted on that order, so the part files written to
    ``out_dir`` follow arrival order end to end without gathering them in one task.
    Malformed, blank and text-less messages are skipped. Returns msg_id and text read
    back from the relayed output.
    """
    out = out_dir or new_work_dir(spark, "relay")
    texts = ps.message_texts(_messages(spark, tables_dir), keep=("msg_id", "received_at"))
    texts.orderBy("received_at", "msg_id").select("msg_id", "text").write.mode("errorifexists").json(out)
    return spark.read.schema("msg_id bigint, text string").json(out)


def related_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags of eligible posts that appear together: tag_a, tag_b, posts_together, similarity."""
    return to.related_hashtags(to.eligible_posts(_posts(spark, tables_dir)))


def influential_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who is mentioned by users who are themselves influential: user_name, mentioned_by, influence."""
    return user_influence(_posts(spark, tables_dir))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, over views named after the tables.
# ---------------------------------------------------------------------------

POSTS_CTE = """
posts AS (
  SELECT id AS post_id,
         CASE WHEN regexp_full_match(timestamp_ms, '[+-]?[0-9]+')
              THEN make_timestamp(TRY_CAST(timestamp_ms AS BIGINT) * 1000) END AS ts,
         "user".screen_name AS user_name, text,
         CASE WHEN entities IS NULL OR entities.hashtags IS NULL THEN NULL
              ELSE list_transform(entities.hashtags, lambda h: h.text) END AS hashtags,
         lang AS language
  FROM posts_raw)
"""

WINDOWED_CTE = POSTS_CTE + """,
windowed AS (
  SELECT *, time_bucket(INTERVAL 1 minute, ts, TIMESTAMP '1970-01-01') AS window_start
  FROM posts WHERE language = 'en' AND len(hashtags) > 0 AND ts IS NOT NULL),
tag_counts AS (
  SELECT window_start, tag, count(*)::BIGINT AS count
  FROM (SELECT window_start, unnest(hashtags) AS tag FROM windowed) WHERE tag IS NOT NULL
  GROUP BY window_start, tag),
deltas AS (
  SELECT window_start, tag, count,
         count - coalesce(lag(count) OVER (PARTITION BY tag ORDER BY window_start), 0) AS delta
  FROM tag_counts),
winners AS (
  SELECT window_start, arg_max(tag, (delta, tag)) AS topic, max((delta, tag)) AS best
  FROM deltas GROUP BY window_start),
topics AS (
  SELECT w.window_start, w.topic, d.count, d.delta
  FROM winners w JOIN deltas d ON d.window_start = w.window_start AND d.tag = w.topic)
"""

PROJECT_POSTS_SQL = f"WITH {POSTS_CTE} SELECT post_id, ts, user_name, text, hashtags, language FROM posts"

ELIGIBLE_POSTS_SQL = f"""WITH {POSTS_CTE}
SELECT post_id, ts, user_name, text, hashtags, language FROM posts WHERE language = 'en' AND len(hashtags) > 0"""

POSTS_WITH_TAG_SQL = f"""WITH {POSTS_CTE}
SELECT post_id, user_name, hashtags FROM posts WHERE list_contains(hashtags, 'QuorvixLive')"""

POST_WINDOWS_SQL = f"""WITH {WINDOWED_CTE}
SELECT post_id, ts, window_start, window_start + INTERVAL 1 minute AS window_end FROM windowed"""

HASHTAG_COUNTS_SQL = f"WITH {WINDOWED_CTE} SELECT window_start, tag, count FROM tag_counts"

HASHTAG_DELTAS_SQL = f"WITH {WINDOWED_CTE} SELECT window_start, tag, count, CAST(delta AS BIGINT) AS delta FROM deltas"

RANK_TOPICS_SQL = f"""WITH {WINDOWED_CTE}
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY delta DESC, tag DESC) AS INTEGER) AS rank,
       tag, CAST(delta AS BIGINT) AS delta
FROM deltas"""

EMERGING_TOPICS_BATCH_SQL = f"""WITH {WINDOWED_CTE}
SELECT window_start, topic, count, CAST(delta AS BIGINT) AS delta FROM topics"""

TOPIC_STATE_SNAPSHOT_SQL = f"""WITH {WINDOWED_CTE}
SELECT tag, max(window_start) AS last_window, arg_max(count, window_start) AS last_count
FROM tag_counts GROUP BY tag"""

CURRENT_TOPIC_SQL = f"""WITH {WINDOWED_CTE},
bounds AS (SELECT min(window_start) AS lo, max(window_start) AS hi FROM topics),
all_windows AS (SELECT unnest(range(lo, hi + INTERVAL 1 minute, INTERVAL 1 minute)) AS window_start FROM bounds),
filled AS (SELECT a.window_start, t.topic FROM all_windows a LEFT JOIN topics t USING (window_start))
SELECT window_start, topic IS NOT NULL AS has_posts,
       last_value(topic IGNORE NULLS) OVER (ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS topic
FROM filled"""

EMERGING_TOPIC_POSTS_SQL = f"""WITH {WINDOWED_CTE}
SELECT p.window_start, t.topic, p.post_id, p.user_name, p.text, p.hashtags, p.language
FROM windowed p JOIN topics t ON p.window_start = t.window_start
WHERE list_contains(p.hashtags, t.topic)"""

WRITE_TOPIC_POSTS_SQL = EMERGING_TOPIC_POSTS_SQL

PARSE_POST_MESSAGES_SQL = """
WITH m AS (SELECT msg_id, TRY_CAST(value AS JSON) AS j FROM post_messages)
SELECT msg_id, CAST(json_extract(j, '$.id') AS BIGINT) AS post_id,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.timestamp_ms'), '[+-]?[0-9]+')
            THEN make_timestamp(TRY_CAST(json_extract_string(j, '$.timestamp_ms') AS BIGINT) * 1000) END AS ts,
       json_extract_string(j, '$.user.screen_name') AS user_name,
       json_extract_string(j, '$.text') AS text,
       CASE WHEN json_type(j, '$.entities.hashtags') = 'ARRAY'
            THEN list_transform(CAST(json_extract(j, '$.entities.hashtags') AS JSON[]), lambda h: json_extract_string(h, '$.text')) END
         AS hashtags,
       json_extract_string(j, '$.lang') AS language
FROM m
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR' AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')"""

POST_TEXT_RELAY_JOB_SQL = """
WITH m AS (SELECT msg_id, TRY_CAST(value AS JSON) AS j FROM post_messages)
SELECT msg_id, json_extract_string(j, '$.text') AS text
FROM m WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR'"""

EMERGING_TOPIC_POSTS_LABELLED_SQL = f"""WITH {WINDOWED_CTE}, {LEX_CTE},
selected AS (
  SELECT p.window_start, t.topic, p.post_id, p.user_name, p.text, p.hashtags, p.language,
         {SCORE_OF_TEXT.format(t='p.text')} AS score
  FROM windowed p JOIN topics t ON p.window_start = t.window_start, lex
  WHERE list_contains(p.hashtags, t.topic))
SELECT window_start, topic, post_id, user_name, text, hashtags, language, {LABEL_EXPR.format(s='score')} AS sentiment
FROM selected"""

TOPIC_SENTIMENT_SUMMARY_SQL = f"""WITH labelled AS ({EMERGING_TOPIC_POSTS_LABELLED_SQL})
SELECT window_start, topic, sentiment AS label, count(*)::BIGINT AS posts FROM labelled GROUP BY ALL"""

TRACK_KEYWORDS_SQL = f"""WITH {POSTS_CTE},
tokens AS (SELECT post_id, text, list_transform(regexp_extract_all(text, '[\\p{{L}}\\p{{Nd}}_]+'), lambda x: lower(x)) AS toks FROM posts)
SELECT post_id, text FROM tokens
WHERE list_contains(toks, 'quorvixlive') OR (list_contains(toks, 'love') AND list_contains(toks, 'great'))
   OR list_contains(toks, 'café')"""

INGEST_POSTS_SQL = f"""WITH {POSTS_CTE}
SELECT post_id, ts, user_name, text, hashtags, language, CAST(ts AS DATE) AS dt, CAST(hour(ts) AS INTEGER) AS hour
FROM posts WHERE language = 'en' AND len(hashtags) > 0 AND ts IS NOT NULL"""

TAG_FIRST_SEEN_SQL = f"""WITH {WINDOWED_CTE}
SELECT tag, min(window_start) AS first_window, arg_min(count, window_start) AS first_count
FROM tag_counts GROUP BY tag"""

RELATED_HASHTAGS_SQL = f"""WITH {POSTS_CTE},
tagged AS (SELECT row_number() OVER () AS post, hashtags FROM posts WHERE language = 'en' AND len(hashtags) > 0),
tags AS (SELECT DISTINCT post, unnest(hashtags) AS tag FROM tagged),
counts AS (SELECT tag, count(*) AS posts FROM tags WHERE tag IS NOT NULL GROUP BY tag),
pairs AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*)::BIGINT AS posts_together
          FROM tags a JOIN tags b ON a.post = b.post AND a.tag < b.tag GROUP BY ALL)
SELECT tag_a, tag_b, posts_together, posts_together / (a.posts + b.posts - posts_together) AS similarity
FROM pairs JOIN counts a ON a.tag = tag_a JOIN counts b ON b.tag = tag_b"""
