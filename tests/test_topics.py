"""Posts, windows, growth against the last appearance, winners and relay messages."""

from __future__ import annotations

import datetime as dt

import pytest

from lantern.operators import topics as to
from lantern.sources import posts as ps

RAW = (
    "id bigint, timestamp_ms string, text string, lang string, user struct<screen_name:string>, "
    "entities struct<hashtags:array<struct<text:string>>>, received_at timestamp"
)
T0 = 1772409600000  # 2026-03-02 00:00:00 UTC in epoch milliseconds


def raw(spark, rows):
    """Made-up posts: (id, minute, tags, lang), with text and user filled in."""
    data = []
    for i, (pid, minute, tags, lang) in enumerate(rows):
        ms = None if minute is None else str(T0 + int(minute * 60_000))
        ent = None if tags is None else {"hashtags": [{"text": t} for t in tags]}
        data.append((pid, ms, f"post {pid}", lang, {"screen_name": f"u{pid}"}, ent, dt.datetime(2026, 3, 2)))
    return spark.createDataFrame(data, RAW)


def windowed(spark, rows):
    return to.with_windows(to.timed_eligible_posts(to.project_posts(raw(spark, rows))))


def deltas_of(spark, rows):
    return to.hashtag_deltas(to.hashtag_counts(windowed(spark, rows)))


def minute(m):
    return dt.datetime(2026, 3, 2, 0, m)


def test_projection_keeps_nulls_and_repeats(spark):
    rows = raw(spark, [(1, 0, ["A", "A", "b"], "en"), (2, None, None, None)])
    got = {r.post_id: r for r in to.project_posts(rows).collect()}
    assert got[1].hashtags == ["A", "A", "b"] and got[1].ts == minute(0)
    assert got[2].hashtags is None and got[2].ts is None and got[2].language is None


def test_timestamps_must_be_decimal_integers(spark):
    df = spark.createDataFrame([("1772409600000",), (" 1",), ("1e3",), ("",), (None,), ("-1000",)], "t string")
    from lantern.functions import posts as pf

    got = [r.ts for r in df.select(pf.epoch_millis_ts("t").alias("ts")).collect()]
    assert got[0] == minute(0) and got[1:5] == [None, None, None, None] and got[5] is not None


def test_eligibility_needs_exact_en_a_time_and_a_tag(spark):
    rows = [(1, 0, ["A"], "en"), (2, 0, ["A"], "EN"), (3, 0, [], "en"), (4, 0, None, "en"), (5, None, ["A"], "en")]
    assert sorted(r.post_id for r in windowed(spark, rows).collect()) == [1]
    assert sorted(r.post_id for r in to.eligible_posts(to.project_posts(raw(spark, rows))).collect()) == [1, 5]


def test_window_start_is_inclusive(spark):
    rows = [(1, 0.999, ["A"], "en"), (2, 1.0, ["A"], "en")]
    got = {r.post_id: r.window_start for r in windowed(spark, rows).collect()}
    assert got == {1: minute(0), 2: minute(1)}


def test_growth_is_against_the_last_appearance(spark):
    rows = [(1, 0, ["A", "A", "A"], "en"), (2, 1, ["B"], "en"), (3, 2, ["A", "A"], "en")]
    got = {(r.window_start, r.tag): (r["count"], r.delta) for r in deltas_of(spark, rows).collect()}
    assert got[(minute(0), "A")] == (3, 3)
    assert (minute(1), "A") not in got
    assert got[(minute(2), "A")] == (2, -1)


def test_winner_ties_go_to_the_greater_tag_and_negative_growth_can_win(spark):
    rows = [(1, 0, ["a", "b", "b"], "en"), (2, 1, ["a", "b"], "en")]
    topics = {r.window_start: (r.topic, r.delta) for r in to.emerging_topics(deltas_of(spark, rows)).collect()}
    assert topics[minute(0)] == ("b", 2)
    assert topics[minute(1)] == ("a", 0)


@pytest.mark.parametrize("block", [1, 2, 3, 1440])
def test_empty_windows_repeat_the_previous_topic(spark, block):
    rows = [(1, 0, ["A"], "en"), (2, 3, ["B", "B"], "en"), (3, 7, ["C"], "en")]
    report = to.current_topic(to.emerging_topics(deltas_of(spark, rows)), block=block).orderBy("window_start").collect()
    assert [(r.window_start.minute, r.has_posts, r.topic) for r in report] == [
        (0, True, "A"), (1, False, "A"), (2, False, "A"), (3, True, "B"), (4, False, "B"), (5, False, "B"),
        (6, False, "B"), (7, True, "C"),
    ]


def test_topic_posts_select_each_carrying_post_once(spark):
    rows = [(1, 0, ["A", "A"], "en"), (1, 0, ["A", "A"], "en"), (2, 0, ["B"], "en"), (3, 1, ["A"], "en")]
    w = windowed(spark, rows)
    posts = to.topic_posts(w, to.emerging_topics(to.hashtag_deltas(to.hashtag_counts(w)))).collect()
    assert sorted((r.window_start.minute, r.topic, r.post_id) for r in posts) == [(0, "A", 1), (0, "A", 1), (1, "A", 3)]


def test_state_is_each_tags_latest_count_and_equals_its_summed_deltas(spark):
    rows = [(1, 0, ["A", "A"], "en"), (2, 2, ["A"], "en"), (3, 1, ["B"], "en")]
    counts = to.hashtag_counts(windowed(spark, rows))
    state = {r.tag: (r.last_window, r.last_count) for r in to.topic_state(counts).collect()}
    assert state == {"A": (minute(2), 1), "B": (minute(1), 1)}
    sums = {}
    for r in to.hashtag_deltas(counts).collect():
        sums[r.tag] = sums.get(r.tag, 0) + r.delta
    assert sums == {"A": 1, "B": 1}


def test_keywords_match_whole_terms_ignoring_case(spark):
    # made-up post texts
    texts = [(1, "Loving #QuorvixLive now"), (2, "GREAT love, truly"), (3, "great lovely"), (4, "Café au lait"),
             (5, None), (6, "cafe")]
    df = spark.createDataFrame(texts, "post_id bigint, text string")
    got = sorted(r.post_id for r in to.track_keywords(df, ["quorvixlive", "love great", "café"]).collect())
    assert got == [1, 2, 4]
    assert to.track_keywords(df, []).count() == 6


def test_relay_messages_are_parsed_or_quarantined(spark):
    # made-up relay messages, some deliberately broken
    values = [
        (1, '{"id": 5, "id_str": "5", "timestamp_ms": "1772409600000", "text": "caf\\u00e9 \\ud83d\\udd25", '
            '"lang": "en", "user": {"screen_name": "x"}, "entities": {"hashtags": [{"text": "T", "indices": [0, 2]}]}}'),
        (2, '{"limit": {"track": 3}}'),
        (3, '{"id": 6, "text": null}'),
        (4, '{"id": 7, "text": "trunc'),
        (5, "   "),
        (6, "[]"),
        (7, '{"id": "8", "text": "string id"}'),
        (8, '{"text": "no id"}'),
    ]
    df = spark.createDataFrame([(m, dt.datetime(2026, 3, 2), v) for m, v in values], "msg_id bigint, received_at timestamp, value string")
    posts, quarantine = ps.message_posts(df)
    got = posts.collect()
    assert [(r.msg_id, r.post_id, r.text, r.hashtags, r.ts) for r in got] == [(1, 5, "café 🔥", ["T"], minute(0))]
    assert sorted(r.msg_id for r in quarantine.collect()) == [2, 3, 4, 5, 6, 7, 8]
    texts = sorted((r.msg_id, r.text) for r in ps.message_texts(df).collect())
    assert texts == [(1, "café 🔥"), (7, "string id"), (8, "no id")]
