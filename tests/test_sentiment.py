"""Sentence splitting, lexicon classes, per-post scores and the six labels."""

from __future__ import annotations

import pytest

from lantern.functions import sentiment as sf
from lantern.operators import sentiment as so

LEXICON = [("good", 1), ("great", 1), ("bad", -1), ("awful", -2), ("fine", 1), ("fine", 0), ("Great", 1), ("meh ", -1)]


def posts(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")


def lexicon(spark):
    return spark.createDataFrame(LEXICON, "word string, score int")


def test_sentences_split_after_end_marks_and_keep_their_text(spark):
    rows = so.sentence_rows(posts(spark, ["Hi.  Bye!", "a.b", "   ", None, "One? two\n\nThree.\t "])).collect()
    got = {}
    for r in rows:
        got.setdefault(r.post_id, []).append((r.pos, r.sentence, r.len))
    assert sorted(got[0]) == [(0, "Hi.", 3), (1, "Bye!", 4)]
    assert got[1] == [(0, "a.b", 3)]
    assert 2 not in got and 3 not in got
    assert sorted(got[4]) == [(0, "One?", 4), (1, "two\n\nThree.", 11)]


def test_lexicon_classes_are_clamped_and_case_blind(spark):
    texts = ["GOOD good great.", "awful awful bad.", "fine.", "Great meh.", "nothing here."]
    got = {r.post_id: r["class"] for r in so.score_sentences(posts(spark, texts), lexicon(spark)).collect()}
    assert got == {0: 4, 1: 0, 2: 3, 3: 3, 4: 2}


@pytest.mark.parametrize(
    "score,label",
    [(-1.0, "NOT_UNDERSTOOD"), (0.0, "NOT_UNDERSTOOD"), (0.5, "VERY_NEGATIVE"), (1.9, "NEGATIVE"), (2.0, "NEUTRAL"),
     (3.5, "POSITIVE"), (4.0, "VERY_POSITIVE"), (4.99, "VERY_POSITIVE"), (5.0, "NOT_UNDERSTOOD"), (7.0, "NOT_UNDERSTOOD"),
     (float("nan"), "NOT_UNDERSTOOD"), (None, "NOT_UNDERSTOOD")],
)
def test_labels_floor_the_score(spark, score, label):
    df = spark.createDataFrame([(score,)], "s double")
    assert df.select(sf.sentiment_label("s").alias("l")).first().l == label


@pytest.mark.parametrize(
    "sentences,label",
    [([], "NOT_UNDERSTOOD"), ([(0, 10)], "NOT_UNDERSTOOD"), ([(0, 10), (1, 10)], "VERY_NEGATIVE"),
     ([(1, 10), (2, 90)], "NEGATIVE"), ([(3, 10), (4, 30)], "POSITIVE"), ([(4, 5)], "VERY_POSITIVE")],
)
def test_labels_of_sentence_classes(spark, sentences, label):
    classes = spark.createDataFrame([(1, i, "s", n, c) for i, (c, n) in enumerate(sentences)],
                                    "post_id bigint, pos int, sentence string, len int, class int")
    ids = spark.createDataFrame([(1,)], "post_id bigint")
    row = so.sentence_scores(ids, classes).withColumn("label", sf.sentiment_label("weighted")).first()
    assert row.label == label


def test_weighted_mean_and_main_class(spark):
    rows = [(1, 0, "a", 10, 1), (1, 1, "b", 90, 2), (2, 0, "c", 10, 1), (2, 1, "d", 10, 3), (2, 1, "d", 10, 3)]
    classes = spark.createDataFrame(rows, "post_id bigint, pos int, sentence string, len int, class int")
    ids = spark.createDataFrame([(1,), (2,), (3,)], "post_id bigint")
    got = {r.post_id: (r.weighted, r.mean, r.main_class) for r in so.sentence_scores(ids, classes).collect()}
    assert got[1] == (pytest.approx(1.9), 1.5, 2)
    assert got[2][2] == 1 and got[2][1] == pytest.approx(7 / 3)
    assert got[3] == (-1.0, -1.0, -1)


def test_detect_sentiment_scores_every_row_without_a_shuffle(spark):
    texts = ["Good. Bad bad awful.", None, "   ", "great great great great!"]
    df = so.detect_sentiment(posts(spark, texts), lexicon(spark))
    got = {r.post_id: (r.score, r.sentiment) for r in df.collect()}
    # classes 3 and 0, weighted by 5 and 14 characters
    assert got[0] == (pytest.approx(15 / 19), "VERY_NEGATIVE")
    assert got[1] == (-1.0, "NOT_UNDERSTOOD") and got[2] == (-1.0, "NOT_UNDERSTOOD")
    assert got[3] == (4.0, "VERY_POSITIVE")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_large_lexicons_take_the_join_path_with_the_same_result(spark):
    texts = ["Good. Bad bad awful.", None, "great great!", "   ", "fine fine. Great meh."]
    inline = so.detect_sentiment(posts(spark, texts), lexicon(spark))
    joined = so.detect_sentiment(posts(spark, texts), lexicon(spark), max_inline_words=0)
    assert "Exchange" in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted(inline.collect()) == sorted(joined.collect())
    by_map = so.score_sentences(posts(spark, texts), lexicon(spark))
    by_join = so.score_sentences(posts(spark, texts), lexicon(spark), max_inline_words=0)
    assert sorted(by_map.collect()) == sorted(by_join.collect())


def test_words_are_looked_up_in_hash_sets(spark):
    """However many words a lexicon has, a word is compared with few of them."""
    many = spark.range(20_000).selectExpr("concat('word', translate(id, '0123456789', 'abcdefghij')) as word", "cast(id % 5 - 2 as int) as score")
    df = so.detect_sentiment(posts(spark, ["Wordb wordc. WORDBBC word!"]), many)
    # b stands for 1, c for 2 and bbc for 112: scores -1, 0 and 0
    assert df.first().score == pytest.approx((1 * 12 + 2 * 13) / 25)
    assert " INSET " in df._jdf.queryExecution().optimizedPlan().toString()
