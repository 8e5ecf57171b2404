"""Physical plans: bounded top-k, pruned scans, pushed filters and no Python in the hot path."""

from __future__ import annotations

import pytest

from lantern.plans import movies, sentiment, topics, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [words.top_words, words.letter_word_counts, words.top_frequency_buckets, words.merge_partial_counts,
     movies.movie_ranking_job, topics.emerging_topics_batch, topics.emerging_topic_posts_labelled,
     topics.current_topic, sentiment.detect_sentiment, sentiment.sentiment_label, topics.parse_post_messages],
)
def test_no_python_in_the_plan(spark, sf0001, query):
    text = plan(query(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES), text


def test_top_words_is_a_bounded_top_k_over_one_column(spark, sf0001):
    text = plan(words.top_words(spark, sf0001))
    assert "TakeOrderedAndProject" in text
    assert "ReadSchema: struct<line:string>" in words.top_words(spark, sf0001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_ratings_scan_reads_two_columns_and_pushes_the_null_filter(spark, sf0001):
    df = movies.movie_stats(spark, sf0001)
    text = df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in text
    assert "IsNotNull(rating)" in text


def test_ratings_are_aggregated_before_the_join(spark, sf0001):
    text = plan(movies.movie_stats(spark, sf0001))
    assert "partial_count" in text and "partial_sum" in text


def test_long_word_filter_runs_before_the_shuffle(spark, sf0001):
    df = words.long_letter_word_counts(spark, sf0001)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("Aggregate") < text.index("Filter")
