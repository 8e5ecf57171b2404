"""Catalog parsing, rating statistics, thresholds and display rounding."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from lantern.functions import catalog as cat
from lantern.operators import movies as mo

HEADER = "movieId,title,genres"


def catalog(spark, lines):
    return spark.createDataFrame(lines, "file_name string, line_no bigint, line string")


def ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, rated_at bigint")


def test_headers_are_dropped_by_value_per_file(spark):
    lines = [
        ("a.csv", 1, HEADER), ("a.csv", 2, "1,One (1990),Drama"), ("a.csv", 3, HEADER), ("a.csv", 4, HEADER + "\r"),
        ("b.csv", 1, "5,Five (2000),Comedy"), ("b.csv", 2, "6,Six,Comedy"), ("b.csv", 3, HEADER),
    ]
    kept = mo.drop_header(catalog(spark, lines)).collect()
    assert sorted((r.file_name, r.line_no) for r in kept) == [("a.csv", 2), ("a.csv", 4), ("b.csv", 2), ("b.csv", 3)]


def test_titles_are_taken_by_comma_position_without_quotes(spark):
    lines = [
        ("a.csv", 1, HEADER),
        ("a.csv", 2, '3,"Say ""Hi"", Bo (1997)",B'),
        ("a.csv", 3, "4,Bare, Comma (1998),C"),
        ("a.csv", 4, "7,Drama"),
        ("a.csv", 5, '8,"Sea, The (1994)",Drama|War'),
    ]
    movies = {r.movie_id: r.title for r in mo.read_movies(catalog(spark, lines)).collect()}
    assert movies == {3: "Say Hi, Bo (1997)", 4: "Bare, Comma (1998)", 7: "", 8: "Sea, The (1994)"}


def test_a_non_integer_movie_id_fails_the_job(spark):
    lines = [("a.csv", 1, HEADER), ("a.csv", 2, "x1,Bad,Drama")]
    with pytest.raises(PySparkException):
        mo.read_movies(catalog(spark, lines)).collect()


def test_header_copies_never_reach_the_id_cast_even_after_a_join(spark):
    lines = [("a.csv", 1, HEADER), ("a.csv", 2, "1,One,Drama"), ("a.csv", 3, HEADER)]
    stats = mo.movie_stats(mo.read_movies(catalog(spark, lines)), ratings(spark, [(1, 1, 4.0, None)]))
    assert [(r.movie_id, r.review_count) for r in stats.collect()] == [(1, 1)]


def test_rating_is_rounded_half_to_even_on_the_binary_value(spark):
    df = spark.createDataFrame([(4.25,), (4.35,), (4.45,), (4.05,), (3.0,)], "x double")
    assert [r.s for r in df.select(cat.format_rating("x").alias("s")).collect()] == ["4.2", "4.3", "4.5", "4.0", "3.0"]


def test_highly_rated_thresholds_are_strict(spark):
    lines = [("a.csv", 1, HEADER)] + [("a.csv", i + 2, f"{m},M{m},G") for i, m in enumerate([1, 2, 3, 4])]
    rows = []
    rows += [(u, 1, 4.0, 0) for u in range(20)]  # mean exactly 4.0
    rows += [(u, 2, 5.0, 0) for u in range(10)]  # count exactly 10
    rows += [(u, 3, 4.5, 0) for u in range(11)]  # both pass
    rows += [(u, 4, 5.0, 0) for u in range(11)] + [(99, 4, None, 0)]  # null rating ignored
    stats = mo.movie_stats(mo.read_movies(catalog(spark, lines)), ratings(spark, rows))
    top = mo.highly_rated(stats).orderBy("rank").collect()
    assert [(r.rank, r.movie_id, r.rating, r.review_count) for r in top] == [(1, 3, "4.5", 11), (2, 4, "5.0", 11)]


def test_most_reviewed_ties_go_to_the_greater_id_and_the_cut_follows_the_join(spark):
    lines = [("a.csv", 1, HEADER), ("a.csv", 2, "1,A,G"), ("a.csv", 3, "2,B,G"), ("a.csv", 4, "3,C,G")]
    rows = [(u, 1, 3.0, 0) for u in range(2)] + [(u, 2, 3.0, 0) for u in range(2)] + [(u, 3, 3.0, 0) for u in range(1)]
    rows += [(u, 9, 3.0, 0) for u in range(50)]  # uncatalogued
    stats = mo.movie_stats(mo.read_movies(catalog(spark, lines)), ratings(spark, rows))
    top = mo.most_reviewed(stats, 2).orderBy("rank").collect()
    assert [(r.rank, r.movie_id) for r in top] == [(1, 2), (2, 1)]


def test_a_twice_listed_movie_gives_two_rows(spark):
    lines = [("a.csv", 1, HEADER), ("a.csv", 2, "1,A,G"), ("a.csv", 3, "1,A,G")]
    stats = mo.movie_stats(mo.read_movies(catalog(spark, lines)), ratings(spark, [(1, 1, 2.0, 0)]))
    assert stats.count() == 2


def test_unmatched_ratings_are_the_uncatalogued_ids(spark):
    lines = [("a.csv", 1, HEADER), ("a.csv", 2, "1,A,G")]
    rows = [(1, 1, 3.0, 0), (1, 7, 3.0, 0), (2, 7, 4.0, 0), (3, 8, None, 0)]
    got = mo.unmatched_ratings(catalog(spark, lines), ratings(spark, rows)).collect()
    assert [(r.movie_id, r.review_count) for r in got] == [(7, 2)]


def test_approximate_median_stays_near_the_median_position(spark):
    rows = [(u, 1, float(v), 0) for u, v in enumerate([1, 2, 3, 4, 5, 5, 5])]
    got = mo.approx_median_rating(ratings(spark, rows)).first()
    assert got.median_rating == 4.0


def test_distinct_raters_count_users_once(spark):
    rows = [(1, 1, 3.0, 0), (1, 1, 4.0, 1), (2, 1, 5.0, 0), (3, 2, 1.0, 0)]
    got = dict(mo.approx_distinct_raters(ratings(spark, rows)).select("movie_id", "distinct_raters").collect())
    assert got == {1: 2.0, 2: 1.0}


def test_one_aggregate_feeds_count_sum_and_mean(spark):
    rows = [(1, 1, 0.5, 0), (2, 1, 5.0, 0), (3, 1, None, 0)]
    s = mo.rating_stats(ratings(spark, rows)).first()
    assert (s.review_count, s.rating_sum, s.avg_rating) == (2, 5.5, 2.75)
