"""Movie ranking queries and the whole movie job over a tables folder.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named after
the tables; the tests compare the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.operators import movies as mo
from lantern.operators import recommendations as rec
from lantern.session import new_work_dir
from lantern.sources.tables import read_table

log = logging.getLogger(__name__)


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_lines")


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def drop_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog lines without their files' header lines: file_name, line_no, line."""
    return mo.drop_header(_catalog(spark, tables_dir))


def clean_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display title of each non-header catalog line: file_name, line_no, title."""
    return mo.catalog_titles(_catalog(spark, tables_dir))


def read_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """movie_id and title per non-header catalog line."""
    return mo.read_movies(_catalog(spark, tables_dir))


def read_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings with a rating, read with a fixed schema: user_id, movie_id, rating, rated_at."""
    return mo.usable_ratings(_ratings(spark, tables_dir))


def review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of ratings per movie id: movie_id, review_count."""
    return mo.rating_stats(_ratings(spark, tables_dir)).select("movie_id", "review_count")


def rating_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of ratings per movie id: movie_id, rating_sum."""
    return mo.rating_stats(_ratings(spark, tables_dir)).select("movie_id", "rating_sum")


def average_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per movie id: movie_id, avg_rating, review_count."""
    return mo.rating_stats(_ratings(spark, tables_dir)).select("movie_id", "avg_rating", "review_count")


def movie_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog titles joined with rating statistics, one row per rated catalog line."""
    return mo.movie_stats(mo.read_movies(_catalog(spark, tables_dir)), _ratings(spark, tables_dir))


def most_reviewed_movies(spark: SparkSession, tables_dir: str, k: int = mo.DEFAULT_TOP_K) -> DataFrame:
    """The k most-reviewed catalog movies: rank, movie_id, title, rating, review_count."""
    return mo.most_reviewed(movie_stats(spark, tables_dir), k)


def highly_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog movies averaging over 4.0 from over 10 ratings, by id."""
    return mo.highly_rated(movie_stats(spark, tables_dir))


def unmatched_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated movie ids without a catalog line: movie_id, review_count."""
    return mo.unmatched_ratings(_catalog(spark, tables_dir), _ratings(spark, tables_dir))


def genre_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated movies, ratings and mean rating of every genre: genre, movies, review_count, avg_rating."""
    return mo.genre_ratings(_catalog(spark, tables_dir), _ratings(spark, tables_dir))


def movie_recommendations_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` unseen movies each user should like best: user_id, rank, movie_id, predicted.

    Also checks the predictions on withheld ratings. The error and that of always predicting
    the mean are logged and stored beside the recommendations, as table ``errors``.
    """
    ratings = _ratings(spark, tables_dir)
    folder = new_work_dir(spark, "movie-recommendations")
    rec.prediction_errors(ratings).write.parquet(f"{folder}/errors")
    errors = spark.read.parquet(f"{folder}/errors").first()
    log.info("Error on %s withheld ratings: %s; of the mean: %s. Stored in %s", *errors, folder)
    tastes = rec.learn_tastes(ratings)
    if tastes is None:
        return spark.createDataFrame([], "user_id long, rank int, movie_id long, predicted double")
    rec.recommend(tastes, ratings, mo.catalog_ids(_catalog(spark, tables_dir)), k).write.parquet(f"{folder}/recommendations")
    return spark.read.parquet(f"{folder}/recommendations")


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per movie id and half-star value: movie_id, rating, ratings."""
    return mo.rating_histogram(_ratings(spark, tables_dir))


def active_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users who rated most movies, each movie counted once: rank, user_id, movies_rated."""
    return mo.active_raters(_ratings(spark, tables_dir))


def approx_median_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median rating per movie id: movie_id, median_rating."""
    return mo.approx_median_rating(_ratings(spark, tables_dir))


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct raters per movie id: movie_id, distinct_raters."""
    return mo.approx_distinct_raters(_ratings(spark, tables_dir))


def movie_ranking_job(spark: SparkSession, tables_dir: str, k: int = mo.DEFAULT_TOP_K) -> DataFrame:
    """Whole movie job: both reports of one statistics table.

    Returns task ('most_reviewed' or 'highly_rated'), rank, movie_id, title, rating and
    review_count. The catalog and ratings are each scanned once per report; the
    statistics are a single aggregate joined once to the catalog.
    """
    stats = movie_stats(spark, tables_dir)
    top = mo.most_reviewed(stats, k).select(F.lit("most_reviewed").alias("task"), "*")
    rated = mo.highly_rated(stats).select(F.lit("highly_rated").alias("task"), "*")
    return top.unionByName(rated)


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, over views named after the tables.
# ---------------------------------------------------------------------------

CATALOG_CTE = """
numbered AS (
  SELECT file_name, line_no, line,
         first_value(line) OVER (PARTITION BY file_name ORDER BY line_no) AS header
  FROM movie_lines),
body AS (SELECT file_name, line_no, line FROM numbered WHERE line <> header),
fields AS (SELECT file_name, line_no, line, string_split(line, ',') AS f FROM body),
catalog AS (
  SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS movie_id,
         replace(array_to_string(f[2:len(f) - 1], ','), '"', '') AS title
  FROM fields)
"""

STATS_CTE = """
stats AS (
  SELECT movie_id, count(*)::BIGINT AS review_count, sum(rating) AS rating_sum,
         sum(rating) / count(*) AS avg_rating
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
movie_stats AS (
  SELECT c.movie_id, c.title, s.avg_rating, s.review_count, printf('%.1f', s.avg_rating) AS rating
  FROM catalog c JOIN stats s USING (movie_id))
"""

DROP_HEADER_SQL = f"WITH {CATALOG_CTE} SELECT file_name, line_no, line FROM body"

CLEAN_TITLE_SQL = f"WITH {CATALOG_CTE} SELECT file_name, line_no, title FROM catalog"

READ_MOVIES_SQL = f"WITH {CATALOG_CTE} SELECT movie_id, title FROM catalog"

READ_RATINGS_SQL = "SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL"

REVIEW_COUNTS_SQL = "SELECT movie_id, count(*)::BIGINT AS review_count FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id"

RATING_SUMS_SQL = "SELECT movie_id, sum(rating) AS rating_sum FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id"

AVERAGE_RATINGS_SQL = """SELECT movie_id, sum(rating) / count(*) AS avg_rating, count(*)::BIGINT AS review_count
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id"""

MOVIE_STATS_SQL = f"WITH {CATALOG_CTE}, {STATS_CTE} SELECT movie_id, title, avg_rating, review_count, rating FROM movie_stats"

MOST_REVIEWED_MOVIES_SQL = f"""WITH {CATALOG_CTE}, {STATS_CTE}
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, movie_id DESC, title) AS INTEGER) AS rank,
       movie_id, title, rating, review_count
FROM movie_stats ORDER BY review_count DESC, movie_id DESC, title LIMIT 10"""

HIGHLY_RATED_MOVIES_SQL = f"""WITH {CATALOG_CTE}, {STATS_CTE}
SELECT CAST(row_number() OVER (ORDER BY movie_id, title) AS INTEGER) AS rank, movie_id, title, rating, review_count
FROM movie_stats WHERE avg_rating > 4.0 AND review_count > 10"""

MOVIE_RANKING_JOB_SQL = f"""WITH {CATALOG_CTE}, {STATS_CTE},
top AS (
  SELECT 'most_reviewed' AS task,
         CAST(row_number() OVER (ORDER BY review_count DESC, movie_id DESC, title) AS INTEGER) AS rank,
         movie_id, title, rating, review_count
  FROM movie_stats),
rated AS (
  SELECT 'highly_rated' AS task, CAST(row_number() OVER (ORDER BY movie_id, title) AS INTEGER) AS rank,
         movie_id, title, rating, review_count
  FROM movie_stats WHERE avg_rating > 4.0 AND review_count > 10)
SELECT * FROM top WHERE rank <= 10 UNION ALL SELECT * FROM rated"""

UNMATCHED_RATINGS_SQL = f"""WITH {CATALOG_CTE}
SELECT movie_id, count(*)::BIGINT AS review_count FROM ratings
WHERE rating IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM catalog)
GROUP BY movie_id"""

MOVIE_STATS_STREAM_SQL = """SELECT movie_id, count(*)::BIGINT AS review_count, sum(rating) AS rating_sum,
       sum(rating) / count(*) AS avg_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id"""

ACTIVE_RATERS_SQL = """SELECT CAST(row_number() OVER (ORDER BY movies_rated DESC, user_id DESC) AS INTEGER) AS rank, user_id, movies_rated
FROM (SELECT user_id, count(DISTINCT movie_id)::BIGINT AS movies_rated FROM ratings WHERE rating IS NOT NULL GROUP BY user_id)
ORDER BY movies_rated DESC, user_id DESC LIMIT 10"""

RATING_HISTOGRAM_SQL = """SELECT movie_id, rating, count(*)::BIGINT AS ratings
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id, rating"""

GENRE_RATINGS_SQL = f"""WITH {CATALOG_CTE}, {STATS_CTE},
listed AS (SELECT string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM body),
genres AS (SELECT DISTINCT CAST(f[1] AS BIGINT) AS movie_id, unnest(string_split(f[-1], '|')) AS genre FROM listed WHERE len(f) > 1)
SELECT genre, count(*)::BIGINT AS movies, sum(review_count)::BIGINT AS review_count, sum(avg_rating * review_count) / sum(review_count) AS avg_rating
FROM genres JOIN stats USING (movie_id) WHERE genre <> '' GROUP BY genre"""
