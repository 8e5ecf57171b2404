"""Movie ranking: catalog parsing, rating statistics, the join and the two reports.

Ratings are aggregated once (count and sum in a single partially aggregated
``groupBy``) before they meet the catalog, so the join sees one row per rated movie,
never one row per rating. A movie holding a tenth of all ratings (or a third) costs
one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lantern.functions import catalog as cat
from lantern.operators.ranking import rank_rows

DEFAULT_TOP_K = 10
# A highly rated movie averages strictly more than this ...
MIN_MEAN_RATING = 4.0
# ... from strictly more than this many ratings.
MIN_REVIEW_COUNT = 10


HEADER = "_header"


def with_file_header(lines: DataFrame) -> DataFrame:
    """Add ``_header``, the first line (lowest line_no) of each line's file.

    Headers come from a per-file aggregate (one row per file, partially aggregated
    before the shuffle, so a file holding a third of all lines costs one row per
    task); the join back lets adaptive execution broadcast that small side or fall
    back to a shuffle join.
    """
    headers = lines.groupBy("file_name").agg(F.min_by("line", "line_no").alias(HEADER))
    return lines.join(headers, "file_name")


def _is_body(lines: DataFrame) -> Column:
    return F.col("line") != F.col(HEADER)


def drop_header(lines: DataFrame) -> DataFrame:
    """Drop, per file, every line equal to the file's first line (lowest line_no).

    The comparison is exact, so a file whose first line is not a header still loses it.
    """
    return with_file_header(lines).where(_is_body(lines)).select("file_name", "line_no", "line")


def parse_catalog(lines: DataFrame) -> DataFrame:
    """file_name, line_no, movie_id and title of every non-header catalog line.

    Lines are split at every comma, not parsed as quoted CSV: the id is the first field
    (a non-integer on a non-header line fails the job) and the title is the middle
    fields rejoined, with every double quote removed.
    """
    body = with_file_header(lines).where(_is_body(lines))
    fields = cat.csv_fields("line")
    return body.select(
        "file_name",
        "line_no",
        cat.strict_bigint(fields.getItem(0), "movie id", check=_is_body(lines)).alias("movie_id"),
        cat.middle_title(fields).alias("title"),
    )


def catalog_titles(lines: DataFrame) -> DataFrame:
    """file_name, line_no and the cleaned title of each non-header catalog line."""
    return drop_header(lines).select("file_name", "line_no", cat.middle_title(cat.csv_fields("line")).alias("title"))


def read_movies(lines: DataFrame) -> DataFrame:
    """movie_id and title per non-header catalog line; a twice-listed movie gives two rows."""
    return parse_catalog(lines).select("movie_id", "title")


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with a rating; repeats and re-ratings are all kept."""
    return ratings.where(F.col("rating").isNotNull())


def rating_stats(ratings: DataFrame) -> DataFrame:
    """movie_id, review_count, rating_sum and avg_rating, from one aggregate."""
    agg = usable_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.sum("rating").alias("rating_sum")
    )
    return agg.withColumn("avg_rating", F.col("rating_sum") / F.col("review_count"))


def movie_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per rated catalog line: movie_id, title, avg_rating, review_count, rating.

    Inner join: unrated catalog lines and ratings of uncatalogued ids vanish.
    """
    stats = rating_stats(ratings)
    return movies.join(stats, "movie_id").select(
        "movie_id", "title", "avg_rating", "review_count", cat.format_rating("avg_rating").alias("rating")
    )


def most_reviewed(stats: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k rows with most reviews, ties by movie_id descending: rank, id, title, rating, count."""
    order = [F.col("review_count").desc(), F.col("movie_id").desc(), F.col("title").asc()]
    top = stats.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "movie_id",
        "title",
        "rating",
        "review_count",
    )


def highly_rated(stats: DataFrame, min_mean: float = MIN_MEAN_RATING, min_count: int = MIN_REVIEW_COUNT) -> DataFrame:
    """Every row with mean > min_mean and count > min_count (both strict), ranked by id."""
    kept = stats.where((F.col("avg_rating") > min_mean) & (F.col("review_count") > min_count))
    ranked = rank_rows(kept, [F.col("movie_id").asc(), F.col("title").asc()])
    return ranked.select("rank", "movie_id", "title", "rating", "review_count")


def catalog_ids(lines: DataFrame) -> DataFrame:
    """movie_id of every non-header catalog line: the text before its first comma, read as an integer."""
    body = with_file_header(lines).where(_is_body(lines))
    return body.select(
        cat.strict_bigint(F.substring_index("line", ",", 1), "movie id", check=_is_body(lines)).alias("movie_id")
    )


def unmatched_ratings(lines: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated movie ids with no catalog line, with their number of ratings."""
    counts = usable_ratings(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("review_count"))
    return counts.join(catalog_ids(lines), "movie_id", "left_anti")


def genre_ratings(lines: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre its rated movies, their ratings and the mean of those: genre, movies, review_count, avg_rating.

    The last field of a catalog line lists the genres, separated by '|'. A movie counts once for
    each of its genres, however often it is listed. Ratings are summed by movie before they
    meet the genres.
    """
    body = with_file_header(lines).where(_is_body(lines))
    fields = cat.csv_fields(F.regexp_replace("line", "\r$", ""))
    listed = F.when(F.size(fields) > 1, F.split(F.element_at(fields, -1), "[|]", -1))
    movie = cat.strict_bigint(fields.getItem(0), "movie id", check=_is_body(lines))
    genres = body.select(movie.alias("movie_id"), F.explode(listed).alias("genre")).where("genre <> ''").distinct()
    return genres.join(rating_stats(ratings), "movie_id").groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("review_count").alias("review_count"),
        (F.sum("rating_sum") / F.sum("review_count")).alias("avg_rating"),
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Number of ratings per movie and rating value: movie_id, rating, ratings."""
    return usable_ratings(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("ratings"))


def active_raters(ratings: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k users who rated most movies, ties by user_id descending: rank, user_id, movies_rated.

    A movie that a user rated again counts once. Repeated pairs are dropped before the
    shuffle, so a user or movie with very many ratings is spread over all tasks.
    """
    order = [F.col("movies_rated").desc(), F.col("user_id").desc()]
    pairs = usable_ratings(ratings).select("user_id", "movie_id").distinct()
    top = pairs.groupBy("user_id").agg(F.count("movie_id").alias("movies_rated")).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_id", "movies_rated")


def approx_median_rating(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median rating per movie (rank error about 1/accuracy of its ratings)."""
    return (
        usable_ratings(ratings)
        .groupBy("movie_id")
        .agg(F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"))
    )


def approx_distinct_raters(ratings: DataFrame, index_bits: int = 14) -> DataFrame:
    """Estimate the distinct users who rated each movie, with sketches that stay small for few users."""
    return (
        usable_ratings(ratings)
        .groupBy("movie_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", index_bits)).cast("double").alias("distinct_raters"))
    )
