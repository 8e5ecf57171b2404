"""Movie recommendations: ratings explained by offsets and by tastes learned together.

A rating is predicted as the mean of all ratings, plus an offset of the movie (is it liked),
an offset of the user (are they generous), and the product of the user's taste with the
movie's traits. Offsets are drawn towards 0 for movies and users with few ratings. Tastes and
traits come from a matrix factorisation of what the offsets leave unexplained.

Every user is scored against the whole catalog, but never in one place: users and movies
are cut into blocks, each two blocks meet in a task of their own, and only the best few
movies of each user leave it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lantern.operators.movies import usable_ratings
from lantern.operators.ranking import rank_rows
from lantern.session import ensure_checkpoint_dir, stored

TASTES = 8
STEPS = 8
REGULARISATION = 0.1
#: Offsets count as if so many ratings more had been average.
CAUTION = 5
#: One rating in so many is withheld when predictions are checked.
WITHHELD = 10
USERS_PER_BLOCK = 1 << 16
MOVIES_PER_BLOCK = 1 << 16
#: Scores of so many users for so many movies are held at a time.
_USERS_AT_ONCE = 256
_MOVIES_AT_ONCE = 1 << 10


@dataclass
class Tastes:
    """What was learned: the mean rating, and an offset and a list of numbers for every user and movie."""

    mean: float
    users: DataFrame
    movies: DataFrame


def learn_tastes(ratings: DataFrame) -> Tastes | None:
    """Learn from all ratings that have a value; a repeated row counts again. None without ratings."""
    ensure_checkpoint_dir(ratings.sparkSession)
    ratings = usable_ratings(ratings).select("user_id", "movie_id", "rating")
    mean = ratings.agg(F.avg("rating")).first()[0]
    if mean is None:
        return None
    offset = lambda left: (F.sum(left) / (F.count(left) + CAUTION)).alias("offset")
    movies = ratings.groupBy("movie_id").agg(offset(F.col("rating") - mean))
    movies = rank_rows(movies, [F.col("movie_id")], "movie")
    left = ratings.join(movies, "movie_id").select("user_id", "movie", (F.col("rating") - mean - F.col("offset")).alias("left"))
    users = rank_rows(left.groupBy("user_id").agg(offset(F.col("left"))), [F.col("user_id")], "user")
    left = left.join(users, "user_id").select("user", "movie", (F.col("left") - F.col("offset")).cast("float").alias("left"))
    found = ALS(rank=TASTES, maxIter=STEPS, regParam=REGULARISATION, userCol="user", itemCol="movie", ratingCol="left", seed=1).fit(left)
    return Tastes(
        mean,
        stored(users.join(found.userFactors, users.user == F.col("id")).select("user_id", "offset", "features"), "user-tastes"),
        stored(movies.join(found.itemFactors, movies.movie == F.col("id")).select("movie_id", "offset", "features"), "movie-traits"),
    )


def predicted_ratings(tastes: Tastes, pairs: DataFrame) -> DataFrame:
    """Add ``predicted`` to rows with ``user_id`` and ``movie_id``; an unknown user or movie counts as average."""
    for side, known in (("user", tastes.users), ("movie", tastes.movies)):
        pairs = pairs.join(known.select(f"{side}_id", F.col("offset").alias(f"_{side}"), F.col("features").alias(f"_{side}_features")), f"{side}_id", "left")
    product = F.aggregate(F.zip_with("_user_features", "_movie_features", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    parts: list[Column] = [F.coalesce(x, F.lit(0.0)) for x in (F.col("_user"), F.col("_movie"), product)]
    return pairs.withColumn("predicted", F.lit(tastes.mean) + parts[0] + parts[1] + parts[2]).drop("_user", "_movie", "_user_features", "_movie_features")


def prediction_errors(ratings: DataFrame) -> DataFrame:
    """How far predictions are off on ratings that were withheld from learning.

    A user's ratings of one movie are withheld together. Returns one row: ``withheld`` (their
    number), ``error`` (root mean squared) and ``error_of_mean``, the same for always predicting the mean.
    """
    ratings = usable_ratings(ratings).select("user_id", "movie_id", "rating")
    withheld = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(WITHHELD)) == 0
    tastes = learn_tastes(ratings.where(~withheld))
    if tastes is None:
        return ratings.sparkSession.createDataFrame([(0, None, None)], "withheld long, error double, error_of_mean double")
    off = lambda guess: F.sqrt(F.avg((F.col("rating") - guess) ** 2))
    return predicted_ratings(tastes, ratings.where(withheld)).agg(
        F.count("*").alias("withheld"), off(F.col("predicted")).alias("error"), off(F.lit(tastes.mean)).alias("error_of_mean")
    )


def _best(mean: float, k: int) -> Callable:
    """The ``k`` best movies of one block for every user of another, without those they rated."""

    def matrix(table: pa.Table, last: Callable[[np.ndarray], list[np.ndarray]]) -> np.ndarray:
        features = table.column("features").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        return np.column_stack([features, *last(table.column("offset").to_numpy())]).astype(float)

    def run(users: pa.Table, movies: pa.Table) -> pa.Table:
        found = []
        if users.num_rows and movies.num_rows and k:
            movies = movies.sort_by("movie_id")
            ids, names = movies.column("movie_id").to_numpy(), users.column("user_id").to_numpy()
            traits = matrix(movies, lambda x: [np.ones(len(x)), x])
            tastes = matrix(users, lambda x: [x, np.ones(len(x))])
            seen = users.column("seen").combine_chunks()
            sizes = np.diff(seen.offsets.to_numpy())
            rows = np.repeat(np.arange(len(names)), sizes)
            rated = seen.flatten().to_numpy()
            places = np.minimum(np.searchsorted(ids, rated), len(ids) - 1)
            rows, places = rows[ids[places] == rated], places[ids[places] == rated]
            # liked movies first: the later ones seldom enter anyone's best
            order = np.argsort(-traits[:, -1])
            ids, traits, places = ids[order], traits[order], np.argsort(order)[places]
            kept = min(k, len(ids))
            for start in range(0, len(names), _USERS_AT_ONCE):
                some = tastes[start : start + _USERS_AT_ONCE]
                own = slice(*np.searchsorted(rows, [start, start + _USERS_AT_ONCE]))
                own_rows, own_places = rows[own] - start, places[own]
                values, top = np.full((len(some), kept), -np.inf), np.zeros((len(some), kept), int)
                for first in range(0, len(ids), _MOVIES_AT_ONCE):
                    scores = mean + some @ traits[first : first + _MOVIES_AT_ONCE].T
                    here = (own_places >= first) & (own_places < first + _MOVIES_AT_ONCE)
                    scores[own_rows[here], own_places[here] - first] = -np.inf
                    better = scores > values.min(1, keepdims=True)
                    user, column = np.flatnonzero(better.any(1)), np.flatnonzero(better.any(0))
                    both = np.hstack([values[user], scores[np.ix_(user, column)]])
                    where = np.hstack([top[user], np.broadcast_to(first + column, (len(user), len(column)))])
                    best = np.argpartition(both, -kept, axis=1)[:, -kept:]
                    values[user], top[user] = np.take_along_axis(both, best, 1), np.take_along_axis(where, best, 1)
                user, column = np.nonzero(np.isfinite(values))
                found.append((names[start + user], ids[top[user, column]], values[user, column]))
        columns = map(np.concatenate, zip(*found, strict=True)) if found else (np.zeros(0, x) for x in ("i8", "i8", "f8"))
        return pa.table(dict(zip(("user_id", "movie_id", "predicted"), columns, strict=True)))

    return run


def recommend(tastes: Tastes, ratings: DataFrame, catalog_ids: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies of the catalog with the highest predicted rating that each user has not rated.

    ``catalog_ids`` has a column ``movie_id``; movies that nobody rated are not recommended. Any row
    of ``ratings`` for a user and movie, also one without a value, says that the user knows it.
    Returns ``user_id``, ``rank`` from 1, ``movie_id`` and ``predicted`` for every user of ``tastes``.
    """
    movies = tastes.movies.join(catalog_ids.select("movie_id").distinct(), "movie_id", "left_semi")
    movie_blocks = movies.count() // MOVIES_PER_BLOCK + 1
    user_blocks = tastes.users.count() // USERS_PER_BLOCK + 1
    block = lambda side, number: F.pmod(F.xxhash64(f"{side}_id"), F.lit(number)).alias(f"{side}_block")
    every = lambda side, number: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long"))).alias(f"{side}_block")

    seen = ratings.select("user_id", "movie_id").distinct().groupBy("user_id", block("movie", movie_blocks)).agg(F.collect_list("movie_id").alias("seen"))
    users = tastes.users.select("*", block("user", user_blocks), every("movie", movie_blocks)).join(seen, ["user_id", "movie_block"], "left")
    users = users.withColumn("seen", F.coalesce("seen", F.array().cast("array<bigint>")))
    movies = movies.select("*", block("movie", movie_blocks), every("user", user_blocks))
    keys = ["user_block", "movie_block"]
    best = users.groupBy(*keys).cogroup(movies.groupBy(*keys)).applyInArrow(_best(tastes.mean, k), "user_id long, movie_id long, predicted double")
    order = Window.partitionBy("user_id").orderBy(F.desc("predicted"), "movie_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user_id", "rank", "movie_id", "predicted")
