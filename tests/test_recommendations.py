"""Movie recommendations, on ratings made up for the tests."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from lantern.operators import recommendations as rec

RATINGS = "user_id long, movie_id long, rating double, rated_at long"


@pytest.fixture(scope="module")
def ratings(spark):
    """Users like the movies whose number is even or odd like theirs."""
    rng = random.Random(9)
    rows = [(u, m, (4.5 if (u - m) % 2 == 0 else 1.5) + rng.choice([-0.5, 0, 0.5]), 0) for u in range(60) for m in range(40) if rng.random() < 0.6]
    rows += rows[:50] + [(u, 100, 5.0, 0) for u in range(30)] + [(1, 39, None, 0), (999, 3, None, 0)]
    return spark.createDataFrame(rows, RATINGS)


@pytest.mark.parametrize("block", [1 << 16, 7])
def test_users_get_the_unseen_movies_they_like(spark, ratings, monkeypatch, block):
    monkeypatch.setattr(rec, "USERS_PER_BLOCK", block)
    monkeypatch.setattr(rec, "MOVIES_PER_BLOCK", block)
    monkeypatch.setattr(rec, "_USERS_AT_ONCE", 5)
    catalog = spark.createDataFrame([(m,) for m in [*range(40), 0, 77]], "movie_id long")
    rows = rec.recommend(rec.learn_tastes(ratings), ratings, catalog, k=5).collect()
    seen = {(x.user_id, x.movie_id) for x in ratings.collect()}
    by_user = {}
    for x in sorted(rows, key=lambda x: (x.user_id, x.rank)):
        by_user.setdefault(x.user_id, []).append(x)
    assert set(by_user) == set(range(60))
    for user, found in by_user.items():
        unseen = {m for m in range(40) if (user, m) not in seen}
        assert [x.rank for x in found] == list(range(1, min(5, len(unseen)) + 1))
        assert {x.movie_id for x in found} <= unseen and len({x.movie_id for x in found}) == len(found)
        assert [x.predicted for x in found] == sorted((x.predicted for x in found), reverse=True)
        liked = sum((user - m) % 2 == 0 for m in unseen)
        assert sum((user - x.movie_id) % 2 == 0 for x in found) >= min(5, liked) - 1


def test_few_scores_are_held_at_a_time():
    rng = np.random.default_rng(3)

    def side(name, n):
        features = pa.array(list(rng.normal(size=(n, 8)).astype("f4")), pa.list_(pa.float32()))
        return pa.table({f"{name}_id": rng.permutation(n) + 5, "offset": rng.normal(size=n), "features": features})

    users, movies = side("user", 300), side("movie", 20_000)
    seen = [sorted(set(rng.integers(0, 30_000, 40).tolist())) for _ in range(300)]
    users = users.append_column("seen", pa.array(seen, pa.list_(pa.int64())))
    tracemalloc.start()
    found = rec._best(3.5, 10)(users, movies)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40_000_000  # the scores of 256 users for all these movies

    tastes, traits = (np.array(x["features"].to_pylist()) for x in (users, movies))
    scores = 3.5 + users["offset"].to_numpy()[:, None] + movies["offset"].to_numpy() + tastes @ traits.T
    ids = movies["movie_id"].to_numpy()
    scores[[np.isin(ids, x) for x in seen]] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :10]
    wanted = {(user, movie) for user, places in zip(users["user_id"].to_pylist(), best, strict=True) for movie in ids[places].tolist()}
    assert found.num_rows == len(wanted)
    assert set(zip(found["user_id"].to_pylist(), found["movie_id"].to_pylist(), strict=True)) == wanted
    assert found["predicted"].to_numpy().min() == pytest.approx(np.take_along_axis(scores, best, 1).min())


def test_predictions_beat_the_mean(ratings):
    found = rec.prediction_errors(ratings).first()
    assert found.withheld > 50 and found.error < 0.7 < 1.2 < found.error_of_mean


def test_no_ratings(ratings):
    assert rec.learn_tastes(ratings.where("rating is null")) is None
    assert rec.prediction_errors(ratings.limit(0)).first().withheld == 0
