"""Influence of users against a direct solution, on posts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from lantern.operators.influence import user_influence


def solved(posts: list[tuple]) -> dict[str, tuple[int, float]]:
    """The influence of every user from one system of linear equations."""
    links, names = set(), set()
    for user, text in posts:
        if user is not None:
            names.add(user.lower())
            links |= {(user.lower(), x.lower()) for x in re.findall("@([A-Za-z0-9_]+)", text or "")}
    names = sorted(names | {x for _, x in links})
    place = {x: k for k, x in enumerate(names)}
    size = len(names)
    passes = np.zeros((size, size))
    for a, b in links:
        if a != b:
            passes[place[b], place[a]] = 1
    into = passes.sum(1)
    out = passes.sum(0)
    passes = np.where(out > 0, passes / np.maximum(out, 1), 1 / size)
    influence = np.linalg.solve(np.eye(size) - 0.85 * passes, np.full(size, 0.15 / size))
    return {x: (int(into[k]), influence[k]) for x, k in place.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_influence_solves_its_equation(spark, seed):
    rng = random.Random(seed)
    users = [f"User_{k}" for k in range(25)]
    posts = [(rng.choice(users[:15]), " ".join(rng.choice(["hi", "@", "@@", "a@", "@é"]) + rng.choice(users).upper() for _ in range(rng.randrange(3)))) for _ in range(60)]
    posts += [(None, "@User_1"), ("quiet", None), ("selfish", "@Selfish"), *posts[:5], *((f"fan{k}", "@star") for k in range(30))]
    found = {x.user_name: (x.mentioned_by, x.influence) for x in user_influence(spark.createDataFrame(posts, "user_name string, text string")).collect()}
    wanted = solved(posts)
    assert set(found) == set(wanted)
    assert all(found[x][0] == wanted[x][0] and abs(found[x][1] - wanted[x][1]) < 1e-8 * wanted[x][1] for x in wanted)
    assert abs(sum(x for _, x in found.values()) - 1) < 1e-9


def test_no_posts(spark):
    assert user_influence(spark.createDataFrame([], "user_name string, text string")).count() == 0
