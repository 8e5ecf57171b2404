"""Near-duplicate embeddings against all cosines, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from lantern.llm import vector_copies
from lantern.llm.vector_copies import near_vectors

ROWS = "vec_id long, label int, embedding array<float>, name string, node string, links string, side string"


def made(rng: np.random.Generator) -> list[tuple]:
    """Random vectors, chains and clouds of near copies, exact copies and unusable rows."""
    base = rng.standard_normal((300, 24))
    cloud = base[0] + 0.09 * rng.standard_normal((150, 24)) * rng.random((150, 1)) * 2
    pairs = base[1:60] + 0.17 * rng.standard_normal((59, 24))
    vectors = [*base, *cloud, *pairs, *base[100:110], *[base[5]] * 20, *(3 * base[6:9])]
    rows = [(vector.astype("f4").tolist(), k % 2 if k < 300 else 0) for k, vector in enumerate(vectors)]
    plain = rows[0][0]
    rows += [(plain, None), (None, 0), ([], 0), ([0.0] * 24, 0), ([0.0] * 24, 0), ([None, *plain[1:]], 0), ([float("nan"), *plain[1:]], 0), (plain[:12], 0), (plain[:12], 0)]
    order = rng.permutation(len(rows))
    return [(None if k == 3 else int(place), rows[k][1], rows[k][0], "a", "b", "c", "d") for place, k in enumerate(order)]


def brute(rows: list[tuple], least: float) -> list[tuple]:
    links = {k: set() for k in range(len(rows))}
    usable = [k for k, x in enumerate(rows) if x[1] is not None and x[2] and None not in x[2] and np.isfinite(x[2]).all() and any(x[2])]
    for a in usable:
        for b in usable:
            if a < b and rows[a][1] == rows[b][1] and len(rows[a][2]) == len(rows[b][2]):
                x, y = np.array(rows[a][2], float), np.array(rows[b][2], float)
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= least:
                    links[a].add(b)
                    links[b].add(a)
    group = {}
    for k in links:
        if k not in group:
            reached, waiting = {k}, [k]
            while waiting:
                new = links[waiting.pop()] - reached
                reached |= new
                waiting += new
            ids = [rows[x][0] for x in reached if rows[x][0] is not None]
            group |= dict.fromkeys(reached, min(ids, default=None))
    return [(x[0], len(links[k]), group[k], x[0] == group[k]) for k, x in enumerate(rows)]


@pytest.mark.parametrize("block", [1024, 16])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_copies, "BLOCK", block)
    rows = made(np.random.default_rng(6))
    found = near_vectors(spark.createDataFrame(rows, ROWS).repartition(4)).collect()
    wanted = brute(rows, 0.98)
    assert max(x[1] for x in wanted) > 50
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], ROWS)).count() == 0
