"""The pipeline's stages on odd rows, made up for the tests."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from lantern.llm.decontamination import benchmark_matches
from lantern.llm.memory import releasing
from lantern.llm.packing import Schedule
from lantern.llm.quality import good_documents

ROWS = "doc_id long, text string, lang string, source string, n_chars long, row_id string"


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(12)
    words = [f"w{k}x" for k in range(500)]
    return lambda n: " ".join(rng.choice(words) for _ in range(n))


def test_stages_tell_rows_apart_whatever_their_ids(spark, prose, tmp_path):
    item, base = prose(20), prose(200)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [prose(60) for _ in range(4)]
    texts = [
        (None, f"{prose(9)} {item} end"), (None, clean[0]), (5, f"{item} {prose(9)}"), (5, clean[1]), (6, None), (7, ""), (6, None),
        (8, base), (8, base + " more"), (None, "again " + base), (9, clean[2]), (9, clean[3]),
    ]
    docs = spark.createDataFrame([(k, x, "en", None, 0, "a") for k, x in texts], ROWS)
    kept = corpus_pipeline.decontamination(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    wanted = [x for x in texts if item not in (x[1] or "")]
    assert sorted(((x.doc_id, x.text) for x in kept.collect()), key=str) == sorted(wanted, key=str)
    found = sorted(((x.doc_id, x.text) for x in corpus_pipeline.near_dedup(spark, kept, str(tmp_path)).collect()), key=str)
    assert len(found) == len(wanted) - 2 and sum(base in (x or "") for _, x in found) == 1
    assert {x for x in wanted if base not in (x[1] or "")} <= set(found)
    unique = corpus_pipeline.exact_dedup(spark, kept, str(tmp_path)).collect()
    assert sum(not x.text for x in unique) == 1 and len(unique) == len(wanted) - 2
    none = docs.limit(0)
    for stage in (corpus_pipeline.exact_dedup, corpus_pipeline.near_dedup, corpus_pipeline.decontamination, corpus_pipeline.packing):
        assert stage(spark, none, str(tmp_path)).count() == 0


def test_long_texts_are_searched_in_short_batches(spark, tmp_path, monkeypatch):
    def in_long_batches(docs, benchmark):
        def run(batches):
            for batch in batches:
                if batch.nbytes > 8_000_000:
                    yield batch.select(["doc_id"])

        return docs.mapInArrow(run, "doc_id long")

    monkeypatch.setattr(corpus_pipeline, "benchmark_matches", in_long_batches)
    spark.createDataFrame([(1, "an item")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.range(12).coalesce(1).selectExpr("id as doc_id", "repeat('long text ', 150000) as text")
    assert corpus_pipeline.decontamination(spark, docs, str(tmp_path)).count() == 12


@pytest.mark.parametrize(("stage", "step"), [("quality", "good_documents"), ("packing", "pack")])
def test_long_texts_go_through_stages_in_short_batches(spark, tmp_path, monkeypatch, stage, step):
    def in_short_batches(docs, *_):
        def run(batches):
            for batch in batches:
                if batch.nbytes <= 8_000_000:
                    yield batch.select(["doc_id"])

        return docs.mapInArrow(run, "doc_id long")

    monkeypatch.setattr(corpus_pipeline, step, in_short_batches)
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.range(12).coalesce(1).selectExpr("id as doc_id", "repeat('long text ', 150000) as text")
    assert getattr(corpus_pipeline, stage)(spark, docs, str(tmp_path)).count() == 12


def test_workers_give_memory_back_at_the_end_of_a_task():
    held = lambda: int(Path("/proc/self/statm").read_text().split()[1]) * 4096

    def step(batches):
        # small blocks with one in use above them stay with the process, unless it gives them back
        blocks = [bytearray(50_000) for _ in range(4000)]
        kept.append(blocks[-1])
        yield from batches

    kept = []
    before = held()
    assert list(releasing(step)(iter([1, 2]))) == [1, 2]
    assert held() - before < 50_000_000


def test_good_documents_keep_their_columns(spark):
    class Short:
        """Takes texts with fewer than three words for good."""

        def score(self, features):
            return (features[:, 9] < 1.2) * 1.0

    rows = [(1, "one two", "n"), (2, "one two three four five", None), (3, None, "n"), (4, "", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(2)
    assert sorted(map(tuple, good_documents(docs, Short()).collect())) == [rows[0], rows[2], rows[3]]
    assert good_documents(docs.limit(0), Short()).count() == 0


def distance(item: str, text: str) -> int:
    """Least number of edits that make the item a part of the text."""
    row = [0] * (len(text) + 1)
    for k, x in enumerate(item, 1):
        new = [k]
        for j, y in enumerate(text, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_benchmark_matches_equal_a_plain_edit_distance(spark):
    rng = random.Random(13)
    letters = "abcdefghij"
    word = lambda: "".join(rng.choice(letters) for _ in range(rng.randrange(3, 9)))
    items = [" ".join(word() for _ in range(16)) for _ in range(60)]
    docs = []
    for k in range(600):
        changed = list(items[k % 60])
        for _ in range(rng.randrange(7)):
            # edits at the ends count as much as others
            at = rng.choice([rng.randrange(len(changed)), rng.randrange(6), len(changed) - 1 - rng.randrange(6)])
            changed[at] = rng.choice(["", rng.choice(letters), changed[at] + rng.choice(letters)])
        docs.append((k, f"{word()} {''.join(changed)} {word()}"))
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    edits = {(x.doc_id, x.item_id): x.edits for x in found.collect()}
    wanted = {(k, k % 60): distance(items[k % 60], text) for k, text in docs}
    budget = lambda item: min(int(0.05 * len(item)), (len(item) - 12) // 12)
    assert edits == {x: n for x, n in wanted.items() if n <= budget(items[x[1]])}


def test_a_schedule_of_very_many_tokens_uses_up_every_queue():
    totals = [13_000_000_000_001, 9_000_000_000_003, 3_000_000_000_007, 12_345]
    schedule = Schedule(totals, 4096)
    queues = np.arange(4)
    last = np.full(4, schedule.sequences - 1)
    assert schedule.find(queues, np.array(totals) - 1).max() == schedule.sequences - 1
    before = schedule.given(queues, last)
    assert (before <= totals).all() and sum(totals) - before.sum() <= 4096
    steps = np.linspace(0, schedule.sequences - 1, 2000).astype(np.int64)
    shares = np.array([schedule.given(np.full(len(steps), q), steps) for q in range(4)])
    assert (np.diff(shares, axis=1) >= 0).all()
    assert (abs(shares[:3] - np.outer(np.array(totals[:3]) / sum(totals), steps * 4096)) < 20_000).all()
