"""Near-duplicate documents: an exact Jaccard self-join on word n-grams.

The distinct n-grams of a text are put in one global order, frequent ones last. Two
similar texts must then share an n-gram among their first few, which yields the
candidate pairs. The order of hash values is cut into fragments; the overlap of a pair
is counted fragment by fragment and summed. The first fragment alone rules out pairs
that have little in common, so the others are read for few pairs.

The place of a shared n-gram in both sets bounds what they can have in common, which
rules out most pairs before any overlap is counted.

Equal sets are one node, and a large group of near copies is linked to one of its least
changed members first. Only nodes that are still in different components are then compared
with each other, so a group does not cost all of its pairs, and no link is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.llm.components import components
from lantern.llm.memory import release_memory, releasing, releasing_group
from lantern.llm.storage import saved, short_batches, small_or_plain
from lantern.llm.tokenizer import forget_encoders
from lantern.llm.words import mix, shingle_sets, text_rows

#: N-grams in so many texts come last in the global order, at most MAX_FREQUENT of them (8 MB).
FREQUENT = 12
MAX_FREQUENT = 1 << 20
#: N-grams with hashes in this first part of the order are counted exactly, as most early ones lie
#: there; beyond it those are counted that occur in several texts of a block.
COUNTED = 0.3
#: N-grams are gathered in blocks of about so many, and sent on packed, for as many tasks.
BLOCK_NGRAMS = 1 << 20
FRAGMENTS = 4

_SPREAD = np.uint64(0xD1342543DE82EF95)
_GATHER = np.uint64(pow(int(_SPREAD), -1, 1 << 64))
_PACKED = "bucket int, ngrams binary, values binary"
#: A node, and how many of its n-grams come before the one it is listed under (or more than that).
_PLACED = np.dtype([("node", "<i8"), ("at", "<u2")])
_TIED = "ngram long, node long, at int, hub long, hub_at int"


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    forget_encoders()
    for text in text_rows(batches, fold_case=True):
        yield text.rows, list(shingle_sets(text, size))


def _node(ngrams: np.ndarray) -> int:
    """One 64-bit name for a set of n-grams; 0 for the empty set."""
    if not len(ngrams):
        return 0
    return int(mix(mix(ngrams).sum(keepdims=True) + ngrams.sum(keepdims=True)).view(np.int64)[0])


def _packed(ngrams: np.ndarray, values: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Sorted n-grams with their values, cut into buckets of equal range."""
    cuts = [0, *np.searchsorted(ngrams, np.array([(1 << 64) // buckets * k for k in range(1, buckets)], np.uint64)).tolist(), len(ngrams)]
    full = [k for k in range(buckets) if cuts[k] < cuts[k + 1]]
    parts = [[x[cuts[k] : cuts[k + 1]].tobytes() for k in full] for x in (ngrams, values)]
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), *(pa.array(x, pa.binary()) for x in parts)], ["bucket", "ngrams", "values"])


def _unpacked(table: pa.Table, kind: str | np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of a bucket in order, their values, and where each n-gram starts."""
    ngrams, values = (np.frombuffer(b"".join(table.column(x).to_pylist()), k) for x, k in (("ngrams", np.uint64), ("values", kind)))
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    return ngrams, values[order], np.flatnonzero(np.append(True, ngrams[1:] != ngrams[:-1]))


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[np.ndarray]]:
    held, total = [], 0
    for _, sets in _sets(batches, size):
        held += [x for x in sets if len(x)]
        total += sum(map(len, sets))
        if total >= BLOCK_NGRAMS:
            yield held
            held, total = [], 0
            release_memory()
    if held:
        yield held


def _ngram_counts(size: int, buckets: int) -> Callable:
    """In how many texts of a block each n-gram occurs."""
    end = np.uint64(int(COUNTED * (1 << 64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _blocks(batches, size):
            ngrams, counts = np.unique(np.concatenate(sets), return_counts=True)
            told = (ngrams < end) | (counts > 1)
            ngrams, counts = ngrams[told] * _SPREAD, counts[told].astype("<u4")
            order = np.argsort(ngrams)
            yield _packed(ngrams[order], counts[order], buckets)

    return run


def _frequent(table: pa.Table) -> pa.Table:
    """The n-grams of a bucket that occur in FREQUENT texts or more."""
    ngrams, counts, starts = _unpacked(table, "<u4")
    totals = np.add.reduceat(counts, starts, dtype=np.int64)
    often = totals >= FREQUENT
    return pa.table({"ngram": (ngrams[starts][often] * _GATHER).view(np.int64), "n": totals[often]})


def _early(ngrams: np.ndarray, percent: int, frequent: np.ndarray) -> np.ndarray:
    """The first n-grams of a set in the global order, of which similar sets share one."""
    length = len(ngrams) - -(-percent * len(ngrams) // 100) + 1
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, ngrams), len(frequent) - 1)
        late = frequent[at] == ngrams
        ngrams = np.concatenate([ngrams[~late], ngrams[late]])
    return ngrams[:length]


def _postings(size: int, percent: int, frequent: np.ndarray, buckets: int, inside: bool) -> Callable:
    """The early n-grams of the nodes of each block.

    Nodes of one block that share an n-gram are tied to the one that has it earliest
    (``inside``), and only that one is sent on to meet the other blocks' nodes. Changed
    copies have rare n-grams before the common ones, so this is one of the least changed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _blocks(batches, size):
            by_node = {_node(x): x for x in sets}
            early = [_early(x, percent, frequent) for x in by_node.values()]
            sizes = np.fromiter(map(len, early), np.int64, len(early))
            ngrams = np.concatenate(early) * _SPREAD
            nodes = np.empty(len(ngrams), _PLACED)
            nodes["node"] = np.repeat(np.fromiter(by_node, np.int64, len(by_node)), sizes)
            nodes["at"] = np.minimum(np.arange(len(ngrams)) - np.repeat(np.cumsum(sizes) - sizes, sizes), 65535)
            ngrams, nodes, starts = _earliest_first(ngrams, nodes)
            yield _tied(ngrams, nodes, starts) if inside else _packed(ngrams[starts], nodes[starts], buckets)

    return run


def _earliest_first(ngrams: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by n-gram and place in the node; also where each n-gram starts."""
    order = np.lexsort((nodes["node"], nodes["at"], ngrams))
    ngrams = ngrams[order]
    return ngrams, nodes[order], np.flatnonzero(np.append(True, ngrams[1:] != ngrams[:-1]))


def _tied(ngrams: np.ndarray, nodes: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Every node of the n-grams that several nodes share, with the first node of its n-gram."""
    counts = np.diff(np.append(starts, len(ngrams)))
    several = np.repeat(counts > 1, counts)
    hubs = np.repeat(nodes[starts], counts)[several]
    nodes = nodes[several]
    columns = [ngrams[several].view(np.int64), nodes["node"], nodes["at"].astype(np.int32), hubs["node"], hubs["at"].astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x)) for x in columns], [x.split()[0] for x in _TIED.split(", ")])


def _met(table: pa.Table) -> pa.Table:
    """Tie the nodes of different blocks that share an n-gram."""
    ngrams, nodes, _ = _unpacked(table, _PLACED)
    return pa.Table.from_batches([_tied(*_earliest_first(ngrams, nodes))])


def _sizes(size: int) -> Callable:
    """Set size and node of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in _sets(batches, size):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(map(_node, sets), pa.int64())], ["doc_id", "n", "node"])

    return run


def _fragment_rows(size: int, first: int, last: int) -> Callable:
    """The n-grams of every row's set by fragment, from ``first`` to ``last``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = (1 << 64) // FRAGMENTS
        for rows, sets in _sets(batches, size):
            nodes, sizes, numbers, parts = [], [], [], []
            for ngrams in sets:
                cuts = [0, *np.searchsorted(ngrams, np.array([step * k for k in range(1, FRAGMENTS)], np.uint64)).tolist(), len(ngrams)]
                for k in range(first, last + 1):
                    nodes.append(_node(ngrams))
                    sizes.append(len(ngrams))
                    numbers.append(k)
                    parts.append(ngrams[cuts[k] : cuts[k + 1]].view(np.int64))
            bounds = np.cumsum([0, *map(len, parts)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(numbers, pa.int32()), pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(parts)))],
                ["node", "n", "fragment", "ngrams"],
            )

    return run


def _overlaps(texts: DataFrame, owners: DataFrame, pairs: DataFrame, size: int, first: int, last: int) -> DataFrame:
    """Per pair of nodes: common n-grams in the given fragments, and each side's n-grams there."""
    used = saved(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(owners, "node").select("doc_id").distinct(), "ngram-owners")
    rows = texts.join(small_or_plain(used), "doc_id", "left_semi")
    parts = rows.mapInArrow(releasing(_fragment_rows(size, first, last)), "node long, n long, fragment int, ngrams array<long>")
    parts = saved(parts, "ngram-fragments")
    left = parts.select(F.col("node").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("ngrams").alias("left"))
    right = parts.select(F.col("node").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("ngrams").alias("right"))
    pairs = pairs.select("a", "b")
    few = small_or_plain(pairs, F.lit(1))
    if small_or_plain(parts, F.size("ngrams")) is not parts:
        left, right = F.broadcast(left), F.broadcast(right)
    elif few is not pairs:
        # pairs are short and go to the n-grams, which then move once: b's to a's, and only those of nodes that are an a
        left, pairs = left.join(F.broadcast(pairs.select("a").distinct()), "a", "left_semi"), few
    return (
        pairs.join(right, "b").join(left, ["a", "fragment"])
        .select("a", "b", "n_a", "n_b", "fragment", F.size(F.array_intersect("left", "right")).alias("both"), F.size("left").alias("in_a"), F.size("right").alias("in_b"))
        # repeated rows of one document give equal counts
        .distinct().groupBy("a", "b", "n_a", "n_b")
        .agg(F.sum("both").alias("both"), F.sum("in_a").alias("in_a"), F.sum("in_b").alias("in_b"))
    )


def _may_match(percent: int) -> str:
    """Whether two sets can be similar, by their sizes and the places of their first common n-gram."""
    return (
        f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b) "
        f"and {100 + percent} * least(n_a - at_a, n_b - at_b) >= {percent} * (n_a + n_b)"
    )


def _links(texts: DataFrame, owners: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough."""
    head = _overlaps(texts, owners, pairs, size, 0, 0)
    # what the other fragments can add is at most the rest of the smaller side
    most = F.col("both") + F.least(F.col("n_a") - F.col("in_a"), F.col("n_b") - F.col("in_b"))
    head = saved(head.where((100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b"))), "ngram-heads")
    rest = _overlaps(texts, owners, head, size, 1, FRAGMENTS - 1).select("a", "b", F.col("both").alias("more"))
    return head.join(rest, ["a", "b"]).where((100 + percent) * (F.col("both") + F.col("more")) >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents that a chain of similar texts connects.

    A text is the set of its distinct runs of ``size`` words, A-Z in lower case; a shorter
    text is one run. Two texts are linked if their common runs are at least ``percent``
    per cent of all runs of both. ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored. Null and blank texts have no runs and are linked with nothing. Every row
    gets a result row, repeated rows too; rows that share an id but not a text are
    separate documents. A null id is carried as null.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the least id of the group.
    """
    # all steps in Python run before this returns
    with short_batches(docs.sparkSession):
        return _grouped(docs, size, percent)


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    texts = docs.select("doc_id", "text")
    sets = saved(texts.mapInArrow(releasing(_sizes(size)), "doc_id long, n long, node long"), "ngram-sets")
    owners = saved(sets.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n")), "ngram-nodes")
    buckets = int((owners.agg(F.sum("n")).first()[0] or 0) // BLOCK_NGRAMS) + 8

    counts = texts.mapInArrow(releasing(_ngram_counts(size, buckets)), _PACKED).groupBy("bucket").applyInArrow(releasing_group(_frequent), "ngram long, n long")
    frequent = counts.orderBy(F.desc("n"), "ngram").limit(MAX_FREQUENT).select("ngram").toPandas()
    order = np.sort(frequent["ngram"].to_numpy(np.int64).view(np.uint64))

    inside = texts.mapInArrow(releasing(_postings(size, percent, order, buckets, True)), _TIED)
    across = texts.mapInArrow(releasing(_postings(size, percent, order, buckets, False)), _PACKED).groupBy("bucket").applyInArrow(releasing_group(_met), _TIED)
    shared = saved(inside.union(across), "ngram-postings")

    stars = shared.where("node <> hub").groupBy(F.col("hub").alias("a"), F.col("node").alias("b")).agg(F.min("hub_at").alias("at_a"), F.min("at").alias("at_b"))
    for x in "ab":
        stars = stars.join(owners.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}")), x)
    stars = saved(stars.where(_may_match(percent)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "ngram-stars")
    links = saved(_links(texts, owners, stars, size, percent), "ngram-links")

    # nodes that share an early n-gram, but are not connected yet
    joined = components(links)
    nodes = owners.join(joined, "node", "left").select("node", "n", F.coalesce("component", "node").alias("component"))
    # read twice below, so that the n-grams are sent to their nodes once
    labelled = saved(shared.select("ngram", "node", "at").join(nodes, "node"), "ngram-labelled")
    split = labelled.groupBy("ngram").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("least")).where("low < high")
    # without those that have the n-gram too late to match even the smallest set of the list
    smallest = F.expr(f"greatest(least, {percent} * n / 100)")
    matchable = (100 + percent) * (F.col("n") - F.col("at")) >= percent * (F.col("n") + smallest)
    open_lists = saved(labelled.join(split, "ngram").where(matchable).select("ngram", "node", "at", "n", "component").distinct(), "ngram-open")
    still = open_lists.groupBy("ngram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_lists = open_lists.join(still, "ngram", "left_semi")
    one, two = (open_lists.select("ngram", *(F.col(k).alias(f"{k}_{x}") for k in ("node", "at", "n", "component"))) for x in "ab")
    others = one.join(two, "ngram").where("component_a < component_b").where(_may_match(percent))
    others = others.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()
    others = saved(others.join(stars, ["a", "b"], "left_anti"), "ngram-others")
    links = joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(_links(texts, owners, others, size, percent))

    groups = sets.where("n > 0").select("node", "doc_id").join(components(links), "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    least = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = groups.select("node", "component").distinct().join(least, "component").select("node", "component_id")
    return sets.select("doc_id", "n", "node").join(names, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
