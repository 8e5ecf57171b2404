"""Near-duplicate embeddings: sign hashing, exact cosines and connected components.

The signs of a vector's products with random directions are its code. Vectors at a small
angle share most signs, so in one of several tables, each with directions of its own, they
fall into the same bucket almost surely. Only vectors of one bucket are compared, by their
exact cosine. Codes get longer as the table grows, which keeps chance meetings rare.

Equal vectors are compared once. A large bucket is cut into blocks, and each two blocks
meet in a task of their own. A task sends on how many links each vector has and one link for
each, which connects the same vectors, so pairs are never written out.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.llm.components import components
from lantern.llm.storage import saved, small_or_plain
from lantern.llm.vectors import matrices
from lantern.llm.words import mix

#: A pair at exactly the least cosine is missed with this chance, closer ones less often.
MISS = 1e-4
#: Vectors of a bucket are compared in blocks of about so many.
BLOCK = 1024
#: There are at most so many tables.
TABLES = 128


@lru_cache(maxsize=4)
def _directions(size: int, tables: int, bits: int) -> np.ndarray:
    # the first rows are the same for every size, so zeros at a vector's end change nothing
    return np.random.default_rng(1).standard_normal((size, tables * bits))


def _buckets(vectors: np.ndarray, labels: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """The bucket of each vector in each table. Its last bits are the table's number."""
    signs = (vectors @ _directions(vectors.shape[1], tables, bits) > 0).reshape(len(vectors), tables, bits)
    codes = mix((signs << np.arange(bits)).sum(2).view(np.uint64))
    codes = mix(codes + labels.view(np.uint64)[:, None])
    number = np.uint64(TABLES - 1)
    return (codes & ~number | np.arange(tables, dtype=np.uint64)).view(np.int64)


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name every comparable vector by a digest of its label and entries; others have no name."""
    for batch in batches:
        names: list[bytes | None] = [None] * batch.num_rows
        labels = batch.column("label").to_pylist()
        for rows, vectors in matrices(batch.column("embedding")):
            # adding zero makes -0 and 0 one
            for row, vector, some in zip(rows.tolist(), vectors + 0.0, vectors.any(1).tolist(), strict=True):
                if some and labels[row] is not None:
                    names[row] = hashlib.blake2b(vector.tobytes(), digest_size=16, salt=labels[row].to_bytes(8, "little", signed=True)).digest()
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.binary())], [*batch.schema.names, "name"])


def _hashed(tables: int, bits: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, nodes = (batch.column(x).to_numpy() for x in ("label", "node"))
            for rows, vectors in matrices(batch.column("embedding")):
                found = _buckets(vectors, labels[rows], tables, bits)
                yield pa.record_batch({"bucket": found.ravel(), "node": np.repeat(nodes[rows], tables)})

    return run


class Members:
    """Vectors in the order of their buckets and pairs of blocks."""

    def __init__(self, table: pa.Table) -> None:
        self.node, self.label, self.copies, self.side, self.bucket, *blocks = (table.column(x).to_numpy() for x in ("node", "label", "copies", "side", "bucket", "low", "high"))
        parts = list(matrices(table.column("embedding").combine_chunks()))
        self.length = np.zeros(table.num_rows, np.int64)
        self.vectors = np.zeros((table.num_rows, max((x.shape[1] for _, x in parts), default=0)))
        for rows, vectors in parts:
            self.length[rows] = vectors.shape[1]
            self.vectors[rows, : vectors.shape[1]] = vectors
        self.unit = self.vectors / np.linalg.norm(self.vectors, axis=1, keepdims=True)
        keys = np.stack([self.bucket, *blocks])
        self.cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), table.num_rows]

    def links(self, start: int, end: int, least: float, tables: int, bits: int) -> tuple[np.ndarray, ...] | None:
        """For every linked vector of a bucket: its node, its number of links, and the first node it reaches here."""
        close = self.unit[start:end] @ self.unit[start:end].T >= least
        np.fill_diagonal(close, False)
        if not close.any():
            return None
        near = start + np.flatnonzero(close.any(1))
        close = close[np.ix_(near - start, near - start)]
        differ = lambda x: x[near][:, None] != x[near]
        close &= ~(differ(self.label) | differ(self.length))
        if self.side[start:end].any():
            # each of the two blocks is compared with itself elsewhere
            close &= differ(self.side)
        buckets = _buckets(self.vectors[near], self.label[near], tables, bits)
        for table in range(int(self.bucket[start]) % TABLES):
            # pairs that met in an earlier table were linked there
            close &= buckets[:, table][:, None] != buckets[:, table]
        first, before = np.arange(len(near)), None
        while before is None or (first != before).any():
            before = first
            first = np.minimum(first, np.where(close, first, len(near)).min(1))
        return self.node[near], close @ self.copies[near], self.node[near][first]


def _compared(least: float, tables: int, bits: int) -> Callable:
    """Compare the vectors of each bucket and pair of blocks, which arrive one after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            if batch is not None:
                held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if held is None:
                return
            members = Members(held)
            # the last group may go on in the next batch
            last = -1 if batch is not None else None
            found = [members.links(a, b, least, tables, bits) for a, b in list(pairwise(members.cuts))[:last]]
            if found := [x for x in found if x]:
                yield pa.record_batch(dict(zip(("node", "links", "root"), map(np.concatenate, zip(*found, strict=True)), strict=True)))
            held = held.slice(members.cuts[-2])

    return run


def _tables_and_bits(rows: int, percent: int) -> tuple[int, int]:
    """How many tables of how many signs find all but MISS of the pairs, with few chance meetings."""
    same = 1 - math.acos(percent / 100) / math.pi
    tables = lambda bits: math.ceil(math.log(MISS) / math.log1p(-(same**bits)))
    bits = max(k for k in range(1, min(60, rows.bit_length() + 4) + 1) if k == 1 or tables(k) <= TABLES)
    return tables(bits), bits


def near_vectors(vectors: DataFrame, percent: int = 98) -> DataFrame:
    """Group the embeddings that a chain of near-duplicate ones connects.

    Two vectors are linked if they have the same label and length and a cosine of ``percent``
    hundredths (below 100) or more, in double precision. ``vectors`` needs ``vec_id``, ``label`` (whole
    numbers) and ``embedding``; other columns are ignored. Vectors without a label, null, zero
    and empty ones, and those with null or non-finite entries are linked with nothing.
    Repeated rows are linked like other equal vectors. A row without an id takes part, but
    gives no name to its group.

    Returns for every row ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    least id of the group) and ``kept``, whether that is the row's own.
    """
    columns = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
    named = columns.mapInArrow(_named, columns.withColumn("name", F.lit(None).cast("binary")).schema)
    nodes = named.where("name is not null").groupBy("name").agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"))
    nodes = saved(nodes.withColumn("node", F.monotonically_increasing_id()), "vector-nodes")

    most = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    tables, bits = _tables_and_bits(most, percent)
    buckets = saved(nodes.select("node", "label", "embedding").mapInArrow(_hashed(tables, bits), "bucket long, node long"), "vector-buckets")
    shared = saved(buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "vector-meetings")
    members = buckets.join(small_or_plain(shared), "bucket").join(nodes.select("node", "label", "embedding", "copies"), "node")
    blocks = F.ceil(F.col("size") / BLOCK)
    own, other = F.pmod(F.xxhash64("node"), blocks), F.col("other")
    members = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    members = members.select("bucket", F.least("own", other).alias("low"), F.greatest("own", other).alias("high"), (F.col("own") > other).alias("side"), "node", "label", "copies", "embedding")
    members = members.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    links = saved(members.mapInArrow(_compared(percent / 100, tables, bits), "node long, links long, root long"), "vector-links")

    groups = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    grouped = nodes.select("node", "name", "copies", "vec_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    told = grouped.join(least, "component").join(counted, "node", "left").where("links > 0 or copies > 1")
    told = small_or_plain(saved(told.select("name", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"), "vector-groups"))
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return named.select("vec_id", "name").join(told, "name", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )


def embedding_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
