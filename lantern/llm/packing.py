"""Pack documents into training sequences in which every source has its share.

The documents of a source form a queue, and every sequence takes from each queue its share
of the tokens, rounded down or up to a whole token. The roundings follow a fixed pattern
with a closed form: each task computes where its own documents go, and no task walks the
whole schedule.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lantern.llm.memory import releasing
from lantern.llm.storage import saved, short_batches, small_or_plain
from lantern.llm.tokenizer import TokenizerFile, forget_encoders
from lantern.llm.words import chunks

#: Each queue is numbered in so many runs, which are then put one after the other.
RUNS = 1024
#: Sums over a stretch of so many sequences fit 64 bits.
MAX_STRETCH = 1 << 29
#: Places are computed for so many documents at a time.
ROWS = 2048
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _split(size: int, left: list[int], weights: list[int]) -> list[int]:
    """Divide ``size`` tokens among queues by weight; a queue that runs out gives all it has."""
    taken = [0] * len(left)
    rest = [q for q, n in enumerate(left) if n]
    while size and rest:
        by = weights if any(weights[q] for q in rest) else left
        total = sum(by[q] for q in rest)
        short = [q for q in rest if left[q] * total < by[q] * size]
        if not short:
            before = 0
            for q in rest:
                taken[q] = (before + by[q]) * size // total - before * size // total
                before += by[q]
            break
        for q in short:
            taken[q] = left[q]
        size -= sum(left[q] for q in short)
        rest = [q for q in rest if not taken[q]]
    return taken


def _floor_sum(n: np.ndarray, m: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sum of ``(a * i + b) // m`` over all i from 0 to n - 1, by Euclid's algorithm."""
    total = np.zeros_like(n)
    while n.any():
        total += n * (n - 1) // 2 * (a // m) + n * (b // m)
        a, b = a % m, b % m
        reach = a * n + b
        n, b, m, a = reach // m, reach % m, np.maximum(a, 1), m
    return total


class Schedule:
    """Where the tokens of each queue go.

    The sequences form stretches in which the shares stay the same. In a stretch of ``count``
    sequences, whose queues up to q hold ``ends[q]`` tokens, sequence i gives these queues its
    first ``(ends[q] + i * step % count) // count`` places. As ``step`` and ``count`` have no common
    divisor, the stretch uses up exactly these tokens.
    """

    def __init__(self, totals: list[int], window: int, weights: list[int] | None = None) -> None:
        left, weights = list(totals), weights or list(totals)
        stretches, first = [], 0
        while size := sum(left):
            # the rest becomes sequences with a power of two of tokens, which need no padding
            length, count = (window, size // window) if size >= window else (1 << size.bit_length() - 1, 1)
            rest = [q for q, n in enumerate(left) if n]
            by = weights if any(weights[q] for q in rest) else left
            total = sum(by[q] for q in rest)
            # a stretch ends before a queue runs out
            count = max(1, min(count, MAX_STRETCH, *(left[q] * total // (by[q] * length) for q in rest if by[q])))
            taken = _split(count * length, left, weights)
            step = next(x for x in range(max(1, round(count * 0.618)), 2 * count + 1) if math.gcd(x, count) == 1)
            stretches.append((first, count, step, taken))
            left = [n - x for n, x in zip(left, taken, strict=True)]
            first += count
        self.sequences = first
        self._first, self._count, self._step = (np.array([x[k] for x in stretches], np.int64) for k in range(3))
        taken = np.array([x[3] for x in stretches], np.int64).reshape(len(stretches), len(totals))
        self._ends = np.pad(np.cumsum(taken, axis=1), ((0, 0), (1, 0)))
        self._before = np.cumsum(taken, axis=0) - taken
        self._totals = np.array(totals, np.int64)

    def given(self, queue: np.ndarray, sequence: np.ndarray) -> np.ndarray:
        """How many tokens of each ``queue`` lie before each ``sequence``."""
        k = np.searchsorted(self._first, sequence, "right") - 1
        n, m, a = sequence - self._first[k], self._count[k], self._step[k]
        return self._before[k, queue] + _floor_sum(n, m, a, self._ends[k, queue + 1]) - _floor_sum(n, m, a, self._ends[k, queue])

    def offset(self, queue: np.ndarray, sequence: np.ndarray) -> np.ndarray:
        """Where the part of each ``queue`` starts in each ``sequence``."""
        k = np.searchsorted(self._first, sequence, "right") - 1
        return (self._ends[k, queue] + (sequence - self._first[k]) * self._step[k] % self._count[k]) // self._count[k]

    def find(self, queue: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The sequence that holds token ``at`` of each ``queue``."""
        low, high = np.zeros_like(at), np.full_like(at, self.sequences)
        while (high - low > 1).any():
            middle = (low + high) // 2
            reached = self.given(queue, middle) <= at
            low, high = np.where(reached, middle, low), np.where(reached, high, middle)
        return low

    def pieces(self, queue: np.ndarray, before: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut documents at the ends of sequences: row, start, length, sequence and offset."""
        first = self.find(queue, before)
        number = self.find(queue, before + n - 1) - first + 1
        # a queue with less than a token for each sequence skips many: there, go by token
        single = number > n
        number = np.where(single, n, number)
        row = np.repeat(np.arange(len(n)), number)
        step = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
        sequence = first[row] + step
        one = np.flatnonzero(single[row])
        sequence[one] = self.find(queue[row[one]], before[row[one]] + step[one])
        kept = np.ones(len(row), bool)
        kept[1:] = (row[1:] != row[:-1]) | (sequence[1:] != sequence[:-1])
        row, sequence = row[kept], sequence[kept]
        start = self.given(queue[row], sequence)
        last = sequence + 1 == self.sequences
        end = np.where(last, self._totals[queue[row]], self.given(queue[row], np.where(last, sequence, sequence + 1)))
        at, to = np.maximum(start, before[row]), np.minimum(end, (before + n)[row])
        found = np.stack([row, at - before[row], to - at, sequence, self.offset(queue[row], sequence) + at - start])
        return tuple(found[:, to > at])


def _encoded(file: TokenizerFile, end_id: int) -> Callable:
    """Token ids of every text, ended by ``end_id``, as packed 32-bit numbers."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = file.encoder()
        for rows, data, bounds in chunks(batches):
            ids = [x + end for x in encoder.encode(data, bounds)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("source"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "source", "n", "ids"])

    return run


def _spread(rows: DataFrame, queue: int) -> DataFrame:
    """Order the documents of small sources so that each source is spread evenly.

    A document's time is its place among its source's tokens, from 0 to 1. It lies at the
    same part of all documents of a source, which differs by source, so that sources of one
    document do not all meet in the middle.
    """
    source = Window.partitionBy("source")
    part = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    before = F.sum("n").over(source.orderBy("row")) - F.col("n")
    timed = rows.withColumn("time", (before + part * F.col("n")) / F.sum("n").over(source))
    return timed.select("row", "n", F.lit(queue).alias("queue"), F.floor(F.col("time") * RUNS).alias("run"), "time")


def _pieces(schedule: Schedule) -> Callable:
    """Cut every document at the ends of the sequences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                n, before, queue = (batch.column(k).to_numpy() for k in ("n", "before", "queue"))
                row, start, length, number, offset = schedule.pieces(queue, before, n)
                ids = batch.column("ids").to_pylist()
                checks = [zlib.crc32(ids[r][4 * a : 4 * (a + k)]) for r, a, k in zip(row.tolist(), start.tolist(), length.tolist(), strict=True)]
                columns = [batch.column("doc_id").take(pa.array(row)), *map(pa.array, (start, length)), pa.array(checks, pa.int64()), *map(pa.array, (n[row], number, offset))]
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in PIECES.split(", ")])

    return run


def packed(docs: DataFrame, file: TokenizerFile, window: int = 4096, end_id: int = 2, shares: Mapping[str, float] | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    Every sequence but the last few is full, and those have a power of two of tokens, so
    none needs padding. Each source has in every sequence its share, rounded down or up to
    a whole token. Sources due less than one token a sequence have one share together;
    there, each is at any time less than one document away from its part.

    Shares are those of all tokens, unless ``shares`` sets them by source. Sources that it does
    not name divide what it leaves by their size, and come last if it leaves nothing. No
    token is dropped or repeated: when a source runs out, the others go on in proportion.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. A null or empty
    text is its end token alone; rows without a source count as the source ""; repeated
    rows are packed as often as they occur.

    Returns a row for each piece of a document: ``doc_id``, ``start`` and ``length`` in the
    document's tokens, ``ids_crc32`` of the piece's ids, ``doc_tokens``, and its
    ``sequence_id`` and ``offset`` there.
    """
    shares = shares or {}
    texts = docs.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("source"))
    encoded = texts.mapInArrow(releasing(_encoded(file, end_id)), "doc_id long, source string, n long, ids binary")
    with short_batches(docs.sparkSession):
        encoded = saved(encoded.withColumn("row", F.monotonically_increasing_id()), "packing-ids")

    sources = saved(encoded.groupBy("source").agg(F.sum("n").alias("n")), "packing-sources")
    named = F.col("source").isin(list(shares))
    unnamed = sources.where(~named).agg(F.sum("n")).first()[0] or 0
    # besides the named sources these are at most as many as a sequence has tokens
    own = [(x["source"], x["n"]) for x in sources.where(named | (F.col("n") * window >= unnamed)).orderBy("source").collect()]
    shared = unnamed - sum(n for source, n in own if source not in shares)
    totals = [*(n for _, n in own), shared]
    given = {source: round(share * (1 << 40)) for source, share in shares.items()}
    left = max(0, (1 << 40) - sum(given.values()))
    weights = [given[source] * max(1, unnamed) if source in given else left * n for source, n in [*own, (None, shared)]]

    queues = docs.sparkSession.createDataFrame([(x, k) for k, (x, _) in enumerate(own)], "source string, queue int")
    numbered = encoded.select("row", "source", "n").join(F.broadcast(queues), "source", "left")
    run = F.pmod(F.xxhash64("row"), F.lit(RUNS))
    if shared:
        numbered = numbered.where("queue is not null").select("row", "n", "queue", run.alias("run"), F.lit(0.0).alias("time")).union(_spread(numbered.where("queue is null"), len(own)))
    else:
        numbered = numbered.select("row", "n", "queue", run.alias("run"), F.lit(0.0).alias("time"))
    runs = numbered.groupBy("queue", "run").agg(F.sum("n").alias("tokens"))
    ahead = F.sum("tokens").over(Window.partitionBy("queue").orderBy("run")) - F.col("tokens")
    runs = saved(runs.withColumn("ahead", ahead), "packing-runs")
    inside = F.sum("n").over(Window.partitionBy("queue", "run").orderBy("time", "row")) - F.col("n")
    places = saved(numbered.withColumn("inside", inside).join(F.broadcast(runs), ["queue", "run"]).select("row", "queue", (F.col("ahead") + F.col("inside")).alias("before")), "packing-places")
    return encoded.join(small_or_plain(places), "row").select("doc_id", "n", "before", "queue", "ids").mapInArrow(releasing(_pieces(Schedule(totals, window, weights))), PIECES)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 4096 tokens."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def pack(docs: DataFrame) -> DataFrame:
    """``packed`` with the tokenizer that the folder TOKENIZER_DIR provides."""
    return packed(docs, TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), by_word=True))
