"""Repeated passages: find runs of words that an earlier document holds too, and cut them.

Seed and extend. Every run of ``length`` words is named after one short anchor inside it,
its least by hash. The choice depends on the words alone, so equal runs have equal anchors.
Neighbouring runs mostly share their anchor and make up one stretch: the anchor with the
words around it. Anchors found in several documents are the seeds.

A stretch that an earlier document holds as a whole is repeated as a whole, which settles
the inside of every repeated passage with one row a stretch. Only the first holder of a
stretch is then extended run by run, as it can share a part of the stretch with earlier
documents: there a repeat begins or ends. Runs that touch are merged, which gives the
maximal repeats.

A passage in very many documents is matched against its least document id by a plain
minimum, never pair by pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lantern.llm.storage import saved, small_or_plain
from lantern.llm.words import chunks, span_hashes, text_rows, windows

ANCHOR_WORDS = 12


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every value and the ``width`` - 1 after it, in linear time."""
    padded = np.full(-(-len(values) // width) * width + width, 2**64 - 1, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values)], ahead[width - 1 :][: len(values)])


_STRETCH = "doc_id long, text_key long, anchor long, words long, at int, runs int"
_RUN = "doc_id long, text_key long, run long, at int"


def _stretches(length: int) -> Callable:
    """The stretches of every text: hash of the anchor and of all words, first word, and number of runs."""
    low = np.uint64(2**32 - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in text_rows(batches, fold_case=False):
            starts, _ = windows(text, length)
            if not len(starts):
                continue
            at, hashes = windows(text, ANCHOR_WORDS)
            # half of the hash, then the place: the first of equal anchors is the least
            order = np.full(text.first[-1], 2**64 - 1, np.uint64)
            order[at] = (hashes & ~low) | at.astype(np.uint64)
            anchors = (_least_ahead(order, length - ANCHOR_WORDS + 1)[starts] & low).astype(np.int64)
            new = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
            runs = np.diff(np.append(new, len(starts)))
            starts, anchors = starts[new], anchors[new]
            rows = text.word_rows()[starts]
            words = span_hashes(text.hashes, starts, starts + runs + length - 1)
            keys = text.rows.select(["doc_id", "text_key"]).take(pa.array(rows))
            columns = [*keys.columns, hashes[np.searchsorted(at, anchors)].view(np.int64), words.view(np.int64), (starts - text.first[rows]).astype(np.int32), runs.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns], [x.split()[0] for x in _STRETCH.split(", ")])

    return run


def _runs(length: int) -> Callable:
    """The single runs of the given stretches of every text: hash and first word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in text_rows(batches, fold_case=False):
            listed = text.rows.column("stretches")
            parts = listed.flatten()
            first, runs = (parts.field(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in ("at", "runs"))
            rows = np.repeat(np.repeat(np.arange(len(listed)), np.diff(listed.offsets.to_numpy())), runs)
            at = np.repeat(first - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
            starts = at + text.first[rows]
            keys = text.rows.select(["doc_id", "text_key"]).take(pa.array(rows))
            hashes = span_hashes(text.hashes, starts, starts + length)
            yield pa.RecordBatch.from_arrays([*keys.columns, pa.array(hashes.view(np.int64)), pa.array(at.astype(np.int32))], [x.split()[0] for x in _RUN.split(", ")])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words of its spans."""
    for rows, data, bounds in chunks(batches):
        out = []
        raw = data.tobytes()
        for row, (ident, spans) in enumerate(zip(rows.column("doc_id").to_pylist(), rows.column("spans").to_pylist(), strict=True)):
            words = raw[bounds[row] : bounds[row + 1]].split()
            total = len(words)
            for span in sorted(spans or [], key=lambda x: -x["start"]):
                del words[span["start"] : span["end"]]
            out.append((ident, total, total - len(words), b" ".join(words).decode()))
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)], ["doc_id", "n_words", "n_removed", "kept_text"])


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """The maximal repeats: ``doc_id``, ``text_key``, and ``start`` and ``end`` in words."""
    texts = _keyed(docs.where("doc_id is not null"))
    stretches = saved(texts.mapInArrow(_stretches(length), _STRETCH), "repeat-stretches")
    seeds = stretches.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("anchor")
    # a stored side lets Spark split an anchor that very many texts share
    seeds = small_or_plain(saved(seeds, "repeat-seeds"))
    shared = saved(stretches.join(seeds, "anchor"), "repeat-shared")
    holders = saved(shared.groupBy("anchor", "words").agg(F.min("doc_id").alias("holder")), "repeat-holders")
    held = saved(shared.join(small_or_plain(holders), ["anchor", "words"]).select("doc_id", "text_key", "anchor", "at", "runs", (F.col("doc_id") == F.col("holder")).alias("first")), "repeat-held")

    # an anchor that always has the same words around it has nothing left to extend
    varied = holders.groupBy("anchor").agg(F.min("words").alias("low"), F.max("words").alias("high")).where("low < high").select("anchor")
    edges = held.where("first").join(small_or_plain(saved(varied, "repeat-varied")), "anchor", "left_semi")
    edges = saved(edges.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("at", "runs")).alias("stretches")), "repeat-edges")
    runs = texts.join(small_or_plain(edges, F.size("stretches")), ["doc_id", "text_key"]).mapInArrow(_runs(length), _RUN)
    runs = saved(runs, "repeat-runs")
    first = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("run", "first")
    later = runs.join(small_or_plain(saved(first, "repeat-first")), "run").where("doc_id > first")

    by_text = Window.partitionBy("doc_id", "text_key")
    earlier = by_text.orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    repeated = held.where("not first").select("doc_id", "text_key", F.col("at").alias("start"), (F.col("at") + F.col("runs")).alias("stop"))
    repeated = repeated.union(later.select("doc_id", "text_key", "at", F.col("at") + 1))
    apart = F.coalesce(F.col("start") > F.max("stop").over(earlier) + length - 1, F.lit(True))
    return (
        repeated.withColumn("apart", apart.cast("int"))
        .withColumn("island", F.sum("apart").over(by_text.orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "text_key", "island")
        .agg(F.min("start").alias("start"), (F.max("stop") + length - 1).alias("end"))
        .select("doc_id", "text_key", "start", "end")
    )


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every word in a run of ``length`` words that also starts in an earlier document.

    Runs are judged on the texts as given, not on what other removals leave. Words are
    separated by ASCII white space and compared unchanged. ``length`` is 12 at least. ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored. Null, empty and short texts lose nothing. Rows
    with the same id never count as earlier than each other, and a row without an id is
    kept whole and is no source for others.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by
    one space, for every row.
    """
    spans = repeated_passages(docs, length).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = small_or_plain(saved(spans, "repeat-spans"), 2 * F.size("spans"))
    return _keyed(docs).join(spans, ["doc_id", "text_key"], "left").select("doc_id", "text", "spans").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string")


def repeat_report(docs: DataFrame, length: int = 50) -> DataFrame:
    """``without_repeats`` with the SHA-256 of the kept text in place of the text."""
    return without_repeats(docs, length).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated passages of the ``documents`` table."""
    return repeat_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
