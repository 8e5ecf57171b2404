"""Benchmark items inside documents, found by the q-gram lemma.

Texts are compared as lower-case letters and digits with single spaces. An item of m
characters that occurs with at most e edits shares at least m - q + 1 - q * e of its q-grams
with the document, all near one diagonal (place in the document less place in the item).
Shared q-grams are counted in bands of diagonals, each overlapping the next by half; bands
that reach the bound are verified by an alignment restricted to the band and a margin.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.llm.tokenizer import forget_encoders
from lantern.llm.words import chunks

Q = 12
#: An item may differ in this share of its characters.
EDIT_SHARE = 0.05
#: Items are sent to the tasks in blocks with at most so many characters.
BLOCK_CHARS = 4_000_000
_SLOTS = 22

_FOLD = np.full(256, 32, np.uint8)
for _code in range(256):
    if chr(_code).isalnum() or _code >= 128:
        _FOLD[_code] = _code + 32 if 65 <= _code <= 90 else _code

MATCHES = "doc_id long, item_id long, start long, end long, edits long"


def _folded(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes as compared, and the place each had before."""
    out = _FOLD[data]
    space = out == 32
    space[1:] &= space[:-1]
    if len(space):
        space[0] = out[0] == 32
    kept = np.flatnonzero(~space)
    return out[kept], kept


def _qgrams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q bytes from each place on."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    eight = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    values = eight[: len(data) - Q + 1] * np.uint64(0x9E3779B97F4A7C15)
    values ^= eight[Q - 8 :] * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(7)
    return values * np.uint64(0xD6E8FEB86659FD93)


def band_alignment(item: np.ndarray, text: np.ndarray, low: int, high: int, most: int) -> tuple[int, int, int] | None:
    """Best place of a whole item in a text within the diagonals ``low`` to ``high``.

    Returns start, end and number of edits, or None if it takes more than ``most`` edits.
    """
    width, far = high - low + 1, len(item) + len(text) + 1
    diagonals = np.arange(width)
    # cost[k] is for the text place row + low + k; an item may start anywhere in the band
    places = low + diagonals
    cost = np.where((places >= 0) & (places <= len(text)), 0, far)
    start = places.copy()
    for row, char in enumerate(item.tolist(), 1):
        places = row + low + diagonals
        inside = (places >= 0) & (places <= len(text))
        read = text[np.clip(places - 1, 0, max(0, len(text) - 1))] if len(text) else np.zeros(width, np.uint8)
        step = np.where(places >= 1, cost + (read != char), far)
        skip = np.append(cost[1:] + 1, far)
        origin = np.where(skip < step, np.append(start[1:], 0), start)
        step = np.where(inside, np.minimum(step, skip), far)
        # characters of the text that the item lacks: carry the best from the left
        carried = np.minimum.accumulate(step - diagonals)
        source = np.maximum.accumulate(np.where(step - diagonals == carried, diagonals, 0))
        cost, start = np.where(inside, carried + diagonals, far), origin[source]
    best = int(cost.argmin())
    if cost[best] > most:
        return None
    return int(start[best]), len(item) + low + best, int(cost[best])


@dataclass
class ItemIndex:
    """The q-grams of a block of benchmark items."""

    ids: list[int]
    texts: list[np.ndarray]

    def __post_init__(self) -> None:
        sizes = np.array([len(x) for x in self.texts])
        # as many edits as leave at least one q-gram in common
        self.edits = np.minimum((EDIT_SHARE * sizes).astype(int), np.maximum(sizes - Q, 0) // Q)
        self.least = np.maximum(sizes - Q + 1 - Q * self.edits, 1)
        grams = [_qgrams(x) for x in self.texts]
        flat = np.concatenate(grams)
        item = np.repeat(np.arange(len(grams)), [len(x) for x in grams])
        place = np.concatenate([np.arange(len(x)) for x in grams])
        order = np.argsort(flat, kind="stable")
        self.item, self.place = item[order], place[order]
        self.grams, self.first, self.counts = np.unique(flat[order], return_index=True, return_counts=True)
        self.slots = np.zeros(1 << _SLOTS, bool)
        self.slots[self.grams >> np.uint64(64 - _SLOTS)] = True

    def bands(self, text: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Row, item and band of diagonals wherever enough q-grams are shared."""
        grams = _qgrams(text)
        at = np.flatnonzero(self.slots[grams >> np.uint64(64 - _SLOTS)])
        found = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[found] == grams[at]
        at, found = at[same], found[same]
        counts = self.counts[found]
        entry = np.repeat(self.first[found] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        at = np.repeat(at, counts)
        item = self.item[entry]
        cell = (at - self.place[entry]) // (self.edits[item] + 1)
        cells, number = np.unique(np.stack([rows[at], item, cell]), axis=1, return_counts=True) if len(at) else (np.zeros((3, 0), int), np.zeros(0, int))
        # a band is a cell and the next one
        follows = np.zeros(len(number), bool)
        follows[:-1] = (cells[:2, 1:] == cells[:2, :-1]).all(0) & (cells[2, 1:] == cells[2, :-1] + 1)
        total = number + np.where(follows, np.append(number[1:], 0), 0)
        return cells[:, total >= self.least[cells[1]]]


def _found(index: ItemIndex) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for rows, data, bounds in chunks(batches):
            text, places = _folded(data)
            cuts = np.searchsorted(places, bounds)
            row_of = np.repeat(np.arange(len(bounds) - 1), np.diff(cuts))
            best: dict[tuple[int, int], tuple[int, int, int]] = {}
            for row, item, cell in index.bands(text, row_of).T.tolist():
                edits, wanted = int(index.edits[item]), index.texts[item]
                low = cell * (edits + 1) - cuts[row]
                own = text[cuts[row] : cuts[row + 1]]
                # edits near an item's ends, beyond its shared q-grams, can lead out of the band
                near = max(0, low - edits)
                window = own[near : low + 2 * edits + 2 + len(wanted) + edits]
                exact = window.tobytes().find(wanted.tobytes())
                hit = (exact, exact + len(wanted), 0) if exact >= 0 else band_alignment(wanted, window, low - near - edits, low - near + 3 * edits + 1, edits)
                if hit and (old := best.get((row, item))) is None or hit and hit[2] < old[2]:
                    best[row, item] = (near + hit[0], near + hit[1], hit[2])
            out = []
            idents = rows.column("doc_id")
            for (row, item), (start, end, edits) in best.items():
                # back to code points of the text as given
                first, last = places[cuts[row] + start], places[cuts[row] + end - 1] + 1
                points = np.cumsum((data[bounds[row] : last] & 0xC0) != 0x80)
                before = first - bounds[row]
                out.append((idents[row].as_py(), index.ids[item], int(points[before - 1]) if before else 0, int(points[-1]), edits))
            columns = list(zip(*out, strict=True)) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], [x.split()[0] for x in MATCHES.split(", ")])

    return run


def _blocks(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """The distinct items, read one by one and handed out in blocks of bounded size."""
    ids, texts, held = [], [], 0
    rows = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    for item_id, text in rows.toLocalIterator():
        folded = _folded(np.frombuffer(text.encode().strip(), np.uint8))[0]
        folded = folded[:-1] if len(folded) and folded[-1] == 32 else folded
        if len(folded) < Q:
            continue
        if held and held + len(folded) > BLOCK_CHARS:
            yield ItemIndex(ids, texts)
            ids, texts, held = [], [], 0
        ids.append(item_id)
        texts.append(folded)
        held += len(folded)
    if ids:
        yield ItemIndex(ids, texts)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find every benchmark item that a document holds, up to a few edits.

    Case, punctuation and white space do not count; of the other characters up to
    EDIT_SHARE may differ. ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``;
    other columns are ignored. Null and empty texts match nothing, and neither do items
    with fewer than Q characters, which say too little. Items without an id are searched too,
    and their matches have none. Repeated rows give repeated matches.

    Returns a row for each document and item: ``doc_id``, ``item_id``, ``start`` and ``end`` in code
    points of the text, and ``edits``.
    """
    found = docs.sparkSession.createDataFrame([], MATCHES)
    for index in _blocks(benchmark):
        found = found.union(docs.select("doc_id", "text").mapInArrow(_found(index), MATCHES))
    return found


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Matches of the ``benchmark`` table in the ``documents`` table."""
    return benchmark_matches(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
