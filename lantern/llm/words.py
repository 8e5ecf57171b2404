"""Words, word hashes and shingles of Arrow text columns, computed with numpy.

Texts are read straight from the Arrow buffers, many rows at a time, so no Python
object is made per word. A word is a run of bytes other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in runs of about this many bytes, which bounds the memory of a task.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_EXACT = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


@dataclass
class TextRows:
    """Rows of a batch with the words of their texts.

    ``first[i]:first[i + 1]`` are the words of row ``i``; ``hashes`` has one value a word.
    """

    rows: pa.RecordBatch
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def word_rows(self) -> np.ndarray:
        """The row number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every span, from one running sum."""
    up, down = _powers(1 << max(20, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the bounds of its rows; null counts as empty."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset :][: len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows whose texts hold about ``size`` bytes, with their bytes and bounds."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, bounds = text_buffers(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
            yield batch.slice(at, end - at), data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at]
            at = end


def word_spans(data: np.ndarray, bounds: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all rows start and end; ``cuts`` are places where words are cut in two."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    if cuts is not None:
        edges = np.concatenate([edges, cuts])
    begins[edges] |= inside[1:-1][edges]
    stops[edges - 1] |= inside[1:-1][edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def exact_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes."""
    return span_hashes(_EXACT[data], starts, ends)


def text_rows(batches: Iterator[pa.RecordBatch], fold_case: bool, column: str = "text") -> Iterator[TextRows]:
    """The words of every row. ``fold_case`` makes A-Z and a-z hash alike."""
    table = _FOLDED if fold_case else _EXACT
    for rows, data, bounds in chunks(batches, column):
        starts, ends = word_spans(data, bounds)
        yield TextRows(rows, data, starts, ends, np.searchsorted(starts, bounds), span_hashes(table[data], starts, ends))


def windows(text: TextRows, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``size`` words inside one row: first word and hash."""
    last = text.first[1:][text.word_rows()]
    at = np.flatnonzero(np.arange(len(last)) + size <= last)
    return at, span_hashes(text.hashes, at, at + size)


def shingle_sets(text: TextRows, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of every row; a shorter text is one shingle as a whole."""
    at, hashes = windows(text, size)
    cuts = np.searchsorted(at, text.first)
    short = span_hashes(text.hashes, text.first[:-1], text.first[1:])
    for row in range(len(cuts) - 1):
        if cuts[row] < cuts[row + 1]:
            yield np.unique(hashes[cuts[row] : cuts[row + 1]])
        else:
            yield short[row : row + 1] if text.first[row] < text.first[row + 1] else short[:0]
