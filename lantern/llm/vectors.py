"""Embedding columns as numpy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of a column: for each length the row numbers and a matrix of doubles.

    Null and empty vectors and those with null or non-finite entries are left out.
    """
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    # nulls become nan; the entries of null vectors are not in the flattened list
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        vectors = flat[starts[rows][:, None] + np.arange(size)]
        usable = np.isfinite(vectors).all(1)
        if usable.any():
            yield rows[usable], vectors[usable]
