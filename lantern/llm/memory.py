"""Give the memory of Python workers back between tasks.

Spark keeps its Python workers for later tasks. What their allocators hold on to is missing
to the executor's JVM meanwhile, also in stages that run no Python.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa


def release_memory() -> None:
    """Return memory that is free, but still held by this process, to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def releasing(step: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """The same step over the batches of a task, which releases memory at its end."""

    def run(batches: Iterator) -> Iterator:
        yield from step(batches)
        release_memory()

    return run


def releasing_group(step: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """The same step over one group of rows, which releases memory after each group."""

    def run(table: pa.Table) -> pa.Table:
        found = step(table)
        release_memory()
        return found

    return run
