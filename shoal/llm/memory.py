"""Memory of the Python processes that run one task after another."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def frees_memory(step: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``step`` over the batches of a task; at its end, unused memory goes back to the machine.

    Allocators keep what a task has freed, and Spark keeps the process for other tasks, so jobs of
    many stages would otherwise hold the largest need of each process all the time.
    """

    @wraps(step)
    def whole_task(batches):
        yield from step(batches)
        return_unused_memory()

    return whole_task


def return_unused_memory() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)
