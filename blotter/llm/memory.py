"""Giving memory back to the system when a task ends.

Spark keeps Python workers for later tasks. What their allocators hold back
would otherwise stay taken while other steps run on the same machine.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def returns_memory(step: Step) -> Step:
    """Let a function for ``mapInArrow`` free its worker's unused memory at its end."""

    @wraps(step)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from step(batches)
        finally:
            release_unused()

    return run


def release_unused() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None  # only glibc has it
    if trim:
        trim(0)
