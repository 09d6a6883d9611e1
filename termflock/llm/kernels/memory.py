"""Reduce a Python worker's memory footprint between batches."""

import ctypes
import sys
from contextlib import ContextDecorator

import pyarrow as pa


class ScratchMemory(ContextDecorator):
    """A context manager and decorator that releases freed memory to the OS on exit.

    Arrow and the C allocator cache freed pages. Spark reuses its Python workers, so each would
    otherwise retain its peak memory through later stages, even those that run no Python.
    """

    def __enter__(self) -> None:
        return None

    def __exit__(self, *error) -> None:
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            trim(ctypes.c_size_t(0))
