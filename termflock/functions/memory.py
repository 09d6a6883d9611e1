"""Limit the memory that reused Python workers retain between tasks."""

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Release pages cached by Arrow and libc to the OS; neither can reuse the other's pages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))
