"""Utilities to limit the memory footprint of Spark's long-lived Python workers."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Release this process's freed memory to the operating system.

    The Arrow and C allocators each retain freed memory, and neither can reuse the other's. Spark
    reuses workers, so memory retained from one stage would otherwise add to every later one's peak.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
