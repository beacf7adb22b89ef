"""Limit Python worker memory usage, since executors keep idle workers alive between stages."""

import pyarrow as pa


def release_memory() -> None:
    """Return unused memory to the OS from Arrow's allocator and the system allocator used by NumPy."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
