"""Memory of Python workers, which live on between the jobs of an application.

What a task frees stays with the allocators of its process.  Several stages in a row then hold their peaks side by side,
next to the executor's own heap.  Tasks wrapped in ``returning_memory`` hand free pages back when they end.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession


def release_memory() -> None:
    """Hand free memory of this process back to the system, as far as its C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def returning_memory(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """A function for ``mapInArrow`` that releases memory after its last batch."""

    @wraps(task)
    def run(batches):
        yield from task(batches)
        release_memory()

    return run


def take_few_rows(spark: SparkSession, rows: int = 500) -> str:
    """Hand Python tasks few rows at a time from now on, as a row may hold a long text; returns the earlier setting."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    return before
