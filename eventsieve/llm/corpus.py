"""Reading and staging helpers shared by the training-data operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared checkpoint folder and read it back.

    The written table replaces the lineage: a lost executor costs a reread of
    its files, not a rerun of the job, and plans that fork read it once each.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: str) -> Column:
    """A text column as UTF-8 bytes, null as empty; tasks never decode what they only split."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def split_words(text: bytes) -> list[bytes]:
    """Words of a text: A-Z lower-cased, runs of anything but ASCII white space."""
    return text.lower().split()


def release_memory() -> None:
    """Hand freed memory of this process back to the system, where its C library can do that."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.pythonapi, "malloc_trim", None)
    if trim is not None:
        trim(0)


def releasing(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A function over batches that releases its memory when it is through.

    Python workers outlive their tasks. Without this, those of earlier stages
    keep what they once used while the next stage starts its own.
    """

    @wraps(function)
    def run(batches: Iterator) -> Iterator:
        yield from function(batches)
        release_memory()

    return run
