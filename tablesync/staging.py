"""Job-level helpers: writing an intermediate result once, and running independent work at once.

Intermediate results that are read more than once are written to the shared checkpoint folder
and read back, which cuts their lineage (a lost executor recomputes from the written files, not
from the start) and keeps every reader on the same rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

A = TypeVar("A")
B = TypeVar("B")


def both(first: Callable[[], A], second: Callable[[], B]) -> tuple[A, B]:
    """Run two independent pieces of work at once: each submits its own Spark jobs from its own
    driver thread, so their small stages overlap instead of queueing one after the other."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        a, b = pool.submit(first), pool.submit(second)
        return a.result(), b.result()


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back, cutting its lineage."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stage_counted(df: DataFrame, path: str, total: Column) -> tuple[DataFrame, int]:
    """``stage`` that also returns an aggregate of the written rows, observed while writing
    (no separate counting job)."""
    seen = Observation(f"stage_{uuid.uuid4().hex}")
    staged = stage(df.observe(seen, F.coalesce(total, F.lit(0)).alias("total")), path)
    return staged, int(seen.get["total"])
