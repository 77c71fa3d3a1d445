"""Sets of hashes too large to broadcast, kept as sorted arrays that workers map into memory."""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.arrays import mapped, save

#: Hashes that one array holds, and one task sorts.
HASHES_AT_ONCE = 1 << 20


def write_hashes(hashes: DataFrame, folder: str) -> tuple[bool, ...]:
    """Write the distinct values of the column ``hash`` (long, without nulls) to arrays in ``folder``.
    Their number follows that of the hashes; the result says which arrays there are."""
    distinct = hashes.select("hash").distinct()
    parts = max(1, math.ceil(distinct.count() / HASHES_AT_ONCE))

    def write(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        save(folder, f"hashes-{part}", np.sort(table["hash"].to_numpy()))
        return pa.table({"part": pa.array([part], pa.int32())})

    dealt = distinct.select("hash", F.pmod("hash", F.lit(parts)).cast("int").alias("part"))
    written = {r.part for r in dealt.groupBy("part").applyInArrow(write, "part int").collect()}
    return tuple(p in written for p in range(parts))


def is_listed(hashed: Column, folder: str, parts: tuple[bool, ...]) -> Column:
    """Whether a hash (long, never null) is among those that ``write_hashes`` wrote."""

    def listed(hashes: pa.Array) -> pa.Array:
        values = hashes.to_numpy(zero_copy_only=False)
        part, found = values % len(parts), np.zeros(len(values), bool)
        for p in np.flatnonzero(parts):
            if len(at := np.flatnonzero(part == p)):
                known = _array(folder, int(p))
                place = np.minimum(np.searchsorted(known, values[at]), len(known) - 1)
                found[at] = known[place] == values[at]
        return pa.array(found)

    return F.arrow_udf(listed, "boolean")(hashed)


@functools.lru_cache(maxsize=256)
def _array(folder: str, part: int) -> np.ndarray:
    return mapped(folder, f"hashes-{part}")
