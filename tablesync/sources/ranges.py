"""Reading a table in parallel ranges of a key, with filters left to the source.

A database answers a range of an indexed key quickly, and many such queries at once load it evenly.
The ranges only decide how the rows are split: together they cover every key, and rows without one
belong to the first range, so the result never depends on their number or bounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_edges(rows: DataFrame, column: str, ranges: int) -> list[int]:
    """The keys at which ranges with about equally many rows start, all but the first range; fewer
    where the table has too few keys."""
    if ranges < 1:
        raise ValueError("a table is read in one range at least")
    shares = [k / ranges for k in range(1, ranges)]
    found = rows.agg(F.percentile_approx(column, shares, 10_000)).first()[0] if shares else None
    return sorted(set(found or []))


def key_ranges(column: str, edges: list[int]) -> list[Column]:
    """A condition for each range: from one edge up to, but without, the next."""
    if not edges:
        return [F.lit(True)]
    key = F.col(f"`{column}`")
    between = [(key >= a) & (key < b) for a, b in zip(edges, edges[1:])]
    return [(key < edges[0]) | key.isNull(), *between, key >= edges[-1]]


def read_in_ranges(rows: DataFrame, column: str, ranges: int = 8) -> DataFrame:
    """All ``rows`` of a scan, as one scan for each range of ``column``. Filters on ``rows`` reach the
    source together with the range, which shows as ``PushedFilters`` of every scan in the plan."""
    parts = [rows.where(condition) for condition in key_ranges(column, range_edges(rows, column, ranges))]
    return reduce(DataFrame.unionAll, parts)
