"""Neighbouring rows and running numbers within a key, without gathering a key in one task.

The rows are cut into ranges of ``(key, order)``, so a key with a third of all rows spreads over many
ranges. Windows then run within each range, and one row per range carries over what the next range
needs. That table has as many rows as there are ranges, whatever the data's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.staging import stage


def cut_in_ranges(rows: DataFrame, columns: Sequence[str], path: str) -> DataFrame:
    """The rows written to ``path`` in ranges of ``columns``, with the range's number in ``_range``."""
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stage(rows.repartitionByRange(ranges, *columns).withColumn("_range", F.spark_partition_id()), path)


def with_neighbour(ranges: DataFrame, key: str, order: str, fields: Sequence[str], name: str,
                   following: bool = False) -> DataFrame:
    """Adds ``name``: the given fields of the key's preceding (or following) row, null where there is none."""
    step, edge = (F.lead, F.min) if following else (F.lag, F.max)
    value = F.struct(*fields)
    within = step(value).over(Window.partitionBy("_range", key).orderBy(order))
    edges = ranges.groupBy("_range").agg(edge(F.struct(key, order, value.alias("value"))).alias("edge"))
    carried = edges.select("_range", step("edge").over(Window.orderBy("_range")).alias("_edge"))
    near = F.coalesce(F.col(name), F.when(F.col(f"_edge.{key}") == F.col(key), F.col("_edge.value")))
    return ranges.withColumn(name, within).join(F.broadcast(carried), "_range").withColumn(name, near).drop("_edge")


def with_number(ranges: DataFrame, group: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Adds ``name``: the row's number within its group, from 1. Nulls in a group's columns are equal."""
    number = F.row_number().over(Window.partitionBy("_range", *group).orderBy(*order))
    last = (
        ranges.groupBy("_range", *group).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("_range").agg(F.max(F.struct(*group, "n")).alias("last"))
    )
    total = F.sum("last.n").over(Window.partitionBy(*[f"last.{c}" for c in group]).orderBy("_range"))
    before = F.struct(*[f"last.{c}" for c in group], total.alias("n"))
    carried = last.select("_range", before.alias("last")).select(
        "_range", F.lag("last").over(Window.orderBy("_range")).alias("_last"))
    same: Column = F.col("_last").isNotNull()
    for c in group:
        same = same & F.col(f"_last.{c}").eqNullSafe(F.col(c))
    return (
        ranges.withColumn(name, number).join(F.broadcast(carried), "_range")
        .withColumn(name, F.col(name) + F.when(same, F.col("_last.n")).otherwise(0)).drop("_last")
    )


def with_running_max(ranges: DataFrame, key: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the largest ``value`` of the key up to this row, rows of the same place in ``order``
    included. The ranges must be cut by the key and the order."""
    within = F.max(value).over(Window.partitionBy("_range", key).orderBy(*order))
    last = (
        ranges.groupBy("_range", key).agg(F.max(value).alias("value"))
        .groupBy("_range").agg(F.max(F.struct(key, "value")).alias("last"))
    )
    so_far = F.max("last.value").over(Window.partitionBy(f"last.{key}").orderBy("_range"))
    before = last.select("_range", F.struct(f"last.{key}", so_far.alias("value")).alias("last"))
    carried = before.select("_range", F.lag("last").over(Window.orderBy("_range")).alias("_last"))
    same = F.col("_last").isNotNull() & F.col(f"_last.{key}").eqNullSafe(F.col(key))
    return (
        ranges.withColumn(name, within).join(F.broadcast(carried), "_range")
        .withColumn(name, F.greatest(name, F.when(same, F.col("_last.value")))).drop("_last")
    )
