"""Multiset difference: which rows of a batch a target lacks, repeats counted.

A distinct row held m times by the source and n times by the target is missing max(m - n, 0)
times; nulls compare equal and columns compare by name. The difference is computed as a signed
count per distinct row (a grouped sum that Spark combines map-side, so a row repeated millions of
times costs one partial row per task), and only then expanded back into rows. Expansion is done
in chunks spread over the cluster, so a hot row does not make one task emit all its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of copies of one row that a single task emits.
EXPANSION_CHUNK = 100_000


def count_rows(batch: DataFrame, columns: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """Per distinct row: its number of copies ``n`` and the smallest value of each row's ``order``,
    as one struct ``first``. Combined map-side, so it reads the batch once and shuffles little."""
    first = [F.min(F.struct(*order)).alias("first")] if order else []
    return batch.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"), *first)


def signed_counts(source: DataFrame, target: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per distinct row: ``n`` = copies in source minus copies in target. A source that
    ``count_rows`` has counted already is taken as it is."""
    cols = list(columns)
    copies = F.col("n") if "n" in source.columns else F.lit(1)
    both = source.select(*cols, copies.cast("bigint").alias("_sign")).unionByName(
        target.select(*cols, F.lit(-1).cast("bigint").alias("_sign"))
    )
    return both.groupBy(*cols).agg(F.sum("_sign").alias("n"))


def difference_counts(source: DataFrame, target: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows the target lacks, with ``n`` missing copies each."""
    return signed_counts(source, target, columns).where(F.col("n") > 0)


def expand_counts(counts: DataFrame, columns: Sequence[str], count_col: str = "n",
                  chunk: int = EXPANSION_CHUNK) -> DataFrame:
    """Turn ``(row, n)`` into n copies of the row, in chunks of at most ``chunk`` copies that are
    dealt out across partitions."""
    cols = list(columns)
    n = F.col(count_col)
    chunks = counts.select(
        *cols, n.alias("_n"), F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("int"))).alias("_chunk")
    ).select(*cols, F.least(F.lit(chunk), F.col("_n") - F.col("_chunk") * chunk).alias("_copies"), "_chunk")
    # Round-robin over an explicit partition count: chunks of one row land in different tasks,
    # and adaptive execution does not merge these small rows back into one task that would then
    # emit every copy of a hot row by itself.
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(parts)
    return spread.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy")).drop("_copy")


def multiset_difference(source: DataFrame, target: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``source`` not accounted for by ``target`` (EXCEPT ALL by column name)."""
    return expand_counts(difference_counts(source, target, columns), columns)


def missing_summary(counts: DataFrame, count_col: str = "n") -> DataFrame:
    """One row: how many rows are missing (repeats counted) and whether the load is complete."""
    return counts.agg(F.coalesce(F.sum(count_col), F.lit(0)).cast("bigint").alias("n_missing")).select(
        "n_missing", (F.col("n_missing") == 0).alias("is_complete")
    )


def compare_unkeyed(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Two stores without a key compared as multisets: each distinct row whose copies differ,
    with ``side`` ('left' when the left store holds more copies, else 'right') and ``copies``,
    the number of surplus copies. One grouped pass serves both directions."""
    counts = signed_counts(left, right, columns).where(F.col("n") != 0)
    return counts.select(
        *columns,
        F.when(F.col("n") > 0, "left").otherwise("right").alias("side"),
        F.abs(F.col("n")).alias("copies"),
    )
