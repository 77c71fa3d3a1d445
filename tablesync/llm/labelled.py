"""Bounded samples of labelled texts, for classifiers that are trained on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``text``, ``label`` and ``weight`` of at most ``most`` labelled documents.

    Every label gets an equal part of the sample, filled in an order that only depends on the
    identifiers. ``weight`` is the number of labelled rows that a sampled one stands for, so rare
    labels are learnt well without looking more frequent than they are. Null labels, and labels of
    documents that aren't there, are left out.
    """
    known = labels.select(F.col(id_column), F.col(label).alias("label")).where("label is not null")
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    parts = [
        known.where(F.col("label") == value)
        .orderBy(F.xxhash64(id_column), id_column)
        .limit(max(1, most // len(counts)))
        .withColumn("weight", F.lit(max(1.0, n / max(1, most // len(counts)))))
        for value, n in sorted(counts.items())
    ]
    if not parts:
        return docs.select(F.col(f"`{text}`").alias("text"), F.lit(0).alias("label"), F.lit(1.0).alias("weight")).limit(0)
    sample = parts[0]
    for part in parts[1:]:
        sample = sample.union(part)
    # At most ``most`` short rows, so every task can hold them.
    return docs.select(id_column, F.col(f"`{text}`").alias("text")).join(F.broadcast(sample), id_column).select("text", "label", "weight")
