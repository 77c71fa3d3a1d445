"""Projections and column changes: flatten, cast, tag, filter, align and preview."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.text import strict_bigint
from tablesync.schemas import DEFAULT_BATCH_ID, TAG_COLUMN, USER_FIELDS


def flatten_actor(events: DataFrame, keep: Sequence[str] = ("event_id",), actor: str = "actor") -> DataFrame:
    """One flat user row per event: user_id is the decimal text of actor.id, the other four
    fields are lifted unchanged (the empty string stays empty). Repeated events stay repeated."""
    a = F.col(actor)
    return events.select(
        *keep,
        a["id"].cast("string").alias("user_id"),
        a["login"].alias("login"),
        a["gravatar_id"].alias("gravatar_id"),
        a["avatar_url"].alias("avatar_url"),
        a["url"].alias("url"),
    )


def flatten_scanned(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The same user row from the flat columns of a declared-schema JSON scan."""
    return events.select(
        *keep,
        F.col("actor_id").cast("string").alias("user_id"),
        F.col("actor_login").alias("login"),
        F.col("actor_gravatar_id").alias("gravatar_id"),
        F.col("actor_avatar_url").alias("avatar_url"),
        F.col("actor_url").alias("url"),
    )


def tag_batch(df: DataFrame, batch_id: str = DEFAULT_BATCH_ID, tag: str = TAG_COLUMN) -> DataFrame:
    """Mark every row with the load's batch id."""
    return df.withColumn(tag, F.lit(batch_id))


def filter_by_tag(df: DataFrame, batch_id: str = DEFAULT_BATCH_ID, tag: str = TAG_COLUMN,
                  keep_tag: bool = False) -> DataFrame:
    """Rows of this load only; the equality reaches the scan as a pushed filter."""
    out = df.where(F.col(tag) == F.lit(batch_id))
    return out if keep_tag else out.drop(tag)


def align_columns(df: DataFrame, columns: Sequence[str] = USER_FIELDS,
                  types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Project to ``columns`` in that order, dropping every other column; a column the frame
    lacks becomes a typed null, and ``types`` casts columns to the comparison type."""
    types = types or {}
    present = set(df.columns)
    cols = []
    for c in columns:
        expr = F.col(c) if c in present else F.lit(None).cast(types.get(c, T.StringType()))
        if c in types:
            expr = expr.cast(types[c])
        cols.append(expr.alias(c))
    return df.select(*cols)


def cast_key(df: DataFrame, column: str = "user_id", out: str = "user_id_num") -> DataFrame:
    """Add the numeric form of a text key; text that is not a 64-bit integer gives null."""
    return df.withColumn(out, strict_bigint(column))


def to_relational(batch: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """A user batch in the relational table's shape: numeric user_id and gravatar_ID."""
    return batch.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        "login",
        F.col("gravatar_id").alias("gravatar_ID"),
        "avatar_url",
        "url",
        *extra,
    )


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals the value exactly; null never matches."""
    return df.where(F.col(column) == F.lit(value))


def preview(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in a total order, so the preview is repeatable (a top-k, not a sort)."""
    return df.orderBy(*order_by).limit(n)
