"""Erasing the personal data of users that were deleted at the source, wherever it has landed.

Every table, log and collection is written anew; the input stays as it is, for the caller to replace.
Of an erased user only the id remains, so that the rows still count and still join. The erased ids are
kept with the change that deleted them: ``without_erased`` holds back replayed changes from before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.json import is_strict_json
from tablesync.functions.json_paths import erase_users, has_string, user_objects
from tablesync.functions.text import is_blank
from tablesync.operators import cdc
from tablesync.plans.cdc import HARD_OPS, users_feed
from tablesync.schemas import ACTOR, USER_IMAGE, USER_TEXT_FIELDS
from tablesync.sources.json_lines import spread
from tablesync.staging import stage
from tablesync.tables import read_table
from tablesync.workspace import new_run_dir


def deleted_users(feed: DataFrame) -> DataFrame:
    """Users whose last change is a delete, with that change's sequence."""
    return cdc.compact(feed, HARD_OPS).where("op = 'd'").select("user_id", "change_seq")


def without_erased(changes: DataFrame, erased: DataFrame) -> DataFrame:
    """Changes without those that would bring an erased user back: the ones up to the user's deletion.
    Later ones, of a user created again, stay."""
    gone = erased.select(F.col("user_id").alias("_user"), F.col("change_seq").alias("_until"))
    replayed = (cdc.change_key(HARD_OPS) == F.col("_user")) & (F.col("change_seq") <= F.col("_until"))
    return changes.join(gone, replayed, "left_anti")


def _only_id(image: Column, kind, key: str) -> Column:
    """A struct of the given type with nothing but its id."""
    return F.struct(*[(image[f.name] if f.name == key else F.lit(None).cast(f.dataType)).alias(f.name) for f in kind])


def erase_columns(rows: DataFrame, erased: DataFrame, keys: dict[str, Column], change: Callable[[dict[str, Column]], dict[str, Column]],
                  path: str) -> DataFrame:
    """Write rows that name users in columns to ``path``, and count the rows about each erased user.

    ``keys`` are the columns' user ids; ``change`` gives the new columns, from a condition for each key
    that says whether its user is erased."""
    columns, marked = rows.columns, rows
    for name, key in keys.items():
        marked = marked.join(erased.select(F.col("user_id").alias(f"_{name}")), key == F.col(f"_{name}"), "left")
    marks = {name: F.col(f"_{name}").isNotNull() for name in keys}
    marked.withColumns(change(marks)).select(columns).write.parquet(path)
    about = F.array_compact(F.array_distinct(F.array(*[F.col(f"_{name}") for name in keys])))
    return marked.select(F.explode(about).alias("user_id")).groupBy("user_id").agg(F.count("*").alias("n_rows"))


def _users_in(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        users = [list({user for _, _, ids in user_objects(text) for user, _ in ids}) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["_row"], pa.array(users, pa.list_(pa.int64()))], ["_row", "users"])


def _erased_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """New texts and keys. A key is the id or a login. A login that isn't left anywhere in the text was
    that of an erased user, and the id takes its place."""
    for batch in batches:
        texts, keys = [], []
        for text, key, users in zip(*(batch[c].to_pylist() for c in ("text", "key", "users"))):
            texts.append(erase_users(text, set(users)))
            named = key is None or key.startswith("{") or has_string(texts[-1], key)
            keys.append(key if named else str(min(users)))
        yield pa.RecordBatch.from_arrays([batch["_row"], pa.array(texts, pa.string()), pa.array(keys, pa.string())], ["_row", "_text", "_key"])


def erase_json(rows: DataFrame, erased: DataFrame, column: str, folder: str, store: str, key: str | None = None) -> DataFrame:
    """Write rows with JSON text in ``column`` (text or bytes) to ``folder/store``, and count the rows about each
    erased user. Texts that aren't valid JSON can't be searched: they stay, and their rows are listed in
    ``folder/unsearched``. ``key`` is a column of message keys."""
    text, kind = F.col(column).cast("string"), dict(rows.dtypes)[column]
    valid = F.coalesce(F.is_valid_utf8(text) & is_strict_json(text), F.lit(False))
    rows_in = stage(spread(rows).withColumns({"_row": F.monotonically_increasing_id(), "_valid": valid}), f"{folder}/staged/{store}")
    rows_in.where(~F.col("_valid") & ~is_blank(text)).select(rows.columns).write.parquet(f"{folder}/unsearched/{store}")
    found = rows_in.where("_valid").select("_row", text.alias("text")).mapInArrow(_users_in, "_row long, users array<long>")
    hits = stage(found.select("_row", F.explode("users").alias("user_id")).join(erased, "user_id").select("_row", "user_id"), f"{folder}/staged/{store}-users")
    key_text = F.when(F.is_valid_utf8(F.col(key).cast("string")), F.col(key).cast("string")) if key else F.lit(None).cast("string")
    about = rows_in.select("_row", text.alias("text"), key_text.alias("key")).join(hits.groupBy("_row").agg(F.collect_list("user_id").alias("users")), "_row")
    changed = about.mapInArrow(_erased_texts, "_row long, _text string, _key string")
    new = {column: F.coalesce(F.col("_text").cast(kind), F.col(column))}
    if key:
        new[key] = F.coalesce(F.col("_key").cast(dict(rows.dtypes)[key]), F.col(key))
    rows_in.join(changed, "_row", "left").withColumns(new).select(rows.columns).write.parquet(f"{folder}/{store}")
    return hits.groupBy("user_id").agg(F.count("*").alias("n_rows"))


def erase_deleted_users(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per table and erased user the number of rows about that user. ``folder`` gets the tables without
    the users' personal data, ``erased_users``, and the rows that couldn't be searched."""
    run = folder or new_run_dir(spark, "erase_deleted_users")
    kept = stage(deleted_users(users_feed(spark, data_dir)), f"{run}/erased_users")
    erased = kept.select("user_id")
    no_texts = {f: F.lit(None).cast("string") for f in USER_TEXT_FIELDS}

    def without_texts(marks: dict[str, Column]) -> dict[str, Column]:
        return {f: F.when(~marks["user"], F.col(f)).otherwise(null) for f, null in no_texts.items()}

    def images(kind, key: str) -> Callable[[dict[str, Column]], dict[str, Column]]:
        return lambda marks: {c: F.when(mark, _only_id(F.col(c), kind, key)).otherwise(F.col(c)) for c, mark in marks.items()}

    # Documents hold the id as text, maybe with spaces around it; only the id's own decimal text counts.
    trimmed = F.trim("user_id")
    document_user = F.when(trimmed.try_cast("long").cast("string") == trimmed, trimmed.try_cast("long"))
    in_columns = {
        "activity_events": ({"actor": F.col("actor.id")}, images(ACTOR, "id")),
        "user_changes": ({"before": F.col("before.user_id"), "after": F.col("after.user_id")}, images(USER_IMAGE, "user_id")),
        "user_log_before": ({"user": F.col("user_id")}, without_texts),
        "user_log_after": ({"user": F.col("user_id")}, without_texts),
        "doc_users": ({"user": document_user}, without_texts),
    }
    in_json = {"activity_lines": ("line", None), "broker_messages": ("value", "key"), "dead_letters": ("value", "key")}
    counts = [erase_columns(read_table(spark, data_dir, store), erased, keys, change, f"{run}/{store}").withColumn("store", F.lit(store))
              for store, (keys, change) in in_columns.items()]
    counts += [erase_json(read_table(spark, data_dir, store), erased, column, run, store, key).withColumn("store", F.lit(store))
               for store, (column, key) in in_json.items()]
    return reduce(DataFrame.unionByName, counts).select("store", "user_id", "n_rows")
