"""Building the document replica from nothing while the relational table keeps changing.

The table is copied in chunks of user ids. Between two chunks the changes captured meanwhile are
applied. Both go into the same folded state, where a copied row counts as older than any change, so a
chunk never overwrites what a change has already brought, and the order of the two doesn't matter.
Each step writes numbered segments and then records its progress: a job that was stopped goes on with
the step it was in, and repeats at most that one.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import cdc
from tablesync.plans.cdc import CDC_APPLY_HARD_SQL, FEED_SQL, HARD_OPS, users_feed
from tablesync.schemas import USER_FIELDS, USER_IMAGE
from tablesync.sources.ranges import key_ranges, range_edges
from tablesync.sources.stores import VersionedTable, read_small_text, write_small_text
from tablesync.tables import read_table
from tablesync.workspace import new_run_dir

#: The sequence of copied rows, before that of every change.
COPIED = -(2**63)


def copied_rows(table: DataFrame) -> DataFrame:
    """The distinct row images of each user: the only one as ``image``, or null where the rows of a
    user contradict each other. Rows without a user id are left out."""
    image = F.struct(*(F.col(f).alias(f) for f in USER_FIELDS)).cast(USER_IMAGE)
    rows = table.where("user_id is not null").groupBy("user_id").agg(F.min(image).alias("image"), F.max(image).alias("other"))
    return rows.select("user_id", F.when(F.col("image") == F.col("other"), F.col("image")).alias("image"))


def build_replica(
    spark: SparkSession, table: DataFrame, feed: DataFrame, folder: str, chunks: int = 4, stop_after: int | None = None
) -> DataFrame | None:
    """Copy ``table`` in ``chunks`` and apply ``feed`` between them, going on where an earlier run on
    the same ``folder`` stopped. Returns the document collection, or None if the run ended after
    ``stop_after`` steps with work left.

    Users whose rows contradict each other are set aside in ``folder/contradictions``; they get a
    document only from a change.
    """
    state = VersionedTable(spark, f"{folder}/state", cdc.STATE_SCHEMA)
    aside = VersionedTable(spark, f"{folder}/contradictions")
    saved = read_small_text(spark, f"{folder}/progress.json")
    if saved:
        progress = json.loads(saved)
    else:  # the edges are kept, so that a later run cuts the table in the same places
        progress = {"done": 0, "users": range_edges(table, "user_id", chunks), "changes": range_edges(feed, "change_seq", chunks)}
        write_small_text(spark, f"{folder}/progress.json", json.dumps(progress))
    users, changes = key_ranges("user_id", progress["users"]), key_ranges("change_seq", progress["changes"])
    steps = max(len(users), len(changes))
    for step in range(progress["done"], steps):
        if stop_after is not None and step >= progress["done"] + stop_after:
            return None
        if step < len(users):
            copied = copied_rows(table.where(users[step]))
            rows = copied.select("user_id", "image", F.lit(COPIED).alias("image_seq"), F.lit(None).cast("long").alias("delete_seq"))
            state.append(rows.where("image is not null"), number=2 * step + 1)
            aside.append(copied.where("image is null").select("user_id"), number=step + 1)
        if step < len(changes):
            state.append(cdc.apply_changes(feed.where(changes[step]), HARD_OPS), number=2 * step + 2)
        write_small_text(spark, f"{folder}/progress.json", json.dumps(progress | {"done": step + 1}))
    origin = F.when(F.col("image_seq") == COPIED, "snapshot").otherwise("change")
    whole = cdc.fold(state.read())
    alive = whole.where(F.col("image_seq").isNotNull() & (F.col("delete_seq").isNull() | (F.col("image_seq") > F.col("delete_seq"))))
    documents = VersionedTable(spark, f"{folder}/documents")
    documents.replace(alive.select(F.col("user_id").cast("string").alias("user_id"), *(F.col(f"image.{f}").alias(f) for f in USER_FIELDS[1:]), origin.alias("origin")), number=1)
    return documents.read()


def bootstrap_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document replica built from the relational users table and its captured changes."""
    table = read_table(spark, data_dir, "sql_users").withColumnRenamed("gravatar_ID", "gravatar_id")
    return build_replica(spark, table, users_feed(spark, data_dir), new_run_dir(spark, "bootstrap_replica"))


BOOTSTRAP_REPLICA_SQL = f"""
SELECT CAST(user_id AS VARCHAR), login, gravatar_id, avatar_url, url, 'change' FROM ({CDC_APPLY_HARD_SQL})
UNION ALL
SELECT CAST(user_id AS VARCHAR), min(login), min("gravatar_ID"), min(avatar_url), min(url), 'snapshot'
FROM (SELECT DISTINCT user_id, login, "gravatar_ID", avatar_url, url FROM sql_users WHERE user_id IS NOT NULL)
WHERE user_id NOT IN (
  SELECT key FROM (SELECT CASE WHEN op = 'd' THEN before.user_id ELSE after.user_id END AS key FROM ({FEED_SQL}) WHERE op IN ('c', 'u', 'r', 'd'))
  WHERE key IS NOT NULL)
GROUP BY user_id HAVING count(*) = 1
"""
