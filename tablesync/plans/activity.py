"""Reports on activity events: the user's details at the time of each event, and the fields that the
raw events carry."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.files import landing_time
from tablesync.functions.json import is_strict_json
from tablesync.functions.json_paths import event_fields
from tablesync.operators import cdc
from tablesync.operators.ordered import cut_in_ranges, with_running_max
from tablesync.plans.cdc import FEED_SQL, HARD_OPS, users_feed
from tablesync.schemas import ACTIVITY_EVENT, USER_FIELDS
from tablesync.sources.json_lines import spread
from tablesync.tables import read_table
from tablesync.workspace import new_run_dir


def with_user_details(events: DataFrame, feed: DataFrame, folder: str) -> DataFrame:
    """Events (``event_id``, ``created_at``, ``user_id``) with the user's details as committed by then.

    Of the changes committed up to an event, the one with the highest sequence counts, even if others
    were committed after it. Events and changes of a user are sorted together and cut into ranges, so a
    user with a large share of the events spreads over many tasks.
    """
    state = F.struct("change_seq", (F.col("op") != "d").alias("alive"), "after")
    changes = feed.select(cdc.change_key(HARD_OPS).alias("user_id"), F.col("source.ts_ms").alias("ms"), F.lit(False).alias("is_event"), state.alias("state"))
    happened = events.select("event_id", "created_at", "user_id", F.unix_millis("created_at").alias("ms"), F.lit(True).alias("is_event"))
    rows = happened.unionByName(changes.where("user_id is not null and ms is not null"), allowMissingColumns=True)
    order = ["ms", "is_event"]
    ranges = cut_in_ranges(rows, ["user_id", *order], f"{folder}/ranges")
    known = with_running_max(ranges, "user_id", order, "state", "latest").where("is_event")
    status = F.when(F.col("latest").isNull(), "unknown").when(F.col("latest.alive"), "known").otherwise("deleted")
    details = [F.when(F.col("latest.alive"), F.col(f"latest.after.{f}")).alias(f) for f in USER_FIELDS[1:]]
    return known.select("event_id", "created_at", "user_id", status.alias("status"), *details)


def activity_with_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every activity event with its user's details at that moment, and whether the user was known,
    deleted or unknown then."""
    events = read_table(spark, data_dir, "activity_events").select("event_id", "created_at", F.col("actor.id").alias("user_id"))
    return with_user_details(events, users_feed(spark, data_dir), new_run_dir(spark, "activity_with_user"))


ACTIVITY_WITH_USER_SQL = f"""
WITH events AS (
  SELECT row_number() OVER () AS n, event_id, created_at, actor.id AS user_id FROM activity_events
), keyed AS (
  SELECT CASE WHEN op = 'd' THEN before.user_id ELSE after.user_id END AS key, *
  FROM ({FEED_SQL}) WHERE op IN ('c', 'u', 'r', 'd')
), latest AS (
  SELECT n, arg_max(op, change_seq) AS op, arg_max(after, change_seq) AS image
  FROM events JOIN keyed ON key = user_id AND source.ts_ms <= epoch_us(created_at) // 1000 GROUP BY n
)
SELECT event_id, created_at, user_id,
       CASE WHEN op IS NULL THEN 'unknown' WHEN op = 'd' THEN 'deleted' ELSE 'known' END AS status,
       CASE WHEN op <> 'd' THEN image.login END, CASE WHEN op <> 'd' THEN image.gravatar_id END,
       CASE WHEN op <> 'd' THEN image.avatar_url END, CASE WHEN op <> 'd' THEN image.url END
FROM events LEFT JOIN latest USING (n)
"""


def declared_types(schema: T.StructType, parent: str = "") -> dict[str, str]:
    """JSON type that a schema declares for each path."""
    types = {}
    for field in schema:
        path = parent + field.name
        if isinstance(field.dataType, T.StructType):
            types |= {path: "object"} | declared_types(field.dataType, f"{path}.")
        else:
            types[path] = "integer" if isinstance(field.dataType, T.LongType) else "string"
    return types


def _count_fields(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Events per path, type and landing hour, counted within each batch."""
    for batch in batches:
        counts: Counter = Counter()
        for line, landed in zip(batch["line"].to_pylist(), batch["landed"].to_pylist()):
            for fields in event_fields(line):
                counts.update((*field, landed) for field in fields)
        rows = [{"path": p, "json_type": t, "landed": at, "n": n} for (p, t, at), n in counts.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema({"path": pa.string(), "json_type": pa.string(), "landed": pa.int64(), "n": pa.int64()}))


def field_report(lines: DataFrame, schema: T.StructType = ACTIVITY_EVENT) -> DataFrame:
    """Each path and JSON type found in the events of JSON lines, beside the type that ``schema`` declares,
    with the number of events and the first and last hour they landed in."""
    valid = spread(lines).where(is_strict_json("line")).select("line", F.unix_seconds(landing_time("source_file")).alias("landed"))
    counted = valid.mapInArrow(_count_fields, "path string, json_type string, landed long, n long")
    declared = F.create_map(*[F.lit(x) for pair in declared_types(schema).items() for x in pair])
    return counted.groupBy("path", "json_type").agg(
        F.sum("n").alias("n_events"),
        F.timestamp_seconds(F.min("landed")).alias("first_seen"),
        F.timestamp_seconds(F.max("landed")).alias("last_seen"),
    ).select("path", "json_type", F.try_element_at(declared, "path").alias("declared_type"), "n_events", "first_seen", "last_seen")


def event_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the raw activity events beside the declared schema, to notice when the feed changes."""
    return field_report(read_table(spark, data_dir, "activity_lines").select("source_file", "line"))
