"""Daily totals per repository, kept current as files of activity events land.

A stream reads each landed file once. Which events and users a day's total already holds is stored as
distinct rows, in folders by day. A batch adds only rows that aren't there yet, so a repeated event
counts once, and a late one counts on its own day; only the days that a batch touches are read. What
the new rows add to the totals is written beside them, and the totals are the sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.sources.messages import stream_table
from tablesync.sources.stores import read_if_exists
from tablesync.streaming.runner import each_batch, run_available
from tablesync.tables import table_path
from tablesync.workspace import new_run_dir

EVENT = "event_id long, created_at timestamp, actor struct<id: long>, repo struct<id: long>"
COUNTED = "repo_id long, kind string, id long, batch long, day date"
ADDED = "day date, repo_id long, n_events long, n_users long, batch long"


def counted_rows(events: DataFrame) -> DataFrame:
    """The distinct events and users of each day (in UTC) and repository."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    ids = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("id")) for kind, c in (("event", "event_id"), ("user", "actor.id"))])
    rows = events.select(day.alias("day"), F.col("repo.id").alias("repo_id"), F.explode(ids).alias("counted"))
    return rows.select("day", "repo_id", "counted.*").where("id is not null").distinct()


def add_landed_files(spark: SparkSession, path: str, folder: str, max_files_per_trigger: int | None = None) -> None:
    """Add the files under ``path`` that aren't counted yet to the totals in ``folder``. A run that was
    stopped goes on with the batch it was in, and writes that batch anew."""

    def add(batch: DataFrame, number: int) -> None:
        rows = counted_rows(batch)
        days = [r.day for r in rows.select("day").distinct().collect()]  # as many as the calendar has
        before = read_if_exists(spark, f"{folder}/counted", COUNTED).where((F.col("batch") < number) & F.col("day").isin(days))
        r, b = rows.alias("r"), before.alias("b")
        same = [F.col(f"r.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("day", "repo_id", "kind", "id")]
        new = r.join(b, same, "left_anti").hint("rebalance", "day")
        new.write.mode("overwrite").partitionBy("day").parquet(f"{folder}/counted/batch={number}")
        written = read_if_exists(spark, f"{folder}/counted", COUNTED).where(F.col("batch") == number)
        added = written.groupBy("day", "repo_id").agg(*[F.count_if(F.col("kind") == kind).alias(f"n_{kind}s") for kind in ("event", "user")])
        added.write.mode("overwrite").parquet(f"{folder}/added/batch={number}")

    stream = stream_table(spark, path, EVENT, max_files_per_trigger=max_files_per_trigger)
    run_available(each_batch(stream, add, f"{folder}/checkpoint"))


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The totals after all files so far."""
    added = read_if_exists(spark, f"{folder}/added", ADDED)
    return added.groupBy("day", "repo_id").agg(F.sum("n_events").alias("n_events"), F.sum("n_users").alias("n_users"))


def daily_repo_activity(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Distinct events and users per day and repository. Started again on the same ``run_dir``, it reads
    only files that have landed since."""
    run = run_dir or new_run_dir(spark, "daily_repo_activity")
    add_landed_files(spark, table_path(data_dir, "activity_events"), run)
    return daily_totals(spark, run)


DAILY_REPO_ACTIVITY_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, repo.id AS repo_id,
       count(DISTINCT event_id) AS n_events, count(DISTINCT actor.id) AS n_users
FROM activity_events GROUP BY ALL
"""
