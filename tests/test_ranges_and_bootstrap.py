"""Reads in ranges of a key, and the replica built in chunks while changes arrive."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablesync.plans import bootstrap
from tablesync.plans.cdc import users_feed
from tablesync.sources.ranges import read_in_ranges
from tablesync.tables import read_table
from tests.conftest import bag, duck_over


@pytest.mark.parametrize("ranges", [1, 3, 50])
def test_rows_do_not_depend_on_the_ranges(spark, sf_odd, ranges):
    tagged = read_table(spark, sf_odd, "sql_users").where(F.col("spark_temp") == "spark_write")
    assert bag(read_in_ranges(tagged, "user_id", ranges).collect()) == bag(tagged.collect())
    table = read_table(spark, sf_odd, "sql_users")
    assert table.where("user_id is null").count() > 0
    assert bag(read_in_ranges(table, "user_id", ranges).collect()) == bag(table.collect())


def test_every_range_pushes_the_filter_to_the_source(spark, sf_small, capsys):
    table = read_table(spark, sf_small, "sql_users")
    read_in_ranges(table.where(F.col("login") > ""), "user_id", 3).explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line]
    assert len(pushed) == 3 and all("GreaterThan(login,)" in line and "user_id" in line for line in pushed)


def test_no_rows_and_no_keys(spark):
    none = spark.createDataFrame([], "k long")
    assert read_in_ranges(none, "k", 4).collect() == []
    assert read_in_ranges(spark.createDataFrame([(None,)] * 3, "k long"), "k", 4).count() == 3


@pytest.mark.parametrize("chunks", [1, 3])
def test_replica_is_the_same_however_it_is_cut_and_stopped(spark, sf_odd, tmp_path, chunks):
    table = read_table(spark, sf_odd, "sql_users").withColumnRenamed("gravatar_ID", "gravatar_id")
    expected = bag(duck_over(sf_odd).sql(bootstrap.BOOTSTRAP_REPLICA_SQL).fetchall())
    feed = users_feed(spark, sf_odd)
    found, runs = None, 0
    while found is None:
        found, runs = bootstrap.build_replica(spark, table, feed, f"{tmp_path}/replica", chunks, stop_after=1), runs + 1
    assert runs == chunks + 1 or runs == chunks
    assert bag(found.collect()) == expected
    assert {r[5] for r in expected} == {"change", "snapshot"}


def test_changes_count_as_newer_than_the_copied_table(spark, tmp_path):
    """All users here are made up: 1 only copied, 2 changed, 3 deleted, 4 contradicts itself, 5 too but was changed."""
    table = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "old"), (3, "gone"), (4, "x"), (4, None), (5, "y"), (5, "z"), (None, "n")], "user_id long, login string"
    ).selectExpr("user_id", "login", "'' gravatar_id", "'' avatar_url", "'' url")
    image = "struct<user_id:long,login:string,gravatar_id:string,avatar_url:string,url:string>"
    changes = [(-5, "u", None, (2, "new", "", "", "")), (7, "d", (3, "gone", "", "", ""), None), (8, "c", None, (5, "now", "", "", ""))]
    feed = spark.createDataFrame(changes, f"change_seq long, op string, before {image}, after {image}")
    found = bootstrap.build_replica(spark, table, feed, f"{tmp_path}/replica", 3)
    assert {(r.user_id, r.login, r.origin) for r in found.collect()} == {("1", "a", "snapshot"), ("2", "new", "change"), ("5", "now", "change")}
    assert {r.user_id for r in spark.read.parquet(f"{tmp_path}/replica/contradictions/*").collect()} == {4, 5}
