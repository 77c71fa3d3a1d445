"""Table contracts: required fields, lengths, uniqueness and the accepted/rejected split."""

from __future__ import annotations

from pyspark.sql import functions as F
from tests.conftest import bag


def _batch(spark, rows):
    """Made-up batch rows: (event_id, created_at seconds, user_id, login, gravatar_id, avatar_url, url)."""
    df = spark.createDataFrame(rows, "event_id long, t long, user_id string, login string, gravatar_id string, "
                                     "avatar_url string, url string")
    return df.withColumn("created_at", F.col("t").cast("timestamp")).drop("t")


def test_validation_job_splits_every_row(spark, sf_small):
    from tablesync.plans import users

    got = users.validate_users(spark, sf_small)
    accepted = got.where("accepted").count()
    assert accepted > 0 and got.count() == users.activity_batch(spark, sf_small).count()
