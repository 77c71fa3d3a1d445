"""Declared schemas: the activity event, the two user targets and the change envelope."""

from __future__ import annotations

from pyspark.sql import types as T

# Load tag written on the rows of a load, and the batch id the jobs use by default.
TAG_COLUMN = "spark_temp"
DEFAULT_BATCH_ID = "spark_write"

# The five user fields, in the order the load writes them.
USER_FIELDS = ["user_id", "login", "gravatar_id", "avatar_url", "url"]
USER_TEXT_FIELDS = ["login", "gravatar_id", "avatar_url", "url"]

# Maximum text length of the relational table's VARCHAR columns.
RELATIONAL_TEXT_LIMIT = 255

ACTOR = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("gravatar_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("avatar_url", T.StringType()),
    ]
)

REPO = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

# The declared schema of one activity event as JSON; undeclared fields are ignored on read.
ACTIVITY_EVENT = T.StructType([T.StructField("actor", ACTOR), T.StructField("repo", REPO)])

# Document target: user_id is text and unique, _id is generated by the store.
DOC_USERS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("login", T.StringType()),
        T.StructField("gravatar_id", T.StringType()),
        T.StructField("avatar_url", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("spark_temp", T.StringType()),
        T.StructField("deleted", T.BooleanType()),
    ]
)

# Relational target: no key, numeric user_id, and the column spelled gravatar_ID.
SQL_USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("gravatar_ID", T.StringType()),
        T.StructField("avatar_url", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("spark_temp", T.StringType()),
    ]
)

# Row image of the relational users table inside a change envelope.
USER_IMAGE = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("gravatar_id", T.StringType()),
        T.StructField("avatar_url", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

CHANGE_SOURCE = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("connector", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("pos", T.LongType()),
    ]
)

# Records of a message log, as Spark's Kafka source delivers them.
MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Console lines of the message consumer.
LOG_LINE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)

# Flat user rows landed from the activity topic.
LANDED_USER = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in USER_FIELDS]
)

# Newest details per user, with what orders the events they came from.
NEWEST_USER = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("event", T.StructType(
            [
                T.StructField("created_at", T.StringType()),
                T.StructField("id", T.StringType()),
                T.StructField("partition", T.IntegerType()),
                T.StructField("offset", T.LongType()),
            ]
        )),
    ]
    + [T.StructField(f, T.StringType()) for f in USER_TEXT_FIELDS]
)

# Records and dead letters per topic and time window.
WINDOW_COUNTS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("n_messages", T.LongType()),
        T.StructField("n_bad", T.LongType()),
        T.StructField("error_rate", T.DoubleType()),
    ]
)

# Dead letters: raw bytes with the reason they could not be decoded.
DEAD_LETTER = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)

# A change envelope as published on a change topic.
CHANGE_ENVELOPE = T.StructType(
    [
        T.StructField("before", USER_IMAGE),
        T.StructField("after", USER_IMAGE),
        T.StructField("source", CHANGE_SOURCE),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)
