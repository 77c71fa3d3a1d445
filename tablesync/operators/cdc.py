"""Change data capture: change envelopes, their views, and the fold that applies them.

A change row carries ``change_seq`` (commit order), ``op`` (c, u, d or r), the ``before`` and
``after`` row images, ``source`` (database, table, commit time) and ``ts_ms`` (capture time).

The fold keeps one state row per key, ``(key, image, image_seq, delete_seq)``: the latest row
image with its sequence and the latest delete's sequence. Changes map to the same shape, so
folding is a grouped ``max_by``/``max`` over the union of the stored state and new changes. That
aggregate is associative, commutative and idempotent: replayed, reordered or late changes and any
split into batches give the same state, and Spark combines it map-side, so a hot key costs one
partial row per task. Each delete mode is then a view of the state:

* hard: the key exists while ``image_seq > delete_seq`` (no delete counts as lowest);
* soft, sticky: ``deleted = delete_seq IS NOT NULL``, fields from the latest image;
* soft, revive: ``deleted = delete_seq > image_seq`` (or a delete with no image).

Deleted keys stay in the state, so a late update cannot bring a deleted row back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.schemas import USER_FIELDS, USER_IMAGE
from tablesync.sources.stores import VersionedTable

# Operation codes and their names.
OP_NAMES = {"c": "CREATE", "u": "UPDATE", "d": "DELETE", "r": "READ"}

IMAGE_FIELDS = USER_FIELDS


def users_feed(changes: DataFrame, db: str = "appdb", table: str = "users") -> DataFrame:
    """Changes of one captured table of one database."""
    return changes.where((F.col("source.db") == db) & (F.col("source.table") == table))


def distinct_changes(changes: DataFrame, seq: str = "change_seq") -> DataFrame:
    """One row per change; redelivered copies are identical, so any copy will do."""
    return changes.dropDuplicates([seq])


def op_label(op: str | Column = "op") -> Column:
    op = F.col(op) if isinstance(op, str) else op
    label = F.when(op == "c", OP_NAMES["c"])
    for code in ("u", "d", "r"):
        label = label.when(op == code, OP_NAMES[code])
    return label.otherwise("UNKNOWN")


def change_image() -> Column:
    """The image a change is about: ``before`` for deletes, ``after`` otherwise."""
    return F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))


def image_is_empty(image: Column, fields: Sequence[str] = IMAGE_FIELDS) -> Column:
    all_null = F.lit(True)
    for f in fields:
        all_null = all_null & image[f].isNull()
    return image.isNull() | all_null


def row_images(changes: DataFrame) -> DataFrame:
    """Operation, table and key of each change's image; null or all-null images are skipped."""
    image = change_image()
    return changes.where(~image_is_empty(image)).select(
        "change_seq",
        op_label().alias("operation"),
        F.coalesce(F.col("source.table"), F.lit("")).alias("table_name"),
        F.coalesce(image["user_id"].cast("string"), F.lit("N/A")).alias("user_id"),
        image["login"].alias("login"),
    )


def to_mutations(changes: DataFrame) -> DataFrame:
    """Create and update give the new row; delete gives the key with ``deleted = true``;
    snapshot reads, unknown ops and changes lacking the needed image give nothing."""
    op = F.col("op")
    upsert = op.isin("c", "u") & F.col("after").isNotNull()
    delete = (op == "d") & F.col("before").isNotNull()
    null = F.lit(None)
    return changes.where(upsert | delete).select(
        "change_seq",
        "op",
        F.when(upsert, F.col("after.user_id")).otherwise(F.col("before.user_id")).alias("user_id"),
        *[F.when(upsert, F.col(f"after.{f}")).alias(f) for f in IMAGE_FIELDS[1:]],
        F.when(delete, F.lit(True)).otherwise(null.cast("boolean")).alias("deleted"),
    )


def unwrap(changes: DataFrame) -> DataFrame:
    """Flatten envelopes to the row plus ``__op``, ``__source_ts_ms`` and ``__deleted``."""
    image = change_image()
    return changes.select(
        "change_seq",
        *[image[f].alias(f) for f in IMAGE_FIELDS],
        F.col("op").alias("__op"),
        F.col("source.ts_ms").alias("__source_ts_ms"),
        F.when(F.col("op") == "d", "true").otherwise("false").alias("__deleted"),
    )


def _included(value: Column, names: Sequence[str], patterns: bool) -> Column:
    """Whole-string, case-sensitive match against a list of names, or of regular expressions."""
    if patterns:
        return value.rlike("^(?:" + "|".join(names) + ")$")
    return value.isin(*names)


def route(changes: DataFrame, databases: Sequence[str], tables: Sequence[str], patterns: bool = False) -> DataFrame:
    """Keep changes of the included databases and ``db.table`` names and name each one's topic
    ``server.db.table``. Include lists hold exact names, or regular expressions matched against
    the whole name when ``patterns`` is set."""
    db, table = F.col("source.db"), F.col("source.table")
    full = F.concat(db, F.lit("."), table)
    kept = changes.where(
        db.isNotNull() & table.isNotNull() & _included(db, databases, patterns) & _included(full, tables, patterns)
    )
    return kept.select("change_seq", F.concat(F.col("source.name"), F.lit("."), full).alias("topic"))


def publish_messages(changes: DataFrame) -> DataFrame:
    """Keyed JSON messages: key ``{"user_id": k}``, value the whole envelope, nulls written out."""
    opts = {"ignoreNullFields": "false"}
    key = F.when(F.col("op") == "d", F.col("before.user_id")).otherwise(F.col("after.user_id"))
    return changes.select(
        "change_seq",
        F.to_json(F.struct(key.alias("user_id")), opts).alias("key"),
        F.to_json(F.struct("before", "after", "source", "op", "ts_ms"), opts).alias("value"),
    )


def split_logs(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The before-image log (UPDATE, DELETE) and the after-image log (INSERT, UPDATE)."""
    op = F.col("op")
    after = changes.where(op.isin("c", "r", "u") & F.col("after").isNotNull()).select(
        F.lit("after").alias("log"),
        "change_seq",
        F.when(op == "u", "UPDATE").otherwise("INSERT").alias("action"),
        *[F.col(f"after.{f}").alias(f) for f in IMAGE_FIELDS],
    )
    before = changes.where(op.isin("u", "d") & F.col("before").isNotNull()).select(
        F.lit("before").alias("log"),
        "change_seq",
        F.when(op == "u", "UPDATE").otherwise("DELETE").alias("action"),
        *[F.col(f"before.{f}").alias(f) for f in IMAGE_FIELDS],
    )
    return before, after


def snapshot_events(table_rows: DataFrame, image_columns: dict[str, str]) -> DataFrame:
    """Rows of the source table as snapshot reads (op ``r``, sequence 0, ahead of all changes)."""
    return table_rows.select(
        F.lit(0).cast("bigint").alias("change_seq"),
        F.lit("r").alias("op"),
        *[F.col(src).alias(dst) for dst, src in image_columns.items()],
    )


def change_rows(changes: DataFrame) -> DataFrame:
    """Changes as (change_seq, op, image fields) with the image of ``change_image``."""
    image = change_image()
    return changes.select("change_seq", "op", *[image[f].alias(f) for f in IMAGE_FIELDS])


def redelivered(changes: DataFrame, seq: str = "change_seq") -> DataFrame:
    return changes.groupBy(seq).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") > 1)


def change_key(image_ops: Sequence[str]) -> Column:
    op = F.col("op")
    return F.when(op.isin(*image_ops), F.col("after.user_id")).when(op == "d", F.col("before.user_id"))


def compact(changes: DataFrame, image_ops: Sequence[str] = ("c", "u", "r")) -> DataFrame:
    """Per key the last change (highest sequence) and the number of distinct changes."""
    keyed = distinct_changes(changes).select(change_key(image_ops).alias("user_id"), "change_seq", "op")
    return (
        keyed.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max_by(F.struct("change_seq", "op"), "change_seq").alias("_last"),
            F.count(F.lit(1)).alias("n_changes"),
        )
        .select("user_id", "_last.change_seq", "_last.op", "n_changes")
    )


def latency_percentiles(changes: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate p50, p95 and p99 of capture latency ``ts_ms - source.ts_ms``."""
    latency = (F.col("ts_ms") - F.col("source.ts_ms")).alias("latency")
    q = F.percentile_approx(latency, [0.5, 0.95, 0.99], accuracy)
    return distinct_changes(changes).agg(q.alias("q")).select(
        F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms")
    )


# ---------------------------------------------------------------------------------------------
# The fold
# ---------------------------------------------------------------------------------------------

STATE_COLUMNS = ["user_id", "image", "image_seq", "delete_seq"]
STATE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("image", USER_IMAGE),
        T.StructField("image_seq", T.LongType()),
        T.StructField("delete_seq", T.LongType()),
    ]
)


def to_state(changes: DataFrame, image_ops: Sequence[str], seq: str = "change_seq") -> DataFrame:
    """Map changes to state rows: image changes carry their after image and sequence, deletes
    their sequence; other ops and changes without a key give nothing."""
    op = F.col("op")
    is_image = op.isin(*image_ops) & F.col("after").isNotNull()
    return (
        changes.select(
            change_key(image_ops).alias("user_id"),
            F.when(is_image, F.col("after")).alias("image"),
            F.when(is_image, F.col(seq)).alias("image_seq"),
            F.when(op == "d", F.col(seq)).alias("delete_seq"),
        )
        .where(F.col("user_id").isNotNull())
    )


def fold(state_rows: DataFrame) -> DataFrame:
    """Merge state rows per key: latest image by sequence, highest image and delete sequences."""
    return state_rows.groupBy("user_id").agg(
        F.max_by("image", "image_seq").alias("image"),
        F.max("image_seq").alias("image_seq"),
        F.max("delete_seq").alias("delete_seq"),
    )


def apply_changes(changes: DataFrame, image_ops: Sequence[str], state: DataFrame | None = None) -> DataFrame:
    """State after applying ``changes`` on top of ``state`` (empty when None)."""
    rows = to_state(changes, image_ops)
    return fold(rows if state is None else state.select(*STATE_COLUMNS).unionByName(rows))


def append_changed_keys(replica: VersionedTable, compact_every: int) -> Callable[[DataFrame, int], None]:
    """A writer of batches: the keys a batch changed become a segment named by the batch id (a
    replayed batch rewrites its own segment), and every ``compact_every`` batches the segments are
    folded into one new base version."""

    def write_batch(updated: DataFrame, batch_id: int) -> None:
        replica.append(updated, number=2 * (batch_id + 1))
        base = 2 * (batch_id + 1) + 1
        # A replayed batch must not rewrite a base that it would read at the same time.
        if compact_every and (batch_id + 1) % compact_every == 0 and not replica.has_base(base):
            replica.replace(fold(replica.read()), number=base)

    return write_batch


def purge_deleted(state: DataFrame, horizon_seq: int) -> DataFrame:
    """Forget keys whose last event is a delete older than ``horizon_seq``. Deleted keys are
    kept so a late update cannot revive them; once the caller knows no change older than the
    horizon can still arrive, their state rows can go, which bounds the state's growth."""
    gone = (
        F.col("delete_seq").isNotNull()
        & (F.col("delete_seq") < F.lit(horizon_seq))
        & (F.col("image_seq").isNull() | (F.col("image_seq") < F.col("delete_seq")))
    )
    return state.where(~gone)


def image_columns(state: DataFrame) -> list[Column]:
    return [F.col("user_id")] + [F.col(f"image.{f}").alias(f) for f in IMAGE_FIELDS[1:]]


def hard_view(state: DataFrame) -> DataFrame:
    """Replica where deletes remove rows: keys whose latest image is newer than their last delete."""
    alive = F.col("image_seq").isNotNull() & (
        F.col("delete_seq").isNull() | (F.col("image_seq") > F.col("delete_seq"))
    )
    return state.where(alive).select(*image_columns(state))


def soft_view(state: DataFrame, revive: bool = False) -> DataFrame:
    """Replica where deletes set a flag: sticky by default, cleared by a later image if ``revive``."""
    if revive:
        deleted = F.col("delete_seq").isNotNull() & (
            F.col("image_seq").isNull() | (F.col("delete_seq") > F.col("image_seq"))
        )
    else:
        deleted = F.col("delete_seq").isNotNull()
    return state.select(*image_columns(state), deleted.alias("deleted"))


def fold_view(state: DataFrame) -> DataFrame:
    """The state itself, flattened: image fields plus both sequences."""
    return state.select(*image_columns(state), "image_seq", "delete_seq")


#: Seconds after which a missing log id is taken for that of a transaction that was rolled back.
PATIENCE = 3600


def after_cursor(log: DataFrame, last: int | None, gaps: Sequence[Sequence[int]]) -> DataFrame:
    """Log rows that no poll has read yet: those after the last id, and those in gaps before it, whose
    transactions may have been committed since. Each gap has its first and last id, and when it was found."""
    if last is None:
        return log
    return log.where(reduce(lambda a, b: a | b, (F.col("log_id").between(first, end) for first, end, _ in gaps), F.col("log_id") > last))


def open_gaps(read: DataFrame, last: int | None, gaps: Sequence[Sequence[int]], patience: int = PATIENCE) -> tuple[int | None, list[list[int]]]:
    """The cursor for the next poll, after one that ``read`` the rows ``log_id`` and ``changed_at``: the
    highest id so far, and the gaps before it.

    A gap is kept for ``patience`` seconds of the log's time. Of a backlog only the gaps among rows that
    recent are kept at all, so there are never more than recent transactions leave."""
    at = F.unix_seconds("changed_at")
    highest, newest = read.agg(F.max("log_id"), F.max(at)).first()
    if highest is None:
        return last, [list(gap) for gap in gaps]
    settled = read.where(at >= newest - patience).agg(F.min("log_id")).first()[0]
    unread = [list(gap) for gap in gaps if newest - gap[2] <= patience]
    low = settled if last is None else max(last + 1, settled)
    if low <= highest:
        unread.append([low, highest, newest])
    if not unread:
        return max(highest, last), []
    inside = reduce(lambda a, b: a | b, (F.col("id").between(first, end) for first, end, _ in unread))
    ids = read.select(F.col("log_id").alias("id")).where(inside).distinct()

    def missing(step: int, edge: int) -> list[int]:
        """Missing ids beside a row that was read, or at the edge of what was unread before."""
        edges = read.sparkSession.createDataFrame([(gap[edge],) for gap in unread], "id long")
        beside = ids.select((F.col("id") + step).alias("id")).where(inside).union(edges).distinct()
        return sorted(row.id for row in beside.join(ids, "id", "left_anti").collect())

    found = [next([first, end, since] for a, b, since in unread if a <= first <= b) for first, end in zip(missing(1, 0), missing(-1, 1))]
    return highest if last is None else max(highest, last), found


def poll_since(log: DataFrame, ts_col: str, id_col: str, cursor_ts, cursor_id) -> DataFrame:
    """Rows after a ``(ts, id)`` cursor in lexicographic order, so rows sharing a timestamp with
    the cursor are not lost. The plain ``ts >= cursor`` conjunct lets the scan skip old files."""
    ts, rid = F.col(ts_col), F.col(id_col)
    c_ts = F.lit(cursor_ts)
    return log.where((ts >= c_ts) & ((ts > c_ts) | (rid > F.lit(cursor_id))))
