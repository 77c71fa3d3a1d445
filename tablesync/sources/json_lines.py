"""JSON-lines input: splitting lines into events, the declared-schema scan and the quarantine.

Lines arrive as a DataFrame of ``(source_file, line_no, line)``; ``read_line_files`` builds one
from text files. A line holding a JSON object is one event, a JSON array is one event per element,
a blank line is nothing, and any other line is one event whose fields are all null, as Spark's
permissive JSON reader treats it. Parsing uses Spark's JSON parser (``from_json``) with the
declared schema, so field names match case-sensitively, undeclared fields are ignored, a value of
the wrong type reads as null and numbers or booleans read into text fields as their JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.json import STRING_BODY, STRING_LITERAL, is_strict_json, json_type, quote_numbers, read_fields, type_of
from tablesync.functions.text import is_blank
from tablesync.schemas import ACTIVITY_EVENT


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``(source_file, line_no, line)``. The reader doesn't count lines, so
    ``line_no`` is the line's place: the start of its block in the file, then its order within."""
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    return spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("source_file"), place.alias("line_no"), F.col("value").alias("line")
    )


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy parsing when the scan gave fewer partitions
    than the cluster runs in parallel (a few large files); a many-file input is left as it is."""
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


# A string within an array whose text starts like an object or array (plainly or escaped), or any string.
_NESTED_TEXT = (
    r'([\[,][ \t\n\r]*+")(?:[ \t\n\r\[{]|\\[tnr]|\\u00[57][bB])++(' + STRING_BODY + ")|(" + STRING_LITERAL + ")"
)


def _array_elements(line: Column) -> Column:
    """The JSON text of each element of an array. Strings lose their quotes, and also leading
    brackets, so that the text in one is not taken for an event."""
    return read_fields(F.regexp_replace(line, _NESTED_TEXT, "$1$2$3"), "array<string>")


def split_events(lines: DataFrame, line_col: str = "line", quoted: bool = False) -> DataFrame:
    """One row per event with ``elem`` (position in an array line, else 0) and ``event_text``.

    Blank lines give no row and an empty array gives no row. A line that is not exactly one
    valid JSON value gives one row with a null ``event_text``. With ``quoted``, numbers that would change
    when read as text are in quotes (see ``quote_numbers``).
    """
    line = F.col(line_col)
    valid = is_strict_json(line)
    content = quote_numbers(line) if quoted else line
    elements = (
        F.when(~valid, F.array(F.lit(None).cast("string")))
        .when(line.rlike(r"^\s*\["), _array_elements(content))
        .otherwise(F.array(content))
    )
    return spread(lines.where(~is_blank(line))).select(
        "*", F.posexplode(elements).alias("elem", "event_text")
    )


def text_field(parsed: Column, event_text: Column, parent: str, name: str) -> Column:
    """A declared text field: JSON strings as they are, numbers and booleans as their JSON text,
    and null for an object or array (Spark's parser would render those as JSON text). Only a
    value that starts like an object or array has its JSON type looked up."""
    value = parsed[parent][name]
    typed = read_fields(event_text, f"struct<{parent}: struct<{name}: variant>>")[parent][name]
    return F.when(value.startswith("{") | value.startswith("["), F.when(type_of(typed) == "string", value)).otherwise(value)


def flatten_event_columns(parsed: Column, event_text: Column | None = None) -> list[Column]:
    """The eight declared fields of a parsed event as flat columns."""
    def text(parent: str, name: str) -> Column:
        if event_text is None:
            return parsed[parent][name]
        return text_field(parsed, event_text, parent, name)

    return [
        parsed["actor"]["id"].alias("actor_id"),
        text("actor", "login").alias("actor_login"),
        text("actor", "gravatar_id").alias("actor_gravatar_id"),
        text("actor", "url").alias("actor_url"),
        text("actor", "avatar_url").alias("actor_avatar_url"),
        parsed["repo"]["id"].alias("repo_id"),
        text("repo", "name").alias("repo_name"),
        text("repo", "url").alias("repo_url"),
    ]


def scan_declared(lines: DataFrame, schema: T.StructType = ACTIVITY_EVENT) -> DataFrame:
    """Events of JSON lines read with a declared schema: source_file, line_no, elem and the
    flattened actor and repo fields."""
    events = split_events(lines, quoted=True)
    # A column of its own, so that an event is parsed once and not once for each of its fields.
    parsed = events.withColumn("parsed", read_fields("event_text", schema.simpleString()))
    return parsed.select("source_file", "line_no", "elem", *flatten_event_columns(F.col("parsed"), F.col("event_text")))


def quarantine(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that are neither blank nor exactly one JSON object or array of objects."""
    line = F.col(line_col)
    all_objects = F.forall(_array_elements(line), lambda e: F.coalesce(e.startswith("{"), F.lit(False)))
    good = is_strict_json(line) & ((json_type(line) == "object") | ((json_type(line) == "array") & all_objects))
    return spread(lines).where(~is_blank(line) & ~F.coalesce(good, F.lit(False)))


def _distinct_names(kind: T.DataType) -> T.DataType:
    """The type with a number added to field names that repeat an earlier one in another case."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_distinct_names(kind.elementType), kind.containsNull)
    if not isinstance(kind, T.StructType):
        return kind
    taken, fields = {f.name.lower() for f in kind}, []
    seen: set[str] = set()
    for f in sorted(kind, key=lambda f: f.name, reverse=True):  # lower case sorts last and keeps its name
        name, number = f.name, 2
        while name.lower() in seen or (name != f.name and name.lower() in taken):
            name, number = f"{f.name.lower()}_{number}", number + 1
        seen.add(name.lower())
        fields.append((f.name, T.StructField(name, _distinct_names(f.dataType), f.nullable)))
    renamed = dict(fields)
    return T.StructType([renamed[f.name] for f in kind])


def scan_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """JSON-lines files read with a schema Spark infers from (a sample of) the data.

    Field names are inferred case-sensitively. Of names that differ only in case, such as
    ``gravatar_id`` and ``gravatar_ID``, the later ones get a number (``gravatar_id_2``), so that
    every field can be selected.
    """
    session = spark.newSession()  # its settings are its own
    session.conf.set("spark.sql.caseSensitive", "true")
    schema = session.read.option("samplingRatio", sampling_ratio).json(path).schema
    events = split_events(read_line_files(spark, path))
    # A line that isn't JSON has no event; its text goes to the reader's field for corrupt records.
    event = F.from_json(F.coalesce("event_text", "line"), schema)
    return events.select(event.cast(_distinct_names(schema)).alias("event")).select("event.*")
