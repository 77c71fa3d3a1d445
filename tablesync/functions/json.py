"""Column expressions for JSON text: strict validity, value type, truthiness and typed members.

Validity follows the grammar of RFC 8259 and nothing else, so objects that repeat a member name,
numbers of any length and any nesting are valid. It is decided on the text's skeleton: string
literals and scalars are replaced by short tokens, then innermost objects and arrays are replaced by
a scalar until one value is left. Members are read with ``from_json``; of repeated names the last
counts. Everything stays JVM-side; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal: no raw control characters, only the standard escapes. Possessive
# quantifiers keep the Java regex engine from backtracking on long strings.
STRING_BODY = r'(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
STRING_LITERAL = '"' + STRING_BODY
_SCALAR = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false|null"
_SPACE = r"[ \t\n\r]*+"
# An innermost object or array of the skeleton, where strings are "" and other values 0.
_VALUE = r'(?:0|"")'
_CONTAINER = rf'\[(?:{_VALUE}(?:,{_VALUE})*+)?+\]|\{{(?:"":{_VALUE}(?:,"":{_VALUE})*+)?+\}}'
# Spark's JSON parser refuses numbers of more than 1,000 digits.
_LONG_NUMBER = "[0-9]{1000}"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _without_innermost(rest: Column) -> Column:
    """A skeleton with its innermost objects and arrays replaced. Where there are none, nothing more can
    be, and the empty text that stands for it ends the search at once."""
    return F.transform(F.array(F.regexp_replace(rest, _CONTAINER, "0")), lambda new: F.when(new != rest, new).otherwise(""))[0]


def is_strict_json(text: str | Column) -> Column:
    """True when the whole text is exactly one RFC 8259 JSON value (surrounding white space allowed)."""
    skeleton = F.regexp_replace(_col(text), STRING_LITERAL, '""')
    skeleton = F.regexp_replace(skeleton, _SCALAR, "0")
    skeleton = F.regexp_replace(skeleton, rf"{_SPACE}([\[\]{{}}:,]){_SPACE}", "$1")
    skeleton = F.regexp_replace(skeleton, r"^[ \t\n\r]++|[ \t\n\r]++\z", "")
    # Each pass removes one level of nesting, so as many passes as opening brackets always suffice.
    levels = F.length(F.regexp_replace(skeleton, r"[^\[{]++", ""))
    value = F.aggregate(
        F.sequence(F.lit(0), levels), skeleton,
        lambda rest, _: F.when(F.length(rest) > 2, _without_innermost(rest))
        .when(rest.isin("[]", "{}"), "0").otherwise(rest),
    )
    return F.coalesce(value.isin("0", '""'), F.lit(False))


def json_type(text: str | Column) -> Column:
    """JSON type name of valid JSON text: object, array, string, number, boolean or null."""
    first = F.substring(F.regexp_replace(_col(text), r"^[ \t\n\r]++", ""), 1, 1)
    return (
        F.when(first.isNull(), F.lit(None).cast("string"))
        .when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number")
    )


def is_truthy(text: str | Column) -> Column:
    """Python-style truthiness of valid JSON text.

    False for SQL null, JSON null, {}, [], "", false and numbers equal to zero; true otherwise.
    """
    falsy = rf'^{_SPACE}(?:null|false|""|\{{{_SPACE}\}}|\[{_SPACE}\]|-?0(?:\.0++)?+(?:[eE][+-]?[0-9]++)?+){_SPACE}\z'
    return F.coalesce(~_col(text).rlike(falsy), F.lit(False))


# A number that Spark's parser may write differently when it reads it as text: one with a fraction or an
# exponent. Everything before it that is no such number comes first.
_EXACT_NUMBER = r"-?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_PLAIN_NUMBER = r"-?[0-9]++(?![.eE])"
_BEFORE_NUMBER = rf'\G((?:[^"0-9-]++|{STRING_LITERAL}|{_PLAIN_NUMBER})*+)({_EXACT_NUMBER})'


def quote_numbers(text: str | Column) -> Column:
    """Valid JSON with numbers in quotes where reading them as text would change how they are written,
    such as 1.50 or 1e5. As a 64-bit integer none of them can be read, quoted or not."""
    text = _col(text)
    return F.when(text.rlike(r"[:,\[][ \t\n\r]*+-?[0-9]++[.eE]"), F.regexp_replace(text, _BEFORE_NUMBER, '$1"$2"')).otherwise(text)


def read_fields(text: str | Column, schema: str) -> Column:
    """The declared members of a JSON object. A member declared as VARIANT keeps its JSON type.

    Numbers too long for Spark's parser are cut to 400 digits first; they exceed every numeric type
    either way.
    """
    text = _col(text)
    cut = F.regexp_replace(text, f"({STRING_LITERAL})|([0-9]{{400}})[0-9]++", "$1$2")
    return F.from_json(F.when(text.rlike(_LONG_NUMBER), cut).otherwise(text), schema)


def type_of(value: Column) -> Column:
    """JSON type name of a member read as VARIANT; null when the member is absent."""
    t = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .otherwise("number")
    )


def as_integer(value: Column) -> Column:
    """A VARIANT member as BIGINT when it is a JSON integer that fits 64 bits, else null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def as_string(value: Column) -> Column:
    """A VARIANT member as text when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
