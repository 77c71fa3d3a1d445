"""The fields that JSON text really carries, whatever its schema: each value's path and JSON type.

Spark's JSON parsers want a schema, or keep only one of several members with the same name. These
functions read the text token by token, without recursion, and see every member.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\[\]{},:]|[^\s\[\]{},:"]++')
_INTEGER = re.compile(r"-?[0-9]{1,19}")
_WORDS = {"{": "object", "[": "array", "t": "boolean", "f": "boolean", "n": "null", '"': "string"}


def value_type(token: str) -> str:
    """JSON type of the value that starts with a token. Integers are numbers without fraction or exponent
    that fit 64 bits."""
    if token[0] in _WORDS:
        return _WORDS[token[0]]
    return "integer" if _INTEGER.fullmatch(token) and -(2**63) <= int(token) < 2**63 else "number"


def member_name(token: str) -> str:
    """A name without its quotes and escapes. Halves of surrogate pairs, which no text can hold, are replaced."""
    if "\\" not in token:
        return token[1:-1]
    return json.loads(token).encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def event_fields(line: str) -> Iterator[set[tuple[str, str]]]:
    """For each event of a valid JSON line, the distinct (path, type) of the values inside it.

    An event is an object that is the line, or an element of the array that is the line. A path holds
    the names that lead to a value, joined by dots, with ``[]`` for the elements of an array.
    """
    containers: list[tuple[str, bool]] = []  # path of each open one, and whether it is an object
    fields: set[tuple[str, str]] | None = None
    outside, path, named = 0, "", False
    for token in _TOKEN.findall(line):
        if token in ("}", "]"):
            containers.pop()
            if fields is not None and len(containers) == outside:
                yield fields
                fields = None
        elif token == ",":
            named = False
        elif token == ":":
            continue
        elif containers and containers[-1][1] and not named:
            parent, named = containers[-1][0], True
            path = f"{parent}.{member_name(token)}" if len(containers) > outside + 1 else member_name(token)
        else:
            if fields is not None:
                path = path if containers[-1][1] else f"{containers[-1][0]}[]"
                fields.add((path, value_type(token)))
            elif token == "{" and len(containers) <= 1:
                fields, outside = set(), len(containers)
            if token in ("{", "["):
                containers.append((path, token == "{"))
                named = False


#: Members whose objects describe a user, and the member of those that holds the user's id.
USER_OBJECTS = {"actor": "id", "before": "user_id", "after": "user_id"}
_DECIMAL = re.compile(r"0|-?[1-9][0-9]{0,18}")


def _user_id(token: str) -> int | None:
    """The id that a value holds as an integer or as its decimal text."""
    number = member_name(token) if token[0] == '"' else token
    fits = (_DECIMAL if token[0] == '"' else _INTEGER).fullmatch(number) and -(2**63) <= int(number) < 2**63
    return int(number) if fits else None


def user_objects(text: str) -> list[tuple[int, int, list[tuple[int, str]]]]:
    """The objects of valid JSON that describe users, at any depth: start, end, and the members that hold
    an id, each with the id. Of repeated members all count."""
    found: list[tuple[int, int, list[tuple[int, str]]]] = []
    containers: list[tuple[int, bool, str | None, list[tuple[int, str]]]] = []
    name, name_at, named = "", 0, False
    for match in _TOKEN.finditer(text):
        token = match[0]
        if token in ("}", "]"):
            start, _, _, ids = containers.pop()
            if ids:
                found.append((start, match.end(), ids))
        elif token == ",":
            named = False
        elif token == ":":
            continue
        elif containers and containers[-1][1] and not named:
            name, name_at, named = member_name(token), match.start(), True
        else:
            member = bool(containers) and containers[-1][1]
            if member and name == containers[-1][2] and (user := _user_id(token)) is not None:
                containers[-1][3].append((user, text[name_at : match.end()]))
            if token in ("{", "["):
                containers.append((match.start(), token == "{", USER_OBJECTS.get(name) if member and token == "{" else None, []))
                named = False
    return sorted(found)


def erase_users(text: str, erased: set[int]) -> str:
    """The JSON text with nothing but the id left of the objects that describe one of the users. All other
    text stays as it is written."""
    parts, at = [], 0
    for start, end, ids in user_objects(text):
        if start >= at and any(user in erased for user, _ in ids):
            parts += [text[at:start], "{", ",".join(member for _, member in ids), "}"]
            at = end
    return "".join([*parts, text[at:]])


def has_string(text: str, value: str) -> bool:
    """Whether a string of the JSON text is exactly this value."""
    return any(token[0] == '"' and member_name(token) == value for token in _TOKEN.findall(text))
