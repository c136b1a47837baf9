"""Strict decoding of JSON objects.

On its own, ``from_json`` reads the number 901 and the string "901" as the same text, ignores
content after the first value, and returns partial results for malformed input. To detect these
cases, the input is preprocessed in two ways:

* Every string, including keys, is prefixed with a marker that no other JSON value starts with.
* The input is wrapped in an array, followed by a sentinel object. The sentinel's key has no
  marker, so the input cannot spoof it, and it is the second element only if the input is exactly
  one value.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    when,
)

_STRING_MARKER = "s"
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def decode_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse the given top-level fields into a struct used by the other functions in this module."""
    marked = regexp_replace(text, _STRING_PATTERN, f'"{_STRING_MARKER}$1')
    wrapped = concat(lit('{"items":['), marked, lit(',{"closing":true}]}'))
    fields_ddl = ", ".join(f"`{_STRING_MARKER}{name}`: string" for name in fields)
    schema = f"items array<struct<{fields_ddl}, closing: boolean>>, damaged string"
    return from_json(wrapped, schema, _JSON_OPTIONS)


def is_object(decoded: Column) -> Column:
    """Check whether the input was exactly one valid JSON object."""
    items = decoded["items"]
    has_sentinel = get(items, 1)["closing"].isNotNull()
    return decoded["damaged"].isNull() & get(items, 0).isNotNull() & has_sentinel


def get_json_field(decoded: Column, name: str) -> Column:
    """Return a field's value, including any string marker, or null if missing or a JSON null."""
    return get(decoded["items"], 0)[f"{_STRING_MARKER}{name}"]


def string_content(value: Column) -> Column:
    """Strip the marker from a :func:`get_json_field` value. Return null if not a JSON string."""
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))
