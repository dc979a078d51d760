"""Helpers for parsing untrusted JSON without failing the job on a malformed message or field."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get_json_object,
    inline_outer,
    lit,
    when,
    xxhash64,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def valid_json_or_null(text: Column) -> Column:
    """Return the text if it is exactly one JSON value, otherwise null.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is
    wrapped in an array with its own hash appended as a sentinel. The sentinel is the second
    element only if the entire text parses as the first.
    """
    sentinel = xxhash64(text).cast("string")
    json_array = concat(lit("["), text, lit(","), sentinel, lit("]"))
    return when(get_json_object(json_array, "$[1]") == sentinel, text)


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one JSON object."""
    fields = from_json(
        valid_json_or_null(text), "MAP<STRING, STRING>", STRICT_JSON_OPTIONS
    )
    return fields.isNotNull() & text.rlike(r"\A\s*\{")


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse a JSON object into one row with the given schema. Unparseable fields are null.

    A generator expression ensures the JSON is parsed only once, however many downstream filters
    and projections reference the fields.
    """
    return inline_outer(array(from_json(text, schema, STRICT_JSON_OPTIONS)))
