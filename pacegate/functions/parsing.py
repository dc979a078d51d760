"""Strict string parsing. Spark's casts are too permissive, so the format is validated first."""

import re
from datetime import UTC, date, datetime
from typing import Annotated, TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    inline_outer,
    lit,
    regexp_replace,
    rtrim,
    struct,
    when,
)

# Marks a parameter whose default is only a format example. The CLI requires an explicit value.
REQUIRED = "required"
_Value = TypeVar("_Value")
Example = Annotated[_Value, REQUIRED]

# Accepted timestamp and number formats in files and messages.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"
_MINUTE_PATTERN = rf"{_DATE_PATTERN}T\d\d:\d\d"
_FILE_TIME_PATTERN = rf"{_MINUTE_PATTERN}:\d\d(\.\d{{1,6}})?Z?"
_LOCAL_TIME_PATTERN = rf"{_MINUTE_PATTERN}:\d\d(\.\d+)?"
_WHOLE_NUMBER_PATTERN = r"\d{1,18}"
_DECIMAL_NUMBER_PATTERN = r"-?\d+(\.\d+)?"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def evaluate_once(**expressions: Column) -> Column:
    """Wrap expensive named expressions in a single-row generator to avoid re-evaluation.

    The optimizer inlines a plain column's expression into every filter that uses it, whereas a
    generator is evaluated once.
    """
    return inline_outer(
        array(struct(*[expr.alias(name) for name, expr in expressions.items()]))
    )


def file_time(text: Column) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ss, with optional fraction and Z, as UTC; null if invalid."""
    zoned_text = concat(rtrim(text, lit("Z")), lit("Z"))
    return when(
        _is_full_match(text, _FILE_TIME_PATTERN), zoned_text.try_cast("timestamp")
    )


def message_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC unless it has an offset; null if invalid."""
    zoned_text = (
        when(_is_full_match(text, _LOCAL_TIME_PATTERN), concat(text, lit("Z")))
        .when(_is_full_match(text, _LOCAL_TIME_PATTERN + _ZONE_PATTERN), text)
        .when(_is_full_match(text, _MINUTE_PATTERN), concat(text, lit(":00Z")))
        .when(
            _is_full_match(text, _MINUTE_PATTERN + _ZONE_PATTERN),
            regexp_replace(text, _MINUTE_PATTERN, "$0:00"),
        )
    )
    return zoned_text.try_cast("timestamp")


def whole_number(text: Column) -> Column:
    """Parse a string of 1 to 18 digits as a bigint; null if invalid."""
    return when(_is_full_match(text, _WHOLE_NUMBER_PATTERN), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """Parse digits with an optional minus sign and fraction as a double; null if invalid."""
    return when(_is_full_match(text, _DECIMAL_NUMBER_PATTERN), text.try_cast("double"))


def parse_date_parameter(text: str) -> date:
    """Parse a job's date parameter, raising ValueError unless it is a valid yyyy-MM-dd date."""
    if not re.fullmatch(_DATE_PATTERN, text, re.ASCII):
        raise ValueError(f"{text!r} is not a date of the form yyyy-MM-dd")
    return date.fromisoformat(text)


def parse_time_parameter(text: str) -> datetime:
    """Parse a job's ISO 8601 timestamp parameter, assuming UTC unless it has an offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
