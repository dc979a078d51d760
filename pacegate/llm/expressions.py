"""Column expressions for processing words, lines and URLs."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    transform,
    translate,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches a run of digits, lowercase letters and non-ASCII characters. Input must be lowercased.
TERM_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise inline it into each lambda that uses it and re-evaluate it per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, using the faster built-in ``lower`` for pure ASCII text."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return an array of the words in ``text``, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def map_windows(
    words: Column, size: int, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(window, start)`` to each sliding window of ``size`` words, joined by spaces."""

    def apply_to_windows(bound_words: Column) -> Column:
        return transform(
            index_range(F.size(bound_words) - size + 1),
            lambda start: func(
                concat_ws(" ", *[bound_words[start + i] for i in range(size)]), start
            ),
        )

    return let(words, apply_to_windows)


def url_host(url: Column) -> Column:
    """Extract the lowercased text between the first ``://`` and the path, or an empty string."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path without the query or fragment, or an empty string if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)
