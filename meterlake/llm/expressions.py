"""Text and array column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions import ColumnOrName, as_column

# In Java regexes this matches ASCII whitespace: space, and tab through carriage return.
SPACE_PATTERN = r"\s"
WORD_PATTERN = r"\S+"
# Non-alphanumeric ASCII characters, listed individually so Java matches them with a single lookup.
NON_ALPHANUMERIC_PATTERN = "[{}]".format(
    "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
)


def or_empty(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Apply :func:`or_empty` and replace invalid UTF-8, which Python rejects, with U+FFFD."""
    return F.make_valid_utf8(or_empty(text))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def split_words(text: ColumnOrName, separator: str = SPACE_PATTERN) -> Column:
    """Split text on the ``separator`` pattern, dropping empty tokens."""
    return F.array_remove(F.split(or_empty(text), f"{separator}+"), "")


def word_count(text: ColumnOrName) -> Column:
    """Count the words in a text, splitting on ASCII whitespace."""
    return F.size(split_words(text)).cast("bigint")


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def word_ngrams(words: Column, n: int) -> Column:
    """Return all n-grams of ``n`` consecutive words as space-separated strings."""
    starts = index_range(F.size(words) - (n - 1))
    return F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start + 1, n))
    )


def total(values: Column) -> Column:
    """Sum an array of integers, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
