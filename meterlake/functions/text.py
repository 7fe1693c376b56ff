"""Strict parsing of string fields from meters and collectors.

Spark's casts are lenient (``1.5d`` is a valid number and ``2024`` a valid timestamp), so each is
guarded by a regex. Unparseable values return null, even in ANSI mode.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions import ColumnOrName, as_column
from meterlake.functions.energy import KWH_DIGITS

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_VISIBLE_ASCII_PATTERN = r"\A[!-~]*+\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_HH_MM_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
MESSAGE_TIME_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d {_HH_MM_PATTERN}:[0-5]\d"
_EXPORT_TIME_PATTERN = (
    rf"\A{_YEAR_PATTERN}(?:-\d\d-\d\d|\d{{4}})"
    rf"(?:[ T]{_HH_MM_PATTERN}(?::[0-5]\d(?:\.\d++)?)?(?:Z|[+-]{_HH_MM_PATTERN})?)?\z"
)
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
_KWH_DECIMAL = f"decimal(38,{KWH_DIGITS})"


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace, treating null as an empty string."""
    # Trimming by character set is slow, so skip it when the only padding is plain spaces.
    space_trimmed = F.trim(text)
    is_fully_trimmed = space_trimmed.between("!", "~") & F.substring(
        space_trimmed, -1, 1
    ).between("!", "~")
    return F.when(is_fully_trimmed, space_trimmed).otherwise(_trim_whitespace(text))


def _trim_whitespace(text: ColumnOrName) -> Column:
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def stored_id(text: ColumnOrName) -> Column:
    """Normalise a household id for the raw table: remove tabs and line feeds, then trim."""
    text = as_column(text)
    cleaned = _trim_whitespace(F.translate(text, "\t\n", ""))
    return F.when(text.rlike(_VISIBLE_ASCII_PATTERN), text).otherwise(cleaned)


def decimal_number(text: ColumnOrName) -> Column:
    """Parse ASCII decimal or scientific notation as a double. Overflow yields infinity."""
    text = as_column(text)
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def round_kwh(text: ColumnOrName, number: ColumnOrName) -> Column:
    """Round a non-negative ``number`` half up to four decimal places using its source ``text``."""
    number = as_column(number)
    rounded = as_column(text).try_cast(_KWH_DECIMAL).cast("double")
    # Tiny values skip the decimal cast, which would fully expand an exponent like 1e-999999999.
    return F.when(number < 1e-6, 0.0).otherwise(F.coalesce(rounded, number))


def kwh_text(kwh: ColumnOrName) -> Column:
    """Format a kWh value in fixed-point notation with exactly four decimal places."""
    decimal_text = as_column(kwh).try_cast(_KWH_DECIMAL).cast("string")
    return F.coalesce(decimal_text, F.format_string(f"%.{KWH_DIGITS}f", kwh))


def parse_message_time(text: ColumnOrName) -> Column:
    """Parse a strict ``YYYY-MM-DD HH:MM:SS`` timestamp, returning null if invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{MESSAGE_TIME_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def export_time(text: ColumnOrName) -> Column:
    """Parse a CSV export timestamp to second precision.

    Accepts a valid ``YYYY-MM-DD`` or ``YYYYMMDD`` date, alone or followed by a space or ``T`` and
    ``HH:MM[:SS[.fraction]]`` with an optional UTC offset. Fractional seconds and the offset are
    discarded without rounding or time zone conversion.
    """
    text = as_column(text)
    has_dashes_and_seconds = (F.substring(text, 5, 1) == "-") & (
        F.substring(text, 17, 1) == ":"
    )
    normalised = F.regexp_replace(text, r"\A(\d{4})(\d\d)", "$1-$2-")
    wall_clock = F.when(has_dashes_and_seconds, F.substring(text, 1, 19)).otherwise(
        F.regexp_extract(normalised, r"\A.{10}(?:[ T][\d:]+)?", 0)
    )
    return F.when(
        text.rlike(_EXPORT_TIME_PATTERN), wall_clock.try_cast("timestamp_ntz")
    )


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV line with any number of fields on unquoted commas, preserving quotes."""
    line = as_column(line)
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ","))


def unquoted(field: Column) -> Column:
    """Strip a quoted CSV field's enclosing quotes and unescape its doubled quotes."""
    content = F.regexp_replace(field, r'(?s)\A"(.*)"', "$1")
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)
