"""Date and time expressions for wall-clock timestamps.

Reading timestamps have no time zone. Avoid ``date_trunc``, ``date_format`` and ``unix_timestamp``
on them: these convert through the session time zone and shift timestamps that fall in its
daylight saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions import ColumnOrName, as_column

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
# Three months each, starting with December.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")

MAX_DAYS_PER_MONTH = 31
HOURS_PER_DAY = 24
SLOTS_PER_DAY = 48
SLOT_SECONDS = 1800


def _nth_name(names: tuple[str, ...], position: Column) -> Column:
    return F.element_at(F.split(F.lit(",".join(names)), ","), position)


def day_of_week(date: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def day_name(date: ColumnOrName) -> Column:
    """Return the full English weekday name."""
    return _nth_name(DAY_NAMES, day_of_week(date))


def is_weekend(date: ColumnOrName) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (day_of_week(date) >= 6).cast("int")


def month_name(month: ColumnOrName) -> Column:
    """Return the full English name for a month number."""
    return _nth_name(MONTH_NAMES, as_column(month))


def season(month: ColumnOrName) -> Column:
    """Return the season for a month number."""
    return _nth_name(SEASONS, (as_column(month) % 12 / 3).cast("int") + 1)


def year_month(time: ColumnOrName) -> Column:
    """Return a date or timestamp's month as a YYYYMM integer, such as 202402."""
    return F.year(time) * 100 + F.month(time)


def timestamp_from_date(date: ColumnOrName, seconds: Column) -> Column:
    """Return the wall-clock timestamp ``seconds`` after midnight on ``date``."""
    return as_column(date).cast("timestamp_ntz") + seconds.cast("interval second")


def clock_hour(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_from_date(F.to_date(time), F.hour(time) * 3600)


def slot_of_day(time: ColumnOrName) -> Column:
    """Return a timestamp's half-hour slot of the day, from 0 to 47."""
    return F.hour(time) * 2 + (F.minute(time) >= 30).cast("int")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("bigint")


def now() -> Column:
    """Return the current query's timestamp truncated to seconds, for audit columns."""
    return F.date_trunc("second", F.current_timestamp()).cast("timestamp_ntz")
