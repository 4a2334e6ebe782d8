"""UTC date and time functions that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60 * 1_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS


def period_number(instant: Column | str, period_micros: int) -> Column:
    """Return the number of full periods since the Unix epoch. The period must be whole seconds."""
    return F.floor(F.unix_seconds(instant) / (period_micros // 1_000_000))


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(instant, DAY_MICROS).cast("int"))


def utc_year(instant: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_day(instant))


def start_of_year(year: int) -> Column:
    """Return the start of a UTC year as a timestamp literal, which allows predicate pushdown."""
    return F.lit(datetime(year, 1, 1, tzinfo=UTC))
