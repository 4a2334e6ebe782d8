"""Parsers that convert raw strings to typed values. Invalid input returns null, never an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"

# Components of an ISO 8601 timestamp in extended format.
_DATETIME_MINUTE_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def as_double(value: Column) -> Column:
    """Cast to double. Accepts padding, scientific notation, NaN and Infinity."""
    return value.try_cast("double")


def as_finite(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = as_double(value)
    return F.when(F.abs(number) < float("inf"), number)


def as_integer(text: Column) -> Column:
    """Parse a 64-bit integer, ignoring surrounding spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def as_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` in any case. Spark's cast also accepts ``1``, ``y`` or ``no``."""
    lowercased = F.lower(text)
    return F.when(lowercased == "true", True).when(lowercased == "false", False)


def as_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an explicit time zone (``Z`` or an offset)."""
    # Spark's cast only accepts a time zone after seconds, which are optional in ISO 8601.
    with_seconds = F.overlay(text, F.lit(":00"), len("2024-07-14T09:30") + 1, 0)
    return (
        F.when(
            text.rlike(
                rf"\A{_DATETIME_MINUTE_PATTERN}{_SECONDS_PATTERN}{_TIMEZONE_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"\A{_DATETIME_MINUTE_PATTERN}{_TIMEZONE_PATTERN}\z"),
            with_seconds,
        )
        .try_cast("timestamp")
    )


def as_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, assuming UTC if no time zone is given."""
    utc_candidates = (F.concat(text, F.lit(suffix)) for suffix in ("Z", "T00:00Z"))
    return F.coalesce(as_instant(text), *map(as_instant, utc_candidates))


PARSERS_BY_TYPE = {
    "bigint": as_integer,
    "double": as_double,
    "boolean": as_boolean,
    "timestamp": as_timestamp,
}
