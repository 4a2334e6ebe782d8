"""Parse and validate single CSV lines (comma delimiter, double quotes, backslash escapes)."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from enrichlake.schemas import Columns, as_string_columns, to_ddl

CSV_FORMAT = {"sep": ",", "quote": '"', "escape": "\\"}

# Possessive quantifiers let the regex match fields of any length without recursion.
_FIELD_PATTERN = r'(?:"(?:[^"\\]++|\\[\s\S])*+"|(?!"))[^,]*+'


def parse_csv_fields(line: Column, columns: Columns) -> Column:
    """Parse a line into a struct of strings. Empty or missing fields are null; extras are dropped."""
    return F.from_csv(line, to_ddl(as_string_columns(columns)), CSV_FORMAT)


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or whitespace-only. The CSV reader skips such lines."""
    return line.rlike(r"\A[\x00-\x20]*\z")


def has_open_quote(line: Column) -> Column:
    """Check whether the line contains an unterminated quoted field."""
    return ~line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def has_field_count(line: Column, n_fields: int) -> Column:
    """Check for exactly ``n_fields`` fields, including empty ones, and no unterminated quotes."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{n_fields - 1}}}+\z")


def begins_with_integers(line: Column, n_fields: int) -> Column:
    """Check whether the first ``n_fields`` fields are 64-bit integers, quoted or unquoted.

    The rest of the line is not parsed.
    """
    prefix = F.substring_index(line, ",", n_fields)
    fields = (F.split_part(prefix, F.lit(","), F.lit(i + 1)) for i in range(n_fields))
    int_strings = (
        F.regexp_extract(field, r'\A("?) *([+-]?\d+) *\1\z', 2) for field in fields
    )
    return reduce(and_, (value.try_cast("bigint").isNotNull() for value in int_strings))
