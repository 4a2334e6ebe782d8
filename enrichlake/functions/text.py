"""Text normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tidy(text: Column | str) -> Column:
    """Lowercase text and trim spaces. Tabs and non-breaking spaces are preserved."""
    return F.trim(F.lower(text))


def normalize_text_strict(text: Column | str) -> Column:
    """Lowercase text and trim whitespace, including tabs and non-breaking spaces."""
    return F.btrim(F.lower(text), F.lit(" \t\r\n\u00a0"))


def normalize_text_columns(*column_names: str) -> list[Column]:
    """Lowercase and trim the given columns, preserving their names."""
    return [tidy(name).alias(name) for name in column_names]


def safe_partition_value(text: Column | str) -> Column:
    """Derive a partition value from the text that is valid on every file system.

    The raw text is unsafe: Spark reads an empty partition value back as null, and long or
    accented names are not portable.
    """
    readable_prefix = F.regexp_extract(text, r"\A[A-Za-z0-9]{0,40}", 0)
    # The letter in the separator prevents Spark from inferring a numeric partition type.
    return F.concat_ws("-x", readable_prefix, F.hex(F.xxhash64(text)))
