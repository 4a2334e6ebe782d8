"""Text and URL column expressions shared by several operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Matches any string. The capture groups are host, port, path and query.
_URL_PATTERN = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)(:\d+)?([^?#]*)(?:\?([^#]*))?"


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(column_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a text column."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name), F.lit(""))).alias(
        column_name
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, avoiding the per-character lookup of `translate`."""

    def lower_if_uppercase(run: Column) -> Column:
        return F.when((run >= "A") & (run < "["), F.lower(run)).otherwise(run)

    runs = F.regexp_extract_all(text, F.lit("[A-Z]+|[^A-Z]+"), 0)
    lowercased = F.array_join(F.transform(runs, lower_if_uppercase), "")
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        lowercased
    )


def url_host(url: Column) -> Column:
    """Extract the lowercase host without a leading ``www.``; empty if there is no host."""
    return F.regexp_replace(
        F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"^www\.", ""
    )


def url_port(url: Column) -> Column:
    """Extract the port with its leading colon; empty if it is missing or a default (80 or 443)."""
    return F.regexp_replace(F.regexp_extract(url, _URL_PATTERN, 2), r"^:(80|443)$", "")


def url_path(url: Column) -> Column:
    """Extract the path (``/`` if empty) and sorted query parameters, dropping the fragment."""
    path = F.regexp_extract(url, _URL_PATTERN, 3)
    query = F.regexp_extract(url, _URL_PATTERN, 4)
    sorted_query = F.when(
        query != "", F.array_join(F.sort_array(F.split(query, "&")), "&")
    )
    return F.concat_ws("?", F.when(path == "", "/").otherwise(path), sorted_query)
