"""Column expressions for the ``medal``, ``place`` and ``athlete_name`` fields of a result."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from enrichlake.functions.text import normalize_text_strict, tidy
from enrichlake.schemas import MEDALS, UNREGISTERED_ID


def is_medal(medal: Column | str = "medal") -> Column:
    """Return whether the value is a medal, ignoring case and surrounding spaces. Never null."""
    return F.coalesce(tidy(medal).isin(*MEDALS), F.lit(False))


def normalize_medal(medal: Column | str = "medal") -> Column:
    """Normalize to ``gold``, ``silver`` or ``bronze``; return null for any other value."""
    return F.when(is_medal(medal), tidy(medal))


def medal_counts(weight: Column | int = 1) -> list[Column]:
    """Return weighted ``gold``, ``silver`` and ``bronze`` counts. ``medal`` must be normalized."""
    return [
        F.sum(F.when(F.col("medal") == medal, weight).otherwise(0)).alias(medal)
        for medal in MEDALS
    ]


def place_number(place: Column | str = "place") -> Column:
    """Parse a place such as ``7`` or ``=7`` (a tie) as an integer; null for values like ``DNF``."""
    digits = F.regexp_extract(place, r"\A *=?(\d{1,9}) *\z", 1)
    return F.nullif(digits, F.lit("")).cast("int")


def unregistered_name() -> Column:
    """Return the normalized name as a key for athletes with a placeholder or null id, else null."""
    is_unregistered = (
        F.coalesce("athlete_id", F.lit(UNREGISTERED_ID)) == UNREGISTERED_ID
    )
    return F.when(is_unregistered, normalize_text_strict("athlete_name")).alias(
        "unregistered_name"
    )
