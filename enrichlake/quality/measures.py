"""Repair heights and weights entered in a non-standard format or unit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake.functions.values import as_double
from enrichlake.schemas import BIOS, MEASURES, PLAUSIBLE_RANGES
from enrichlake.sources.tables import read_table

UNITS = {"height": "cm", "weight": "kg"}

_RANGE_PATTERN = r"\A *(\d+(?:\.\d+)?) *- *(\d+(?:\.\d+)?) *\z"


def repair_measures(bios: DataFrame) -> DataFrame:
    """Add ``height_cm`` and ``weight_kg``, recording the parsing rule used in ``<measure>_rule``.

    Uses the first plausible value from `_parse_candidates`. If there is none, the value is null and
    the rule is ``missing`` or ``unreadable``. Pounds are not inferred, because most weights in
    pounds are also plausible in kilograms.
    """
    columns = {}
    for measure in MEASURES:
        candidates = {
            rule: F.when(value.between(*PLAUSIBLE_RANGES[measure]), value)
            for rule, value in _parse_candidates(measure).items()
        }
        matched_rules = (
            F.when(value.isNotNull(), rule) for rule, value in candidates.items()
        )
        failure_reason = F.when(F.trim(measure) != "", "unreadable").otherwise(
            "missing"
        )
        columns[f"{measure}_{UNITS[measure]}"] = F.coalesce(*candidates.values())
        columns[f"{measure}_rule"] = F.coalesce(*matched_rules, failure_reason)
    return bios.withColumns(columns)


def _parse_candidates(measure: str) -> dict[str, Column]:
    text = F.col(measure)
    number = as_double(text)
    low, high = (
        as_double(F.regexp_extract(text, _RANGE_PATTERN, group)) for group in (1, 2)
    )
    candidates = {
        "as_given": number,
        "decimal_comma": as_double(F.translate(text, ",", ".")),
        "unit_suffix": as_double(
            F.regexp_replace(text, rf"(?i){UNITS[measure]} *\z", "")
        ),
        "range_middle": (low + high) / 2,
        "tenfold": number / 10,
    }
    return candidates | {"metres": number * 100} if measure == "height" else candidates


def bio_measure_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse heights and weights such as "170-175", "74,1" or "1.80" and report the rule used."""
    return repair_measures(
        read_table(spark, data_dir, BIOS).select("athlete_id", *MEASURES)
    )
