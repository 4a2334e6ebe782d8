"""Schema-driven table cleaning and type casting."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from enrichlake.functions.text import tidy
from enrichlake.functions.values import PARSERS_BY_TYPE, as_double, as_finite
from enrichlake.operators.skew import find_hot_keys
from enrichlake.schemas import MEASURES, Columns


def text_columns(rows: DataFrame) -> dict[str, Column]:
    """Return the string columns by name, escaping dots and backticks in column references."""
    return {
        field.name: F.col("`" + field.name.replace("`", "``") + "`")
        for field in rows.schema
        if isinstance(field.dataType, StringType)
    }


def clean_text(rows: DataFrame) -> DataFrame:
    """Lowercase and trim every string column in a single projection."""
    return rows.withColumns(
        {name: tidy(column) for name, column in text_columns(rows).items()}
    )


def to_silver(rows: DataFrame, key: str | None = None) -> DataFrame:
    """Clean string columns and deduplicate. Heavily duplicated rows do not cause task skew.

    With a ``key``, the same shuffle also clusters the rows for a table stored by that key.
    The input should then be materialized, since its key column is first scanned for hot keys.
    """
    cleaned = clean_text(rows)
    return _deduplicate_in_key_order(cleaned, key) if key else cleaned.distinct()


def all_numeric(measures: Sequence[str] = MEASURES, *, finite: bool = False) -> Column:
    """Return a predicate for whether every measure parses as a double. It is never null."""
    parse = as_finite if finite else as_double
    # The raw null check is logically redundant, but only it can be pushed down to the source.
    return reduce(
        and_, (F.col(m).isNotNull() & parse(F.col(m)).isNotNull() for m in measures)
    )


def cast_to_schema(rows: DataFrame, schema: Columns) -> DataFrame:
    """Cast string columns to their declared types, ignoring padding. Invalid values become null."""
    return rows.withColumns(
        {
            name: PARSERS_BY_TYPE[schema[name]](F.trim(column))
            for name, column in text_columns(rows).items()
            if schema.get(name, "string") != "string"
        }
    )


def union_with_source(
    tables: Mapping[str, DataFrame], source_col: str = "table_name"
) -> DataFrame:
    """Union tables by column name, prepending a source table column. Missing columns are null."""
    labelled = (
        rows.select(F.lit(name).alias(source_col), "*") for name, rows in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def _deduplicate_in_key_order(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by sorting, except for hot keys, which are pre-aggregated and split across tasks."""
    hot_keys = find_hot_keys(rows, [key]).toDF("_hot")
    if hot_keys.isEmpty():
        return _deduplicate_by_sorting(rows, key)
    is_hot = F.col(key).eqNullSafe(F.col("_hot"))
    ordinary_df, hot_df = (rows.join(hot_keys, is_hot, how) for how in ("anti", "semi"))
    return _deduplicate_by_sorting(ordinary_df, key).union(hot_df.distinct())


def _deduplicate_by_sorting(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate with a single sort that both orders the keys and makes duplicates adjacent."""
    non_key_cols = (
        "`" + name.replace("`", "``") + "`" for name in rows.columns if name != key
    )
    row_number = F.row_number().over(
        Window.partitionBy(key, *non_key_cols).orderBy(key)
    )
    return (
        rows.repartition(key)
        .withColumn("_copy", row_number)
        .where("_copy = 1")
        .drop("_copy")
    )
