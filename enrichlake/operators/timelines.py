"""Temporal operators on per-key history: collapsing runs of unchanged state, and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichlake.operators.ordered import (
    OrderedGroups,
    Scan,
    max_aggregate,
    min_aggregate,
    sum_aggregate,
)


def collapse_runs(groups: OrderedGroups, time_col: str, state: Column) -> DataFrame:
    """Return the first row of each run of equal ``state``. Timestamps must be unique per key.

    Adds ``valid_from``, ``valid_to`` (the start of the next run, or null), ``run_no`` (1-based)
    and ``run_length``. A null state acts as a tombstone: it closes the previous run, but
    is neither returned nor numbered.
    """
    position = F.unix_micros(time_col)
    one = F.lit(1)
    row_scan = Scan(
        position,
        before={"_previous": max_aggregate(F.struct(time_col, state.alias("state")))},
        after={"_rows_after": sum_aggregate(one)},
        unique=True,
    )
    run_scan = Scan(
        position,
        before={"_runs_before": sum_aggregate(F.when(state.isNotNull(), one))},
        after={
            "valid_to": min_aggregate(F.col(time_col)),
            "_rows_after_next": max_aggregate(F.col("_rows_after")),
        },
        unique=True,
    )
    run_starts = groups.scan(row_scan).where(
        ~state.eqNullSafe(F.col("_previous.state"))
    )
    runs = run_starts.scan(run_scan).rows().where(state.isNotNull())
    return runs.withColumns(
        {
            "valid_from": F.col(time_col),
            "run_no": F.col("_runs_before") + 1,
            "run_length": F.col("_rows_after")
            - F.coalesce("_rows_after_next", F.lit(-1)),
        }
    ).drop("_previous", "_rows_after", "_rows_after_next", "_runs_before")


def join_as_of(
    df: DataFrame,
    time_col: str,
    events: DataFrame,
    order_cols: Sequence[str],
    key: str,
    output_col: str,
) -> DataFrame:
    """Add the latest event for each row's key at or before ``time_col`` as struct ``output_col``.

    ``order_cols`` is the event time column followed by tie-breakers. The struct is null if no event
    matches, or if the row's key or time is null. Rows and events are unioned and sorted into one
    timeline, so the cost scales with the sum of their sizes rather than the product.
    """
    payload_cols = [
        column for column in events.columns if column not in (key, *order_cols)
    ]
    # Shift events one microsecond earlier so they sort strictly before rows with the same timestamp.
    shifted_events = events.dropna(subset=[key, order_cols[0]]).select(
        key,
        (F.unix_micros(order_cols[0]) - 1).alias("_at"),
        F.struct(*order_cols, *payload_cols).alias("_event"),
    )
    timeline = df.withColumn(
        "_at", F.coalesce(F.unix_micros(time_col), F.lit(0))
    ).unionByName(shifted_events, allowMissingColumns=True)
    latest_event_scan = Scan(
        F.col("_at"), before={output_col: max_aggregate(F.col("_event"))}
    )
    scanned = OrderedGroups.of(timeline, [key]).scan(latest_event_scan).rows()
    return scanned.where(F.col("_event").isNull()).select(
        *df.columns,
        F.when(F.col(time_col).isNotNull(), F.col(output_col)).alias(output_col)
    )
