"""Sharding by weighted rendezvous hashing over regions, racks and shards (Weil et al., SC 2006).

Each row is routed from the root of the tree to a leaf. At each node, every child is scored as
``ln(u) / weight``, where ``u`` is a hash of the row's id and the child's name. The highest score is
selected, so a child's probability is proportional to its weight. Scores are independent of
siblings, so changing weights only moves rows into or out of the subtrees whose weights changed.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichlake.llm.ordering import add_row_numbers

_LEVEL_SCHEMA = "array<array<struct<name: string, weight: double, number: int>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. Racks and regions sum their shards' weights; weight 0 drains a shard."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_layout(n_regions: int, n_racks: int, n_shards: int) -> list[Shard]:
    """Build equal-weight shards numbered from 0: ``n_shards`` per rack, ``n_racks`` per region."""
    return [
        Shard(
            number,
            f"region-{number // (n_racks * n_shards)}",
            f"rack-{number // n_shards}",
        )
        for number in range(n_regions * n_racks * n_shards)
    ]


def with_new_shard(layout: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Return the layout with an additional shard in a new region.

    Existing subtree weights are unchanged, so rows only move to the new shard.
    """
    number = max(shard.number for shard in layout) + 1
    return [*layout, Shard(number, f"region-of-{number}", f"rack-of-{number}", weight)]


def shard_for_key(layout: Sequence[Shard], key: str = "doc_id") -> Column:
    """Return the shard number for an integer key column. Null is hashed like any other key."""

    def score_child(child: Column) -> Column:
        hash_value = F.xxhash64(F.col(key).cast("bigint"), child["name"])
        uniform = (F.shiftrightunsigned(hash_value, 12) + 0.5) / 2**52
        return F.struct(
            F.log(uniform) / child["weight"], child["number"].alias("number")
        )

    node = F.lit(0)
    for level in _build_levels(layout):
        children = F.from_json(F.lit(json.dumps(level)), _LEVEL_SCHEMA)[node]
        node = F.array_max(F.transform(children, score_child))["number"]
    return node


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` (position within the shard) columns.

    Slots are contiguous from 0, in a deterministic pseudorandom order. Rows with the same key,
    including null, get the same shard and adjacent slots. Null, empty and long texts get no
    special handling. Empty input returns an empty DataFrame.
    """
    numbered = add_row_numbers(
        _with_shard_placement(df, layout, key), ["shard"], ["turn"], "slot"
    )
    return numbered.select("row.*", "shard", "slot")


def write_shards(
    df: DataFrame, layout: Sequence[Shard], path: str, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by ``shard``, using a single shuffle.

    A shard can span multiple tasks. Reading its files in name order yields its rows in slot order.
    """
    partitioned_df = _with_shard_placement(df, layout, key).repartitionByRange(
        "shard", "turn"
    )
    sorted_df = partitioned_df.sortWithinPartitions("shard", "turn").select(
        "shard", "row.*"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def _with_shard_placement(
    df: DataFrame, layout: Sequence[Shard], key: str
) -> DataFrame:
    row = F.struct("*")
    sort_key = F.struct(
        F.xxhash64(F.col(key).cast("bigint")), F.xxhash64(row.cast("string"))
    )
    return df.drop("shard", "slot").select(
        shard_for_key(layout, key).alias("shard"),
        sort_key.alias("turn"),
        row.alias("row"),
    )


def _build_levels(layout: Sequence[Shard]) -> list[list[list[dict]]]:
    """List each node's children, level by level. A child's number indexes into the next level."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("Two shards have the same number")
    weights = [shard.weight for shard in layout]
    if not any(weights) or min(weights) < 0:
        raise ValueError("No weight may be negative, and one must be positive")

    levels, parents = [], {(): 0}
    for depth in (1, 2, 3):
        subtrees = defaultdict(float)
        for shard in layout:
            if shard.weight:
                subtrees[
                    (shard.region, shard.rack, shard.number)[:depth]
                ] += shard.weight
        node_ids = {
            path: path[-1] if depth == 3 else index
            for index, path in enumerate(subtrees)
        }
        levels.append([[] for _ in parents])
        for path, weight in subtrees.items():
            child = {
                "name": json.dumps(path),
                "weight": weight,
                "number": node_ids[path],
            }
            levels[-1][parents[path[:-1]]].append(child)
        parents = node_ids
    return levels
