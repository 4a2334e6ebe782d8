"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node selects its minimum-hash neighbour and merges into that neighbour or
the neighbour's own selection, whichever hashes lower. Edges are remapped until none remain. The
graph shrinks by a constant factor in expectation, so the iteration count is logarithmic regardless
of graph diameter, and the second hop collapses a star of any size in one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichlake.operators.joins import null_safe_join
from enrichlake.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edge list (``a``, ``b``) with a ``component``: a member node's id.

    Node ids are integers. An isolated node needs a self-loop to be included.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_choose_merge_targets(edges, seed=len(mappings)), "moves")
        )
        edges = materialize(_contract(edges, mappings[-1]), "edges")

    # Compose the mappings in reverse order to keep all but the final join small.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = null_safe_join(
            mapping, labels.toDF("target", "onward"), ["target"], "left"
        ).select("node", F.coalesce("onward", "target").alias("target"))
    return labels.withColumnRenamed("target", "component")


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node):
        return F.xxhash64(F.lit(seed), node)

    directed_edges = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "other")
    )
    min_neighbour = F.min_by(
        "other", F.when(F.col("other") != F.col("node"), hash_node("other"))
    )
    first_hop = directed_edges.groupBy("node").agg(
        F.coalesce(min_neighbour, "node").alias("pick")
    )
    target = F.when(hash_node("pick") < hash_node("second"), F.col("pick")).otherwise(
        F.col("second")
    )
    second_hop = null_safe_join(first_hop, first_hop.toDF("pick", "second"), ["pick"])
    return second_hop.select("node", target.alias("target"))


def _contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(mapping.toDF(endpoint, f"new_{endpoint}"), endpoint)
    return (
        edges.where(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
