"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into a randomly chosen leader from its neighbourhood, so even a
long chain converges in a logarithmic number of iterations. Edges are always kept in both directions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from pacegate.operators.joins import broadcast_or_salted_lookup
from pacegate.storage.tables import stored

# The task count scales down as the graph shrinks each iteration, to a minimum of one per core.
EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph given as (node, neighbour) rows.

    Returns (node, component) for every node with an edge to another node. Each component is
    labelled with one of its nodes.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    symmetric_edges = edges.select(
        inline(array(struct("node", "neighbour"), reversed_edge))
    )
    remaining_edges = stored(_clean_edges(symmetric_edges))

    leader_mappings: list[DataFrame] = []
    while n_edges := remaining_edges.count():
        n_partitions = max(parallelism, n_edges // EDGES_PER_TASK)
        leaders = stored(
            _elect_leaders(remaining_edges, seed=len(leader_mappings)).coalesce(
                n_partitions
            )
        )
        contracted = _relabel_and_reverse_edges(
            _relabel_and_reverse_edges(remaining_edges, leaders), leaders
        )
        remaining_edges = stored(_clean_edges(contracted).coalesce(n_partitions))
        leader_mappings.append(leaders)

    if not leader_mappings:
        return remaining_edges.toDF("node", "component")
    labels = leader_mappings.pop().select("node", col("leader").alias("component"))
    for leaders in reversed(leader_mappings):
        joined = broadcast_or_salted_lookup(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"]
        )
        labels = stored(
            joined.select("node", coalesce("component", "leader").alias("component"))
        )
    return labels


def _clean_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(col("node") != col("neighbour")).distinct()


def _node_priority(node_col: str, seed: int) -> Column:
    """Return a node's seeded hash priority. The lowest in a neighbourhood becomes its leader."""
    return struct(
        xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("holder")
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    leader = least(
        F.min(_node_priority("neighbour", seed)), _node_priority("node", seed)
    )["holder"]
    return edges.groupBy("node").agg(leader.alias("leader"), count("*").alias("degree"))


def _relabel_and_reverse_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each edge's source with its leader and reverse it. Apply twice to relabel both ends."""
    joined = broadcast_or_salted_lookup(
        edges, leaders, ["node"], "inner", fact_count="degree"
    )
    return joined.select(
        col("neighbour").alias("node"), col("leader").alias("neighbour")
    )
