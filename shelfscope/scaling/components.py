"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shelfscope.scaling.groups import find_hot_keys_by_sampling, lookup
from shelfscope.sources.scratch import (
    checkpoint_eagerly,
    materialize_to_scratch,
    work_tables,
)

# Reseeding the hash order guarantees progress on any graph. Reusing a seed for a few steps lets
# a hub's representative be chosen again, so a star graph of any size contracts in two steps.
_STEPS_PER_ORDER = 4


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _explode_endpoints() -> Column:
    return explode(array("a", "b")).alias("node")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    endpoints = [
        struct(xxhash64(lit(seed), c), col(c).alias("node")) for c in ("a", "b")
    ]
    candidates = edges.select(_explode_endpoints(), least(*endpoints).alias("best"))
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _contract_edges(
    edges: DataFrame, representatives: DataFrame, hot_nodes: DataFrame | None
) -> DataFrame:
    """Replace each endpoint with its representative and normalize the resulting edges."""
    for endpoint in ("a", "b"):
        joined = lookup(
            edges.withColumnRenamed(endpoint, "node"),
            representatives,
            ["node"],
            hot=hot_nodes,
        )
        edges = joined.drop("node").withColumnRenamed("component", endpoint)
    return _normalize_edges(edges)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` linked to another by an edge (``a``, ``b``).

    Each component is labelled with one of its nodes. Every step merges nodes into a neighbour
    chosen by hash, which shrinks any graph by a constant factor, so even a chain converges in a
    logarithmic number of steps. Fully contracted components drop out of the graph, and no task
    collects a node's adjacency list.
    """
    contractions = []
    with work_tables(edges.sparkSession) as materialize:
        edges = materialize(_normalize_edges(edges))
        for step in count():
            hot_nodes = find_hot_keys_by_sampling(
                edges.select(_explode_endpoints()), ["node"]
            )
            representatives = checkpoint_eagerly(
                _choose_representatives(edges, seed=step // _STEPS_PER_ORDER)
            )
            contractions.append((representatives, hot_nodes))
            edges = materialize(_contract_edges(edges, representatives, hot_nodes))
            if edges.isEmpty():
                break

    labels, _ = contractions.pop()
    for representatives, hot_nodes in reversed(contractions):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        labels = lookup(
            representatives, final_labels, ["component"], "left", hot_nodes
        ).select("node", coalesce("final", "component").alias("component"))
    return materialize_to_scratch(labels)
