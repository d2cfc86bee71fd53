"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks a representative (``leader``) by random priority from the nodes it is
known to be connected to, and nodes with the same representative are merged. Each iteration removes a constant
fraction of the nodes, so even a path graph takes a logarithmic number of iterations, each on a smaller graph.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeledger.operators.lookup import lookup_join
from plumeledger.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the non-null edges ``(a, b)``. A component's id is one of its nodes.

    Nodes that only have self-loops are omitted.
    """
    mappings = []
    edges = materialize(edges.where("a <> b").select("a", "b"))
    while not edges.isEmpty():
        representatives = materialize(_find_representatives(edges, seed=len(mappings)))
        mappings.append(representatives)
        contracted = _relabel(
            _relabel(edges, "a", representatives, edges), "b", representatives, edges
        )
        edges = materialize(
            contracted.where("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
    if not mappings:
        return edges.toDF("node", "component")

    components = mappings.pop()
    for representatives in reversed(mappings):
        components = materialize(
            _relabel(representatives, "leader", components, representatives)
        )
    return components.selectExpr("node", "leader AS component")


def _relabel(
    df: DataFrame, column: str, representatives: DataFrame, sample_from: DataFrame
) -> DataFrame:
    lookup = representatives.selectExpr(f"node AS {column}", "leader AS _new")
    joined = lookup_join(df, lookup, column, sample_from=sample_from)
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's representative. Running union-find within each batch of edges saves iterations."""

    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            endpoints = np.concatenate([batch["a"], batch["b"]])
            nodes = pd.Index(
                endpoints[
                    np.argsort(
                        np.concatenate([batch["a_priority"], batch["b_priority"]])
                    )
                ]
            ).unique()
            a = nodes.get_indexer(batch["a"])
            b = nodes.get_indexer(batch["b"])
            parent = np.arange(len(nodes))
            while (parent[a] != parent[b]).any():
                np.minimum.at(
                    parent,
                    np.maximum(parent[a], parent[b]),
                    np.minimum(parent[a], parent[b]),
                )
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            yield pd.DataFrame({"node": nodes, "leader": nodes[parent]})

    prioritised_edges = edges.withColumns(
        {
            f"{endpoint}_priority": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("a", "b")
        }
    )
    return (
        prioritised_edges.mapInPandas(union_find, edges.toDF("node", "leader").schema)
        .groupBy("node")
        .agg(F.min_by("leader", F.xxhash64(F.lit(seed), "leader")).alias("leader"))
    )
