"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import lookup_join
from touchline.settings import LOCAL_GRAPH_EDGES
from touchline.sources.scratch import release_materialized, materialize


def connected_components(pairs: DataFrame, one: str, other: str) -> DataFrame:
    """Return a materialized table mapping each non-isolated `node` to its `component`, labelled by its smallest node.

    While the graph is too large for one task, it is contracted by merging nodes into their neighbours. Each step removes
    a constant fraction of the nodes in expectation, so the number of steps is logarithmic even for long chains.
    """
    edges = _distinct_edges(pairs, one, other)
    merge_maps = []
    while edges.count() > LOCAL_GRAPH_EDGES.get(pairs.sparkSession):
        merge_maps.append(
            materialize(_merge_into_neighbours(edges, step=len(merge_maps)))
        )
        previous_df = edges
        edges = _distinct_edges(contract_edges(edges, merge_maps[-1]), "a", "b")
        release_materialized(previous_df)

    node_type = edges.schema["a"].dataType.simpleString()
    components = materialize(
        edges.groupBy().applyInArrow(
            _compute_local_components, f"node {node_type}, component {node_type}"
        )
    )
    release_materialized(edges)
    if not merge_maps:
        return components
    for merge_map in reversed(merge_maps):
        previous_df = components
        components = materialize(expand_components(components, merge_map))
        release_materialized(previous_df, merge_map)
    labels = components.groupBy("component").agg(F.min("node").alias("name"))
    relabelled = materialize(
        lookup_join(components, labels, ["component"]).select(
            "node", F.col("name").alias("component")
        )
    )
    release_materialized(components)
    return relabelled


def contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Replace the edge endpoints `a` and `b` using the `node` to `merged_into` mapping in `merge_map`."""
    for endpoint in "ab":
        edges = (
            lookup_join(edges, merge_map, {endpoint: "node"})
            .drop(endpoint)
            .withColumnRenamed("merged_into", endpoint)
        )
    return edges


def expand_components(components: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Propagate the components of a contracted graph back to the nodes it had before the contraction."""
    joined = lookup_join(merge_map, components, {"merged_into": "node"})
    return joined.select(
        "node", F.coalesce("component", "merged_into").alias("component")
    )


def _distinct_edges(pairs: DataFrame, one: str, other: str) -> DataFrame:
    edges = pairs.select(
        F.least(one, other).alias("a"), F.greatest(one, other).alias("b")
    )
    return materialize(edges.filter(F.col("a") != F.col("b")).distinct())


def _merge_into_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to whichever of itself and its neighbours has the smallest hash, salted with `step`."""
    min_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(F.lit(step), endpoint).alias("lot"),
                F.col(endpoint).alias("name"),
            )
            for endpoint in "ab"
        )
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("drawn")
    )
    return candidates.groupBy("node").agg(F.min("drawn")["name"].alias("merged_into"))


def _compute_local_components(edges: pa.Table) -> pa.Table:
    """Run union-find on a graph known to fit in one task. Nodes are sorted, so each root is its component's minimum."""
    nodes = pc.unique(pa.chunked_array(edges["a"].chunks + edges["b"].chunks)).sort()
    a, b = (pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in "ab")
    root = np.arange(len(nodes), dtype=a.dtype)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return pa.table({"node": nodes, "component": nodes.take(root)})
