"""Distributed connected components for graphs of any size and topology."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolemill.operators.skew import join_dimension
from rolemill.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's component `label`, given edges between `node` and `other`.

    The label is one of the component's nodes. Nodes with only self-loops are omitted.

    Uses randomised contraction (Bögeholz et al., 2020): each node is mapped to the lowest-hash node
    among itself and its neighbours, which removes a constant fraction of the nodes on average for
    any topology. This repeats until no edges remain, so a chain of any length takes a logarithmic
    number of iterations, and no task ever holds a whole component.
    """
    mappings = []
    for iteration in count():
        canonical_df = edges.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        edges = materialize(canonical_df.filter("node != other").distinct())
        if edges.isEmpty():
            break
        mappings.append(_min_hash_neighbours(edges, iteration))
        edges = _contract_edges(edges, mappings[-1])

    labels_df = (mappings.pop() if mappings else edges).toDF("node", "label")
    for mapping_df in reversed(mappings):
        target_labels_df = labels_df.withColumnRenamed("node", "target")
        joined_df = join_dimension(
            mapping_df, target_labels_df, "target", salt_by="node"
        )
        labels_df = materialize(
            joined_df.selectExpr("node", "coalesce(label, target) AS label")
        )
    return labels_df


def _min_hash_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to a `target`: itself or a neighbour, whichever hashes lowest this iteration."""
    hashed_endpoints = (
        F.expr(f"(xxhash64({iteration}, {endpoint}) AS hash, {endpoint} AS id)")
        for endpoint in edges.columns
    )
    min_endpoint = F.least(*hashed_endpoints)
    return materialize(
        edges.select(
            F.explode(F.array("node", "other")).alias("node"),
            min_endpoint.alias("lower"),
        )
        .groupBy("node")
        .agg(F.expr("min(lower).id AS target"))
    )


def _contract_edges(edges: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their targets from `mapping_df`."""
    src_mapped_df = join_dimension(
        edges, mapping_df, "node", salt_by="other"
    ).selectExpr("other AS node", "target AS other", "node AS origin")
    dst_nodes_df = edges.selectExpr("other AS node")
    contracted_df = join_dimension(
        src_mapped_df, mapping_df, "node", salt_by="origin", sample_from=dst_nodes_df
    )
    return contracted_df.selectExpr("target AS node", "other")
