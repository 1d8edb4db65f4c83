"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.operators.joins import lookup_join
from ledgerhound.session import materialize, materialize_as_table


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``leader`` (representative node) of its component, ignoring self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into
    the lowest-hash node reachable within a batch of edges, so all its neighbours are considered.
    On average the graph shrinks by at least a constant factor regardless of its shape, so a chain of n nodes
    takes O(log n) progressively cheaper iterations. A high-degree node's edges are never shuffled to one task.
    """
    leader_mappings: list[DataFrame] = []
    edges = _distinct_edges(input_edges)
    while True:
        leaders = materialize(_find_min_neighbours(edges, salt=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = _distinct_edges(
            _relabel_edges(_relabel_edges(edges, leaders, "node"), leaders, "neighbour")
        )
        if edges.isEmpty():
            break
    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        resolved = with_component_leader(
            leaders.toDF("member", "node"), components, "node"
        )
        components = materialize(
            resolved.select(F.col("member").alias("node"), "leader")
        )
    return components


def _distinct_edges(input_edges: DataFrame) -> DataFrame:
    min_node = F.least("node", "neighbour")
    max_node = F.greatest("node", "neighbour")
    edges = input_edges.filter(min_node != max_node).select(
        min_node.alias("node"), max_node.alias("neighbour")
    )
    return materialize_as_table(edges.distinct())


def _find_min_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    def find_batch_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays(batch.columns)
            codes = endpoints.field("name").dictionary_encode().indices.to_numpy()
            first_indices = np.unique(codes, return_index=True)[1]
            # Index nodes in hash order, so the lowest index in a component has the lowest hash.
            hash_order = np.argsort(endpoints.field("hash").to_numpy()[first_indices])
            nodes = endpoints.take(first_indices[hash_order])
            edge_index = np.argsort(hash_order)[codes].reshape(2, -1)
            parents = np.arange(len(nodes))
            while (edge_index[0] != edge_index[1]).any():
                np.minimum.at(parents, edge_index.max(axis=0), edge_index.min(axis=0))
                while (parents != parents[parents]).any():
                    parents = parents[parents]
                edge_index = parents[edge_index]
            yield pa.record_batch(
                {"node": nodes.field("name"), "lowest": nodes.take(parents)}
            )

    node_type = edges.schema["node"].dataType.simpleString()
    hashed_node_type = f"struct<hash: long, name: {node_type}>"

    def hash_node(name: str) -> Column:
        return (
            F.struct(F.xxhash64(F.lit(salt), name), name)
            .cast(hashed_node_type)
            .alias(name)
        )

    return (
        edges.select(hash_node("node"), hash_node("neighbour"))
        .mapInArrow(find_batch_leaders, f"node {node_type}, lowest {hashed_node_type}")
        .groupBy("node")
        .agg(F.min("lowest")["name"].alias("leader"))
    )


def with_component_leader(
    df: DataFrame, leaders: DataFrame, node_col: str
) -> DataFrame:
    """Add the ``leader`` of the node in ``node_col``, defaulting to the node itself."""
    return lookup_join(df, leaders.toDF(node_col, "leader"), [node_col]).withColumn(
        "leader", F.coalesce("leader", node_col)
    )


def _relabel_edges(edges: DataFrame, leaders: DataFrame, node_col: str) -> DataFrame:
    return (
        with_component_leader(edges, leaders, node_col)
        .drop(node_col)
        .withColumnRenamed("leader", node_col)
    )
