"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from jobmart.operators.intermediate import materialize
from jobmart.operators.joins import join_dimension
from jobmart.session import distribute_package

# Arrow batches hold 10,000 rows by default, so a task contracts at most 400,000 edges at a time.
_BATCHES_PER_CHUNK = 40
# An iteration over many small partitions contracts very few edges, so small graphs use few partitions.
_EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a ``component`` id, which is one of the component's nodes.

    Each iteration contracts edges within bounded-size chunks, so a high-degree node yields one row per chunk. A node
    that appears in several chunks links their roots, and those links form the smaller graph for the next iteration.
    Iteration continues until no links remain, regardless of the graph's diameter.
    """
    distribute_package(edges.sparkSession)
    label_history = []
    edges = materialize(edges.select("a", "b"))
    while (n_edges := edges.count()) or not label_history:
        roots = _find_chunk_roots(edges, tasks=1 + n_edges // _EDGES_PER_TASK)
        roots = materialize(
            roots.withColumn(
                "component", F.min("root").over(Window.partitionBy("node"))
            )
        )
        label_history.append(
            roots.where("root = component").select("node", "component").distinct()
        )
        edges = roots.where("root != component").select(
            col("component").alias("a"), col("root").alias("b")
        )

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        component_mapping = labels.select(
            col("node").alias("component"), col("component").alias("merged")
        )
        relabelled = join_dimension(
            previous_labels, component_mapping, "component", spread_by="node"
        )
        labels = materialize(
            relabelled.select(
                "node", coalesce("merged", "component").alias("component")
            )
        )
    return labels


def union_find(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node connected to each node from 0 to ``n_nodes - 1``. ``edges`` has one edge per row."""
    # Attach each edge's larger endpoint to the smaller, compress paths, and repeat for edges between trees.
    root = np.arange(n_nodes)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(root, np.maximum(*edges.T), np.minimum(*edges.T))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    return root


def _find_chunk_roots(edges: DataFrame, tasks: int) -> DataFrame:
    """Return each node with the ``root`` of its chunk-local component, once per chunk that contains the node."""

    def find_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            endpoints, nodes = pd.factorize(pd.concat(chunk).to_numpy().ravel())
            # Choose roots in hash order so that a chain of ascending ids contracts as fast as any other.
            hash_order = np.argsort(pd.util.hash_array(nodes), kind="stable")
            endpoints = np.argsort(hash_order)[endpoints].reshape(-1, 2)
            nodes = nodes[hash_order]
            yield pd.DataFrame(
                {"a": nodes, "b": nodes[union_find(len(nodes), endpoints)]}
            )

    # Sort for determinism: a retried task must produce the same chunks, and so the same roots, as the original.
    sorted_edges = edges.distinct().coalesce(tasks).sortWithinPartitions("a", "b")
    return sorted_edges.mapInPandas(find_roots, sorted_edges.schema).toDF(
        "node", "root"
    )
