"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from spate.session import shipped
from spate.workspace import materialize

# Maximum number of edges a task holds in memory at once (a few tens of megabytes).
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for a two-column edge list. Each component is labelled by one of its nodes.

    Each iteration hashes the nodes with a new seed. Tasks compute local components over their own edges, and each node
    is merged into the lowest-hash node that any task found it connected to. This removes a constant fraction of the
    nodes for any graph shape, so even a long chain needs only O(log n) iterations. High-degree nodes are handled by
    local contraction and skew-split joins. Nodes with only self-loops are excluded.
    """
    edges = materialize(_normalise_edges(edges.toDF("a", "b")), "edges")
    merges = []
    while not merges or not edges.isEmpty():
        merges.append(
            materialize(
                _find_merge_targets(edges, len(merges), edges_per_task), "merges"
            )
        )
        edges = materialize(
            _normalise_edges(
                _relabel(_relabel(edges, "a", merges[-1]), "b", merges[-1])
            ),
            "edges",
        )

    labels = merges.pop()
    for merge in reversed(merges):
        labels = materialize(_relabel(merge, "component", labels), "components")
    return labels


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add the component of each row's node. An isolated node is its own component."""
    return _relabel(df.withColumn(output_col, col(node_col)), output_col, components)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_label", column))
        .select(*df.columns)
    )


def _find_merge_targets(edges: DataFrame, seed: int, edges_per_task: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(node_col, lit(seed))

    @shipped
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            _find_local_components, _chunk_batches(batches, max(edges_per_task, 1))
        )

    hashed_edges = edges.withColumns(
        {"a_draw": hash_node("a"), "b_draw": hash_node("b")}
    )
    candidates = hashed_edges.mapInArrow(
        contract_partition, edges.toDF("node", "offer").schema
    )
    return candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("component")
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = None
    for table in map(pa.table, batches):
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) > chunk_size:
            yield buffer[:chunk_size]
            buffer = buffer[chunk_size:]
    if buffer:
        yield buffer


def _find_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-hash node in its component, using vectorised union-find with path compression."""
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[endpoints.indices] = np.concatenate([edges["a_draw"], edges["b_draw"]])
    hash_order = hashes.argsort()
    a, b = np.split(hash_order.argsort()[endpoints.indices], 2)
    root = np.arange(len(hashes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    nodes = endpoints.dictionary.take(hash_order)
    return pa.record_batch({"node": nodes, "offer": nodes.take(root)})
