"""Exact nearest-neighbour search with vector-approximation files (Weber, Schek and Blott, VLDB 1998).

The approximation file quantises each vector to a grid cell using a few bits per dimension. Scanning it gives lower
and upper bounds on each distance, which prunes nearly all vectors. The remaining candidates' exact vectors are then
read in lower-bound order until none can improve on the kth result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    forall,
    lit,
    nvl,
    pmod,
    sequence,
    struct,
    xxhash64,
    zip_with,
)

from spate.operators.frames import stack
from spate.operators.ranking import top_per_key
from spate.operators.skew import skew_join, repartition_across_cores
from spate.session import shipped
from spate.workspace import materialize

# Relative tolerance used to widen the bounds, well above any floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9
# Number of queries whose bounds against one block a task holds in memory at a time.
_QUERY_BATCH_SIZE = 256

_BLOCK_SCHEMA = "shard long, heads array<long>, bits long, low array<double>, step array<double>, cells binary"


class DistanceMetric(NamedTuple):
    """A distance defined by its per-dimension ``term`` and its ``bounds`` for queries, cell centres and half-widths."""

    term: Callable[[Column, Column], Column]
    bounds: Callable[
        [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
    ]


def _inner_product_bounds(
    queries: np.ndarray, centres: np.ndarray, half: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    centre_dist = -queries @ centres.T
    max_error = (
        np.abs(queries) @ (half + _ROUNDING_TOLERANCE * np.abs(centres).max(axis=0))
    )[:, None]
    return centre_dist - max_error, centre_dist + max_error


def _euclidean_bounds(
    queries: np.ndarray, centres: np.ndarray, half: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sq_norms = (queries**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)
    sq_dist = sq_norms - 2 * queries @ centres.T
    error = _ROUNDING_TOLERANCE * sq_norms
    radius = np.linalg.norm(half)
    min_dist = np.sqrt(np.maximum(sq_dist - error, 0)) - radius
    return np.maximum(min_dist, 0) ** 2, (np.sqrt(sq_dist + error) + radius) ** 2


NEGATIVE_INNER_PRODUCT = DistanceMetric(lambda a, b: -a * b, _inner_product_bounds)
SQUARED_EUCLIDEAN = DistanceMetric(lambda a, b: (a - b) * (a - b), _euclidean_bounds)


@dataclass(frozen=True)
class VectorIndex:
    """Materialized index tables. Identical vectors are deduplicated and keyed by their smallest id, the ``head``."""

    cells: DataFrame
    vectors: DataFrame
    members: DataFrame
    shards: int


def build_index(
    df: DataFrame, bits: int = 6, block_rows: int = 8192, blocks_per_shard: int = 32
) -> VectorIndex:
    """Index ``vec_id`` and ``vector`` rows using 1 to 8 ``bits`` per dimension and a separate grid for each block.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate rows count once.
    """
    if not 1 <= bits <= 8:
        raise ValueError("A cell number takes 1 to 8 bits.")
    valid_df = _filter_valid_vectors(df, "vec_id")
    vectors = materialize(
        valid_df.groupBy("vector").agg(F.min("vec_id").alias("head")), "exact-vectors"
    )
    members = materialize(
        skew_join(valid_df, vectors, "vector").select("head", "vec_id").distinct(),
        "vector-members",
    )
    n_blocks = max(math.ceil(vectors.count() / block_rows), 1)
    n_shards = math.ceil(n_blocks / blocks_per_shard)

    @shipped
    def quantise_block(block: pa.Table) -> pa.Table:
        matrix = _to_matrix(block["vector"])
        low = matrix.min(axis=0)
        step = (matrix.max(axis=0) - low) / (1 << bits)
        cells = np.minimum(
            (matrix - low) / np.where(step > 0, step, 1), (1 << bits) - 1
        ).astype(np.uint8)
        packed = np.packbits(
            np.unpackbits(cells[..., None], axis=-1, count=bits, bitorder="little")
        )
        row = {
            "shard": block["block"][0].as_py() % n_shards,
            "heads": block["head"].to_pylist(),
            "bits": bits,
        }
        return pa.Table.from_pylist(
            [{**row, "low": low, "step": step, "cells": packed.tobytes()}]
        )

    by_block = vectors.withColumn("block", pmod(xxhash64("head"), n_blocks)).groupBy(
        "block"
    )
    cells = by_block.applyInArrow(quantise_block, _BLOCK_SCHEMA)
    return VectorIndex(materialize(cells, "vector-cells"), vectors, members, n_shards)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    metric: DistanceMetric = NEGATIVE_INNER_PRODUCT,
    exclude_own_id: bool = True,
    queries_per_task: int = 4096,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``distance`` for the ``k`` rows nearest each query ``vector``.

    Ties go to the smaller id, and a query gets fewer than ``k`` results only if too few rows exist. Invalid queries
    are dropped as in `build_index`; a duplicate query id keeps its smallest vector. Shorter vectors are zero-padded.
    Distances are doubles, which are exact for integer components while they stay below 2**53.
    """
    by_id = _filter_valid_vectors(queries, "query_id").groupBy("query_id")
    queries = materialize(by_id.agg(F.min("vector").alias("query")), "queries")
    fetch_k = k + exclude_own_id
    candidates = _scan_cells(index, queries, fetch_k, metric, queries_per_task)
    nearest = _refine_candidates(index, queries, candidates, fetch_k, metric)
    first_members = top_per_key(index.members, ["head"], ["vec_id"], fetch_k, "copy")
    neighbours = skew_join(nearest, first_members, "head")
    if exclude_own_id:
        neighbours = neighbours.filter(col("vec_id") != col("query_id"))
    ranked = top_per_key(neighbours, ["query_id"], ["distance", "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "distance")


def _filter_valid_vectors(df: DataFrame, id_col: str) -> DataFrame:
    df = df.select(col(id_col).cast("long"), col("vector").cast("array<double>"))
    return df.filter(
        col(id_col).isNotNull() & forall("vector", lambda x: F.abs(x) < math.inf)
    )


def _scan_cells(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    metric: DistanceMetric,
    queries_per_task: int,
) -> DataFrame:
    """Return the candidate heads whose ``lower`` bound does not exceed the query's kth smallest upper bound.

    Each task processes one shard and one query batch. The cells are replicated for every batch, so only as many
    batches are created as are needed to satisfy ``queries_per_task`` and use all cores.
    """
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    bounds_fn = metric.bounds
    n_batches = math.ceil(
        max(queries.count() / queries_per_task, parallelism / index.shards)
    )

    @shipped
    def scan_tile(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(record_batches)
        blocks = tile.filter(tile["cells"].is_valid()).to_pylist()
        batch = tile.filter(tile["cells"].is_null())
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            yield from _scan_blocks(
                blocks, batch.slice(start, _QUERY_BATCH_SIZE), k, bounds_fn
            )

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(count - 1)))

    replicated = queries.withColumns(
        {
            "batch": pmod(xxhash64("query_id"), n_batches),
            "shard": explode_range(index.shards),
        }
    )
    combined = stack(
        [index.cells.withColumn("batch", explode_range(n_batches)), replicated]
    )
    tiles = repartition_across_cores(combined, "shard", "batch").groupBy(
        "shard", "batch"
    )
    bounds = materialize(
        tiles.applyInArrow(
            scan_tile, "query_id long, head long, lower double, upper double"
        ),
        "bounds",
    )
    return _prune_candidates(
        bounds,
        top_per_key(bounds, ["query_id"], ["upper", "head"], k, "place"),
        "upper",
        k,
    )


def _scan_blocks(
    blocks: list[dict], queries: pa.Table, k: int, bounds_fn: Callable
) -> Iterator[pa.RecordBatch]:
    """Yield each block's candidates, pruned by the running kth upper bound.

    Results are streamed rather than buffered because ties can make every row a candidate.
    """
    query_ids = queries["query_id"].to_numpy()
    query_matrix = _to_matrix(queries["query"])
    top_k_upper = np.full((len(query_ids), k), np.inf)
    for block in blocks:
        width = max(query_matrix.shape[1], len(block["step"]))
        half = _pad_matrix(np.array([block["step"]]) / 2, width)[0]
        lower, upper = bounds_fn(
            _pad_matrix(query_matrix, width),
            _pad_matrix(_decode_cell_centres(block), width),
            half,
        )
        top_k_upper = np.partition(np.hstack([top_k_upper, upper]), k - 1, axis=1)[
            :, :k
        ]
        query, row = np.nonzero(lower <= top_k_upper[:, -1:])
        columns = (
            query_ids[query],
            np.array(block["heads"])[row],
            lower[query, row],
            upper[query, row],
        )
        yield pa.record_batch(
            list(columns), names=["query_id", "head", "lower", "upper"]
        )


def _refine_candidates(
    index: VectorIndex,
    queries: DataFrame,
    pending: DataFrame,
    k: int,
    metric: DistanceMetric,
) -> DataFrame:
    """Find each query's ``k`` nearest heads by exact distance. Each pass covers all queries and grows the batch 8x."""
    terms = zip_with(
        "query", "vector", lambda a, b: metric.term(nvl(a, lit(0.0)), nvl(b, lit(0.0)))
    )
    distance = aggregate(terms, lit(0.0), lambda acc, term: acc + term).alias(
        "distance"
    )
    nearest, batch_size = None, 4 * k
    pending = materialize(pending, "pending")
    while nearest is None or not pending.isEmpty():
        batch = top_per_key(
            pending, ["query_id"], ["lower", "head"], batch_size, "turn"
        ).select("query_id", "head")
        scored = skew_join(
            batch.join(queries, "query_id"), index.vectors, "head"
        ).select("query_id", "head", distance)
        scored = (
            scored if nearest is None else scored.unionByName(nearest.drop("place"))
        )
        nearest = materialize(
            top_per_key(scored, ["query_id"], ["distance", "head"], k, "place"),
            "nearest",
        )
        remaining = _prune_candidates(pending, nearest, "distance", k).join(
            batch, ["query_id", "head"], "anti"
        )
        pending = materialize(remaining, "pending")
        batch_size = 8 * batch_size
    return nearest


def _prune_candidates(
    candidates: DataFrame, top_k: DataFrame, distance_col: str, k: int
) -> DataFrame:
    """Keep the candidates that could rank in a query's top ``k``, or all of them if it has fewer than ``k`` results."""

    def sort_key(col_name: str) -> Column:
        return struct(col(col_name).alias("distance"), "head")

    kth = top_k.filter(col("place") == k).select(
        "query_id", sort_key(distance_col).alias("kth")
    )
    within_bound = col("kth").isNull() | (sort_key("lower") <= col("kth"))
    return (
        skew_join(candidates, kth, "query_id", "left")
        .filter(within_bound)
        .select("query_id", "head", "lower")
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _pad_matrix(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def _decode_cell_centres(block: dict) -> np.ndarray:
    shape = len(block["heads"]), len(block["step"]), block["bits"]
    bits = np.unpackbits(
        np.frombuffer(block["cells"], np.uint8), count=math.prod(shape)
    ).reshape(shape)
    return (
        block["low"]
        + (np.packbits(bits, axis=-1, bitorder="little")[..., 0] + 0.5) * block["step"]
    )
