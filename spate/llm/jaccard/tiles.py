"""Compute exact similarities between each region's probes and targets, in tiles of bounded size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from spate.operators.skew import skew_join, repartition_across_cores
from spate.session import shipped

# Fixed per-set overhead, measured in shingles, which bounds the row count of tiles with very small sets.
_SET_OVERHEAD = 100


def loads(members: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``probe_load`` and ``target_load``, measured in shingles, grouped by region and ``group_cols``."""
    weight = col("size") + _SET_OVERHEAD
    return members.groupBy("region", *group_cols).agg(
        F.sum(when(col("is_probe"), weight).otherwise(0)).alias("probe_load"),
        F.sum(when(~col("is_probe"), weight).otherwise(0)).alias("target_load"),
    )


def find_region_links(
    members: DataFrame, sets: DataFrame, threshold: float, capacity: int, spanning: bool
) -> DataFrame:
    """Return ``probe``, ``target`` and ``similarity`` for the pairs that meet the threshold.

    Each side of a tile holds about ``capacity`` shingles. If ``spanning`` is set, links between sets that are already
    connected within the tile are skipped.
    """

    @shipped
    def find_links(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, threshold, spanning)

    tiles = _group_into_tiles(members, sets.select("id", "shingles"), capacity)
    return tiles.applyInArrow(find_links, "probe long, target long, similarity double")


def count_region_links(
    members: DataFrame, sets: DataFrame, threshold: float, capacity: int
) -> DataFrame:
    """Return ``id`` and ``n_links`` per probe and tile, where ``n_links`` sums ``n_rows`` over other matching sets."""

    @shipped
    def count_tile_links(tile: pa.Table) -> pa.Table:
        ids, n_rows, is_probe = (
            tile[name].to_numpy() for name in ("id", "n_rows", "is_probe")
        )
        probes = np.flatnonzero(is_probe)
        targets = np.flatnonzero(~is_probe)
        counts = [
            n_rows[targets][
                (similarity >= threshold) & (ids[targets] != ids[probe])
            ].sum()
            for probe, similarity in zip(
                probes,
                _compute_similarities(
                    tile["shingles"].combine_chunks(), probes, targets
                ),
            )
        ]
        return pa.table({"id": ids[probes], "n_links": np.array(counts, np.int64)})

    tiles = _group_into_tiles(
        members, sets.select("id", "shingles", "n_rows"), capacity
    )
    return tiles.applyInArrow(count_tile_links, "id long, n_links long")


def _group_into_tiles(
    members: DataFrame, sets: DataFrame, capacity: int
) -> GroupedData:
    with_loads = skew_join(
        members, loads(members).filter(least("probe_load", "target_load") > 0), "region"
    )
    for side, is_on_side in (("probe", col("is_probe")), ("target", ~col("is_probe"))):
        n_buckets = ceil(col(f"{side}_load") / capacity)
        bucket_ids = when(is_on_side, array(pmod(xxhash64("id"), n_buckets))).otherwise(
            sequence(lit(0), n_buckets - 1)
        )
        with_loads = with_loads.withColumn(f"{side}_strips", bucket_ids)
    tiled = with_loads.join(sets, "id")
    tiled = tiled.withColumn("row", explode("probe_strips")).withColumn(
        "column", explode("target_strips")
    )
    tile_key = ["region", "row", "column"]
    return repartition_across_cores(
        tiled.select(*tile_key, "is_probe", *sets.columns), *tile_key
    ).groupBy(*tile_key)


def _find_tile_links(tile: pa.Table, threshold: float, spanning: bool) -> pa.Table:
    ids = tile["id"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(~is_probe)
    components = ids.copy()
    links = [(ids[:0], ids[:0], np.empty(0))]
    for probe, similarity in zip(
        probes,
        _compute_similarities(tile["shingles"].combine_chunks(), probes, targets),
    ):
        matches = np.flatnonzero(
            (similarity >= threshold) & (components[targets] != components[probe])
        )
        if spanning and len(matches):
            matched_components, first_indices = np.unique(
                components[targets[matches]], return_index=True
            )
            components[np.isin(components, matched_components)] = components[probe]
            matches = matches[first_indices]
        links.append(
            (
                np.full(len(matches), ids[probe]),
                ids[targets[matches]],
                similarity[matches],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*links))), names=["probe", "target", "similarity"]
    )


def _compute_similarities(
    sets: pa.ListArray, probes: np.ndarray, targets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each probe's Jaccard similarities to all targets.

    Sets in a region overlap heavily, so each is delta-encoded against the shingles found in a majority of the tile's
    sets. This preserves the size of every symmetric difference and keeps the inverted index's posting lists short.
    """
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    _, tokens, counts = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    majority_tokens = np.flatnonzero(2 * counts > len(sizes))
    deltas = [
        np.setxor1d(set_tokens, majority_tokens, assume_unique=True)
        for set_tokens in np.split(tokens, np.cumsum(sizes)[:-1])
    ]
    target_lengths = np.array([len(deltas[target]) for target in targets], np.int64)
    target_tokens = np.concatenate(
        [tokens[:0], *(deltas[target] for target in targets)]
    )
    postings = np.repeat(np.arange(len(targets)), target_lengths)[
        target_tokens.argsort()
    ]
    posting_lengths = np.bincount(target_tokens, minlength=len(counts))
    posting_ends = np.cumsum(posting_lengths)
    for probe in probes:
        delta = deltas[probe]
        offsets = np.repeat(
            posting_ends[delta] - np.cumsum(posting_lengths[delta]),
            posting_lengths[delta],
        ) + np.arange(posting_lengths[delta].sum())
        sym_diff_sizes = (
            len(delta)
            + target_lengths
            - 2 * np.bincount(postings[offsets], minlength=len(targets))
        )
        total_sizes = sizes[probe] + sizes[targets]
        yield (total_sizes - sym_diff_sizes) / (total_sizes + sym_diff_sizes)
