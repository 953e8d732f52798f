"""Exact spatial searches by great-circle distance.

Points with identical coordinates are deduplicated first, then indexed in a 3D grid. Each query point (probe) is
checked against the cells that overlap its search sphere, at most eight. Sparse cells are compared point by point.
Dense cells are never expanded into pairs: they are resolved from their bounding box and one sample point where
possible, and are otherwise subdivided recursively.
"""

import itertools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    rint,
    sequence,
    struct,
    when,
)

from spate.functions import geo
from spate.operators.components import connected_components, with_component
from spate.operators.frames import stack
from spate.operators.skew import skew_join, repartition_across_cores
from spate.workspace import materialize

MAX_POINTS_PER_CELL = 1024

# Distances within a micrometre of each other differ only by rounding error and are treated as equal.
_TOLERANCE_KM = 1e-9
_SPLITS_PER_AXIS = 4


def nearest_within(
    locations: DataFrame,
    sites: DataFrame,
    site_id: str,
    radius_km: float,
    max_points_per_cell: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Add the nearest site within the radius, its ``distance_km`` and the ``sites_in_range`` count to each location.

    Both DataFrames need ``latitude`` and ``longitude``. Ties are broken by the smaller id. Sites without coordinates
    are ignored; a location without coordinates, or with no site in range, gets nulls and a count of 0.
    """

    def filter_unresolved(candidates: DataFrame, depth: int) -> DataFrame:
        best_distance = (
            F.min("distance").over(Window.partitionBy("probe")) + _TOLERANCE_KM
        )
        return candidates.withColumn("best", best_distance).filter(
            ~col("inside") | (col("gap") <= col("best"))
        )

    points = (
        _with_cartesian_point(sites)
        .groupBy("point")
        .agg(F.min(site_id).alias("label"), count("*").alias("weight"))
    )
    probes = (
        _with_cartesian_point(locations).select(col("point").alias("probe")).distinct()
    )
    matches = _radius_search(
        probes,
        materialize(points, "spots"),
        _chord_radius(radius_km),
        max_points_per_cell,
        filter_unresolved,
    )

    sort_key = struct(rint(col("distance") / _TOLERANCE_KM), "label", "distance")
    nearest_sites = matches.groupBy("probe").agg(
        F.min(sort_key).alias("nearest"), F.sum("weight").alias("weight")
    )
    return skew_join(
        locations.withColumn("probe", _position()), nearest_sites, "probe", "left"
    ).select(
        *locations.columns,
        col("nearest.label").alias(site_id),
        geo.chord_to_arc(col("nearest.distance")).alias("distance_km"),
        coalesce("weight", lit(0)).alias("sites_in_range"),
    )


def cluster_by_distance(
    sites: DataFrame, radius_km: float, max_points_per_cell: int = MAX_POINTS_PER_CELL
) -> DataFrame:
    """Add a ``cluster`` key by single-linkage clustering within the radius, dropping sites without coordinates.

    All sites in a cell whose diagonal equals the radius are connected, so the graph has one node per such cell and
    a bounded number of edges per node, regardless of site density.
    """
    chord_radius = _chord_radius(radius_km)

    def to_edges(matches: DataFrame) -> DataFrame:
        return matches.withColumn("node", col("probe.node")).filter(
            col("node") < col("label")
        )

    def filter_unresolved(candidates: DataFrame, depth: int) -> DataFrame:
        if depth == 0:
            return candidates
        # After the first subdivision each cell lies within one node, so one pair in range resolves a pair of nodes.
        known_edges = (
            to_edges(candidates)
            .filter(col("distance") <= chord_radius)
            .select("node", "label")
            .distinct()
        )
        return skew_join(to_edges(candidates), known_edges, ["node", "label"], "anti")

    point = col("point")
    labelled_sites = _with_cartesian_point(sites).withColumn(
        "label",
        geo.to_grid_cell(point, _cluster_cell_size(chord_radius)).cast("string"),
    )
    points = materialize(
        labelled_sites.select(point, "label", lit(1).alias("weight")).distinct(),
        "spots",
    )
    probes = points.select(point.withField("node", col("label")).alias("probe"))
    matches = _radius_search(
        probes, points, chord_radius, max_points_per_cell, filter_unresolved
    )
    components = connected_components(to_edges(matches).select("node", "label"))
    return with_component(labelled_sites, "label", components, "cluster").select(
        *sites.columns, "cluster"
    )


def _position() -> Column:
    return geo.to_cartesian(col("latitude"), col("longitude"))


def _with_cartesian_point(df: DataFrame) -> DataFrame:
    return df.dropna(subset=["latitude", "longitude"]).withColumn("point", _position())


def _chord_radius(radius_km: float) -> float:
    if radius_km < 0:
        raise ValueError(f"The radius must not be negative, but is {radius_km}.")
    return geo.arc_to_chord(radius_km) + _TOLERANCE_KM


def _cluster_cell_size(chord_radius: float) -> float:
    return chord_radius / math.sqrt(3)


def _radius_search(
    probes: DataFrame,
    points: DataFrame,
    chord_radius: float,
    max_points_per_cell: int,
    filter_unresolved: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Return matches (probe, label, distance, weight) whose weights sum to the total weight within each probe's radius.

    At each depth, ``filter_unresolved`` receives the candidate (probe, cell) pairs from dense cells and returns those
    that need refining. A candidate has the ``label`` and ``distance`` of the cell's sample point, the minimum distance
    to its bounding box (``gap``), and whether that box is entirely within the radius (``inside``).
    """
    cell_size = _SPLITS_PER_AXIS * _cluster_cell_size(chord_radius)
    points = points.withColumn("cube", geo.to_grid_cell(col("point"), cell_size))
    candidates = _find_overlapping_cells(probes, chord_radius, cell_size).withColumn(
        "counted", lit(False)
    )
    is_dense = col("spots") > max_points_per_cell
    if points.groupBy("cube").agg(count("*").alias("spots")).filter(is_dense).isEmpty():
        return _match_points_in_radius(candidates, points, chord_radius)

    dense_cells = materialize(
        _compute_cell_stats(points, "cube").filter(is_dense), "cubes"
    )
    matches = [
        _match_points_in_radius(
            candidates, points.join(dense_cells, "cube", "anti"), chord_radius
        )
    ]
    candidates = candidates.join(dense_cells, "cube")
    for depth in itertools.count():
        candidates = materialize(
            _compute_distance_bounds(candidates, chord_radius), "visits"
        )
        uncounted_weight = (
            when(col("inside") & ~col("counted"), col("weight"))
            .otherwise(0)
            .alias("weight")
        )
        matches.append(
            candidates.filter(col("distance") <= chord_radius).select(
                "probe", "label", "distance", uncounted_weight
            )
        )

        should_split = (is_dense & lit(cell_size > _TOLERANCE_KM)).alias("cut")
        unresolved = filter_unresolved(candidates, depth).select(
            "probe", "cube", col("inside").alias("counted"), should_split
        )
        unresolved = materialize(unresolved, "visits")
        matches.append(
            _match_points_in_radius(
                unresolved.filter(~col("cut")), points, chord_radius
            )
        )
        to_split = unresolved.filter("cut").withColumnRenamed("cube", "parent")
        if to_split.isEmpty():
            break

        cell_size /= _SPLITS_PER_AXIS
        points = skew_join(
            points.withColumn("parent", col("cube")),
            to_split.select("parent").distinct(),
            "parent",
            "semi",
        )
        points = materialize(
            points.withColumn("cube", geo.to_grid_cell(col("point"), cell_size)),
            "spots",
        )
        child_cells = materialize(
            _compute_cell_stats(points, "parent", "cube"), "cubes"
        )
        candidates = repartition_across_cores(to_split, "probe").join(
            child_cells, "parent"
        )
    return stack(matches)


def _find_overlapping_cells(
    probes: DataFrame, chord_radius: float, cell_size: float
) -> DataFrame:
    """Return the cells overlapping each probe's search sphere: at most two per axis, as cells are wider than it."""
    probe, cell = col("probe"), col("cube")
    for axis in geo.AXES:
        cell_indices = sequence(
            floor((probe[axis] - chord_radius) / cell_size),
            floor((probe[axis] + chord_radius) / cell_size),
        )
        probes = probes.withColumn(axis, explode(cell_indices))
    box_min, box_max = (
        geo.build_axis_struct(
            lambda axis, offset=offset: (cell[axis] + offset) * cell_size
        )
        for offset in (0, 1)
    )
    candidates = probes.select("probe", geo.build_axis_struct(col).alias("cube"))
    return candidates.filter(
        geo.min_distance_to_box(probe, box_min, box_max) <= chord_radius + _TOLERANCE_KM
    )


def _compute_cell_stats(points: DataFrame, *keys: str) -> DataFrame:
    point = col("point")
    return points.groupBy(*keys).agg(
        count("*").alias("spots"),
        F.sum("weight").alias("weight"),
        geo.build_axis_struct(lambda axis: F.min(point[axis])).alias("low"),
        geo.build_axis_struct(lambda axis: F.max(point[axis])).alias("high"),
        F.min(struct("label", "point")).alias("sample"),
    )


def _compute_distance_bounds(candidates: DataFrame, chord_radius: float) -> DataFrame:
    probe = col("probe")
    box_min = col("low")
    box_max = col("high")
    return candidates.select(
        "probe",
        "cube",
        "counted",
        "spots",
        "weight",
        "sample.label",
        geo.chord_distance(probe, col("sample.point")).alias("distance"),
        geo.min_distance_to_box(probe, box_min, box_max).alias("gap"),
        (geo.max_distance_to_box(probe, box_min, box_max) <= chord_radius).alias(
            "inside"
        ),
    ).filter(col("gap") <= chord_radius)


def _match_points_in_radius(
    candidates: DataFrame, points: DataFrame, chord_radius: float
) -> DataFrame:
    """Join probes to the points in their candidate cells and keep the pairs within the radius.

    The points are materialized, so Spark knows whether it can broadcast them, and otherwise splits skewed cells.
    """
    pairs = (
        repartition_across_cores(candidates, "probe")
        .join(points, "cube")
        .select(
            "probe",
            "label",
            geo.chord_distance(col("probe"), col("point")).alias("distance"),
            when(col("counted"), 0).otherwise(col("weight")).alias("weight"),
        )
    )
    return pairs.filter(col("distance") <= chord_radius)
