"""Geospatial expressions using 3D Cartesian coordinates on a spherical Earth.

Chord distance increases monotonically with great-circle distance, so a 3D search needs no special handling for the
poles or the antimeridian. Points, bounding box corners and grid cells are structs with x, y and z fields.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    floor,
    greatest,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def build_axis_struct(component_fn: Callable[[str], Column]) -> Column:
    """Build a struct with one field per axis."""
    return struct(*[component_fn(axis).alias(axis) for axis in AXES])


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude in degrees to Earth-centred Cartesian coordinates in kilometres."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }
    return build_axis_struct(lambda axis: unit_vector[axis] * EARTH_RADIUS_KM)


def arc_to_chord(arc_km: float) -> float:
    """Convert a great-circle distance to a chord (straight-line) distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def chord_to_arc(chord_km: Column) -> Column:
    """Convert a chord (straight-line) distance to a great-circle distance."""
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * asin(
        when(chord_km > diameter, 1.0).otherwise(chord_km / diameter)
    )


def _euclidean_norm(component_fn: Callable[[str], Column]) -> Column:
    x, y, z = (component_fn(axis) for axis in AXES)
    return sqrt(x * x + y * y + z * z)


def chord_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two points."""
    return _euclidean_norm(lambda axis: a[axis] - b[axis])


def min_distance_to_box(point: Column, box_min: Column, box_max: Column) -> Column:
    """Return the minimum distance from a point to a bounding box, or 0 if the point is inside it."""
    return _euclidean_norm(
        lambda axis: greatest(
            box_min[axis] - point[axis], point[axis] - box_max[axis], lit(0.0)
        )
    )


def max_distance_to_box(point: Column, box_min: Column, box_max: Column) -> Column:
    """Return the distance from a point to the farthest corner of a bounding box."""
    return _euclidean_norm(
        lambda axis: greatest(point[axis] - box_min[axis], box_max[axis] - point[axis])
    )


def to_grid_cell(point: Column, cell_size_km: float) -> Column:
    """Return the cell of a regular 3D grid that contains the point."""
    return build_axis_struct(lambda axis: floor(point[axis] / cell_size_km))
