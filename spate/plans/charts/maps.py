"""Point layers for the station map, the heat map and the flood risk map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    try_divide,
)

from spate.operators.frames import as_scalar_subquery, stack
from spate.operators.percentiles import exact_percentiles
from spate.operators.proximity import cluster_by_distance
from spate.operators.ranking import get_latest_loads
from spate.operators.skew import skew_join

# Placeholder shown in a marker's label when the river or town is missing.
NOT_AVAILABLE = "N/A"

_COORDINATES = ("latitude", "longitude")


def _filter_with_coordinates(stations: DataFrame) -> DataFrame:
    return stations.filter(col("latitude").isNotNull() & col("longitude").isNotNull())


def map_centre(points: DataFrame) -> DataFrame:
    """Return one row with the arithmetic mean of each coordinate."""
    return points.agg(*[avg(name).alias(f"centre_{name}") for name in _COORDINATES])


def station_points(stations: DataFrame) -> DataFrame:
    """Return a marker for every station row with coordinates, each including the map centre."""
    markers = _filter_with_coordinates(stations).select(
        "station_id",
        "station_name",
        *_COORDINATES,
        coalesce("river_name", lit(NOT_AVAILABLE)).alias("river"),
        coalesce("town", lit(NOT_AVAILABLE)).alias("town"),
    )
    return markers.withColumn("centre", as_scalar_subquery(map_centre(markers))).select(
        *markers.columns, "centre.*"
    )


def marker_clusters(stations: DataFrame, radius_km: float = 2.0) -> DataFrame:
    """Cluster the latest station rows; return each station's cluster id (smallest member id), size and centre."""
    members = cluster_by_distance(
        get_latest_loads(stations, "station_id").select("station_id", *_COORDINATES),
        radius_km,
    )
    clusters = members.groupBy("cluster").agg(
        F.min("station_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        *[avg(name).alias(f"centre_{name}") for name in _COORDINATES],
    )
    return skew_join(members.select("cluster", "station_id"), clusters, "cluster").drop(
        "cluster"
    )


def level_points(levels: DataFrame, stations: DataFrame) -> DataFrame:
    """Join each reading with a non-null water level to every row of its station that has coordinates."""
    valid_readings = levels.filter(col("water_level").isNotNull()).select(
        "reading_id", "station_id", "water_level"
    )
    return valid_readings.join(_filter_with_coordinates(stations), "station_id").select(
        "reading_id", "station_id", "station_name", *_COORDINATES, "water_level"
    )


def heatmap_points(levels: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the `level_points` with the water level min-max scaled to [0, 1], plus the map centre.

    The range and centre come from per-station aggregates, so the readings themselves are joined only once.
    """
    level = col("water_level")
    station_stats = (
        levels.filter(level.isNotNull())
        .groupBy("station_id")
        .agg(
            count("*").alias("points"),
            F.min(level).alias("lowest"),
            F.max(level).alias("highest"),
        )
    )
    global_stats = skew_join(
        _filter_with_coordinates(stations), station_stats, "station_id"
    ).agg(
        F.min("lowest").alias("lowest"),
        (F.max("highest") - F.min("lowest")).alias("range"),
        *[
            try_divide(F.sum(col(name) * col("points")), F.sum("points")).alias(name)
            for name in _COORDINATES
        ],
    )
    return (
        level_points(levels, stations)
        .withColumn("overall", as_scalar_subquery(global_stats))
        .select(
            "reading_id",
            "station_id",
            *_COORDINATES,
            level,
            try_divide(level - col("overall.lowest"), "overall.range").alias(
                "water_level_norm"
            ),
            *[col("overall")[name].alias(f"centre_{name}") for name in _COORDINATES],
        )
    )


def high_level_points(
    levels: DataFrame,
    stations: DataFrame,
    percent: int = 90,
    rank_error: float | None = None,
) -> DataFrame:
    """Return the `level_points` at or above a global percentile: exact, or approximate if ``rank_error`` is given.

    The ``threshold`` is collected first, so all rows use the same value and the filter can be pushed down to the scan.
    """
    points = level_points(levels, stations)
    if rank_error is None:
        threshold_df = exact_percentiles(points, [], "water_level", threshold=percent)
    else:
        threshold_df = points.agg(
            percentile_approx("water_level", percent / 100, int(1 / rank_error))
        )
    min_level = lit(threshold_df.first()[0]).cast("double")
    return points.filter(col("water_level") >= min_level).withColumn(
        "threshold", min_level
    )


def risk_map_layers(
    levels: DataFrame,
    stations: DataFrame,
    warnings: DataFrame,
    rank_error: float = 0.001,
) -> DataFrame:
    """Union the ``high_level`` and ``warning`` layers, filling each layer's missing columns with nulls."""
    high_level_layer = high_level_points(
        levels, stations, rank_error=rank_error
    ).select(
        lit("high_level").alias("layer"),
        col("reading_id").alias("item_id"),
        "station_name",
        *_COORDINATES,
        "water_level",
        "threshold",
    )
    warning_layer = warnings.select(
        lit("warning").alias("layer"),
        col("warning_id").alias("item_id"),
        "county",
        "severity",
        "severity_level",
        "description",
    )
    return stack([high_level_layer, warning_layer])
