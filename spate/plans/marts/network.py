"""Reports on the station network and its geographic coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    explode,
    lit,
    sort_array,
    try_divide,
    when,
)

from spate.operators.frames import shared, stack
from spate.operators.ranking import get_latest_loads, top_per_key

# Station types that the station feed accepts as a filter.
STATION_TYPES = (
    "SingleLevel",
    "MultiTraceLevel",
    "Coastal",
    "Groundwater",
    "Meteorological",
)

_COORDINATES = ("latitude", "longitude")


def station_overview(stations: DataFrame) -> DataFrame:
    """Return the row count, mean coordinates and latest load time per station type, by descending count."""
    overview = stations.groupBy("station_type").agg(
        count("*").alias("station_count"),
        *[avg(coord).alias(f"avg_{coord}") for coord in _COORDINATES],
        F.max("processed_at").alias("last_processed"),
    )
    return overview.orderBy(desc("station_count"), asc_nulls_last("station_type"))


def stations_by_type(
    stations: DataFrame, types: Sequence[str] = STATION_TYPES, limit: int = 500
) -> DataFrame:
    """Return the first ``limit`` current stations by id for each type filter, including ``all``."""
    station_type = col("station_type")
    type_filters = array_compact(
        array(lit("all"), when(station_type.isin(list(types)), station_type))
    )
    exploded_stations = get_latest_loads(stations, "station_id").withColumn(
        "type_filter", explode(type_filters)
    )
    return top_per_key(
        exploded_stations, ["type_filter"], ["station_id"], limit, "row_no"
    ).select("type_filter", "station_id", "row_no", "station_name", "station_type")


def levels_by_river(
    stations: DataFrame, levels: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the river and town pairs with the highest mean live level over all matching station and reading rows.

    Both sides are pre-aggregated per station and the mean is weighted by row count, which avoids join fan-out.
    """
    station_locations = (
        stations.filter(col("river_name").isNotNull())
        .groupBy("station_id", "river_name", "town")
        .count()
    )
    station_stats = levels.groupBy("station_id").agg(
        F.sum("water_level").alias("level_sum"),
        count("water_level").alias("level_count"),
        F.max("water_level").alias("highest"),
        F.min("water_level").alias("lowest"),
        F.max("processed_at").alias("loaded"),
    )
    weighted_sum, total_weight = (
        F.sum(col("count") * col(name)) for name in ("level_sum", "level_count")
    )
    report = (
        station_locations.join(station_stats, "station_id", "left")
        .groupBy("river_name", "town")
        .agg(
            count("*").alias("station_count"),
            try_divide(weighted_sum, total_weight).alias("avg_water_level"),
            F.max("highest").alias("max_water_level"),
            F.min("lowest").alias("min_water_level"),
            F.max("loaded").alias("last_updated"),
        )
    )
    return report.orderBy(
        desc_nulls_last("avg_water_level"), "river_name", asc_nulls_last("town")
    ).limit(limit)


def county_overview(
    areas: DataFrame, warnings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Summarize stations and warnings per county, joining areas to warnings by id and to stations by river name.

    The result is equivalent to left-joining all three tables, where a station's coordinates count once per matching
    combination of area and warning rows. To avoid that fan-out, each table is read and pre-aggregated once, and
    stations with the same set of rivers across all loads are combined before being joined to counties.
    """
    area_counts = (
        areas.dropna(subset="county")
        .groupBy("county", "area_id", "river_or_sea")
        .count()
    )
    warning_counts = warnings.groupBy(
        col("flood_area_id").alias("area_id"), "warning_id"
    ).agg(count("*").alias("sightings"), F.max("processed_at").alias("warned"))
    area_warnings = shared(area_counts.join(warning_counts, "area_id", "left"))
    weight = F.sum(col("count").cast("double") * coalesce("sightings", lit(1)))
    river_weights = area_warnings.groupBy(
        "county", col("river_or_sea").alias("river_name")
    ).agg(weight.alias("weight"))

    coord_aggs = {
        f"{coord}_{agg_func.__name__}": agg_func(coord)
        for coord in _COORDINATES
        for agg_func in (F.sum, count)
    }
    latest_load_time = F.max("processed_at").alias("processed_at")
    station_groups = (
        stations.groupBy("station_id", "river_name")
        .agg(latest_load_time, *[expr.alias(name) for name, expr in coord_aggs.items()])
        .withColumn(
            "all_rivers",
            sort_array(
                collect_list("river_name").over(Window.partitionBy("station_id"))
            ),
        )
        .groupBy("river_name", "all_rivers")
        .agg(
            latest_load_time,
            count("*").alias("stations"),
            *[F.sum(name).alias(name) for name in coord_aggs],
        )
    )
    weighted_sums = [
        F.sum(col("weight") * col(name)).alias(name) for name in coord_aggs
    ]
    county_stations = (
        river_weights.join(station_groups, "river_name")
        .groupBy("county", "all_rivers", "stations")
        .agg(latest_load_time, *weighted_sums)
    )
    distinct_warnings = area_warnings.groupBy("county", "warning_id").agg(
        F.max("warned").alias("warned")
    )
    return (
        stack([county_stations, distinct_warnings])
        .groupBy("county")
        .agg(
            coalesce(F.sum("stations"), lit(0)).alias("station_count"),
            count("warning_id").alias("warning_count"),
            *[
                try_divide(F.sum(f"{coord}_sum"), F.sum(f"{coord}_count")).alias(
                    f"avg_{coord}"
                )
                for coord in _COORDINATES
            ],
            F.max("processed_at").alias("stations_last_updated"),
            F.max("warned").alias("warnings_last_updated"),
        )
    )
