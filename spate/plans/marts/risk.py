"""Flood risk reports built from the feature table and flood warnings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    lit,
    substring_index,
    try_divide,
)

from spate.operators.frames import shared, stack
from spate.operators.percentiles import (
    rank_candidates,
    count_at_or_above_percentile,
    value_at_percentile,
)
from spate.operators.ranking import get_latest_loads
from spate.operators.skew import find_hot_keys
from spate.operators.timeline import Timeline
from spate.plans.features.readings import (
    HIGH_RISK_PERCENTILE,
    STATION_ATTRIBUTES,
    get_current_readings,
    with_level_change,
    with_rolling_stats,
)
from spate.plans.layers.serving import warning_duration_hours
from spate.workspace import materialize


def warning_severity(warnings: DataFrame) -> DataFrame:
    """Return the row count, mean duration and time range per severity, most severe first."""
    report = warnings.groupBy("severity", "severity_level").agg(
        count("*").alias("warning_count"),
        avg(warning_duration_hours()).alias("avg_duration_hours"),
        F.min("time_raised").alias("earliest_warning"),
        F.max("time_raised").alias("latest_warning"),
        F.max("processed_at").alias("last_processed"),
    )
    return report.orderBy(asc_nulls_last("severity_level"), asc_nulls_last("severity"))


def high_risk_stations(
    history: DataFrame, stations: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the known stations with the most HIGH-risk readings, with feature means over those readings."""
    readings = materialize(
        get_high_risk_station_readings(history, stations, limit), "riskiest-readings"
    )
    hot_keys = materialize(
        find_hot_keys(readings, "station_id", "reading_datetime"), "hot-stations"
    )
    timeline = Timeline.of(
        readings, "station_id", "reading_datetime", ["reading_id"], hot=hot_keys
    )
    high_risk_readings = with_rolling_stats(with_level_change(timeline)).rows.filter(
        col("water_level") >= col("threshold")
    )
    station_stats = high_risk_readings.groupBy("station_id").agg(
        lit("HIGH").alias("risk_level"),
        count("*").alias("risk_occurrence_count"),
        avg("water_level").alias("avg_risk_level"),
        avg("rolling_avg_3h").alias("avg_rolling_3h"),
        avg("level_change").alias("avg_level_change"),
        F.max("processed_at").alias("last_updated"),
    )
    attributes = get_latest_loads(stations, "station_id").select(
        "station_id", *STATION_ATTRIBUTES
    )
    return (
        attributes.join(station_stats, "station_id")
        .orderBy(desc("risk_occurrence_count"), "station_id")
        .limit(limit)
    )


def get_high_risk_station_readings(
    history: DataFrame, stations: DataFrame, limit: int = 20
) -> DataFrame:
    """Return current readings for the stations reported by `high_risk_stations`, with each station's ``threshold``.

    All stations are ranked using level histograms, so only the top stations' readings need to be sorted by time.
    """
    readings = shared(get_current_readings(history).drop("measure"))
    candidates = rank_candidates(
        readings, ["station_id"], "water_level", [HIGH_RISK_PERCENTILE]
    )
    high_risk_counts = candidates.groupBy("station_id").agg(
        value_at_percentile("water_level", HIGH_RISK_PERCENTILE).alias("threshold"),
        count_at_or_above_percentile(HIGH_RISK_PERCENTILE).alias("high"),
    )
    top_stations = (
        high_risk_counts.join(stations, "station_id", "semi")
        .orderBy(desc("high"), "station_id")
        .limit(limit)
    )
    return readings.join(broadcast(top_stations.drop("high")), "station_id")


def feature_summary(features: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute feature means by station type and risk level, pre-aggregating per station before joining the types."""
    features_by_alias = {
        "avg_water_level": "water_level",
        "avg_level_change": "level_change",
        "avg_rolling_3h": "rolling_avg_3h",
        "avg_rolling_std_3h": "rolling_std_3h",
    }
    station_stats = features.groupBy("station_id", "risk_level").agg(
        count("*").alias("records"),
        *[
            F.sum(feature).alias(f"{name}_sum")
            for name, feature in features_by_alias.items()
        ],
        *[
            count(feature).alias(f"{name}_count")
            for name, feature in features_by_alias.items()
        ],
        F.max("processed_at").alias("loaded"),
    )
    station_types = get_latest_loads(stations, "station_id").select(
        "station_id", "station_type"
    )
    return (
        station_stats.join(station_types, "station_id")
        .groupBy("station_type", "risk_level")
        .agg(
            F.sum("records").alias("record_count"),
            *[
                try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
                for name in features_by_alias
            ],
            F.max("loaded").alias("last_updated"),
        )
    )


def dashboard_metrics(
    stations: DataFrame, warnings: DataFrame, features: DataFrame, levels: DataFrame
) -> DataFrame:
    """Return the four dashboard metrics as strings, each with the latest load time of its source data.

    Only ``station_id``, ``risk_level`` and ``processed_at`` are read from the feature table.
    """
    latest_reading_time = substring_index(
        F.max("reading_datetime").cast("string"), ".", 1
    )
    metrics = {
        "Total Stations": (stations, count_distinct("station_id")),
        "Active Warnings": (warnings, count("*")),
        "High Risk Stations": (
            features.filter(col("risk_level") == "HIGH"),
            count_distinct("station_id"),
        ),
        "Latest Reading Time": (levels, latest_reading_time),
    }
    latest_load_time = F.max("processed_at").alias("last_updated")
    return stack(
        df.agg(
            lit(name).alias("metric"),
            expr.cast("string").alias("value"),
            latest_load_time,
        )
        for name, (df, expr) in metrics.items()
    )
