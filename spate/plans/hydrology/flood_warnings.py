"""Flood warning analyses: associated water levels, active periods and grouping into flood events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    to_date,
    when,
)

from spate.functions.stats import Maximum, Moments, pearson
from spate.functions.times import (
    HOUR,
    MICROSECOND,
    hours_between,
    time_bucket_index,
    time_bucket_start,
)
from spate.operators.components import connected_components, with_component
from spate.operators.frames import stack
from spate.operators.proximity import nearest_within
from spate.operators.ranking import first_per_key, get_latest_loads
from spate.operators.skew import skew_join
from spate.operators.trailing import trailing_summaries
from spate.plans.codes import LEAST_SEVERE_LEVEL, INACTIVE_LEVEL, MOST_SEVERE_LEVEL
from spate.plans.features.readings import get_current_readings
from spate.plans.hydrology.series import get_station_rivers
from spate.workspace import materialize


def get_raised_warnings(warnings: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the earliest ``raised_at``, ``river_name`` and ``county`` for each warning with a timestamp and area."""
    raised_warnings = warnings.groupBy("warning_id").agg(
        F.min("time_raised").alias("raised_at"), F.min("flood_area_id").alias("area_id")
    )
    area_attrs = get_latest_loads(areas, "area_id").select(
        "area_id", col("river_or_sea").alias("river_name"), "county"
    )
    return skew_join(raised_warnings.dropna(), area_attrs, "area_id", "left").drop(
        "area_id"
    )


def nearest_station_per_area(
    areas: DataFrame, stations: DataFrame, radius_km: float = 25.0
) -> DataFrame:
    """Find the nearest current station within ``radius_km`` of each area's centre and count the stations in range."""
    areas = get_latest_loads(areas, "area_id")
    stations = get_latest_loads(stations, "station_id")
    nearest = nearest_within(areas, stations, "station_id", radius_km)
    return nearest.select(
        "area_id",
        "station_id",
        "distance_km",
        col("sites_in_range").alias("stations_in_range"),
    )


def level_at_warning(
    warnings: DataFrame,
    areas: DataFrame,
    stations: DataFrame,
    history: DataFrame,
    lookback: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Aggregate the readings on each warning's river over the ``lookback`` window before it was raised.

    A range join would match every warning in a storm to every nearby reading. Instead, warning timestamps are
    unioned with the readings as probe rows with a null level, and trailing aggregates are computed for those rows.
    """
    raised_warnings = materialize(
        get_raised_warnings(warnings, areas).drop("county"), "warnings"
    )
    probes = raised_warnings.select("river_name", col("raised_at").alias("at")).dropna()
    bucket = time_bucket_index(col("at"), lookback)
    lookback_buckets = probes.select(
        "river_name", explode(array(bucket - 1, bucket)).alias("block")
    ).distinct()

    readings = get_current_readings(history).withColumnRenamed("reading_datetime", "at")
    river_readings = readings.join(
        materialize(get_station_rivers(stations), "rivers"), "station_id"
    )
    candidates = skew_join(
        river_readings.withColumn("block", bucket),
        lookback_buckets,
        ["river_name", "block"],
        "semi",
    ).select(
        "river_name",
        "at",
        "water_level",
        struct("at", "reading_id", "water_level").alias("reading"),
    )
    window_stats = trailing_summaries(
        stack([probes, candidates]),
        "river_name",
        "at",
        lookback,
        levels=Moments("water_level"),
        newest=Maximum("reading"),
    )
    return skew_join(
        raised_warnings,
        window_stats.withColumnRenamed("at", "raised_at"),
        ["river_name", "raised_at"],
        "left",
    ).select(
        "warning_id",
        "raised_at",
        "river_name",
        coalesce("levels.n", lit(0)).alias("reading_count"),
        col("levels.mean").alias("avg_level"),
        col("newest.max.reading_id").alias("last_reading_id"),
        col("newest.max.water_level").alias("last_level"),
    )


def level_warning_correlation(
    history: DataFrame,
    stations: DataFrame,
    warnings: DataFrame,
    areas: DataFrame,
    min_days: int = 3,
) -> DataFrame:
    """Correlate each river's daily water level anomaly with the number of warnings raised that day.

    Anomalies are relative to each station's overall mean. Readings are pre-aggregated by station and day.
    """
    station_daily = (
        get_current_readings(history)
        .groupBy("station_id", to_date("reading_datetime").alias("day"))
        .agg(count("*").alias("readings"), F.sum("water_level").alias("level_sum"))
    )
    station_window = Window.partitionBy("station_id")
    station_mean = F.sum("level_sum").over(station_window) / F.sum("readings").over(
        station_window
    )
    river_daily = (
        station_daily.withColumn(
            "excess", col("level_sum") - col("readings") * station_mean
        )
        .join(get_station_rivers(stations), "station_id")
        .groupBy("river_name", "day")
        .agg((F.sum("excess") / F.sum("readings")).alias("anomaly"))
    )
    daily_warnings = (
        get_raised_warnings(warnings, areas)
        .groupBy("river_name", to_date("raised_at").alias("day"))
        .count()
    )
    warning_count = coalesce("count", lit(0))
    return (
        river_daily.join(daily_warnings, ["river_name", "day"], "left")
        .groupBy("river_name")
        .agg(
            count("*").alias("day_count"),
            F.sum(warning_count).alias("warning_count"),
            when(count("*") >= min_days, pearson(col("anomaly"), warning_count)).alias(
                "r"
            ),
        )
    )


def warnings_in_force_hourly(warnings: DataFrame, ttl_hours: int = 24) -> DataFrame:
    """Return the active warning count and most severe level per county at each hour boundary.

    A snapshot is valid from the next hour boundary until it is superseded or expires. Only the latest snapshot
    before each boundary is kept, so the window processes one row per hour regardless of polling frequency.
    """
    effective_hour = time_bucket_index(col("processed_at") - lit(MICROSECOND), HOUR) + 1
    snapshots = warnings.filter(col("severity_level").isNotNull()).withColumn(
        "hour", effective_hour
    )
    hourly_snapshots = first_per_key(
        snapshots, ["warning_id", "hour"], [desc("processed_at")]
    )
    next_snapshot_hour = lead("hour").over(
        Window.partitionBy("warning_id").orderBy("hour")
    )
    return (
        hourly_snapshots.withColumn(
            "last_hour", least(next_snapshot_hour, col("hour") + ttl_hours) - 1
        )
        .filter(_is_active())
        .select(
            "county",
            "severity_level",
            explode(sequence("hour", "last_hour")).alias("hour"),
        )
        .groupBy("county", "hour")
        .agg(
            count("*").alias("warning_count"),
            F.min("severity_level").alias("worst_level"),
        )
        .select(
            "county",
            time_bucket_start(col("hour"), HOUR).alias("as_of"),
            "warning_count",
            "worst_level",
        )
    )


def warning_lifecycles(warnings: DataFrame) -> DataFrame:
    """Return the start time, peak severity and final deactivation time of each warning that was ever active.

    ``stood_down_at`` is the time of the first inactive snapshot after the last active one. Both it and
    ``hours_in_force`` are null for a warning that is still open.
    """
    processed_at = col("processed_at")
    severity = col("severity_level")
    by_severity = warnings.filter(_is_active()).groupBy("warning_id", severity)
    active_periods = (
        by_severity.agg(
            F.min(processed_at).alias("first"), F.max(processed_at).alias("last")
        )
        .groupBy("warning_id")
        .agg(
            F.min("first").alias("first_seen_at"),
            F.min(severity).alias("worst_level"),
            min_by("first", severity).alias("worst_seen_at"),
            F.max("last").alias("last_in_force_at"),
        )
    )
    inactive_snapshots = warnings.filter(severity == INACTIVE_LEVEL).select(
        "warning_id", processed_at
    )
    end_times = (
        skew_join(inactive_snapshots, active_periods, "warning_id")
        .filter(processed_at > col("last_in_force_at"))
        .groupBy("warning_id")
        .agg(F.min(processed_at).alias("stood_down_at"))
    )
    duration = hours_between(col("first_seen_at"), col("stood_down_at"))
    return active_periods.join(end_times, "warning_id", "left").withColumn(
        "hours_in_force", duration
    )


def flood_event_groups(
    warnings: DataFrame, areas: DataFrame, max_gap: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Group warnings into flood events by transitively linking those that share a river or county within ``max_gap``.

    To avoid a self-join, warnings are sessionized by river and by county. Each warning is an edge between its
    river session and its county session, and events are the connected components of that graph.
    """
    raised_warnings = get_raised_warnings(warnings, areas).withColumn(
        "slot", time_bucket_index(col("raised_at"), max_gap)
    )
    raised_warnings = materialize(raised_warnings, "warnings")
    sessionized = raised_warnings
    for location_col in ("river_name", "county"):
        sessionized = skew_join(
            sessionized,
            _sessionize_warnings(raised_warnings, location_col, max_gap),
            [location_col, "slot"],
            "left",
        )
    node = coalesce(
        "river_name_spell", "county_spell", concat(lit("warning:"), "warning_id")
    )
    sessionized = materialize(
        sessionized.select(
            "warning_id", "raised_at", node.alias("node"), "county_spell"
        ),
        "warnings",
    )

    event_warnings = with_component(
        sessionized,
        "node",
        connected_components(sessionized.select("node", "county_spell")),
        "event",
    )
    events = event_warnings.groupBy("event").agg(
        F.min("warning_id").alias("event_id"),
        count("*").alias("event_size"),
        F.min("raised_at").alias("event_start"),
        F.max("raised_at").alias("event_end"),
    )
    return skew_join(
        event_warnings.select("event", "warning_id"), events, "event"
    ).drop("event")


def _is_active() -> Column:
    return col("severity_level").between(MOST_SEVERE_LEVEL, LEAST_SEVERE_LEVEL)


def _sessionize_warnings(
    raised_warnings: DataFrame, location_col: str, max_gap: timedelta
) -> DataFrame:
    """Assign a session ID per location and time bucket. Buckets are ``max_gap`` wide, so none spans two sessions."""
    buckets = (
        raised_warnings.filter(col(location_col).isNotNull())
        .groupBy(location_col, "slot")
        .agg(F.min("raised_at").alias("first"), F.max("raised_at").alias("last"))
    )
    location_window = Window.partitionBy(location_col).orderBy("slot")
    is_same_session = col("first") - lag("last").over(location_window) <= lit(max_gap)
    with_session_starts = buckets.withColumn(
        "opening", when(is_same_session, None).otherwise(col("slot"))
    )
    session_id = concat_ws(
        ":", lit(location_col), F.max("opening").over(location_window), location_col
    )
    return with_session_starts.select(
        location_col, "slot", session_id.alias(f"{location_col}_spell")
    )
