"""Per-reading features: level change, rolling statistics and risk level."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, isnan, lit, when

from spate.functions.stats import Moments, sample_std
from spate.functions.times import HOUR, time_bucket_index
from spate.operators.frames import shared, stack
from spate.operators.percentiles import exact_percentiles
from spate.operators.ranking import LOAD_TIME, get_latest_loads
from spate.operators.skew import find_hot_keys
from spate.operators.superseded import IS_LATEST, mark_latest_loads
from spate.operators.timeline import Timeline
from spate.workspace import materialize

ROLLING_WINDOW_DURATION = timedelta(hours=3)
MEDIUM_RISK_PERCENTILE = 50
HIGH_RISK_PERCENTILE = 90

STATION_ATTRIBUTES = ("station_name", "latitude", "longitude", "river_name", "town")
FEATURE_COLUMNS = (
    "reading_id",
    "station_id",
    *STATION_ATTRIBUTES,
    "reading_datetime",
    "water_level",
    "level_change",
    "rolling_avg_3h",
    "rolling_std_3h",
    "risk_level",
    LOAD_TIME,
)


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Drop readings with a missing station ID, timestamp or water level."""
    return readings.dropna(subset=["station_id", "reading_datetime", "water_level"])


def get_current_readings(history: DataFrame) -> DataFrame:
    """Return the latest version of each reading, dropping those missing a station ID, timestamp or water level.

    Deduplication runs before validation, so a newer version with no water level removes the reading.
    """
    return filter_valid_readings(get_latest_loads(history, "reading_id"))


def hourly_levels(readings: DataFrame) -> DataFrame:
    """Compute ``reading_count`` and mean ``level`` per station and ``hour`` (see `times.time_bucket_index`)."""
    hour = time_bucket_index(col("reading_datetime"), HOUR).alias("hour")
    return readings.groupBy("station_id", hour).agg(
        count("*").alias("reading_count"), avg("water_level").alias("level")
    )


def compute_high_water_thresholds(
    readings: DataFrame, percentile: int = HIGH_RISK_PERCENTILE
) -> DataFrame:
    """Compute each station's inclusive high-water ``threshold`` as an exact percentile of its water levels."""
    return exact_percentiles(
        readings, ["station_id"], "water_level", threshold=percentile
    )


def build_station_timeline(
    history: DataFrame, *extra_cols: str, for_rolling: bool = False
) -> Timeline:
    """Build a timeline of current readings, partitioned by station (across all sensors) and ordered by timestamp.

    Selects only the station ID, timestamp, water level and ``extra_cols``. If included, ``reading_id`` breaks ties.
    ``for_rolling`` also treats small but dense stations as hot keys, since their rolling windows would be slow.
    """
    return _build_timeline(
        get_current_readings(history), history, *extra_cols, for_rolling=for_rolling
    )


def _build_timeline(
    current_readings: DataFrame, history: DataFrame, *extra_cols: str, for_rolling: bool
) -> Timeline:
    readings = current_readings.select(
        "station_id", "reading_datetime", "water_level", *extra_cols
    )
    tiebreakers = ["reading_id"] if "reading_id" in extra_cols else []
    hot_keys = materialize(
        find_hot_keys(
            history, "station_id", "reading_datetime" if for_rolling else None
        ),
        "hot-stations",
    )
    return Timeline.of(
        readings, "station_id", "reading_datetime", tiebreakers, hot=hot_keys
    )


def with_rolling_stats(timeline: Timeline) -> Timeline:
    """Add the count, mean and sample standard deviation over a trailing three-hour window (bounds inclusive)."""
    window_stats = col("window")
    return timeline.with_trailing(
        ROLLING_WINDOW_DURATION, window=Moments("water_level")
    ).with_columns(
        window_count=window_stats["n"],
        rolling_avg_3h=window_stats["mean"],
        rolling_std_3h=sample_std(window_stats),
    )


def with_level_change(timeline: Timeline) -> Timeline:
    """Add the change in water level since the station's previous reading."""
    change = col("water_level") - col("previous.water_level")
    return timeline.with_previous("previous", ["water_level"]).with_columns(
        level_change=change
    )


def with_risk_level(
    timeline: Timeline,
    medium_pct: int = MEDIUM_RISK_PERCENTILE,
    high_pct: int = HIGH_RISK_PERCENTILE,
) -> Timeline:
    """Add a risk level based on per-station percentiles, since gauges have no common datum."""
    level = col("water_level")
    risk_level = (
        when(level >= col("high_from"), "HIGH")
        .when(level >= col("medium_from"), "MEDIUM")
        .otherwise("LOW")
    )
    return timeline.with_percentiles(
        "water_level", medium_from=medium_pct, high_from=high_pct
    ).with_columns(risk_level=risk_level)


def level_change(history: DataFrame) -> DataFrame:
    """Return the current readings with ``level_change``, which is null for each station's first reading."""
    return with_level_change(build_station_timeline(history, "reading_id")).rows.select(
        "reading_id", "station_id", "reading_datetime", "water_level", "level_change"
    )


def compute_rolling_stats(history: DataFrame) -> DataFrame:
    """Compute per-station three-hour rolling statistics for each current reading."""
    return with_rolling_stats(
        build_station_timeline(history, "reading_id", for_rolling=True)
    ).rows.select(
        "reading_id",
        "station_id",
        "reading_datetime",
        "window_count",
        "rolling_avg_3h",
        "rolling_std_3h",
    )


def history_with_rolling_mean(history: DataFrame) -> DataFrame:
    """Return all history rows, with ``rolling_avg_3h`` populated on exactly one row per current reading."""
    timeline, non_current_rows = _split_current_timeline(history)
    return stack(
        [
            with_rolling_stats(timeline).rows.select(
                *history.columns, "rolling_avg_3h"
            ),
            non_current_rows,
        ]
    )


def _split_current_timeline(history: DataFrame) -> tuple[Timeline, DataFrame]:
    """Split the history into a timeline of current readings (all columns) and the other rows in one shuffle by ID."""
    versions = shared(mark_latest_loads(history, "reading_id"))
    has_level = col("water_level").isNotNull() & ~isnan("water_level")
    is_current = (
        col(IS_LATEST)
        & col("station_id").isNotNull()
        & col("reading_datetime").isNotNull()
        & has_level
    )
    timeline = _build_timeline(
        versions.filter(is_current),
        history,
        "reading_id",
        "measure",
        LOAD_TIME,
        for_rolling=True,
    )
    return timeline, versions.filter(~is_current).drop(IS_LATEST)


def compute_risk_levels(history: DataFrame) -> DataFrame:
    """Return each current reading with its station's median and 90th percentile and the resulting risk level."""
    return with_risk_level(build_station_timeline(history, "reading_id")).rows.select(
        "reading_id",
        "station_id",
        "water_level",
        col("medium_from").alias("p50"),
        col("high_from").alias("p90"),
        "risk_level",
    )


def get_reading_risk_levels(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the station ID, risk level and load time per `build_feature_table` row, without computing the rest."""
    joined = with_risk_level(build_station_timeline(history, LOAD_TIME)).joined_to(
        stations.select("station_id").distinct()
    )
    return joined.rows.select("station_id", "risk_level", LOAD_TIME)


def build_feature_timeline(history: DataFrame) -> Timeline:
    """Build a timeline of current readings with all features, including stations missing from the stations table."""
    return _with_all_features(
        build_station_timeline(history, "reading_id", LOAD_TIME, for_rolling=True)
    )


def build_feature_table(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute all features for the current readings and inner join them to the latest station attributes.

    Readings of non-skewed stations are shuffled twice: by reading ID to deduplicate, then by station for the rest.
    """
    return (
        build_feature_timeline(history)
        .joined_to(_get_station_attributes(stations))
        .rows.select(*FEATURE_COLUMNS)
    )


def history_with_features(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute `history_with_rolling_mean` and `build_feature_table` in one pass; ``is_feature`` flags feature rows."""
    timeline, non_current_rows = _split_current_timeline(history)
    station_attrs = _get_station_attributes(stations).withColumn(
        "is_feature", lit(True)
    )
    output_cols = dict.fromkeys([*history.columns, *FEATURE_COLUMNS, "is_feature"])
    return stack(
        [
            _with_all_features(timeline)
            .joined_to(station_attrs, "left")
            .rows.select(*output_cols),
            non_current_rows,
        ]
    )


def _with_all_features(timeline: Timeline) -> Timeline:
    return with_rolling_stats(with_risk_level(with_level_change(timeline)))


def _get_station_attributes(stations: DataFrame) -> DataFrame:
    return get_latest_loads(stations, "station_id").select(
        "station_id", *STATION_ATTRIBUTES
    )
