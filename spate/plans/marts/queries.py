"""Entry points for running reports on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spate.plans.features.readings import (
    build_feature_timeline,
    get_reading_risk_levels,
)
from spate.plans.marts import extracts, levels, network, risk, script
from spate.plans.marts.analysts import build_analyst_tables
from spate.sources.tables import read_table, read_tables
from spate.workspace import new_folder

REPORT_DATABASE = "flood_reporting"


def station_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station counts and mean coordinates by station type."""
    return network.station_overview(read_table(spark, data_dir, "stations"))


def stations_by_type(
    spark: SparkSession,
    data_dir: str,
    types: tuple[str, ...] = network.STATION_TYPES,
    limit: int = 500,
) -> DataFrame:
    """Return the first ``limit`` stations for each type and across all types."""
    return network.stations_by_type(
        read_table(spark, data_dir, "stations"), types, limit
    )


def levels_by_river(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` river and town pairs by mean live level."""
    return network.levels_by_river(
        *read_tables(spark, data_dir, "stations", "water_levels"), limit
    )


def county_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stations and warnings per county."""
    return network.county_overview(
        *read_tables(spark, data_dir, "flood_areas", "flood_warnings", "stations")
    )


def daily_levels(
    spark: SparkSession,
    data_dir: str,
    since: date = levels.REPORT_START_DATE,
    limit: int = 100,
) -> DataFrame:
    """Return level statistics for the latest ``limit`` station-days."""
    return levels.daily_levels(
        read_table(spark, data_dir, "historical_readings"), since, limit
    )


def daily_levels_rolling(
    spark: SparkSession,
    data_dir: str,
    since: date = levels.REPORT_START_DATE,
    limit: int = 100,
) -> DataFrame:
    """Return level statistics for the latest ``limit`` station-days, including the mean three-hour rolling level."""
    return levels.daily_levels_rolling(
        read_table(spark, data_dir, "historical_readings"), since, limit
    )


def hour_month_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean level by hour of day and month."""
    return levels.hour_month_pattern(read_table(spark, data_dir, "historical_readings"))


def latest_reading_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest live reading for each station."""
    return levels.latest_reading_per_station(
        read_table(spark, data_dir, "water_levels")
    )


def level_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 50th, 90th and 99th percentiles of all levels."""
    return levels.level_percentiles(read_table(spark, data_dir, "historical_readings"))


def station_thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's median and 90th-percentile level in a single pass."""
    return levels.approximate_station_thresholds(
        read_table(spark, data_dir, "historical_readings")
    )


def warning_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize warnings by severity."""
    return risk.warning_severity(read_table(spark, data_dir, "flood_warnings"))


def high_risk_stations(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the top ``limit`` stations by number of high-risk readings."""
    return risk.high_risk_stations(
        *read_tables(spark, data_dir, "historical_readings", "stations"), limit
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature means by station type and risk level."""
    history, stations = read_tables(spark, data_dir, "historical_readings", "stations")
    return risk.feature_summary(build_feature_timeline(history).rows, stations)


def dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four key metrics for the status dashboard."""
    stations, warnings, history, live = read_tables(
        spark,
        data_dir,
        "stations",
        "flood_warnings",
        "historical_readings",
        "water_levels",
    )
    return risk.dashboard_metrics(
        stations, warnings, get_reading_risk_levels(history, stations), live
    )


def sample_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 30 days of readings for five river-level stations."""
    return extracts.sample_station_history(
        *read_tables(spark, data_dir, "stations", "historical_readings")
    )


def trailing_days_export(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Export each station's readings for the trailing ``days`` as sorted JSON Lines, and return the exported rows."""
    recent = extracts.trailing_days(
        read_table(spark, data_dir, "historical_readings"), days
    )
    return extracts.export_sorted(recent, new_folder(spark, "trailing-days"))
