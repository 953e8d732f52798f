"""Entry points that run the hydrology analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spate.plans.hydrology import flood_warnings, series
from spate.sources.tables import read_table, read_tables


def high_water_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's contiguous high-water episodes and their peaks."""
    return series.high_water_episodes(
        read_table(spark, data_dir, "historical_readings")
    )


def hourly_levels_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's water levels to hourly means, interpolating gaps of up to six hours."""
    return series.hourly_levels_filled(
        read_table(spark, data_dir, "historical_readings")
    )


def river_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate each station with the highest-coverage station on its river, at lags of up to six hours."""
    return series.river_lag_correlation(
        *read_tables(spark, data_dir, "historical_readings", "stations")
    )


def nearest_station_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station within 25 km of each flood area."""
    return flood_warnings.nearest_station_per_area(
        *read_tables(spark, data_dir, "flood_areas", "stations")
    )


def level_at_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the readings on each warning's river over the three hours before it was raised."""
    tables = read_tables(
        spark,
        data_dir,
        "flood_warnings",
        "flood_areas",
        "stations",
        "historical_readings",
    )
    return flood_warnings.level_at_warning(*tables)


def level_warning_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each river's daily water level anomaly with its daily count of new warnings."""
    tables = read_tables(
        spark,
        data_dir,
        "historical_readings",
        "stations",
        "flood_warnings",
        "flood_areas",
    )
    return flood_warnings.level_warning_correlation(*tables)


def warnings_in_force_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active warnings per county and hour."""
    return flood_warnings.warnings_in_force_hourly(
        read_table(spark, data_dir, "flood_warnings")
    )


def warning_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warning's start time, peak severity and deactivation time."""
    return flood_warnings.warning_lifecycles(
        read_table(spark, data_dir, "flood_warnings")
    )


def flood_event_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group warnings into flood events when they share a river or county and are close in time."""
    return flood_warnings.flood_event_groups(
        *read_tables(spark, data_dir, "flood_warnings", "flood_areas")
    )
