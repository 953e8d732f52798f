"""Entry points that build the chart datasets from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from spate.plans.charts import export, maps, plots, summary
from spate.sources.tables import read_table, read_tables
from spate.workspace import new_folder


def station_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the markers and centre of the station map."""
    return maps.station_points(read_table(spark, data_dir, "stations"))


def station_marker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations by single linkage within 2 km, so the map can draw one marker per cluster."""
    return maps.marker_clusters(read_table(spark, data_dir, "stations"))


def level_heatmap_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted points and centre of the live water level heat map."""
    return maps.heatmap_points(
        *read_tables(spark, data_dir, "water_levels", "stations")
    )


def flood_risk_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flood risk map layers: live readings at or above the approximate 90th percentile, and all warnings."""
    return maps.risk_map_layers(
        *read_tables(spark, data_dir, "water_levels", "stations", "flood_warnings")
    )


def top_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full time series for the five stations with the most historical readings."""
    history = read_table(spark, data_dir, "historical_readings")
    return plots.top_station_series(history, plots.busiest_stations(history))


def warning_count_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warning counts per severity and for the top ten areas."""
    return plots.warning_count_bars(read_table(spark, data_dir, "flood_warnings"))


def time_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate water level, hour, weekday, day and month for the station with the most historical readings."""
    history = read_table(spark, data_dir, "historical_readings")
    return plots.time_correlation(history, plots.busiest_stations(history))


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's JSON summary from the available inputs and return its metrics as rows."""
    summary_df = summary.build_dashboard_summary(
        spark, export.load_inputs(spark, data_dir)
    )
    return summary.flatten(
        summary.write_summary(summary_df, new_folder(spark, "summary"))
    )


def chart_datasets_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every chart dataset and return the row count of each."""
    return export.export_charts(spark, data_dir, new_folder(spark, "charts"))
