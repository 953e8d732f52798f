"""Entry points that run the feature jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spate.plans.features import prepared, readings
from spate.sources.tables import read_table, read_tables
from spate.workspace import new_folder

FEATURE_DATABASE = "flood_features"


def level_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's change in water level since the station's previous reading."""
    return readings.level_change(read_table(spark, data_dir, "historical_readings"))


def rolling_3h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-hour rolling count, mean and standard deviation for each reading."""
    return readings.compute_rolling_stats(
        read_table(spark, data_dir, "historical_readings")
    )


def risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reading as LOW, MEDIUM or HIGH risk using its station's percentiles."""
    return readings.compute_risk_levels(
        read_table(spark, data_dir, "historical_readings")
    )


def prepared_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four datasets for the chart job and return the written historical readings with calendar features."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in prepared.PREPARED_DATASET_SPECS
    }
    return prepared.write_prepared(spark, tables, new_folder(spark, "prepared"))[
        "historical_readings"
    ]
