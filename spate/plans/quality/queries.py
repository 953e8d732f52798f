"""Entry points that run the data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spate.operators.frames import stack
from spate.plans.quality import feed, sensors
from spate.sources.tables import read_serving_tables, read_table, read_tables
from spate.workspace import new_folder


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid bronze records and items, and return each with its failure reason."""
    records = read_table(spark, data_dir, "bronze_records")
    return feed.quarantine(records, new_folder(spark, "quarantine")).drop(
        "offending_text"
    )


def payload_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of responses, items and unparseable responses, and the longest gap, per topic and day."""
    return feed.payload_counts(read_table(spark, data_dir, "bronze_records"))


def sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing levels, error codes, jumps and stuck days per sensor in the historical readings."""
    return sensors.sensor_health(read_table(spark, data_dir, "historical_readings"))


def silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensors in the live feed that have not reported a new level for more than six hours."""
    return sensors.silent_sensors(read_table(spark, data_dir, "water_levels"))


def load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latency percentiles from reading time to first and last load for the live and historical feeds."""
    table_names = ("water_levels", "historical_readings")
    return sensors.load_delays(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )
