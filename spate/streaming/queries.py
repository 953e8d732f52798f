"""Backfills of the streaming jobs from a directory of tables.

Each table is replayed in full over several batches. The job stops after each batch and resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spate.operators.ranking import LOAD_TIME
from spate.sources import topics
from spate.sources.tables import read_table, read_tables
from spate.streaming import bronze, levels
from spate.streaming.daily import DailyLevels
from spate.streaming.jobs import deliveries
from spate.streaming.transitions import WarningTransitions
from spate.workspace import new_folder


def _read_observations(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, table).select(
        *levels.OBSERVATION_COLUMNS, LOAD_TIME
    )


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message log into a bronze layer and return its records."""
    root = new_folder(spark, "lake")
    broker = topics.FolderBroker(f"{root}/topics")
    for messages in deliveries(
        read_table(spark, data_dir, "topic_messages"), "kafka_timestamp", count=2
    ):
        broker.publish(messages)
        bronze.ingest(spark, broker, f"{root}/bronze", f"{root}/checkpoints")
    return bronze.read(spark, f"{root}/bronze")


def stream_readings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-polled live readings, keeping corrections."""
    job = levels.DistinctReadings(spark, new_folder(spark, "distinct-readings"))
    return job.backfill(_read_observations(spark, data_dir, "water_levels"), LOAD_TIME)


def stream_rolling_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-station statistics over three-hour windows that slide every 15 minutes."""
    job = levels.RollingLevels(spark, new_folder(spark, "rolling-levels"))
    return job.backfill(_read_observations(spark, data_dir, "water_levels"), LOAD_TIME)


def stream_current_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest level for each sensor."""
    messages = read_table(spark, data_dir, "topic_messages").filter(
        col("topic") == topics.WATER_LEVELS
    )
    job = levels.CurrentLevels(spark, new_folder(spark, "current-levels"))
    return job.backfill(
        messages.select("kafka_timestamp", "payload"), "kafka_timestamp"
    )


def stream_high_level_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per live reading at or above its station's historical 90th percentile."""
    thresholds = levels.compute_alert_thresholds(
        *read_tables(spark, data_dir, "historical_readings", "stations")
    )
    job = levels.HighLevelAlerts(spark, new_folder(spark, "alerts"), thresholds)
    return job.backfill(_read_observations(spark, data_dir, "water_levels"), LOAD_TIME)


def stream_daily_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per station-day, with all late loads and corrections applied."""
    job = DailyLevels(spark, new_folder(spark, "daily-levels"))
    return job.backfill(
        _read_observations(spark, data_dir, "historical_readings"), LOAD_TIME
    )


def stream_warning_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warning's first occurrence and subsequent severity changes."""
    warnings = read_table(spark, data_dir, "flood_warnings")
    job = WarningTransitions(spark, new_folder(spark, "transitions"))
    return job.backfill(
        warnings.select("warning_id", "flood_area_id", "severity_level", LOAD_TIME),
        LOAD_TIME,
    )
