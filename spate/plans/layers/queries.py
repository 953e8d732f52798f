"""Layer jobs that run on a directory of input tables. Each writes to a new directory in the shared workspace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from spate.operators.frames import stack
from spate.plans.layers import gold, landed, recovery, serving
from spate.plans.layers.lake import Lake
from spate.plans.layers.silver import SilverTable, flatten_flood_area
from spate.session import run_concurrently
from spate.sources import folders, topics
from spate.sources.dated import resolve_dates
from spate.sources.tables import read_serving_tables, read_table
from spate.workspace import new_folder


def landed_files_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route saved response files to their topics by file name and return each file's publish status."""
    root = new_folder(spark, "landed")
    files = read_table(spark, data_dir, "landed_files")
    report = landed.publish(
        files, topics.FolderBroker(f"{root}/topics"), f"{root}/report"
    )
    return report.select("file_path", "landed_at", "topic", "item_count", "published")


def poll_cycles_to_silver(
    spark: SparkSession, data_dir: str, cycles: int = 3
) -> DataFrame:
    """Replay the saved responses incrementally over several polling cycles and count the silver rows per item."""
    files = read_table(spark, data_dir, "landed_files")
    lake = Lake(spark, new_folder(spark, "lake"))
    for cycle in range(cycles):
        folders.write_files(
            files.filter(pmod(xxhash64("file_path"), cycles) == cycle),
            f"{lake.root}/saved",
        )
        lake.poll(f"{lake.root}/saved", topics.FolderBroker(f"{lake.root}/topics"))
    return lake.sightings()


def stored_objects_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover items from raw object store files and return each item's source file, line and position."""
    return recovery.recover_to_silver(
        read_table(spark, data_dir, "bronze_objects"), new_folder(spark, "recovered")
    )


def topics_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the message log through bronze, silver and gold, and return row counts per topic and layer."""
    root = new_folder(spark, "lake")
    broker = topics.FolderBroker(f"{root}/topics")
    broker.publish(read_table(spark, data_dir, "topic_messages"))
    lake = Lake(spark, root)
    lake.run(broker, layers=["bronze", "silver", "gold"])
    return lake.reconcile()


def _build_silver_table(spark: SparkSession, data_dir: str, topic: str) -> SilverTable:
    table = SilverTable(spark, new_folder(spark, "lake"), topic)
    table.load(read_table(spark, data_dir, "bronze_records"))
    return table


def silver_flood_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every polled warning as a typed row, with its flood area flattened into four columns."""
    return flatten_flood_area(
        _build_silver_table(spark, data_dir, topics.FLOOD_WARNINGS).read()
    )


def silver_flood_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every polled flood area as a typed row."""
    return _build_silver_table(spark, data_dir, topics.FLOOD_AREAS).read()


def silver_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every polled station as a typed row."""
    return _build_silver_table(spark, data_dir, topics.STATIONS).read()


def silver_water_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every polled live reading as a typed row."""
    return _build_silver_table(spark, data_dir, topics.WATER_LEVELS).read()


def silver_historical_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every polled historical reading as a typed row."""
    return _build_silver_table(spark, data_dir, topics.HISTORICAL_READINGS).read()


def gold_flood_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote warnings to gold, trimming strings and parsing the three timestamps to UTC."""
    return gold.promote_to_gold(
        _build_silver_table(spark, data_dir, topics.FLOOD_WARNINGS)
    ).read()


def gold_flood_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote flood areas to gold, trimming strings and converting names to title case."""
    return gold.promote_to_gold(
        _build_silver_table(spark, data_dir, topics.FLOOD_AREAS)
    ).read()


def gold_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote stations to gold, trimming strings and converting names to title case."""
    return gold.promote_to_gold(
        _build_silver_table(spark, data_dir, topics.STATIONS)
    ).read()


def gold_water_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote live readings to gold, adding the run timestamp."""
    return gold.promote_to_gold(
        _build_silver_table(spark, data_dir, topics.WATER_LEVELS)
    ).read()


def gold_historical_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote historical readings to gold, adding the run timestamp."""
    return gold.promote_to_gold(
        _build_silver_table(spark, data_dir, topics.HISTORICAL_READINGS)
    ).read()


def _build_serving_table(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return serving.refresh_table(
        read_table(spark, data_dir, "bronze_records"), new_folder(spark, "lake"), topic
    ).read()


def serving_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each reading in the live and historical topics."""

    def build_topic_readings(topic: str) -> DataFrame:
        return _build_serving_table(spark, data_dir, topic).select(
            lit(topic).alias("topic"), "*"
        )

    return stack(run_concurrently(spark, build_topic_readings, topics.READING_TOPICS))


def serving_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each station."""
    return _build_serving_table(spark, data_dir, topics.STATIONS)


def serving_flood_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each warning."""
    return _build_serving_table(spark, data_dir, topics.FLOOD_WARNINGS)


def serving_flood_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each flood area."""
    return _build_serving_table(spark, data_dir, topics.FLOOD_AREAS)
