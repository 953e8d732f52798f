"""Generate a synthetic feed of fixed-interval readings for tests."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def generate_quarter_hourly_readings(
    spark: SparkSession, stations: int = 10, days: int = 3
) -> DataFrame:
    """Generate one reading per station every 15 minutes from 2024-03-01, with no duplicates."""
    timestamp_expr = (
        f"TIMESTAMP_NTZ '2024-03-01' + (id DIV {stations}) * INTERVAL 15 MINUTES"
    )
    return spark.range(stations * days * 96, numPartitions=1).selectExpr(
        "concat('r', id) AS reading_id",
        f"concat('S', id % {stations}) AS station_id",
        "'level' AS measure",
        f"{timestamp_expr} AS reading_datetime",
        "sin(id) AS water_level",
        f"{timestamp_expr} AS processed_at",
    )


def get_parquet_codecs(directory: Path) -> set[str]:
    """Return the compression codecs of non-empty Parquet part files, searching ``directory`` recursively."""
    footers = map(pq.read_metadata, directory.rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }
