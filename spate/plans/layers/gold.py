"""Gold layer: trim, normalize case and cast silver rows, fully refreshing one table per topic."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from spate.functions.text import title_case
from spate.functions.times import parse_iso_time, time_literal, utc_now
from spate.plans.layers.silver import SilverTable
from spate.sources import topics
from spate.sources.versioned import VersionedTable


def _identity(column: Column) -> Column:
    return column


def _parse_utc_time(text: Column) -> Column:
    return parse_iso_time(trim(text))


@dataclass(frozen=True)
class GoldTableSpec:
    """A gold table's ordered source columns, cleaning functions, column renames and schema evolution setting."""

    cleaning: Mapping[str, Callable[[Column], Column]]
    renamed: Mapping[str, str] = field(default_factory=dict)
    evolves: bool = False

    def name_of(self, silver_column: str) -> str:
        """Return the gold column name for a silver column."""
        return self.renamed.get(silver_column, silver_column)


# Column definitions for the five gold tables.
GOLD_TABLE_SPECS = {
    topics.FLOOD_WARNINGS: GoldTableSpec(
        {
            "id": trim,
            "description": trim,
            "ea_area_name": trim,
            "flood_area_id": trim,
            "is_tidal": _identity,
            "message": trim,
            "severity": trim,
            "severity_level": _identity,
            "time_message_changed": _parse_utc_time,
            "time_raised": _parse_utc_time,
            "time_severity_changed": _parse_utc_time,
        },
        evolves=True,
    ),
    topics.FLOOD_AREAS: GoldTableSpec(
        {
            "id": _identity,
            "notation": trim,
            "label": title_case,
            "county": title_case,
            "ea_area_name": title_case,
            "flood_watch_area": title_case,
            "fwd_code": trim,
            "lat": _identity,
            "long": _identity,
            "polygon": trim,
            "quick_dial_number": trim,
            "river_or_sea": title_case,
            "description": trim,
        }
    ),
    topics.WATER_LEVELS: GoldTableSpec(
        dict.fromkeys(["id", "date_time", "value", "measure"], _identity)
    ),
    topics.STATIONS: GoldTableSpec(
        {
            "id": trim,
            "station_reference": trim,
            "label": title_case,
            "notation": trim,
            "town": title_case,
            "river_name": title_case,
            "rloi_id": trim,
            "catchment_name": trim,
            "wiski_id": trim,
            "easting": _identity,
            "northing": _identity,
            "lat": _identity,
            "long": _identity,
            "status": trim,
            "date_opened": trim,
        }
    ),
    topics.HISTORICAL_READINGS: GoldTableSpec(
        dict.fromkeys(["date_time", "measure", "id", "value"], _identity),
        renamed={"id": "reading_id"},
        evolves=True,
    ),
}


def clean_silver_rows(
    silver_df: DataFrame, topic: str, ingested_at: datetime | None = None
) -> DataFrame:
    """Return one gold row per silver row, all with the same ``ingested_at`` (defaults to now)."""
    spec = GOLD_TABLE_SPECS[topic]
    columns = [
        clean_fn(col(name)).alias(spec.name_of(name))
        for name, clean_fn in spec.cleaning.items()
    ]
    return silver_df.select(
        *columns, time_literal(ingested_at or utc_now()).alias("ingested_at")
    )


def get_gold_table(
    spark: SparkSession, root: str, topic: str, file_format: str = "parquet"
) -> VersionedTable:
    """Return the topic's gold table under the lake root."""
    return VersionedTable(spark, f"{root}/gold/{topic}", file_format)


def promote_to_gold(
    silver: SilverTable, dates: Sequence[str] | None = None
) -> VersionedTable:
    """Atomically overwrite the topic's gold table with the cleaned silver rows for ``dates`` (default: all).

    Unless the spec allows schema evolution, a schema mismatch fails the write and leaves the existing table intact.
    """
    table = get_gold_table(silver.spark, silver.root, silver.topic, silver.file_format)
    table.overwrite(
        clean_silver_rows(silver.read(dates), silver.topic),
        evolve=GOLD_TABLE_SPECS[silver.topic].evolves,
    )
    return table
