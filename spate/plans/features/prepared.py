"""The chart job's four input datasets, deduplicated to the latest record per ID and pruned to the required columns."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from spate.functions.times import calendar_parts
from spate.operators.ranking import get_latest_loads
from spate.session import run_concurrently
from spate.sources.filesystem import FileSystem
from spate.sources.tables import SCHEMAS


@dataclass(frozen=True)
class PreparedDatasetSpec:
    """Output folder, source columns and column renames for a prepared dataset."""

    folder: str
    columns: tuple[str, ...]
    renamed: Mapping[str, str] = field(default_factory=dict)


PREPARED_DATASET_SPECS = {
    "historical_readings": PreparedDatasetSpec(
        "prepared_historical",
        ("reading_id", "station_id", "reading_datetime", "water_level"),
        {"water_level": "value"},
    ),
    "water_levels": PreparedDatasetSpec(
        "prepared_readings", ("station_id", "water_level"), {"water_level": "value"}
    ),
    "stations": PreparedDatasetSpec(
        "prepared_stations",
        ("station_id", "station_name", "river_name", "town", "latitude", "longitude"),
        {"station_name": "name"},
    ),
    "flood_warnings": PreparedDatasetSpec(
        "prepared_warnings",
        ("severity", "severity_level", "area_name", "county", "description"),
    ),
}


def prepare(table_name: str, df: DataFrame) -> DataFrame:
    """Deduplicate a serving table and apply its spec, adding calendar features if it selects ``reading_datetime``."""
    spec = PREPARED_DATASET_SPECS[table_name]
    prepared = get_latest_loads(df, df.columns[0]).select(*spec.columns)
    if "reading_datetime" in spec.columns:
        prepared = prepared.withColumns(calendar_parts(col("reading_datetime")))
    return prepared.withColumnsRenamed(dict(spec.renamed))


def write_prepared(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Prepare each table, write it as Parquet and return the written datasets keyed by table name."""

    def write_dataset(table_name: str) -> DataFrame:
        prepared = prepare(table_name, tables[table_name])
        path = f"{output_dir}/{PREPARED_DATASET_SPECS[table_name].folder}"
        prepared.write.mode("overwrite").parquet(path)
        return spark.read.schema(prepared.schema).parquet(path)

    return dict(zip(tables, run_concurrently(spark, write_dataset, tables)))


def read_prepared(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """Read the available prepared datasets using their serving table schemas. Pruned columns are null."""
    datasets = {}
    for table_name, spec in PREPARED_DATASET_SPECS.items():
        path = f"{input_dir}/{spec.folder}"
        if FileSystem(spark).exists(path):
            table_schema = StructType.fromDDL(SCHEMAS[table_name])
            read_schema = StructType()
            for column in table_schema:
                read_schema.add(
                    spec.renamed.get(column.name, column.name), column.dataType
                )
            datasets[table_name] = (
                spark.read.schema(read_schema).parquet(path).toDF(*table_schema.names)
            )
    return datasets
