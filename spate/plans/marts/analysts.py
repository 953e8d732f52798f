"""Named tables for analysts' SQL queries, including the derived columns that their reports group by."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from spate.plans.features.readings import (
    FEATURE_COLUMNS,
    build_feature_table,
    history_with_features,
    history_with_rolling_mean,
)
from spate.plans.layers.serving import reading_calendar_columns, warning_duration_hours
from spate.sources.tables import SERVING_TABLES, read_table, read_tables
from spate.workspace import materialize

FEATURE_TABLE = "ml_features"
ANALYST_TABLES = (*SERVING_TABLES, FEATURE_TABLE)


def build_analyst_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Build the feature table, or a serving table with calendar columns (readings) or duration (warnings) added.

    ``historical_readings`` also includes the rolling mean for each current reading.
    """
    if name == FEATURE_TABLE:
        return build_feature_table(
            *read_tables(spark, data_dir, "historical_readings", "stations")
        )
    df = read_table(spark, data_dir, name)
    return _with_derived_columns(
        history_with_rolling_mean(df) if name == "historical_readings" else df, name
    )


def build_analyst_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build all analyst tables, keyed by name. The history and feature tables share one materialized DataFrame."""
    tables = {name: read_table(spark, data_dir, name) for name in SERVING_TABLES}
    history = tables["historical_readings"]
    enriched_history = materialize(
        history_with_features(history, tables["stations"]),
        "features",
        compression="zstd",
    )
    tables["historical_readings"] = enriched_history.select(
        *history.columns, "rolling_avg_3h"
    )
    serving_tables = {
        name: _with_derived_columns(df, name) for name, df in tables.items()
    }
    return {
        **serving_tables,
        FEATURE_TABLE: enriched_history.filter("is_feature").select(*FEATURE_COLUMNS),
    }


def register_views(
    spark: SparkSession, data_dir: str, names: Iterable[str] = ANALYST_TABLES
) -> None:
    """Register tables from ``data_dir`` as temporary views for ``spark.sql``, without copying data."""
    for name in names:
        build_analyst_table(spark, data_dir, name).createOrReplaceTempView(name)


def _with_derived_columns(df: DataFrame, name: str) -> DataFrame:
    if "reading_datetime" in df.columns:
        return df.select("*", *reading_calendar_columns())
    return df.select("*", warning_duration_hours()) if name == "flood_warnings" else df
