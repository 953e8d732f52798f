"""Build, write and flatten the dashboard summary."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    sort_array,
    struct,
)

from spate.operators.frames import as_scalar_subquery

_TOTALS = ("total_stations", "total_warnings")


def level_stats(levels: DataFrame) -> DataFrame:
    """Return a single row with the overall ``min``, ``avg`` and ``max`` water level."""
    level = col("water_level")
    return levels.agg(
        F.min(level).alias("min"), avg(level).alias("avg"), F.max(level).alias("max")
    )


def build_dashboard_summary(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Aggregate the serving tables into a single nested row, omitting the metrics of any missing table."""
    stations, warnings, levels = map(
        tables.get, ["stations", "flood_warnings", "water_levels"]
    )
    metrics = {}
    if stations is not None:
        metrics["total_stations"] = stations.agg(count("*")).scalar()
    if warnings is not None:
        severity_counts = warnings.groupBy(
            coalesce("severity", lit("null")).alias("severity")
        ).count()
        severity_map = map_from_entries(
            sort_array(collect_list(struct("severity", "count")))
        )
        metrics["total_warnings"] = warnings.agg(count("*")).scalar()
        metrics["warnings_by_severity"] = severity_counts.agg(severity_map).scalar()
    if levels is not None:
        metrics["water_level_stats"] = as_scalar_subquery(level_stats(levels))
    return spark.range(1, numPartitions=1).select(
        *[metric.alias(name) for name, metric in metrics.items()]
    )


def write_summary(summary: DataFrame, path: str) -> DataFrame:
    """Write the summary as a single JSON document and read it back."""
    summary.write.mode("overwrite").json(path, ignoreNullFields=False)
    return summary.sparkSession.read.schema(summary.schema).json(path)


def flatten(summary: DataFrame) -> DataFrame:
    """Flatten the summary metrics into rows of ``section``, ``name`` and ``value``."""

    def to_map(columns: dict[str, Column]) -> Column:
        return map_from_arrays(lit(list(columns)), array(*columns.values()))

    sections = {
        "totals": to_map(
            {name: col(name) for name in _TOTALS if name in summary.columns}
        )
    }
    if "warnings_by_severity" in summary.columns:
        sections["warnings_by_severity"] = col("warnings_by_severity")
    if "water_level_stats" in summary.columns:
        stats = col("water_level_stats")
        sections["water_level_stats"] = to_map(
            {name: stats[name] for name in ("min", "avg", "max")}
        )
    section_map = to_map(
        {name: metrics.cast("map<string,double>") for name, metrics in sections.items()}
    )
    return summary.select(explode(section_map).alias("section", "entries")).select(
        "section", explode("entries").alias("name", "value")
    )
