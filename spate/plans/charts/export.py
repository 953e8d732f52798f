"""End-to-end chart export job: read an input directory and write one dataset per chart."""

import logging
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from spate.operators.frames import stack
from spate.plans.charts import maps, plots
from spate.plans.charts.summary import build_dashboard_summary, write_summary
from spate.plans.features.prepared import PREPARED_DATASET_SPECS, read_prepared
from spate.session import run_concurrently
from spate.sources.tables import read_existing_tables
from spate.workspace import cached

logger = logging.getLogger(__name__)

# Maps each chart's dataset name to its builder function and required inputs.
CHARTS = {
    "station_map": (maps.station_points, ["stations"]),
    "level_heatmap": (maps.heatmap_points, ["water_levels", "stations"]),
    "high_levels": (maps.high_level_points, ["water_levels", "stations"]),
    "time_series": (
        plots.top_station_series,
        ["historical_readings", "busiest_stations"],
    ),
    "severity_counts": (plots.severity_counts, ["flood_warnings"]),
    "top_areas": (plots.top_areas, ["flood_warnings"]),
    "correlation": (
        plots.time_correlation,
        ["historical_readings", "busiest_stations"],
    ),
}
SUMMARY = "dashboard_summary"


def load_inputs(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """Load whichever of the four inputs exist in ``input_dir``, preferring prepared datasets over serving tables."""
    return {
        **read_existing_tables(spark, input_dir, PREPARED_DATASET_SPECS),
        **read_prepared(spark, input_dir),
    }


def export_charts(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the summary and every chart whose inputs exist; return each written ``dataset`` and its ``row_count``."""
    inputs = tables = load_inputs(spark, input_dir)
    if "historical_readings" in tables:
        inputs = {
            **tables,
            "busiest_stations": plots.busiest_stations(tables["historical_readings"]),
        }
    available_charts = [
        name
        for name, (_, required_inputs) in CHARTS.items()
        if inputs.keys() >= set(required_inputs)
    ]
    for name in CHARTS.keys() - available_charts:
        logger.warning(
            "Skipping %s, since %s lacks one of its inputs.", name, input_dir
        )

    def write_dataset(name: str) -> DataFrame:
        path = f"{output_dir}/{name}"
        if name == SUMMARY:
            return write_summary(build_dashboard_summary(spark, tables), path)
        build_dataset, required_inputs = CHARTS[name]
        dataset = build_dataset(*[inputs[input_name] for input_name in required_inputs])
        dataset.write.mode("overwrite").parquet(path)
        return spark.read.schema(dataset.schema).parquet(path)

    names = [*available_charts, SUMMARY]
    # Spark reuses the cached join in the query plans for both water level maps and the threshold.
    has_levels = "level_heatmap" in available_charts
    with (
        cached(maps.level_points(inputs["water_levels"], inputs["stations"]))
        if has_levels
        else nullcontext()
    ):
        outputs = dict(zip(names, run_concurrently(spark, write_dataset, names)))
    return stack(
        outputs[name].agg(lit(name).alias("dataset"), count("*").alias("row_count"))
        for name in names
    )
