"""Model jobs that run on a directory of tables. Each stores its runs in a new folder of the shared workspace."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from spate.models import area_warnings, flood_risk, forecast, regimes, severity
from spate.models.hourly import TEST_START
from spate.models.registry import ModelRegistry
from spate.models.serving import LiveForecasts, errors_by_hour, retrain_and_release
from spate.operators.ranking import LOAD_TIME
from spate.sources.tables import read_table, read_tables
from spate.streaming.jobs import deliveries
from spate.workspace import new_folder


def _registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(spark, new_folder(spark, "models"))


def water_level_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out forecasts of each station's level three hours ahead, with the actual levels."""
    return forecast.backtest(
        _registry(spark),
        *read_tables(spark, data_dir, "historical_readings", "stations")
    )


def flood_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out probabilities of high water three hours ahead, with the actual outcomes."""
    return flood_risk.backtest(
        _registry(spark), read_table(spark, data_dir, "historical_readings")
    )


def area_warning_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out probabilities that a flood area gets a new warning within six hours, with the actual outcomes."""
    tables = read_tables(
        spark,
        data_dir,
        "historical_readings",
        "stations",
        "flood_areas",
        "flood_warnings",
    )
    return area_warnings.backtest(_registry(spark), *tables)


def warning_severity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity predicted from each held-out warning message, with the actual severity."""
    return severity.backtest(
        _registry(spark), read_table(spark, data_dir, "flood_warnings")
    )


def station_clusters_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations by level regime and return the assignments for k = 2 to 8."""
    return regimes.elbow(
        read_table(spark, data_dir, "historical_readings"), new_folder(spark, "elbow")
    )


def model_release_and_scoring(
    spark: SparkSession,
    data_dir: str,
    test_starts: tuple[date, ...] = (TEST_START, TEST_START + timedelta(days=10)),
) -> DataFrame:
    """Return forecasts for the live stream, each tagged with the release that produced it.

    For each date in turn, train candidates on earlier data and release the best, then score the next batch of live
    readings and stop the stream.
    """
    history, readings, stations = read_tables(
        spark, data_dir, "historical_readings", "water_levels", "stations"
    )
    registry = _registry(spark)
    examples = forecast.examples(history, stations)
    job = LiveForecasts(spark, new_folder(spark, "live-forecasts"), registry, stations)
    for test_start, batch in zip(
        test_starts, deliveries(readings, LOAD_TIME, len(test_starts))
    ):
        retrain_and_release(registry, examples, test_start)
        job.deliver(batch)
    return job.read().drop("run_id")


def live_forecast_errors(
    spark: SparkSession, data_dir: str, test_start: date = TEST_START
) -> DataFrame:
    """Return the released model's hourly error on the longer live feed, for forecasts whose actuals are available."""
    history, readings, stations = read_tables(
        spark, data_dir, "historical_readings", "live_readings", "stations"
    )
    registry = _registry(spark)
    retrain_and_release(registry, forecast.examples(history, stations), test_start)
    job = LiveForecasts(spark, new_folder(spark, "live-forecasts"), registry, stations)
    return errors_by_hour(job.backfill(readings, LOAD_TIME))
