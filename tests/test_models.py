"""Tests for model performance on held-out data and for run tracking."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from spate.functions.times import time_literal
from spate.models import area_warnings, flood_risk, forecast, queries, regimes, severity
from spate.models.hourly import TEST_START
from spate.models.registry import ModelRegistry
from spate.models.serving import LiveForecasts, retrain_and_release
from spate.plans.features.sql import (
    CURRENT_READINGS,
    CURRENT_STATIONS,
    STATION_PERCENTILES,
)
from spate.plans.hydrology.sql import HOURLY_LEVELS
from spate.sources.tables import read_table, read_tables
from spate.streaming.jobs import deliveries
from tests.support.compare import as_tuples, assert_rows, run_sql
from tests.test_streaming import deliver_shuffled_with_replay, readings


@pytest.fixture
def registry(spark, tmp_path) -> ModelRegistry:
    return ModelRegistry(spark, str(tmp_path / "registry"))


def test_forecast_beats_persistence_baseline(spark, medium_dir, registry):
    result = forecast.backtest(
        registry, *read_tables(spark, medium_dir, "historical_readings", "stations")
    )
    expected_sql = f"""
        SELECT station_id, now.hour_start, now.level, later.level FROM {HOURLY_LEVELS} now
        JOIN {HOURLY_LEVELS} later USING (station_id)
        WHERE later.hour_start = now.hour_start + INTERVAL 3 HOURS AND now.hour_start >= '2024-02-20'
    """
    assert_rows(
        result.drop("predicted_level"), as_tuples(run_sql(expected_sql, medium_dir))
    )
    pdf = result.toPandas()
    assert np.isfinite(pdf.predicted_level).all()
    mae = (pdf.predicted_level - pdf.actual_level).abs().mean()
    assert mae < 0.7 * (pdf.current_level - pdf.actual_level).abs().mean()
    (run,) = registry.runs().collect()
    assert (
        run.scores["mae"] == pytest.approx(mae)
        and run.parameters["test_start"] == "2024-02-20"
    )


def area_under_roc(probabilities, labels) -> float:
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    return (
        probabilities.rank()[labels].sum() - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)


def test_forecast_learns_from_large_level_changes(spark, registry):
    examples = spark.range(40).selectExpr(
        "id AS hour", "array(double(id % 2)) AS inputs", "id % 2 * 99D AS label"
    )
    examples = examples.withColumns(
        dict.fromkeys(["anchor", "level", "actual_level"], lit(0.0))
    )
    model = registry.model(
        forecast.train(registry, examples, TEST_START, huber_scale=7.0).run_id
    )
    assert forecast.predict(model, examples).agg(F.max("predicted_level")).first()[
        0
    ] == pytest.approx(7.0, abs=0.01)


def test_area_warning_forecast_meets_auc_threshold(spark, medium_dir):
    result = queries.area_warning_forecast(spark, medium_dir)
    expected_sql = f"""
        WITH areas AS (SELECT DISTINCT ON (area_id) * FROM flood_areas ORDER BY processed_at DESC),
        starts AS (SELECT min(flood_area_id) AS area, min(time_raised) AS start FROM flood_warnings GROUP BY warning_id)
        SELECT DISTINCT area_id, hour_start, EXISTS (
            FROM starts WHERE area = area_id
            AND start >= hour_start + INTERVAL 1 HOUR AND start < hour_start + INTERVAL 7 HOURS
        )
        FROM {HOURLY_LEVELS} JOIN {CURRENT_STATIONS} USING (station_id) JOIN areas ON river_name = river_or_sea
        WHERE hour_start >= '2024-02-20'
    """
    assert_rows(
        result.drop("probability"), as_tuples(run_sql(expected_sql, medium_dir))
    )
    pdf = result.toPandas()
    assert (
        pdf.probability.between(0, 1).all()
        and area_under_roc(pdf.probability, pdf.is_warned) > 0.75
    )


def test_area_warning_model_does_not_leak_future_data(spark, medium_dir, registry):
    tables = "historical_readings", "stations", "flood_areas", "flood_warnings"
    history, stations, areas, warnings = read_tables(spark, medium_dir, *tables)
    cutoff = time_literal(datetime(2024, 2, 20, 2))
    level = when(col("reading_datetime") >= cutoff, 1).otherwise(0) + col("water_level")
    perturbed = (
        history.withColumn("water_level", level),
        stations,
        areas,
        warnings.where(col("time_raised") < cutoff),
    )

    def predict_before_cutoff(*inputs):
        return (
            area_warnings.backtest(registry, *inputs)
            .where(col("hour_start") < cutoff)
            .drop("is_warned")
            .collect()
        )

    original = predict_before_cutoff(history, stations, areas, warnings)
    assert original
    assert_rows(predict_before_cutoff(*perturbed), original)


def test_flood_risk_model_meets_auc_threshold(spark, medium_dir, registry):
    result = flood_risk.backtest(
        registry, read_table(spark, medium_dir, "historical_readings")
    )
    expected_sql = f"""
        WITH thresholds AS (
            SELECT station_id, list_sort(list(water_level))[(9 * count(*) + 9) // 10] AS threshold
            FROM {CURRENT_READINGS} WHERE reading_datetime < '2024-02-20' GROUP BY ALL
        )
        SELECT station_id, hour_start, threshold, max(water_level) >= threshold
        FROM {HOURLY_LEVELS} JOIN thresholds USING (station_id) JOIN {CURRENT_READINGS} USING (station_id)
        WHERE date_trunc('hour', reading_datetime) = hour_start + INTERVAL 3 HOURS AND hour_start >= '2024-02-20'
        GROUP BY station_id, hour_start, threshold
    """
    assert_rows(
        result.drop("probability"), as_tuples(run_sql(expected_sql, medium_dir))
    )
    pdf = result.toPandas()
    assert pdf.probability.between(0, 1).all()
    auc = area_under_roc(pdf.probability, pdf.is_high)
    assert auc > 0.92
    assert registry.runs().first().scores["auc"] == pytest.approx(auc, abs=0.01)


def test_level_models_do_not_leak_future_data(spark, small_dir, registry):
    history, stations = read_tables(spark, small_dir, "historical_readings", "stations")
    cutoff = time_literal(datetime(2024, 3, 1, 7))
    level = col("water_level")
    perturbed = history.withColumn(
        "water_level",
        when(col("reading_datetime") >= cutoff, level + 1).otherwise(level),
    )

    def predict_before_cutoff(df):
        levels = forecast.backtest(registry, df, stations).select(
            "station_id", "hour_start", "predicted_level"
        )
        risks = flood_risk.backtest(registry, df).select(
            "station_id", "hour_start", "probability"
        )
        return levels.union(risks).where(col("hour_start") < cutoff).collect()

    original = predict_before_cutoff(history)
    assert original
    assert_rows(predict_before_cutoff(perturbed), original)


def test_severity_is_predicted_from_message_text(spark, medium_dir, registry):
    result = severity.backtest(
        registry, read_table(spark, medium_dir, "flood_warnings")
    )
    expected_sql = """
        SELECT DISTINCT warning_id, processed_at, severity_level FROM flood_warnings
        QUALIFY min(processed_at) OVER (PARTITION BY warning_id) >= '2024-02-20'
            AND message <> '' AND severity_level BETWEEN 1 AND 4
    """
    assert_rows(
        result.drop("predicted_level"), as_tuples(run_sql(expected_sql, medium_dir))
    )
    pdf = result.toPandas()
    accuracy = (pdf.predicted_level == pdf.severity_level).mean()
    assert pdf.predicted_level.between(1, 4).all() and accuracy > 0.75
    assert registry.runs().first().scores["accuracy"] == pytest.approx(accuracy)


def test_models_predict_with_empty_training_set(spark, awkward_dir, registry):
    history, stations, warnings = read_tables(
        spark, awkward_dir, "historical_readings", "stations", "flood_warnings"
    )
    early_test_start = date(2000, 1, 1)
    assert np.isfinite(
        forecast.backtest(registry, history, stations, early_test_start)
        .toPandas()
        .predicted_level
    ).all()
    assert_rows(
        severity.backtest(registry, warnings, early_test_start)
        .select("predicted_level")
        .distinct(),
        [(3,)],
    )


def test_clusters_converge_and_cost_decreases_with_k(spark, medium_dir, tmp_path):
    result = regimes.elbow(
        read_table(spark, medium_dir, "historical_readings"), str(tmp_path)
    )
    expected_sql = f"SELECT unnest(range(2, 9)), station_id, p50, p90 - p10 FROM {STATION_PERCENTILES}"
    assert_rows(
        result.drop("cluster_no", "squared_distance"),
        as_tuples(run_sql(expected_sql, medium_dir)),
    )
    costs = dict(spark.read.parquet(str(tmp_path / "costs")).collect())
    for k, pdf in result.toPandas().groupby("k"):
        points = pdf[["median_level", "level_spread"]]
        points = (points - points.mean()) / points.std(ddof=0)
        centroids = points.groupby(pdf.cluster_no).mean().to_numpy()
        min_squared_distances = (
            ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
        )
        assert pdf.cluster_no.between(0, k - 1).all()
        assert pdf.squared_distance.to_numpy() == pytest.approx(min_squared_distances)
        assert costs[k] == pytest.approx(min_squared_distances.sum())
    assert costs[8] <= costs[2] / 2


def test_only_a_better_model_is_released_and_the_stream_switches_to_it(
    spark, medium_dir, registry, tmp_path
):
    history, live, stations = read_tables(
        spark, medium_dir, "historical_readings", "water_levels", "stations"
    )
    examples = forecast.examples(history, stations)
    first_batch, second_batch = deliveries(live, "processed_at", 2)

    baseline = retrain_and_release(registry, examples, TEST_START, penalties=[100.0])
    LiveForecasts(spark, str(tmp_path), registry, stations).deliver(first_batch)
    assert (
        retrain_and_release(registry, examples, TEST_START, penalties=[1000.0])
        == baseline
    )
    improved = retrain_and_release(
        registry, examples, TEST_START, penalties=[0.001, 10.0]
    )
    restarted_job = LiveForecasts(
        spark, str(tmp_path), ModelRegistry(spark, registry.root), stations
    )
    restarted_job.deliver(second_batch)

    runs = registry.runs().collect()
    assert (
        len(runs) == 4
        and min(runs, key=lambda run: run.scores["mae"]).run_id == improved.run_id
    )
    assert_rows(
        restarted_job.read().select("release", "run_id").distinct(),
        [(1, baseline.run_id), (2, improved.run_id)],
    )


def test_every_live_hour_gets_one_forecast(spark, small_dir):
    result = queries.model_release_and_scoring(spark, small_dir)
    live_hourly_sql = HOURLY_LEVELS.replace("historical_readings", "water_levels")
    expected = run_sql(
        f"SELECT station_id, hour_start, level FROM {live_hourly_sql}", small_dir
    )
    assert_rows(
        result.select("station_id", "hour_start", "current_level"), as_tuples(expected)
    )
    assert np.isfinite(result.toPandas().predicted_level).all()


@pytest.fixture(scope="module")
def live_job(spark, small_dir, tmp_path_factory):
    """Return a factory for scoring jobs that share one model release."""
    history, stations = read_tables(spark, small_dir, "historical_readings", "stations")
    model_registry = ModelRegistry(spark, str(tmp_path_factory.mktemp("models")))
    retrain_and_release(
        model_registry,
        forecast.examples(history, stations),
        TEST_START,
        penalties=[0.001],
    )
    return lambda: LiveForecasts(
        spark, str(tmp_path_factory.mktemp("live")), model_registry, stations
    )


def test_live_forecasts_do_not_depend_on_order_or_replays(spark, awkward_dir, live_job):
    history = read_table(spark, awkward_dir, "historical_readings")
    single_batch_job = live_job()
    shuffled_job = live_job()
    single_batch_job.deliver(history)
    deliver_shuffled_with_replay(shuffled_job, history)
    assert_rows(shuffled_job.read(), single_batch_job.read())


def test_live_forecasts_handle_late_nulled_and_corrected_readings(spark, live_job):
    def make_batch(day: int, *rows: tuple):
        timestamped_rows = [
            (reading_id, station_id, hour and datetime(2024, 3, 1, hour), level)
            for reading_id, station_id, hour, level in rows
        ]
        return readings(
            spark, *[(*row, datetime(2024, 3, day)) for row in timestamped_rows]
        )

    first_batch = make_batch(
        2,
        ("now", "X", 2, 2.0),
        ("nulled", "Y", 2, 1.0),
        ("moved", "Z", 2, 1.0),
        ("lost", "W", 2, 1.0),
    )
    second_batch = make_batch(
        3,
        ("late", "X", 1, 1.0),
        ("nulled", "Y", 2, None),
        ("moved", "Z", 3, 1.0),
        ("lost", None, 2, 1.0),
    )
    single_batch_job = live_job()
    incremental_job = live_job()
    single_batch_job.deliver(first_batch.union(second_batch))
    incremental_job.deliver(first_batch)
    incremental_job.deliver(second_batch)
    assert_rows(incremental_job.read(), single_batch_job.read())
    assert_rows(
        single_batch_job.read().select("station_id", F.hour("hour_start")),
        [("X", 1), ("X", 2), ("Z", 3)],
    )


def test_live_forecasts_are_evaluated_against_actuals(spark, medium_dir):
    result = queries.live_forecast_errors(spark, medium_dir)
    live_hourly_sql = HOURLY_LEVELS.replace("historical_readings", "live_readings")
    persistence_sql = f"""
        SELECT now.hour_start, count(*), avg(abs(now.level - later.level)) FROM {live_hourly_sql} now
        JOIN {live_hourly_sql} later USING (station_id) WHERE later.hour_start = now.hour_start + INTERVAL 3 HOURS
        GROUP BY ALL
    """
    assert_rows(
        result.select("hour_start", "forecasts", "persistence_mae"),
        as_tuples(run_sql(persistence_sql, medium_dir)),
    )
    pdf = result.toPandas()
    assert (pdf.mae * pdf.forecasts).sum() < 0.9 * (
        pdf.persistence_mae * pdf.forecasts
    ).sum()
