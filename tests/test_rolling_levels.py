"""Tests for the correctness and shuffle cost of streaming sliding-window aggregations."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, stddev_samp, window

from spate.streaming.levels import OBSERVATION_SCHEMA, RollingLevels
from tests.support.compare import assert_rows
from tests.support.feeds import generate_quarter_hourly_readings
from tests.support.work import measured


def test_readings_are_not_shuffled_once_per_window(spark, tmp_path):
    readings = generate_quarter_hourly_readings(spark)
    job = RollingLevels(spark, str(tmp_path))
    with measured(spark) as metrics:
        job.deliver(readings)
    assert metrics["rows_shuffled"] <= 3 * readings.count()
    assert job.read().agg(F.sum("value_count")).first()[0] == 12 * readings.count()


@pytest.mark.parametrize(
    ("span", "step"),
    [("3 hours", "15 minutes"), ("50 minutes", "20 minutes"), ("1 week", "5 hours")],
)
def test_edge_case_and_late_readings_match_batch_sliding_windows(
    spark, tmp_path, span, step
):
    boundary = datetime(2024, 3, 10, 3)
    offsets = [
        timedelta(minutes=minutes, microseconds=micros)
        for minutes in (0, -15, 165, 900)
        for micros in (-1, 0, 1)
    ]
    rows = [
        (f"r{i}", "A", boundary + offset, i / 7) for i, offset in enumerate(offsets)
    ]
    edge_cases = [
        (None, "A", boundary, 1.0),
        ("a", None, boundary, 1.0),
        ("b", "A", None, 1.0),
        ("c", "A", boundary, None),
    ]
    edge_cases += [
        ("d", "A", boundary, float("nan")),
        ("e", "", datetime(1969, 12, 31, 23), -99.0),
        ("r1", "A", boundary, 5.0),
    ]
    job = RollingLevels(spark, str(tmp_path), span, step)
    for batch in (rows[4:], rows[:6] + edge_cases + edge_cases):
        job.deliver(spark.createDataFrame(batch, OBSERVATION_SCHEMA))

    valid_df = (
        spark.createDataFrame(rows + edge_cases, OBSERVATION_SCHEMA).dropna().distinct()
    )
    agg_exprs = [
        aggregate("water_level") for aggregate in (count, avg, F.max, stddev_samp)
    ]
    windowed_df = valid_df.withColumn("window", window("reading_datetime", span, step))
    assert_rows(
        job.read(),
        windowed_df.groupBy("station_id", "window.start", "window.end").agg(*agg_exprs),
    )
