"""Tests for shuffle volume and incremental rescoring of live reading batches."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from spate.models import forecast
from spate.models.registry import ModelRegistry
from spate.models.serving import LiveForecasts
from spate.session import session_options
from spate.sources.tables import SCHEMAS
from spate.streaming.loads import LOOKUP_KEYS_OPTION
from tests.support.compare import assert_rows
from tests.support.feeds import generate_quarter_hourly_readings
from tests.support.work import measured


@pytest.mark.parametrize(
    "lookup_keys", ["0", "100000"], ids=["whole dates", "broadcast keys"]
)
def test_batch_has_bounded_shuffle_and_rescores_only_affected_hours(
    spark, tmp_path, lookup_keys
):
    feed = generate_quarter_hourly_readings(spark)
    stations = spark.createDataFrame([], SCHEMAS["stations"])
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    run = forecast.train(registry, forecast.examples(feed, stations), date(2024, 3, 3))
    job = LiveForecasts(spark, str(tmp_path / "live"), registry, stations)
    late_reading = (
        "late",
        "S1",
        "level",
        datetime(2024, 3, 1, 5),
        2.0,
        datetime(2024, 4, 1),
    )
    updated_readings = [
        (f"r{number}", None, "level", None, 1.0, datetime(2024, 4, 1))
        for number in (2, 12, 22, 32)
    ]
    with session_options(
        spark,
        {LOOKUP_KEYS_OPTION: lookup_keys, "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        registry.release(run)
        with measured(spark) as metrics:
            job.deliver(feed)
        registry.release(run)
        job.deliver(
            spark.createDataFrame(
                [late_reading, *updated_readings], SCHEMAS["live_readings"]
            )
        )
    assert metrics["rows_shuffled"] < 4 * feed.count()
    rescored = (
        job.read()
        .filter("release = 2")
        .groupBy("station_id")
        .agg(F.min("hour_start"), count("*"))
    )
    assert_rows(
        rescored,
        [("S1", datetime(2024, 3, 1, 5), 37), ("S2", datetime(2024, 3, 1, 1), 36)],
    )
    assert job.read().count() == 10 * 72 - 1
