"""Tests for fitting multiple ridge regression models in a single pass over the training data."""

from datetime import date

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression

from spate.models import forecast
from spate.models.registry import ModelRegistry
from spate.models.serving import retrain_and_release
from spate.models.training import compress_examples
from spate.sources.tables import SCHEMAS
from tests.support.feeds import generate_quarter_hourly_readings
from tests.support.work import measured


@pytest.mark.parametrize("penalty", [0.001, 1.0])
def test_compressed_examples_produce_same_model(spark, penalty):
    inputs_expr = "array(sin(id), 0D, 2 + cos(id), sin(id), IF(id % 999 = 0, 0.01D, 0D)) AS inputs"
    examples = spark.range(20_000).selectExpr(
        inputs_expr, "1 + sin(id) - 3 * cos(id) + id % 3 AS label"
    )

    def fit_weights(df) -> list[float]:
        regression = LinearRegression(solver="normal", regParam=penalty)
        model = regression.fit(df.withColumn("features", array_to_vector("inputs")))
        return [model.intercept, *model.coefficients]

    compressed_df = compress_examples(examples)
    assert compressed_df.count() == 12
    assert fit_weights(compressed_df) == pytest.approx(
        fit_weights(examples), rel=1e-8, abs=1e-10
    )


def test_candidate_models_share_one_pass_over_training_data(spark, tmp_path):
    stations = spark.createDataFrame([], SCHEMAS["stations"])
    examples = forecast.examples(
        generate_quarter_hourly_readings(spark, stations=50, days=10), stations
    )
    registry = ModelRegistry(spark, str(tmp_path))
    with measured(spark) as metrics:
        retrain_and_release(registry, examples, date(2024, 4, 1))
    assert registry.runs().count() == 3
    assert metrics["rows_read"] < 1.5 * examples.count()
