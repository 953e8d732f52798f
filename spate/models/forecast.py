"""Forecast each station's water level three hours ahead.

A single ridge regression covers the whole network. It predicts the *change* in level from recent changes, so it is
independent of the gauge datum and generalises to unseen stations. Tide gauges, rain gauges and all other stations get
separate weights. The normal equations are accumulated in one pass over the examples, however many penalties are tried.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    when,
)

from spate.models import hourly
from spate.models.hourly import clip, hours_away
from spate.models.registry import ModelRegistry, Run, Scores
from spate.models.training import compress_examples, fit_or_constant
from spate.operators.ranking import get_latest_loads
from spate.plans.features.readings import get_current_readings
from spate.session import run_concurrently
from spate.workspace import materialize

TASK = "water_level_forecast"

# Lags of 1-3 hours capture the trend; lags of 9 and 10 hours match the tidal phase at the forecast horizon.
_LAGS = (1, 2, 3, 9, 10)
# In metres. Larger changes within a few hours are sensor faults and must not dominate the fit.
_MAX_LEVEL_CHANGE = 5.0


def with_inputs(hourly_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the model's ``inputs`` and the baseline ``anchor`` level, using no data from after each hour."""
    return _with_regime_inputs(_with_level_changes(hourly_df, stations))


def _with_level_changes(hourly_df: DataFrame, stations: DataFrame) -> DataFrame:
    steady, anchor = col("steady"), col("anchor")
    lookback = hourly.station_hour_window(-hourly.LOOKBACK_HOURS, 0)
    min_level = F.min(steady).over(lookback)
    hourly_df = hourly_df.withColumn(
        "anchor",
        when(steady - min_level > 2 * _MAX_LEVEL_CHANGE, min_level).otherwise(steady),
    )

    past_levels = [
        *[hours_away(anchor, -lag) for lag in _LAGS],
        avg(anchor).over(lookback),
    ]
    changes = array(
        *[clip(past_level - anchor, _MAX_LEVEL_CHANGE) for past_level in past_levels]
    )
    station_type = col("station_type")
    regime = (
        when(station_type == "Coastal", 0)
        .when(station_type == "Meteorological", 1)
        .otherwise(2)
    )
    station_types = get_latest_loads(stations, "station_id").select(
        "station_id", "station_type"
    )
    joined = hourly_df.withColumn("changes", changes).join(
        station_types, "station_id", "left"
    )
    return joined.withColumn("regime", regime).drop("station_type")


def _with_regime_inputs(hourly_df: DataFrame) -> DataFrame:
    """Expand ``changes`` into the regime's block of ``inputs``. The other blocks are zeros, so not worth storing."""
    zeros = array_repeat(lit(0.0), len(_LAGS) + 1)
    blocks = [
        when(col("regime") == regime, col("changes")).otherwise(zeros)
        for regime in range(3)
    ]
    return hourly_df.withColumn("inputs", concat(*blocks)).drop("changes", "regime")


def examples(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Return station-hours with a known level three hours later, materialized for reuse in training and testing."""
    hourly_df = _with_level_changes(
        hourly.aggregate_station_hours(get_current_readings(history)), stations
    )
    at_horizon = partial(hours_away, offset=hourly.HORIZON_HOURS)
    targets = {
        "actual_level": at_horizon(col("level")),
        "label": at_horizon(col("anchor")) - col("anchor"),
    }
    labelled = (
        hourly_df.withColumns(targets)
        .dropna(subset="actual_level")
        .drop("peak", "steady")
    )
    return _with_regime_inputs(materialize(labelled, "examples"))


def predict(model: PipelineModel, hourly_df: DataFrame) -> DataFrame:
    """Add ``predicted_level`` to station-hours that already have ``inputs`` and ``anchor``."""
    level = coalesce("anchor", lit(0.0)) + col("prediction")
    return model.transform(_with_features(hourly_df)).select(
        *hourly_df.columns, level.alias("predicted_level")
    )


def evaluate(model: PipelineModel, held_out: DataFrame) -> Scores:
    """Compute the mean absolute error of the model and of a persistence (no change) baseline."""

    def mae(prediction_col: str) -> Column:
        return avg(F.abs(col(prediction_col) - col("actual_level")))

    metrics = (
        mae("predicted_level").alias("mae"),
        mae("level").alias("persistence_mae"),
        count("*").alias("rows"),
    )
    return predict(model, held_out).agg(*metrics).first().asDict()


def train(
    registry: ModelRegistry,
    all_examples: DataFrame,
    test_start: date,
    penalty: float = 0.001,
    huber_scale: float = 5.0,
) -> Run:
    """Fit on the examples before ``test_start``, evaluate on the rest, and track the run.

    Labels are clipped to ``huber_scale`` to limit the influence of outliers, similar to Huber loss.
    """
    return train_candidates(registry, all_examples, test_start, [penalty], huber_scale)[
        0
    ]


def train_candidates(
    registry: ModelRegistry,
    all_examples: DataFrame,
    test_start: date,
    penalties: Sequence[float],
    huber_scale: float = 5.0,
) -> list[Run]:
    """Train one model per penalty as in `train`, sharing a single pass over the training examples."""
    train_df, held_out = hourly.split_by_time(all_examples, test_start)
    compressed = _with_features(
        compress_examples(train_df.withColumn("label", clip(col("label"), huber_scale)))
    )

    def fit_candidate(penalty: float) -> Run:
        model = fit_or_constant(
            [LinearRegression(solver="normal", regParam=penalty)], compressed, 0.0
        )
        parameters = {
            "test_start": test_start,
            "penalty": penalty,
            "huber_scale": huber_scale,
            "lags": _LAGS,
        }
        return registry.track(
            TASK, model, parameters, partial(evaluate, held_out=held_out)
        )

    return run_concurrently(registry.spark, fit_candidate, penalties)


def backtest(
    registry: ModelRegistry,
    history: DataFrame,
    stations: DataFrame,
    test_start: date = hourly.TEST_START,
) -> DataFrame:
    """Train on the history before ``test_start`` and forecast every held-out hour with the saved model."""
    all_examples = examples(history, stations)
    run = train(registry, all_examples, test_start)
    _, held_out = hourly.split_by_time(all_examples, test_start)
    return predict(registry.model(run.run_id), held_out).select(
        "station_id",
        "hour_start",
        col("level").alias("current_level"),
        "actual_level",
        "predicted_level",
    )


def _with_features(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.withColumn("features", array_to_vector(col("inputs")))
