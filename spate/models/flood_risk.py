"""Predict the probability that a station will reach its high-water threshold three hours ahead.

The logistic regression uses each level's margin to the station's threshold, normalised by the station's typical
range, so a single model covers everything from small streams to estuaries.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, lit, when

from spate.functions.times import time_literal
from spate.models import hourly, odds
from spate.models.hourly import clip, hours_away
from spate.models.registry import ModelRegistry
from spate.operators.percentiles import exact_percentiles
from spate.plans.features.readings import HIGH_RISK_PERCENTILE, get_current_readings
from spate.workspace import materialize

TASK = "flood_risk"

# Avoids dividing by a near-zero range when a station's level is almost constant.
_MIN_LEVEL_RANGE = 0.01


def examples(history: DataFrame, test_start: date) -> DataFrame:
    """Build an example per station-hour with a known ``is_high``, for stations with readings before ``test_start``."""
    readings = get_current_readings(history).select(
        "station_id", "reading_datetime", "water_level"
    )
    readings = materialize(readings, "readings")
    train_level = when(
        col("reading_datetime") < time_literal(test_start), col("water_level")
    )
    ranges = exact_percentiles(
        readings.withColumn("before", train_level),
        ["station_id"],
        "before",
        low=100 - HIGH_RISK_PERCENTILE,
        threshold=HIGH_RISK_PERCENTILE,
    )
    level = col("steady")
    threshold = col("threshold")
    reached_threshold = col("peak") >= threshold

    def compute_margin(value: Column) -> Column:
        return (value - threshold) / (threshold - col("low") + _MIN_LEVEL_RANGE)

    extrapolated = level + hourly.HORIZON_HOURS * coalesce(
        level - hours_away(level, -1), lit(0.0)
    )
    levels = [level, extrapolated, hours_away(level, -3), hours_away(level, -9)]
    margins = [compute_margin(coalesce(value, level)) for value in levels]
    features = [
        reached_threshold.cast("double"),
        avg(reached_threshold.cast("double")).over(
            hourly.station_hour_window(-hourly.LOOKBACK_HOURS, 0)
        ),
        *[clip(margin, 2.0) for margin in margins],
        *[clip(10 * margin, 1.0) for margin in margins],
    ]
    station_hours = (
        hourly.aggregate_station_hours(readings)
        .join(ranges, "station_id")
        .select(
            "station_id",
            "hour",
            "hour_start",
            "threshold",
            hours_away(reached_threshold, hourly.HORIZON_HOURS).alias("is_high"),
            array(*features).alias("inputs"),
        )
    )
    return materialize(station_hours.dropna(subset="is_high"), "examples")


def backtest(
    registry: ModelRegistry,
    history: DataFrame,
    test_start: date = hourly.TEST_START,
    reg_param: float = 0.001,
) -> DataFrame:
    """Train on the history before ``test_start``, then score the test hours with the saved model."""
    labelled = examples(history, test_start).withColumn("outcome", col("is_high"))
    train_df, test_df = hourly.split_by_time(labelled, test_start)
    predictions = odds.train_and_predict(
        registry, TASK, train_df, test_df, reg_param, test_start=test_start
    )
    return predictions.select(
        "station_id", "hour_start", "threshold", "is_high", "probability"
    )
