"""Predict the probability that a flood area gets a new warning in the six hours after the current hour.

Features cover the level and rise of the gauges on the area's river, relative to their typical ranges, and recent
warnings on that river and in the area itself. Gauges are aggregated by river and hour before areas are joined, which
avoids a many-to-many join between gauges and areas.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    first,
    floor,
    lit,
    log1p,
    tanh,
    when,
)

from spate.functions.times import (
    HOUR,
    time_bucket_index,
    time_bucket_start,
    time_literal,
)
from spate.models import hourly, odds
from spate.models.hourly import clip
from spate.models.registry import ModelRegistry
from spate.operators.frames import shared, stack
from spate.operators.percentiles import percentile_of_small_group
from spate.operators.ranking import get_latest_loads
from spate.plans.features.readings import get_current_readings
from spate.plans.hydrology.series import get_station_rivers
from spate.workspace import materialize

TASK = "area_warning_forecast"
HORIZON_HOURS = 6

_RISE_HOURS = (1, 3, 12)
_LOOKBACK_HOURS = (3, 12, 48)
# Avoids dividing by a near-zero range when a gauge's level is almost constant.
_MIN_LEVEL_RANGE = 0.05
_HOURS_PER_WEEK = 168


def examples(
    history: DataFrame,
    stations: DataFrame,
    areas: DataFrame,
    warnings: DataFrame,
    test_start: date,
) -> DataFrame:
    """Return ``area_id``, ``hour``, ``inputs`` and ``outcome`` for each hour with a reading on the area's river."""
    areas = (
        get_latest_loads(areas, "area_id")
        .select("area_id", col("river_or_sea").alias("river_name"))
        .dropna()
    )
    first_raised = warnings.groupBy("warning_id").agg(
        F.min("flood_area_id").alias("area_id"),
        time_bucket_index(F.min("time_raised"), HOUR).alias("hour"),
    )
    area_counts = (
        first_raised.dropna().groupBy("area_id", "hour").agg(count("*").alias("starts"))
    )
    river_counts = (
        area_counts.join(areas, "area_id")
        .groupBy("river_name", "hour")
        .agg(F.sum("starts").alias("starts"))
    )

    rivers = _with_warning_history(
        _build_hourly_river_features(history, stations, test_start),
        river_counts,
        "river_name",
    )
    # Add the week to the join key to avoid skew from long rivers with many areas.
    rivers = shared(
        rivers.drop("outcome").withColumn("week", floor(col("hour") / _HOURS_PER_WEEK))
    )
    area_weeks = areas.join(
        rivers.select("river_name", "week").distinct(), "river_name"
    )
    area_hours = area_weeks.join(rivers, ["river_name", "week"]).select(
        "area_id", "hour", "inputs"
    )
    return materialize(
        _with_warning_history(area_hours, area_counts, "area_id"), "examples"
    )


def backtest(
    registry: ModelRegistry,
    history: DataFrame,
    stations: DataFrame,
    areas: DataFrame,
    warnings: DataFrame,
    test_start: date = hourly.TEST_START,
    reg_param: float = 0.01,
) -> DataFrame:
    """Train on hours whose outcome was known before ``test_start``, then score the test hours with the saved model."""
    labelled = examples(history, stations, areas, warnings, test_start)
    train_df, test_df = hourly.split_by_time(labelled, test_start, HORIZON_HOURS)
    predictions = odds.train_and_predict(
        registry, TASK, train_df, test_df, reg_param, test_start=test_start
    )
    hour_start = time_bucket_start(col("hour"), HOUR).alias("hour_start")
    return predictions.select(
        "area_id", hour_start, col("outcome").alias("is_warned"), "probability"
    )


def _build_hourly_river_features(
    history: DataFrame, stations: DataFrame, test_start: date
) -> DataFrame:
    """Compute mean and max gauge heights and rises per river and hour, scaled by ranges from before ``test_start``."""
    level = col("steady")
    station_window = Window.partitionBy("station_id")
    train_level = when(col("hour_start") < time_literal(test_start), level)
    hours = hourly.aggregate_station_hours(get_current_readings(history)).withColumn(
        "before", train_level
    )
    p10, median, p90 = (
        percentile_of_small_group("before", percent).over(station_window)
        for percent in (10, 50, 90)
    )
    hours = hours.withColumns(
        {
            "middle": median,
            "usual_range": coalesce(p90 - p10 + _MIN_LEVEL_RANGE, lit(1.0)),
        }
    )

    def normalise(delta: Column) -> Column:
        return tanh(delta / col("usual_range") / 2)

    rises = {
        f"rise_{lag}": level - first(level).over(hourly.station_hour_window(-lag, 0))
        for lag in _RISE_HOURS
    }
    signals = {
        name: normalise(delta)
        for name, delta in {"height": level - col("middle"), **rises}.items()
    }
    gauges = hours.withColumns(signals).join(get_station_rivers(stations), "station_id")
    features = [clip(agg_fn(name), 1.0) for name in signals for agg_fn in (avg, F.max)]
    return gauges.groupBy("river_name", "hour").agg(array(*features).alias("inputs"))


def _with_warning_history(
    hours: DataFrame, warning_counts: DataFrame, key_col: str
) -> DataFrame:
    """Append recent warning counts per ``key_col`` to ``inputs``, and set ``outcome`` to whether a warning follows."""

    def count_warnings(start: int, end: int) -> Column:
        window = Window.partitionBy(key_col).orderBy("hour").rangeBetween(start, end)
        return coalesce(F.sum("starts").over(window), lit(0))

    recent_warnings = array(
        *(log1p(count_warnings(1 - lookback, 0)) for lookback in _LOOKBACK_HOURS)
    )
    new_columns = {
        "inputs": concat("inputs", recent_warnings),
        "outcome": count_warnings(1, HORIZON_HOURS) > 0,
    }
    return (
        stack([hours, warning_counts])
        .withColumns(new_columns)
        .filter(col("starts").isNull())
        .drop("starts")
    )
