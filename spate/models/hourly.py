"""Hourly station aggregates and helpers for building the features and labels of the water level models."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    first,
    greatest,
    last,
    least,
    lit,
    when,
)

from spate.functions.times import (
    HOUR,
    time_bucket_index,
    time_bucket_start,
    time_literal,
)
from spate.plans.codes import ERROR_CODE

HORIZON_HOURS = 3
# Roughly one tidal cycle.
LOOKBACK_HOURS = 12
# Models are trained on data before this date and tested on data from this date onwards.
TEST_START = date(2024, 2, 20)


def station_hour_window(start: int, end: int) -> WindowSpec:
    """Return a per-station window over hour offsets ``start`` to ``end``: one row per hour for any sensor count."""
    return Window.partitionBy("station_id").orderBy("hour").rangeBetween(start, end)


def hours_away(value: Column, offset: int) -> Column:
    """Return the value exactly ``offset`` hours later (earlier if negative), or null if that hour has no readings."""
    return first(value).over(station_hour_window(offset, offset))


def clip(value: Column, bound: float) -> Column:
    """Clip a value to ``[-bound, bound]``, replacing null with 0."""
    return least(greatest(coalesce(value, lit(0.0)), lit(-bound)), lit(bound))


def aggregate_station_hours(readings: DataFrame) -> DataFrame:
    """Aggregate readings per station-hour into a mean ``level``, a ``peak`` and an outlier-robust ``steady`` level.

    ``steady`` is a trimmed mean that excludes the error code and, given three or more values, the minimum and maximum.
    Hours containing only error codes are forward-filled from the lookback window where possible.
    """
    level = col("water_level")
    valid_level = when(level != ERROR_CODE, level)
    trimmed_mean = (F.sum(valid_level) - F.min(valid_level) - F.max(valid_level)) / (
        count(valid_level) - 2
    )
    hourly_df = readings.groupBy(
        "station_id", time_bucket_index(col("reading_datetime"), HOUR).alias("hour")
    ).agg(
        avg(level).alias("level"),
        F.max(level).alias("peak"),
        when(count(valid_level) > 2, trimmed_mean)
        .otherwise(avg(valid_level))
        .alias("steady"),
    )
    return hourly_df.withColumns(
        {
            "steady": last("steady", ignorenulls=True).over(
                station_hour_window(-LOOKBACK_HOURS, 0)
            ),
            "hour_start": time_bucket_start(col("hour"), HOUR),
        }
    )


def split_by_time(
    examples: DataFrame, test_start: date, horizon: int = HORIZON_HOURS
) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (outcome known before ``test_start``) and a test set (starting on or after it)."""
    cutoff = time_bucket_index(time_literal(test_start), HOUR)
    return examples.filter(col("hour") < cutoff - horizon), examples.filter(
        col("hour") >= cutoff
    )
