"""Sensor-level data quality checks: faults, staleness and load latency."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nullif, to_date, when

from spate.functions.times import HOUR, hours_between, seconds_between
from spate.operators.frames import stack
from spate.operators.percentiles import exact_percentiles
from spate.operators.ranking import LOAD_TIME, get_latest_loads
from spate.operators.skew import find_hot_keys
from spate.operators.timeline import Timeline
from spate.plans.codes import ERROR_CODE
from spate.workspace import materialize


def sensor_health(
    history: DataFrame, max_jump: float = 1.0, min_stuck_readings: int = 12
) -> DataFrame:
    """Count faults per sensor using the latest load of each reading, excluding readings with a null timestamp.

    A *jump* is a change of more than ``max_jump`` between consecutive readings at most an hour apart, where neither is
    the error code. A *stuck day* has at least ``min_stuck_readings`` levels other than the error code, all equal.
    """
    event_time = col("reading_datetime")
    level = col("water_level")
    valid_level = col("sound_level")
    readings = get_latest_loads(history, "reading_id").dropna(
        subset=["measure", "reading_datetime"]
    )
    readings = readings.select(
        "measure",
        event_time,
        "reading_id",
        level,
        nullif(level, lit(ERROR_CODE)).alias("sound_level"),
    )
    hot_keys = materialize(find_hot_keys(history, "measure"), "hot-sensors")
    timeline = Timeline.of(
        readings, "measure", "reading_datetime", ["reading_id"], hot=hot_keys
    )
    is_within_hour = event_time - col("previous.reading_datetime") <= lit(HOUR)
    daily_aggs = {
        "reading_count": count("*"),
        "missing_levels": count_if(level.isNull()),
        "error_codes": count_if(level == ERROR_CODE),
        "jumps": count_if(
            is_within_hour
            & (F.abs(valid_level - col("previous.sound_level")) > max_jump)
        ),
        "stuck_days": when(
            (count(valid_level) >= min_stuck_readings)
            & (F.min(valid_level) == F.max(valid_level)),
            1,
        ).otherwise(0),
    }
    return (
        timeline.with_previous("previous", ["reading_datetime", "sound_level"])
        .rows.groupBy("measure", to_date(event_time))
        .agg(*[agg.alias(name) for name, agg in daily_aggs.items()])
        .groupBy("measure")
        .agg(*[F.sum(name).alias(name) for name in daily_aggs])
    )


def silent_sensors(
    levels: DataFrame, max_staleness: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Return sensors whose latest level is older than ``max_staleness`` as of the table's latest load.

    The feed keeps resending an offline sensor's last reading, so row counts alone cannot detect stale sensors.
    """
    non_null_readings = levels.dropna(
        subset=["measure", "reading_datetime", "water_level"]
    )
    latest = non_null_readings.groupBy("station_id", "measure").agg(
        F.max("reading_datetime").alias("last_reading_at")
    )
    staleness_hours = hours_between(
        col("last_reading_at"), levels.agg(F.max(LOAD_TIME)).scalar()
    )
    return latest.withColumn("silent_hours", staleness_hours).filter(
        col("silent_hours") > max_staleness / HOUR
    )


def load_delays(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact percentiles of the delay from event time to load time, in minutes, for each readings table.

    ``which_load`` is ``first`` for feed freshness and ``last`` for how long duplicates or corrections keep arriving,
    which determines how long a stream must retain state for a reading.
    """
    delay = seconds_between(col("reading_datetime"), col(LOAD_TIME)) / 60
    loads = stack(
        df.withColumns({"table_name": lit(name), "delay": delay})
        for name, df in tables.items()
    )
    delay_bounds = loads.groupBy("table_name", "reading_id").agg(
        F.min("delay").alias("first"), F.max("delay").alias("last")
    )
    delays = delay_bounds.unpivot(
        "table_name", ["first", "last"], "which_load", "minutes"
    )
    percentiles = {
        "p50_minutes": 50,
        "p90_minutes": 90,
        "p99_minutes": 99,
        "max_minutes": 100,
    }
    return exact_percentiles(
        delays, ["table_name", "which_load"], "minutes", **percentiles
    )
