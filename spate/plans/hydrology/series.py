"""Time-series analyses of station water levels."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    lead,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from spate.functions.stats import pearson
from spate.functions.times import HOUR, time_bucket_start
from spate.operators.ranking import get_latest_loads
from spate.operators.skew import skew_join
from spate.plans.features.readings import (
    HIGH_RISK_PERCENTILE,
    get_current_readings,
    hourly_levels,
    build_station_timeline,
)
from spate.workspace import materialize

_HOURS_PER_BLOCK = 24


def get_station_rivers(stations: DataFrame) -> DataFrame:
    """Return ``station_id`` and ``river_name`` from each station's latest record, dropping rows with nulls."""
    return (
        get_latest_loads(stations, "station_id")
        .select("station_id", "river_name")
        .dropna()
    )


def high_water_episodes(
    history: DataFrame,
    percentile: int = HIGH_RISK_PERCENTILE,
    max_gap: timedelta = HOUR,
) -> DataFrame:
    """Find episodes of consecutive readings at or above the station's percentile threshold, with their peaks.

    An episode ends at a reading below the threshold or a gap longer than ``max_gap``. Episodes are numbered with
    a running sum of episode-start flags (gaps and islands).
    """
    level = col("water_level")
    timestamp = col("reading_datetime")
    threshold = col("threshold")
    previous = col("previous")
    continues_episode = (previous["water_level"] >= threshold) & (
        timestamp - previous["reading_datetime"] <= lit(max_gap)
    )
    episode_timeline = (
        build_station_timeline(history, "reading_id")
        .with_previous("previous", ["water_level", "reading_datetime"])
        .with_percentiles("water_level", threshold=percentile)
        .with_running_total(
            "episode_no", when((level < threshold) | continues_episode, 0).otherwise(1)
        )
    )
    return (
        episode_timeline.rows.filter(level >= threshold)
        .groupBy("station_id", "episode_no")
        .agg(
            F.min(timestamp).alias("started_at"),
            F.max(timestamp).alias("ended_at"),
            count("*").alias("reading_count"),
            F.max(level).alias("peak_level"),
            min_by(timestamp, struct(-level, timestamp)).alias("peak_at"),
        )
    )


def hourly_levels_filled(history: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Compute hourly mean levels per station, linearly interpolating short gaps and omitting longer ones.

    The window processes one row per hour regardless of how many sensors a station has.
    """
    hour = col("hour")
    level = col("level")
    step = col("step")
    next_row = lead(struct(hour, level)).over(
        Window.partitionBy("station_id").orderBy(hour)
    )
    hours_to_next = col("next.hour") - hour
    hours_to_fill = when(
        hours_to_next <= max_gap_hours + 1, hours_to_next - 1
    ).otherwise(0)
    return (
        hourly_levels(get_current_readings(history))
        .withColumn("next", next_row)
        .withColumn("step", explode(sequence(lit(0), hours_to_fill)))
        .select(
            "station_id",
            time_bucket_start(hour + step, HOUR).alias("hour_start"),
            when(step == 0, col("reading_count")).otherwise(0).alias("reading_count"),
            when(step == 0, level)
            .otherwise(level + (col("next.level") - level) * step / hours_to_next)
            .alias("level"),
        )
    )


def river_lag_correlation(
    history: DataFrame, stations: DataFrame, max_lag: int = 6, min_pairs: int = 24
) -> DataFrame:
    """Cross-correlate each station's hourly levels with those of its river's base station at each lag.

    The base station is the one with the most hours of data; other stations are compared only with it. Its series
    is packed into one array per day, padded by ``max_lag`` on both sides, so a single lookup covers every lag.
    """
    hour = col("hour")
    series = materialize(
        hourly_levels(get_current_readings(history)).drop("reading_count"),
        "hourly-levels",
    )
    coverage = series.groupBy("station_id").agg(count("*").alias("hours"))
    coverage = coverage.join(get_station_rivers(stations), "station_id")
    base_stations = coverage.groupBy("river_name").agg(
        min_by("station_id", struct(-col("hours"), "station_id")).alias(
            "base_station_id"
        ),
        count("*").alias("stations"),
    )
    station_to_base = skew_join(
        coverage, base_stations.filter(col("stations") > 1), "river_name"
    )
    station_to_base = materialize(
        station_to_base.select("station_id", "river_name", "base_station_id"), "roles"
    )
    series = series.join(station_to_base, "station_id")
    is_base = col("station_id") == col("base_station_id")

    offset = (hour - col("block") * _HOURS_PER_BLOCK).cast("int")
    overlapping_blocks = sequence(
        *[floor((hour + lag) / _HOURS_PER_BLOCK) for lag in (-max_lag, max_lag)]
    )
    levels_by_offset = map_from_entries(collect_list(struct(offset, "level")))
    padded_offsets = sequence(lit(-max_lag), lit(_HOURS_PER_BLOCK + max_lag - 1))
    base_arrays = (
        series.filter(is_base)
        .withColumn("block", explode(overlapping_blocks))
        .groupBy("river_name", "block")
        .agg(levels_by_offset.alias("by_offset"))
        .select(
            "river_name",
            "block",
            transform(padded_offsets, lambda i: col("by_offset")[i]).alias(
                "base_levels"
            ),
        )
    )
    non_base_series = series.filter(~is_base).withColumn(
        "block", floor(hour / _HOURS_PER_BLOCK)
    )
    lagged_base_levels = posexplode(
        F.slice("base_levels", offset + 1, 2 * max_lag + 1)
    ).alias("position", "base_level")
    return (
        skew_join(non_base_series, base_arrays, ["river_name", "block"])
        .select(
            "station_id", "river_name", "base_station_id", "level", lagged_base_levels
        )
        .filter(col("base_level").isNotNull())
        .groupBy(
            "station_id",
            (max_lag - col("position")).alias("lag_hours"),
            "river_name",
            "base_station_id",
        )
        .agg(
            count("*").alias("pair_count"),
            pearson(col("base_level"), col("level")).alias("r"),
        )
        .filter(col("pair_count") >= min_pairs)
    )
