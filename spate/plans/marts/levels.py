"""Reports on water levels over time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    hour,
    inline,
    lit,
    month,
    percentile_approx,
    stddev_samp,
    struct,
    to_date,
)

from spate.functions.times import time_literal
from spate.operators.percentiles import (
    rank_candidates,
    count_at_or_above_percentile,
    value_at_percentile,
)
from spate.operators.ranking import first_per_key, filter_relevant_loads
from spate.plans.features.readings import (
    ROLLING_WINDOW_DURATION,
    build_station_timeline,
    with_rolling_stats,
)

REPORT_START_DATE = date(2024, 1, 1)


def daily_level_aggregates() -> list[Column]:
    """Return aggregate expressions for the daily mean, max, min and sample standard deviation of ``water_level``."""
    agg_funcs = {"avg": avg, "max": F.max, "min": F.min, "std": stddev_samp}
    return [
        agg_func("water_level").alias(f"daily_{name}_level")
        for name, agg_func in agg_funcs.items()
    ]


def _get_latest_station_days(daily_stats: DataFrame, limit: int) -> DataFrame:
    sort_order = (
        desc("reading_date"),
        desc_nulls_last("daily_avg_level"),
        asc_nulls_last("station_id"),
    )
    return daily_stats.orderBy(*sort_order).limit(limit)


def _group_by_station_day(readings: DataFrame, since: date) -> GroupedData:
    recent = readings.filter(col("reading_datetime") >= time_literal(since))
    return recent.groupBy(
        to_date("reading_datetime").alias("reading_date"), "station_id"
    )


def daily_levels(
    history: DataFrame, since: date = REPORT_START_DATE, limit: int = 100
) -> DataFrame:
    """Return the latest daily station statistics, by descending date and mean level. Input is not deduplicated."""
    return _get_latest_station_days(
        _group_by_station_day(history, since).agg(*daily_level_aggregates()), limit
    )


def station_days_rolling(history: DataFrame, since: date) -> DataFrame:
    """Aggregate current readings by station and day from ``since`` onward, including the mean rolling level."""
    in_range_with_lookback = col("reading_datetime") >= time_literal(since) - lit(
        ROLLING_WINDOW_DURATION
    )
    readings = with_rolling_stats(
        build_station_timeline(
            filter_relevant_loads(history, in_range_with_lookback), for_rolling=True
        )
    ).rows
    mean_agg, *other_aggs = daily_level_aggregates()
    return _group_by_station_day(readings, since).agg(
        mean_agg,
        avg("rolling_avg_3h").alias("daily_avg_rolling_3h"),
        *other_aggs,
        count("*").alias("reading_count"),
    )


def daily_levels_rolling(
    history: DataFrame, since: date = REPORT_START_DATE, limit: int = 100
) -> DataFrame:
    """Return the latest rows of `station_days_rolling`, by descending date and mean level."""
    return _get_latest_station_days(station_days_rolling(history, since), limit)


def hour_month_pattern(history: DataFrame) -> DataFrame:
    """Compute the mean level and row count by hour of day and month, across all years."""
    hourly_stats = history.groupBy(
        hour("reading_datetime").alias("hour"), month("reading_datetime").alias("month")
    ).agg(
        avg("water_level").alias("avg_water_level"), count("*").alias("reading_count")
    )
    # The result has at most 24 * 12 + 1 rows, so sort it in a single partition to avoid orderBy's sampling pass.
    return hourly_stats.coalesce(1).sortWithinPartitions(
        asc_nulls_last("month"), asc_nulls_last("hour")
    )


def latest_reading_per_station(levels: DataFrame) -> DataFrame:
    """Return each station's latest reading by event time, breaking ties by latest load time, then highest id."""
    sort_order = [desc("reading_datetime"), desc("processed_at"), desc("reading_id")]
    latest_readings = first_per_key(
        levels.dropna(subset=["station_id", "reading_datetime"]),
        ["station_id"],
        sort_order,
    )
    return latest_readings.select(
        "station_id",
        "reading_id",
        "measure",
        "reading_datetime",
        "water_level",
        "processed_at",
    )


def level_percentiles(
    history: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact network-wide level percentiles and the number of rows at or above each."""

    def build_percentile_struct(percentile: int) -> Column:
        return struct(
            lit(percentile).alias("pct"),
            value_at_percentile("water_level", percentile).alias("level"),
            coalesce(count_at_or_above_percentile(percentile), lit(0)).alias(
                "rows_at_or_above"
            ),
        )

    candidates = rank_candidates(history, [], "water_level", percentiles)
    return candidates.agg(
        array(*map(build_percentile_struct, percentiles)).alias("rows")
    ).select(inline("rows"))


def approximate_station_thresholds(
    history: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate each station's median and 90th percentile using mergeable sketches (rank error ``1 / accuracy``)."""
    station_percentiles = (
        history.filter(col("station_id").isNotNull() & col("water_level").isNotNull())
        .groupBy("station_id")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("water_level", [0.5, 0.9], accuracy).alias("at"),
        )
    )
    return station_percentiles.select(
        "station_id",
        "value_count",
        col("at")[0].alias("p50"),
        col("at")[1].alias("p90"),
    )
