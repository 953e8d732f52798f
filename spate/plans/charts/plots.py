"""Datasets for the time series plot, bar charts and correlation matrix."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    covar_pop,
    element_at,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from spate.functions.times import calendar_parts
from spate.operators.frames import stack
from spate.operators.numbering import with_row_numbers
from spate.operators.ranking import most_frequent


def busiest_stations(history: DataFrame, count: int = 5) -> list[Row]:
    """Collect ``station_id`` and ``row_count`` for the stations with the most rows, to allow filter pushdown."""
    return most_frequent(
        history.filter(col("station_id").isNotNull()), "station_id", count
    ).collect()


def top_station_series(history: DataFrame, busiest: Sequence[Row]) -> DataFrame:
    """Return all rows for the `busiest_stations`, numbered per station by timestamp with nulls last."""
    station_ids = [station.station_id for station in busiest]
    readings_df = history.filter(col("station_id").isin(station_ids))
    order_cols = ["reading_datetime", "reading_id", "processed_at"]
    numbered_df = with_row_numbers(
        readings_df,
        "station_id",
        order_cols,
        "point_no",
        keep=["reading_datetime", "water_level"],
    )

    rank = array_position(
        lit(station_ids).cast("array<string>"), col("station_id")
    ).cast("int")
    row_counts = lit([station.row_count for station in busiest]).cast("array<long>")
    return numbered_df.select(
        "station_id",
        "point_no",
        rank.alias("station_rank"),
        element_at(row_counts, rank).alias("station_rows"),
        "reading_datetime",
        "water_level",
    )


def severity_counts(warnings: DataFrame) -> DataFrame:
    """Count warning records per severity, including null."""
    return warnings.groupBy("severity").agg(F.count("*").alias("warning_count"))


def top_areas(warnings: DataFrame, count: int = 10) -> DataFrame:
    """Return the operating areas with the most warning records."""
    return most_frequent(warnings, "area_name", count).withColumnRenamed(
        "row_count", "warning_count"
    )


def warning_count_bars(warnings: DataFrame) -> DataFrame:
    """Union the data for the ``severity`` and ``area`` bar charts."""
    charts = {"severity": severity_counts(warnings), "area": top_areas(warnings)}
    return stack(
        bars.toDF("label", "warning_count").select(lit(chart).alias("chart"), "*")
        for chart, bars in charts.items()
    )


def time_correlation(history: DataFrame, busiest: Sequence[Row]) -> DataFrame:
    """Return the long-format correlation matrix of level and calendar parts for the first of the `busiest_stations`.

    Each pair uses the rows where both variables are non-null, and ``r`` is null if either is constant.
    """
    station_ids = [station.station_id for station in busiest[:1]]
    level = col("water_level")
    reading_time = col("reading_datetime")
    time_parts = calendar_parts(reading_time)
    variables = {
        "value": level,
        **{name: time_parts[name] for name in ("hour", "dayofweek", "day", "month")},
    }
    features_df = history.filter(col("station_id").isin(station_ids)).select(
        "station_id",
        (level.isNotNull() & reading_time.isNotNull()).alias("complete"),
        *[column.cast("double").alias(name) for name, column in variables.items()],
    )

    def correlate_pair(var_x: str, var_y: str) -> Column:
        # Sort the pair so that both orderings use the same aggregates, which Spark computes once.
        x, y = map(col, sorted([var_x, var_y]))
        if (var_x == "value") != (var_y == "value"):
            x = when(col("complete"), x)
            y = when(col("complete"), y)
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        r = (
            lit(1.0)
            if var_x == var_y
            else try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        )
        return struct(
            lit(var_x).alias("var_x"),
            lit(var_y).alias("var_y"),
            when(both_vary, r).alias("r"),
        )

    correlations = array(
        *[correlate_pair(*pair) for pair in product(variables, repeat=2)]
    )
    matrix = features_df.groupBy("station_id").agg(correlations.alias("cells"))
    return matrix.select("station_id", inline("cells")).select(
        "var_x", "var_y", "station_id", "r"
    )
