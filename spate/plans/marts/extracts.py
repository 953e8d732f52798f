"""Extracts of recent readings that mirror the feed's per-station history."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from spate.functions.times import JSON_TIME_FORMAT, time_literal
from spate.operators.ranking import get_latest_loads, filter_relevant_loads
from spate.operators.skew import find_hot_keys, skew_join
from spate.operators.timeline import Timeline
from spate.workspace import materialize
from spate.workspace import materialize


def in_trailing_days(
    history: DataFrame, days: int, as_of: date | None = None
) -> Column:
    """Build a predicate for dates from ``as_of - days`` to ``as_of`` (default: latest reading date), inclusive."""
    reading_time = col("reading_datetime")
    as_of = as_of or history.agg(to_date(F.max(reading_time))).first()[0]
    if as_of is None:
        return lit(False)
    return (reading_time >= time_literal(as_of - timedelta(days))) & (
        reading_time < time_literal(as_of + timedelta(1))
    )


def sample_station_history(
    stations: DataFrame,
    history: DataFrame,
    station_type: str = "SingleLevel",
    sample_size: int = 5,
    days: int = 30,
    as_of: date | None = None,
) -> DataFrame:
    """Return the latest load of each recent reading for the first ``sample_size`` current stations of a type."""
    matching_stations = get_latest_loads(stations, "station_id").filter(
        col("station_type") == station_type
    )
    station_ids = [
        row.station_id
        for row in matching_stations.select("station_id")
        .orderBy("station_id")
        .take(sample_size)
    ]
    predicate = col("station_id").isin(station_ids) & in_trailing_days(
        history, days, as_of
    )
    reading_ids = materialize(
        history.filter(predicate).select("reading_id").distinct(), "sampled-readings"
    )
    candidate_loads = skew_join(
        filter_relevant_loads(history, predicate), reading_ids, "reading_id", "semi"
    )
    return (
        get_latest_loads(candidate_loads, "reading_id")
        .filter(predicate)
        .select("reading_id", "station_id", "reading_datetime", "water_level")
    )


def trailing_days(
    history: DataFrame, days: int = 7, as_of: date | None = None
) -> DataFrame:
    """Return the latest load of each recent reading, numbered chronologically within each station."""
    predicate = col("station_id").isNotNull() & in_trailing_days(history, days, as_of)
    recent = (
        get_latest_loads(filter_relevant_loads(history, predicate), "reading_id")
        .filter(predicate)
        .drop("measure", "processed_at")
    )
    hot_keys = materialize(
        find_hot_keys(history.filter(predicate), "station_id"), "hot-stations"
    )
    timeline = Timeline.of(
        recent, "station_id", "reading_datetime", ["reading_id"], hot=hot_keys
    ).with_position("row_no")
    return timeline.rows.select(
        "reading_id", "station_id", "row_no", "reading_datetime", "water_level"
    )


def export_sorted(readings: DataFrame, path: str) -> DataFrame:
    """Write numbered readings as JSON Lines, globally sorted by station and time, and read them back."""
    readings.orderBy("station_id", "row_no").write.mode("overwrite").options(
        **JSON_TIME_FORMAT
    ).json(path)
    return (
        readings.sparkSession.read.schema(readings.schema)
        .options(**JSON_TIME_FORMAT)
        .json(path)
    )
