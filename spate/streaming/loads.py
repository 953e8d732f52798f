"""Storage for the loads a stream has processed, so that micro-batches can look them up by station-day or reading ID."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    max_by,
    regexp_substr,
    struct,
    when,
    xxhash64,
)

from spate.functions.times import time_literal, week_start
from spate.operators.frames import stack
from spate.operators.ranking import LOAD_TIME
from spate.session import default_options
from spate.sources.compression import compact_files
from spate.sources.file_streams import SMALL_SPLIT_OPTIONS
from spate.streaming.upserts import UpsertTable
from spate.workspace import staged

STATION_DAY_KEY = ("station_id", "reading_date")
LOOKUP_KEYS_OPTION = "spark.spate.lookupKeys"

_DEFAULT_LOOKUP_KEYS = "100000"
_READING_KEY = (*STATION_DAY_KEY, "reading_id")


class ReadingLoadStore:
    """Stores loads of readings with a ``reading_date``, partitioned by week.

    A correction may *move* a reading to another station or day. A tombstone (a load with a null level) is then
    written to the old station-day, so that each station-day can be read independently.

    The feed's reading IDs embed a date. This ``id_date`` is the same for all loads of an ID, so it identifies the
    week partition to scan. A load whose ``id_date`` and ``reading_date`` are not in the same week goes to the null
    partition, whose IDs are scanned on every lookup.

    Up to ``spark.spate.lookupKeys`` IDs or station-days are broadcast to filter loads in the scan stage. Filtering
    on more keys would itself shuffle every load for their dates, so those dates are processed in full instead.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        options = compact_files(spark, "parquet")
        self._table = UpsertTable(
            spark,
            path,
            _READING_KEY,
            [desc(LOAD_TIME)],
            ["week"],
            write_options=options,
        )

    @contextmanager
    def adding(self, loads: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Store a micro-batch exactly once and yield rows covering every station-day it may have affected.

        These are the batch's loads, plus all loads (with a null level) of any of its readings that have ever moved.
        """
        self._store(loads, 2 * batch_id)
        batch_df = self._table.written_by(2 * batch_id)
        group_columns = [
            name
            for name in loads.columns
            if name not in ("reading_id", "water_level", LOAD_TIME)
        ]
        with (
            default_options(self._spark, SMALL_SPLIT_OPTIONS),
            staged(self._moving(batch_df, group_columns), "moving") as moved_hashes,
        ):
            if moved_hashes.isEmpty():
                yield batch_df.select(*loads.columns)
                return
            candidates = batch_df.select("reading_id", _hash_reading_id()).join(
                moved_hashes, "fingerprint", "semi"
            )
            with (
                staged(candidates.distinct(), "moved-ids") as candidate_ids,
                staged(
                    self.of_ids(candidate_ids).select(*loads.columns), "moved"
                ) as moved_loads,
            ):
                tombstones = _build_tombstones(moved_loads)
                if not tombstones.isEmpty():
                    self._store(
                        stack([moved_loads.limit(0), tombstones]), 2 * batch_id + 1
                    )
                yield stack(
                    [batch_df.select(*loads.columns), moved_loads.drop("water_level")]
                )

    def of_days(self, station_days: DataFrame) -> DataFrame:
        """Return the latest load per reading ID within each of the given station-days.

        Above the lookup limit, the result covers all stations on those dates.
        """
        station_days = station_days.select(*STATION_DAY_KEY).dropna().distinct()
        loads, key_count = self._on_dates_of(station_days, "reading_date")
        if _is_within_lookup_limit(station_days, key_count):
            loads = loads.join(broadcast(station_days), list(STATION_DAY_KEY), "semi")
        # Aggregating each fixed-width column separately lets Spark use hash aggregation instead of sorting by ID.
        load_time = coalesce(LOAD_TIME, time_literal(datetime.min))
        value_columns = [
            name
            for name in loads.columns
            if name not in (*_READING_KEY, "week", "batch")
        ]
        return loads.groupBy(*_READING_KEY).agg(
            *[max_by(name, load_time).alias(name) for name in value_columns]
        )

    def of_ids(self, readings: DataFrame) -> DataFrame:
        """Return all stored loads whose ID appears in ``readings``."""
        ids = readings.select("reading_id")
        candidates, key_count = self._on_dates_of(
            ids.select(_extract_id_date()), "id_date"
        )
        return candidates.join(
            (
                broadcast(ids)
                if _is_within_lookup_limit(ids, key_count)
                else ids.distinct()
            ),
            "reading_id",
            "semi",
        )

    def _moving(self, batch_df: DataFrame, group_columns: list[str]) -> DataFrame:
        """Return ID hashes stored with differing ``group_columns`` values, covering every moved reading in the batch.

        Hashes are shuffled instead of the long IDs. A hash collision only causes an unnecessary lookup.
        """
        candidates, key_count = self._on_dates_of(batch_df, "id_date")
        loads = (
            self.of_ids(batch_df)
            if _is_within_lookup_limit(batch_df, key_count)
            else candidates
        )
        hash_groups = loads.select(
            _hash_reading_id(), struct(*group_columns).alias("place")
        ).groupBy("fingerprint")
        return (
            hash_groups.agg((F.min("place") != F.max("place")).alias("moves"))
            .filter("moves")
            .drop("moves")
        )

    def _on_dates_of(self, df: DataFrame, date_column: str) -> tuple[DataFrame, int]:
        """Return a scan pruned to the weeks and dates in ``df``, along with the row count of ``df``.

        Only the distinct dates are collected to the driver.
        """
        date, week = col(date_column), col("week")
        date_counts = (
            df.groupBy(date).count().select(date, week_start(date), "count").collect()
        )
        week_by_date = {day: monday for day, monday, _ in date_counts}
        date_filter = date.isin([day for day in week_by_date if day]) | (
            date.isNull() & lit(None in week_by_date)
        )
        partition_filter = (
            week.isin([monday for monday in set(week_by_date.values()) if monday])
            | week.isNull()
        )
        return self._table.log.read().filter(date_filter & partition_filter), sum(
            count for *_, count in date_counts
        )

    def _store(self, loads: DataFrame, write_id: int) -> None:
        week = week_start(col("reading_date"))
        df = loads.select("*", _extract_id_date())
        self._table.upsert(
            df.withColumn("week", when(week == week_start(col("id_date")), week)),
            write_id,
        )


def _extract_id_date() -> Column:
    return (
        regexp_substr("reading_id", lit(r"\d{4}-\d\d-\d\d"))
        .try_cast("date")
        .alias("id_date")
    )


def _build_tombstones(loads: DataFrame) -> DataFrame:
    """Build a tombstone for each station-day a reading has moved from, with that reading's latest load time."""
    last_seen_df = loads.groupBy(*_READING_KEY).agg(
        F.max(LOAD_TIME).alias("last_there")
    )
    latest_df = last_seen_df.withColumn(
        LOAD_TIME, F.max("last_there").over(Window.partitionBy("reading_id"))
    )
    return latest_df.filter(col("last_there") < col(LOAD_TIME)).drop("last_there")


def _hash_reading_id() -> Column:
    return xxhash64("reading_id").alias("fingerprint")


def _is_within_lookup_limit(keys: DataFrame, key_count: int) -> bool:
    return key_count <= int(
        keys.sparkSession.conf.get(LOOKUP_KEYS_OPTION, _DEFAULT_LOOKUP_KEYS)
    )
