"""Forecast model promotion and scoring of the live stream."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_sub,
    desc,
    desc_nulls_last,
    explode,
    lit,
    sequence,
    to_date,
)
from pyspark.sql.streaming import DataStreamWriter

from spate.functions.times import HOUR, time_bucket_index, time_bucket_start
from spate.models import forecast, hourly
from spate.models.registry import ModelRegistry, Release
from spate.operators.frames import stack
from spate.operators.ranking import LOAD_TIME
from spate.streaming.jobs import StreamJob
from spate.streaming.loads import STATION_DAY_KEY, ReadingLoadStore
from spate.streaming.upserts import UpsertTable
from spate.workspace import materialize, staged

# Each hour's features depend on three chained lookback windows.
_CONTEXT_HOURS = 3 * hourly.LOOKBACK_HOURS
_CONTEXT_DAYS = math.ceil(_CONTEXT_HOURS / 24)


def retrain_and_release(
    registry: ModelRegistry,
    examples: DataFrame,
    test_start: date,
    penalties: Sequence[float] = (0.001, 0.03, 1.0),
) -> Release:
    """Train one candidate per penalty and release the best, unless the current release performs at least as well.

    All models are evaluated on the examples from ``test_start`` onwards, which the current release must not have been
    trained on.
    """
    runs = forecast.train_candidates(registry, examples, test_start, penalties)
    best_run = min(runs, key=lambda run: run.scores["mae"] or 0.0)
    current_release = registry.current_release(forecast.TASK)
    if current_release is not None:
        _, held_out = hourly.split_by_time(examples, test_start)
        current_mae = forecast.evaluate(
            registry.model(current_release.run_id), held_out
        )["mae"]
        if current_mae is None or current_mae <= best_run.scores["mae"]:
            return current_release
    return registry.release(best_run)


class LiveForecasts(StreamJob):
    """Maintains a forecast for every station-hour of the live stream, tagged with the release that produced it.

    The current release is resolved per micro-batch, so new models are picked up without a restart. Each batch rescores
    the hours that its readings fall in or were moved out of, plus later hours whose lookback includes them. For a given
    release, the result is therefore independent of arrival order and batching.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: ModelRegistry,
        stations: DataFrame,
    ):
        super().__init__(spark, folder)
        self._registry = registry
        self._stations = materialize(stations, "stations")
        self.loads = ReadingLoadStore(spark, f"{folder}/loads")
        dedup_order = [desc("batch"), desc_nulls_last("current_level")]
        self.table = UpsertTable(
            spark, f"{folder}/table", ["station_id", "hour_start"], order=dedup_order
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        readings = stream.select(
            "reading_id", "station_id", "reading_datetime", "water_level", LOAD_TIME
        )
        return readings.withColumn(
            "reading_date", to_date("reading_datetime")
        ).writeStream.foreachBatch(self.apply)

    def apply(self, readings: DataFrame, batch_id: int) -> None:
        """Store a micro-batch of readings and recompute the affected forecasts.

        An hour that may now be empty gets a tombstone (null levels), which applies unless the batch also scores it.
        """
        release = self._registry.current_release(forecast.TASK)
        if release is None:
            raise LookupError(f"No model has been released for {forecast.TASK}.")
        with self.loads.adding(readings, batch_id) as affected_readings:
            hour = time_bucket_index(col("reading_datetime"), HOUR)
            changed = affected_readings.withColumn("hour", hour).dropna(
                subset=["station_id", "hour"]
            )
            days = changed.groupBy(*STATION_DAY_KEY).agg(
                F.min("hour").alias("first"), F.max("hour").alias("last")
            )
            with staged(days, "changed-days") as changed_days:
                scored = forecast.predict(
                    self._registry.model(release.run_id),
                    self._remembering(changed_days),
                )
                tombstones = (
                    changed.filter(col("water_level").isNull())
                    .select("station_id", "hour")
                    .distinct()
                )
                forecasts = stack([scored, tombstones]).select(
                    "station_id",
                    time_bucket_start(col("hour"), HOUR).alias("hour_start"),
                    col("level").alias("current_level"),
                    "predicted_level",
                    lit(release.number).alias("release"),
                    lit(release.run_id).alias("run_id"),
                )
                self.table.upsert(forecasts, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().dropna(subset="current_level")

    def _remembering(self, changed_days: DataFrame) -> DataFrame:
        """Return the station-hours whose lookback includes a change, with their model inputs.

        The lookback is longer than a day, so a day's ``first`` and ``last`` changed hours cover all changes in between.
        """
        dates = sequence(
            date_sub("reading_date", _CONTEXT_DAYS),
            date_add("reading_date", _CONTEXT_DAYS),
        )
        context = self.loads.of_days(
            changed_days.withColumn("reading_date", explode(dates))
        )
        hourly_df = forecast.with_inputs(
            hourly.aggregate_station_hours(context.dropna(subset="water_level")),
            self._stations,
        )
        ranges = changed_days.select(
            col("station_id").alias("changed_station"), "first", "last"
        )
        in_range = col("hour").between(col("first"), col("last") + _CONTEXT_HOURS)
        return hourly_df.join(
            ranges.hint("merge"),
            (col("station_id") == col("changed_station")) & in_range,
            "semi",
        )


def errors_by_hour(forecasts: DataFrame) -> DataFrame:
    """Compute forecast and persistence-baseline MAE per hour and release, as an early indicator of model drift."""
    hourly_df = forecasts.withColumn("hour", time_bucket_index(col("hour_start"), HOUR))
    with_actuals = hourly_df.withColumn(
        "actual", hourly.hours_away(col("current_level"), hourly.HORIZON_HOURS)
    )

    def mae(prediction_col: str) -> Column:
        return avg(F.abs(col(prediction_col) - col("actual")))

    grouped = with_actuals.filter(col("actual").isNotNull()).groupBy(
        "hour_start", "release"
    )
    metrics = mae("predicted_level").alias("mae"), mae("current_level").alias(
        "persistence_mae"
    )
    return grouped.agg(count("*").alias("forecasts"), *metrics)
