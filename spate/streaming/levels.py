"""Tables maintained incrementally from streams of readings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    inline,
    lit,
    stddev_samp,
    struct,
    timestamp_micros,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from spate.functions.text import decode_utf8
from spate.functions.times import (
    format_interval,
    microseconds,
    parse_interval,
    parse_iso_time,
)
from spate.operators.ranking import first_per_key, greatest_per_key, get_latest_loads
from spate.operators.skew import skew_join, deduplicate_locally
from spate.plans.features.readings import (
    get_current_readings,
    compute_high_water_thresholds,
)
from spate.plans.layers import responses
from spate.sources.versioned import VersionedTable
from spate.streaming.jobs import StreamJob
from spate.streaming.upserts import UpsertTable
from spate.workspace import materialize

OBSERVATION_SCHEMA = "reading_id string, station_id string, reading_datetime timestamp_ntz, water_level double"
OBSERVATION_COLUMNS = ["reading_id", "station_id", "reading_datetime", "water_level"]


def deduplicate_readings(
    readings: DataFrame, forget_after: str | None = None
) -> DataFrame:
    """Drop duplicate observations. A corrected level counts as a new observation.

    ``forget_after`` (e.g. ``"30 days"``) sets a watermark on the load time to bound the state size. The trade-off is
    that loads older than the watermark are dropped, and an observation polled after its state expires is re-emitted.
    """
    if forget_after is None:
        return deduplicate_locally(
            readings.select(*OBSERVATION_COLUMNS)
        ).dropDuplicates()
    loads = readings.select(
        *OBSERVATION_COLUMNS,
        timestamp_micros(microseconds(col("processed_at"))).alias("loaded"),
    )
    loads = deduplicate_locally(loads).withWatermark("loaded", forget_after)
    return loads.dropDuplicatesWithinWatermark(OBSERVATION_COLUMNS).select(
        *OBSERVATION_COLUMNS
    )


class DistinctReadings(StreamJob):
    """Appends each observation with a non-null timestamp exactly once, however often it is polled."""

    def __init__(
        self, spark: SparkSession, folder: str, forget_after: str | None = None
    ):
        super().__init__(spark, folder)
        self._forget_after = forget_after

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        deduplicated_df = deduplicate_readings(
            stream.filter(col("reading_datetime").isNotNull()), self._forget_after
        )
        return (
            deduplicated_df.writeStream.format("parquet")
            .outputMode("append")
            .option("path", f"{self.folder}/table")
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(OBSERVATION_SCHEMA).parquet(
            f"{self.folder}/table"
        )


class RollingLevels(StreamJob):
    """Maintains per-station statistics over three-hour windows that slide every 15 minutes.

    Consecutive windows are aggregated together in a single row, called a *block*. Each reading therefore contributes
    to at most two rows in the shuffle and state store, instead of one for each of its twelve windows. The output
    table has one row per window.
    """

    _WINDOWS_PER_BLOCK = 12

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_duration: str = "3 hours",
        step: str = "15 minutes",
    ):
        super().__init__(spark, folder)
        self._span, self._step = (
            spark.range(1)
            .select(parse_interval(window_duration), parse_interval(step))
            .first()
        )
        self.table = UpsertTable(
            spark, f"{folder}/table", ["station_id", "window_start"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        readings = deduplicate_readings(stream.dropna(subset=OBSERVATION_COLUMNS))
        offsets = [index * self._step for index in range(self._WINDOWS_PER_BLOCK)]
        duration = offsets[-1] + self._span
        slide = offsets[-1] + self._step
        windows = (
            readings.withColumn(
                "block",
                window(
                    "reading_datetime",
                    format_interval(duration),
                    format_interval(slide),
                ),
            )
            .groupBy("station_id", "block")
            .agg(array(*map(self._window_of_block, offsets)).alias("windows"))
            .select("station_id", inline("windows"))
            .filter(col("value_count") > 0)
        )
        return windows.writeStream.outputMode("update").foreachBatch(self.table.upsert)

    def read(self) -> DataFrame:
        return self.table.read()

    def _window_of_block(self, offset: timedelta) -> Column:
        """Build an aggregate expression for the bounds and statistics of the window at ``offset`` within its block."""
        start = col("block.start") + lit(offset)
        end = col("block.start") + lit(offset + self._span)
        elapsed = col("reading_datetime") - col("block.start")
        level = when(
            (elapsed >= lit(offset)) & (elapsed < lit(offset + self._span)),
            col("water_level"),
        )
        agg_funcs = {
            "value_count": count,
            "avg_level": avg,
            "max_level": F.max,
            "std_level": stddev_samp,
        }
        agg_exprs = [
            agg_func(level).alias(name) for name, agg_func in agg_funcs.items()
        ]
        return struct(start.alias("window_start"), end.alias("window_end"), *agg_exprs)


class CurrentLevels(StreamJob):
    """Maintains the latest level per sensor, directly from the live topic's messages.

    Nearly every sensor reports in every poll, so each micro-batch is merged into a table with one row per sensor.
    """

    _PRECEDENCE = ("reading_datetime", "kafka_timestamp", "water_level")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = VersionedTable(spark, f"{folder}/table")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        fields = {
            name: responses.READING_FIELDS[name]
            for name in ("measure", "date_time", "value")
        }
        parsed_df = responses.with_items(
            stream.withColumn("data", decode_utf8(col("payload"))), fields
        )
        readings = responses.flatten_items(parsed_df, fields, "kafka_timestamp").select(
            "measure",
            parse_iso_time(col("date_time")).alias("reading_datetime"),
            col("value").alias("water_level"),
            "kafka_timestamp",
        )
        return readings.dropna().writeStream.foreachBatch(self.apply)

    def apply(self, readings: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch. Older readings never overwrite newer ones, and replayed batches are skipped."""
        if not self.table.exists():
            self.table.overwrite(
                greatest_per_key(readings, ["measure"], self._PRECEDENCE),
                batch=batch_id,
            )
        elif self.table.commit().notes["batch"] < batch_id:
            self.table.merge(readings, ["measure"], self._PRECEDENCE, batch=batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


def compute_alert_thresholds(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each station's ``threshold`` from historical readings, adding ``station_name`` where available."""
    station_names = get_latest_loads(stations, "station_id").select(
        "station_id", "station_name"
    )
    return compute_high_water_thresholds(get_current_readings(history)).join(
        station_names, "station_id", "left"
    )


class HighLevelAlerts(StreamJob):
    """Maintains one alert per reading at or above its station's threshold, using the earliest qualifying load."""

    _KEYS = ("station_id", "reading_id")

    def __init__(self, spark: SparkSession, folder: str, thresholds: DataFrame):
        super().__init__(spark, folder)
        self._thresholds = materialize(thresholds, "thresholds")
        self.table = UpsertTable(
            spark, f"{folder}/table", self._KEYS, order=[asc("alerted_at")]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.filter(
            col("reading_datetime").isNotNull()
        ).writeStream.foreachBatch(self.apply)

    def apply(self, readings: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's alerts. A batch join can adapt to the threshold table's size and to station skew."""
        high_readings = skew_join(readings, self._thresholds, "station_id").filter(
            col("water_level") >= col("threshold")
        )
        alerts = high_readings.select(
            *self._KEYS,
            "station_name",
            "reading_datetime",
            "water_level",
            "threshold",
            col("processed_at").alias("alerted_at"),
        )
        self.table.upsert(first_per_key(alerts, self._KEYS, ["alerted_at"]), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
