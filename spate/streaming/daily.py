"""Daily statistics, updated incrementally for late, corrected and retracted readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, to_date
from pyspark.sql.streaming import DataStreamWriter

from spate.operators.ranking import LOAD_TIME
from spate.plans.marts.levels import daily_level_aggregates
from spate.streaming.jobs import StreamJob
from spate.streaming.loads import STATION_DAY_KEY, ReadingLoadStore
from spate.streaming.upserts import UpsertTable


class DailyLevels(StreamJob):
    """Maintains statistics per station-day. Each micro-batch recomputes only the affected station-days.

    The loads are also stored, because correcting a maximum requires all other values for that day.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.loads = ReadingLoadStore(spark, f"{folder}/loads")
        self.table = UpsertTable(spark, f"{folder}/table", STATION_DAY_KEY)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        readings = stream.withColumn("reading_date", to_date("reading_datetime"))
        return readings.select(
            "reading_id", *STATION_DAY_KEY, "water_level", LOAD_TIME
        ).writeStream.foreachBatch(self.apply)

    def apply(self, loads: DataFrame, batch_id: int) -> None:
        """Store a micro-batch's loads and recompute the current and previous station-days of its readings."""
        with self.loads.adding(loads, batch_id) as affected_loads:
            daily_groups = self.loads.of_days(affected_loads).groupBy(*STATION_DAY_KEY)
            daily_stats = daily_groups.agg(
                count("water_level").alias("reading_count"), *daily_level_aggregates()
            )
            affected_keys = affected_loads.select(*STATION_DAY_KEY).distinct()
            self.table.upsert(
                daily_stats.join(affected_keys.hint("merge"), list(STATION_DAY_KEY)),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.table.read().filter(col("reading_count") > 0)
