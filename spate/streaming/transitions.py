"""Incrementally maintain severity transitions from a stream of repeated warning snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_list, every, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter

from spate.functions.times import week_start
from spate.operators.frames import stack
from spate.operators.skew import find_hot_keys
from spate.operators.timeline import Timeline
from spate.plans.codes import INACTIVE_LEVEL, MOST_SEVERE_LEVEL
from spate.streaming.jobs import StreamJob
from spate.streaming.upserts import UpsertTable
from spate.workspace import staged

_OBSERVATION_COLUMNS = (
    "warning_id",
    "seen_at",
    "flood_area_id",
    "severity_level",
    "week",
)
_WARNING_WEEK_KEY = ["warning_id", "week"]


class WarningTransitions(StreamJob):
    """Tracks each warning's first observation and every subsequent change in severity level.

    A late-arriving observation can change whether the next one counts as a transition, so the table stores every
    distinct observation with its previous level, partitioned by week. A small index table records the weeks in which
    each warning was observed, so a batch reads only a few partitions regardless of how long the stream has run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertTable(
            spark, f"{folder}/table", ["warning_id", "seen_at"], partition_by=["week"]
        )
        self.weeks = UpsertTable(spark, f"{folder}/weeks", _WARNING_WEEK_KEY)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        valid_df = stream_df.filter(
            col("severity_level").between(MOST_SEVERE_LEVEL, INACTIVE_LEVEL)
        )
        observations_df = valid_df.withColumnRenamed(
            "processed_at", "seen_at"
        ).withColumn("week", week_start(col("seen_at")))
        return observations_df.select(*_OBSERVATION_COLUMNS).writeStream.foreachBatch(
            self.apply
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch with the stored history and upsert the new observations and their successors."""
        if self.table.has_applied(batch_id):
            return
        with staged(batch_df.distinct(), "sightings") as incoming_df:
            self.weeks.upsert(
                incoming_df.select(*_WARNING_WEEK_KEY).distinct(), batch_id
            )
            dfs = [incoming_df.withColumn("is_new", lit(True))]
            if self.table.log.exists():
                dfs.append(
                    self.stored_around(incoming_df).select(
                        *_OBSERVATION_COLUMNS, lit(False).alias("is_new")
                    )
                )
            with staged(
                stack(dfs)
                .groupBy(*_OBSERVATION_COLUMNS)
                .agg(every("is_new").alias("is_new")),
                "known",
            ) as merged_df:
                timeline = Timeline.of(
                    merged_df,
                    "warning_id",
                    "seen_at",
                    hot=find_hot_keys(merged_df, "warning_id"),
                )
                lagged_df = timeline.with_previous(
                    "previous", ["severity_level", "is_new"]
                ).rows
                changed_df = lagged_df.filter(col("is_new") | col("previous.is_new"))
                previous_level = col("previous.severity_level").alias("previous_level")
                self.table.upsert(
                    changed_df.select(*_OBSERVATION_COLUMNS, previous_level).hint(
                        "rebalance", "week"
                    ),
                    batch_id,
                )

    def stored_around(self, observations_df: DataFrame) -> DataFrame:
        """Read stored observations of the same warnings, pruned to weeks that may contain a predecessor or successor."""
        batch_keys_df = observations_df.select(*_WARNING_WEEK_KEY).distinct()
        warning_ids_df = batch_keys_df.select("warning_id").distinct()
        adjacent_window = (
            Window.partitionBy("warning_id").orderBy("week").rowsBetween(-1, 1)
        )
        week_index_df = self.weeks.read(among=warning_ids_df).withColumn(
            "nearby", collect_list("week").over(adjacent_window)
        )
        weeks_df = (
            week_index_df.join(batch_keys_df, _WARNING_WEEK_KEY, "semi")
            .select(explode("nearby"))
            .distinct()
        )
        return self.table.read(
            col("week").isin([week for (week,) in weeks_df.collect()]),
            among=warning_ids_df,
        )

    def read(self) -> DataFrame:
        previous_level = col("previous_level")
        level = col("severity_level")
        transition_type = (
            when(previous_level.isNull(), "first_seen")
            .when(level == INACTIVE_LEVEL, "ended")
            .when(level < previous_level, "escalated")
            .otherwise("eased")
        )
        transitions_df = self.table.read().filter(~previous_level.eqNullSafe(level))
        return transitions_df.select(
            "warning_id",
            "seen_at",
            "flood_area_id",
            previous_level,
            level,
            transition_type.alias("transition"),
        )
