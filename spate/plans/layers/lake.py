"""Restartable pipeline from the message topics through bronze and silver to the gold and reporting tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    trim,
)

from spate.operators.frames import stack
from spate.plans.layers import gold, landed, serving
from spate.plans.layers.silver import SilverTable
from spate.session import run_concurrently
from spate.sources.dated import resolve_dates, filter_by_dates
from spate.sources.topics import STATIONS, TOPICS, Broker
from spate.streaming import bronze

LAYERS = ("bronze", "silver", "gold", "tables")


@dataclass(frozen=True)
class Lake:
    """A data lake holding the layers of all five topics under one root directory."""

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    def run(
        self,
        broker: Broker | None,
        dates: Sequence[str] | None = None,
        layers: Sequence[str] = LAYERS,
    ) -> None:
        """Ingest pending messages, then rebuild the downstream layers for the given ingestion dates (default: all).

        Each layer is idempotent and reads only persisted upstream data. To resume an interrupted run, rerun it
        either in full or with just the remaining ``layers``.
        """
        if unknown := sorted(set(layers) - set(LAYERS)):
            raise ValueError(f"Unknown layers {unknown}; choose from {LAYERS}.")
        if "bronze" in layers:
            if broker is None:
                raise ValueError("The bronze layer needs a broker to read from.")
            self.ingest(broker)

        def process_topic(topic: str) -> None:
            if "silver" in layers:
                self.silver(topic).load(self.bronze([topic]), dates)
            if "gold" in layers:
                gold.promote_to_gold(self.silver(topic), dates)
            if "tables" in layers:
                items = self._serving_items(topic, dates)
                serving.overwrite_load_partitions(
                    items,
                    topic,
                    self.data_dir,
                    resolve_dates(self.bronze([topic]), dates),
                )

        run_concurrently(self.spark, process_topic, TOPICS)

    def poll(self, folder: str, broker: Broker) -> DataFrame:
        """Publish a folder's new responses, ingest them and append them to silver. Return the unpublished files.

        Each step checkpoints its own progress, so the next polling cycle completes an interrupted one.
        """
        report = landed.publish_folder(self.spark, folder, broker, f"{self.root}/sent")
        self.ingest(broker)
        run_concurrently(
            self.spark,
            lambda topic: self.silver(topic).catch_up(self.bronze([topic])),
            TOPICS,
        )
        return report.filter(~col("published")).select("file_path", "reason")

    def sightings(self) -> DataFrame:
        """Return the silver row count and the first and last message timestamps per topic and item."""
        items = stack(
            self.silver(topic)
            .read()
            .select(lit(topic).alias("topic"), "id", "kafka_timestamp")
            for topic in TOPICS
        )
        return items.groupBy("topic", col("id").alias("item_id")).agg(
            count("*").alias("sightings"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )

    def ingest(self, broker: Broker, every: str | None = None) -> None:
        """Ingest all topics' pending messages into bronze, once or at the trigger interval ``every`` until stopped."""
        bronze.ingest(
            self.spark,
            broker,
            f"{self.root}/bronze",
            f"{self.root}/checkpoints",
            every=every,
        )

    @property
    def data_dir(self) -> str:
        """The data directory read by reports, charts and models."""
        return f"{self.root}/tables"

    def bronze(self, topics: Sequence[str] = TOPICS) -> DataFrame:
        """Read the bronze records for the given topics."""
        return bronze.read(self.spark, f"{self.root}/bronze", topics)

    def silver(self, topic: str) -> SilverTable:
        """Return the topic's silver table, including its rejects."""
        return SilverTable(self.spark, self.root, topic, self.file_format)

    def gold(self, topic: str) -> DataFrame:
        """Read the current version of the topic's gold table."""
        return gold.get_gold_table(self.spark, self.root, topic).read()

    def reconcile(self, dates: Sequence[str] | None = None) -> DataFrame:
        """Count each topic's rows in every stored layer to check for data loss or duplication."""

        def with_topic_and_layer(df: DataFrame, topic: str, layer: str) -> DataFrame:
            return df.withColumns({"topic": lit(topic), "layer": lit(layer)})

        dfs = [
            self.spark.range(1, numPartitions=1).select(
                explode(lit(list(TOPICS))).alias("topic")
            )
        ]
        for topic in TOPICS:
            silver = self.silver(topic)
            gold_ids = self.gold(topic).select(
                trim(gold.GOLD_TABLE_SPECS[topic].name_of("id")).alias("id")
            )
            dfs += [
                with_topic_and_layer(
                    filter_by_dates(self.bronze([topic]), dates).select(),
                    topic,
                    "bronze_rows",
                ),
                with_topic_and_layer(
                    silver.rejects(dates).filter(col("item_no").isNull()).select(),
                    topic,
                    "unreadable_records",
                ),
                with_topic_and_layer(silver.read(dates).select(), topic, "silver_rows"),
                with_topic_and_layer(gold_ids, topic, "gold_rows"),
            ]
        count_names = ("bronze_rows", "unreadable_records", "silver_rows", "gold_rows")
        counts = [count_if(col("layer") == layer).alias(layer) for layer in count_names]
        return (
            stack(dfs)
            .groupBy("topic")
            .agg(*counts, count_distinct("id").alias("distinct_ids"))
        )

    def _serving_items(self, topic: str, dates: Sequence[str] | None) -> DataFrame:
        """Read serving items from silver. Stations are reparsed from bronze because silver lacks the station type."""
        if topic == STATIONS:
            return serving.parse_serving_items(
                filter_by_dates(self.bronze([topic]), dates), topic
            )
        return self.silver(topic).read(dates)
