"""Message topics backed by a Kafka cluster or a file-based broker."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spate.functions.times import to_utc
from spate.sources.file_streams import build_rate_limited_reader
from spate.sources.filesystem import FileSystem

# The names of the feed's five topics.
FLOOD_WARNINGS = "flood-warnings"
FLOOD_AREAS = "flood-areas"
WATER_LEVELS = "water-levels"
STATIONS = "stations"
HISTORICAL_READINGS = "historical-readings"

TOPICS = (FLOOD_WARNINGS, FLOOD_AREAS, WATER_LEVELS, STATIONS, HISTORICAL_READINGS)
READING_TOPICS = (WATER_LEVELS, HISTORICAL_READINGS)

# Maximum message size accepted by the brokers.
MAX_MESSAGE_BYTES = 20_971_520

MESSAGE_SCHEMA = "kafka_timestamp timestamp_ntz, payload binary"


class Broker(Protocol):
    """Interface for publishing messages and consuming them as a stream."""

    def read_stream(self, spark: SparkSession, topic: str) -> DataFrame:
        """Stream a topic from its earliest message, as ``kafka_timestamp`` and ``payload`` columns."""

    def publish(self, messages: DataFrame) -> None:
        """Publish rows of ``topic``, ``kafka_timestamp``, ``payload`` and an optional identifying ``key``."""


@dataclass(frozen=True)
class KafkaBroker:
    """Broker backed by Spark's Kafka connector. ``options`` are passed to the connector unchanged."""

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_stream(self, spark: SparkSession, topic: str) -> DataFrame:
        """Subscribe to a topic, splitting its offset ranges across all cores even if it has a single partition."""
        options = self._options(
            {
                "subscribe": topic,
                "startingOffsets": "earliest",
                "minPartitions": spark.sparkContext.defaultParallelism,
            }
        )
        return self.to_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish messages with at-least-once delivery. Kafka sets each timestamp to the send time."""
        options = self._options({"kafka.max.request.size": MAX_MESSAGE_BYTES})
        records = _ensure_key_column(messages).select(
            "topic", "key", col("payload").alias("value")
        )
        records.write.format("kafka").options(**options).save()

    @staticmethod
    def to_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka connector records to the message schema."""
        return records.select(
            to_utc(col("timestamp")).alias("kafka_timestamp"),
            col("value").alias("payload"),
        )

    def _options(self, defaults: Mapping[str, object]) -> dict[str, object]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **defaults,
            **self.options,
        }


@dataclass(frozen=True)
class FolderBroker:
    """File-based broker with one Parquet directory per topic, for backfills, tests and deployments without Kafka."""

    root: str
    options: Mapping[str, str] = field(default_factory=dict)

    def folder(self, topic: str) -> str:
        """Return the directory that stores a topic's messages."""
        return f"{self.root}/topic={topic}"

    def read_stream(self, spark: SparkSession, topic: str) -> DataFrame:
        """Stream messages from a topic's directory, creating it if it does not exist."""
        FileSystem(spark).make_folder(self.folder(topic))
        return (
            build_rate_limited_reader(spark, **self.options)
            .schema(MESSAGE_SCHEMA)
            .parquet(self.folder(topic))
        )

    def publish(self, messages: DataFrame) -> None:
        """Append messages to their topic directories, skipping any whose key has already been published."""
        spark = messages.sparkSession
        if "key" in messages.columns and FileSystem(spark).exists(self.root):
            messages = messages.join(
                spark.read.schema("key string").parquet(self.root).select("key"),
                "key",
                "anti",
            )
        records = _ensure_key_column(messages).select(
            "topic", "key", "kafka_timestamp", "payload"
        )
        records.write.mode("append").partitionBy("topic").parquet(self.root)


def _ensure_key_column(messages: DataFrame) -> DataFrame:
    return (
        messages
        if "key" in messages.columns
        else messages.withColumn("key", lit(None).cast("string"))
    )
