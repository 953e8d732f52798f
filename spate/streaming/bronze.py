"""Bronze layer: raw, unparsed messages stored as JSON Lines, partitioned by topic and ingestion date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from spate.functions.text import decode_utf8
from spate.functions.times import JSON_TIME_FORMAT, to_utc
from spate.operators.frames import stack
from spate.sources.topics import TOPICS, Broker
from spate.streaming import jobs

RECORD_SCHEMA = "data string, kafka_timestamp timestamp_ntz, ingest_timestamp timestamp_ntz, date_str string"


def to_bronze_records(messages: DataFrame) -> DataFrame:
    """Convert messages to bronze records by decoding the payload and adding the UTC ingestion timestamp and date."""
    ingest_timestamp = to_utc(current_timestamp())
    return messages.select(
        decode_utf8(col("payload")).alias("data"),
        "kafka_timestamp",
        ingest_timestamp.alias("ingest_timestamp"),
        to_date(ingest_timestamp).cast("string").alias("date_str"),
    )


def start_topic_ingestion(
    messages: DataFrame,
    output_path: str,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start ingesting one stream. The checkpoint and sink metadata log give exactly-once writes across restarts."""
    writer = (
        to_bronze_records(messages)
        .writeStream.format("json")
        .outputMode("append")
        .partitionBy("date_str")
    )
    writer = writer.options(
        path=output_path, ignoreNullFields=False, **JSON_TIME_FORMAT
    )
    return jobs.start(messages.sparkSession, writer, checkpoint_path, every)


def ingest(
    spark: SparkSession,
    broker: Broker,
    output_root: str,
    checkpoint_root: str,
    topics: Sequence[str] = TOPICS,
    every: str | None = None,
) -> None:
    """Ingest each topic with its own query and checkpoint, wait for termination, and propagate any failure.

    Without a trigger interval (``every``), the queries stop once they have processed all available data, and the
    next call resumes from their checkpoints.
    """
    queries = []
    try:
        for topic in topics:
            messages = broker.read_stream(spark, topic)
            queries.append(
                start_topic_ingestion(
                    messages,
                    f"{output_root}/{topic}",
                    f"{checkpoint_root}/{topic}",
                    every,
                )
            )
        jobs.await_all_termination(queries)
    finally:
        for query in queries:
            query.stop()


def read(spark: SparkSession, root: str, topics: Sequence[str] = TOPICS) -> DataFrame:
    """Read the committed records for the given topics, adding a ``topic`` column."""

    def read_topic(topic: str) -> DataFrame:
        records = (
            spark.read.schema(RECORD_SCHEMA)
            .options(**JSON_TIME_FORMAT)
            .json(f"{root}/{topic}")
        )
        return records.select(lit(topic).alias("topic"), "*")

    return stack(map(read_topic, topics))
