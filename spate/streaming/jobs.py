"""Shared utilities for starting streaming jobs, awaiting termination and backfilling from a stored table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spate.functions.times import time_literal
from spate.session import default_options
from spate.sources.compression import compact_files
from spate.sources.file_streams import SMALL_SPLIT_OPTIONS, build_rate_limited_reader

# Late data is never dropped, so state grows with the number of keys. RocksDB keeps it on disk and off the heap.
_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Small row groups let all cores read an input batch in parallel, even if it was written as a few large files.
_INBOX_ROW_GROUP_BYTES = 4 * 2**20


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query with the trigger interval ``every`` (e.g. ``"15 minutes"``), or ``availableNow`` if omitted.

    The checkpoint permanently fixes the number of state partitions: ``spark.sql.shuffle.partitions`` if set on the
    session, otherwise the number of cores. State store options set on the session also take precedence.
    """
    partition_options = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with default_options(
        spark, {**_STATE_OPTIONS, **SMALL_SPLIT_OPTIONS, **partition_options}
    ):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def await_all_termination(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def deliveries(df: DataFrame, arrival_column: str, count: int) -> list[DataFrame]:
    """Split a DataFrame into ``count`` batches over equal time ranges of ``arrival_column``, which must be non-null."""
    arrival_time = col(arrival_column)
    min_time, max_time = df.agg(F.min(arrival_time), F.max(arrival_time)).first()
    if min_time is None:
        return [df]
    starts = [
        time_literal(min_time + (max_time - min_time) * index / count)
        for index in range(count)
    ]
    bounded_batches = [
        df.filter((arrival_time >= begin) & (arrival_time < end))
        for begin, end in pairwise(starts)
    ]
    return [*bounded_batches, df.filter(arrival_time >= starts[-1])]


class StreamJob(ABC):
    """Base class for streaming jobs that maintain a table.

    ``folder`` holds both the table and the checkpoint, as neither is valid without the other.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the job on a stream, or resume it from its checkpoint."""
        return start(
            self.spark, self.writer(stream), f"{self.folder}/checkpoint", every
        )

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the job's input directory, process all available data, then stop the job."""
        input_path = f"{self.folder}/inbox"
        writer = df.write.mode("append").options(**compact_files(self.spark, "parquet"))
        writer.option("parquet.block.size", _INBOX_ROW_GROUP_BYTES).parquet(input_path)
        await_all_termination(
            [
                self.start(
                    build_rate_limited_reader(self.spark)
                    .schema(df.schema)
                    .parquet(input_path)
                )
            ]
        )

    def backfill(
        self, df: DataFrame, arrival_column: str, num_batches: int = 3
    ) -> DataFrame:
        """Replay a stored table in arrival order, in at least ``num_batches`` micro-batches, and return the result."""
        for batch_df in deliveries(df, arrival_column, num_batches):
            self.deliver(batch_df)
        return self.read()
