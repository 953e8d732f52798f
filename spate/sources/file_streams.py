"""Streaming file reads with micro-batches sized to the cluster, regardless of backlog size."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

BATCH_BYTES_OPTION = "spark.spate.batchBytesPerCore"

# Compressed readings expand 30x in memory, so sorting or aggregating a default-sized split would spill.
SMALL_SPLIT_OPTIONS = {"spark.sql.files.maxPartitionBytes": "16m"}

_DEFAULT_BATCH_BYTES = str(256 * 2**20)
# By default, Spark skips files over a week older than the newest one, which could drop restored or late files.
_MAX_FILE_AGE = "36500d"


def build_rate_limited_reader(
    spark: SparkSession, **options: object
) -> DataStreamReader:
    """Build a stream reader that does not skip old files.

    Micro-batches are limited to ``spark.spate.batchBytesPerCore`` per core unless ``options`` sets its own rate limit.
    """
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if "maxfilespertrigger" not in map(str.lower, options):
        bytes_per_core = int(spark.conf.get(BATCH_BYTES_OPTION, _DEFAULT_BATCH_BYTES))
        reader = reader.option(
            "maxBytesPerTrigger", bytes_per_core * spark.sparkContext.defaultParallelism
        )
    return reader.options(**options)
