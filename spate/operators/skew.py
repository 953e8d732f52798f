"""Hot key detection and data skew mitigation."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, to_date

from spate.session import shipped

HOT_KEY_ROWS_OPTION = "spark.spate.hotKeyRows"
DENSE_DAY_ROWS_OPTION = "spark.spate.denseDayRows"

_DEFAULT_LIMITS = {HOT_KEY_ROWS_OPTION: "100000", DENSE_DAY_ROWS_OPTION: "2000"}
_SAMPLE_ROWS_PER_HOT_KEY = 100


def find_hot_keys(df: DataFrame, key: str, time_col: str | None = None) -> DataFrame:
    """Return the non-null keys with more than ``spark.spate.hotKeyRows`` rows, scanning only the key column.

    If ``time_col`` is given, a key is also hot if it has more than ``spark.spate.denseDayRows`` rows on any day.
    Hot keys only affect how work is partitioned, never the computed results.
    """

    def exceeds_threshold(column: str, config_key: str) -> Column:
        return col(column) > int(
            df.sparkSession.conf.get(config_key, _DEFAULT_LIMITS[config_key])
        )

    non_null_df = df.filter(col(key).isNotNull())
    is_hot = exceeds_threshold("size", HOT_KEY_ROWS_OPTION)
    if time_col is None:
        key_counts = non_null_df.groupBy(key).agg(count("*").alias("size"))
    else:
        daily_counts = non_null_df.groupBy(key, to_date(time_col)).count()
        key_counts = daily_counts.groupBy(key).agg(
            F.sum("count").alias("size"), F.max("count").alias("busiest_day")
        )
        is_hot |= exceeds_threshold("busiest_day", DENSE_DAY_ROWS_OPTION)
    return key_counts.filter(is_hot).select(key)


def estimate_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Estimate from a sample which keys, including null, have about ``spark.spate.hotKeyRows`` rows or more.

    Use this for nearly unique keys, where `find_hot_keys` would shuffle every key. It also only affects partitioning.
    """
    threshold = int(
        df.sparkSession.conf.get(
            HOT_KEY_ROWS_OPTION, _DEFAULT_LIMITS[HOT_KEY_ROWS_OPTION]
        )
    )
    fraction = _SAMPLE_ROWS_PER_HOT_KEY / max(threshold, _SAMPLE_ROWS_PER_HOT_KEY)
    key_counts = (
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(count("*").alias("size"))
    )
    return key_counts.filter(col("size") > threshold * fraction).select(key)


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``left`` to ``right`` so that adaptive query execution (AQE) can split its hot keys.

    AQE skips this optimization in two cases. The first is when a side does not come directly from a shuffle, such as
    an aggregate on the join keys; rebalancing ``right`` restores the shuffle and also reveals whether it is small
    enough to broadcast. The second is when the next step reuses the join's partitioning, so the join keys are
    replaced with new columns holding the same values.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return left.join(right.hint("rebalance"), join_keys, how).withColumns(
        {key: greatest(key, key) for key in join_keys}
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few input splits to use them; large scans are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before an expensive step. AQE sizes partitions by bytes alone, which would leave cores idle."""
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )
    return df.repartition(num_partitions, *keys)


def deduplicate_locally(stream: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch of a few thousand rows, without a shuffle.

    A streaming ``dropDuplicates`` has no map-side aggregation and would send all duplicates of a row to one task.
    """

    @shipped
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema.toNullable())
