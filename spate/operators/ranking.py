"""Top-N rows per group, deduplication by key, and most frequent keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, spark_partition_id

from spate.functions.times import time_literal

LOAD_TIME = "processed_at"


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``rank_col``.

    Spark pushes a small limit into every map task, so a key that holds most of the table shuffles only ``limit``
    rows per task. A limit too large for that optimization is first applied to each input partition.
    """

    def limit_per_group(
        input_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)

    if limit > 1 and limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("_part", spark_partition_id()), [*keys, "_part"]
        ).drop("_part")
    return limit_per_group(df, keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order, with all its columns."""
    return top_per_key(df, keys, order_by, 1, "_position").drop("_position")


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key's row with the greatest ``order_cols``; the other columns break ties deterministically."""
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_cols)]
    return first_per_key(df, keys, [desc(name) for name in (*order_cols, *tiebreakers)])


def get_latest_loads(df: DataFrame, key: str) -> DataFrame:
    """Return the most recently loaded row for each id in a table that is appended to on every poll."""
    return first_per_key(df, [key], [desc(LOAD_TIME)])


def filter_relevant_loads(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the loads needed to determine which rows matching ``condition`` are the latest for their id.

    A row can only be superseded by a later one, so the scan skips everything loaded before the first matching
    row.
    """
    first_load_time = df.filter(condition).agg(F.min(LOAD_TIME)).first()[0]
    return df.filter(col(LOAD_TIME) >= time_literal(first_load_time))


def most_frequent(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return a column's top ``limit`` values by ``row_count``, breaking ties by ascending value with nulls last."""
    counts = df.groupBy(key).agg(count("*").alias("row_count"))
    return counts.orderBy(desc("row_count"), asc_nulls_last(key)).limit(limit)
