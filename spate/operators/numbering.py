"""Skew-resistant row numbering per key, even when most of a key's rows are identical."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, length, spark_partition_id

from spate.operators.skew import skew_join
from spate.workspace import materialize


def with_row_numbers(
    df: DataFrame, key: str, order: Sequence[str], output_col: str, keep: Sequence[str]
) -> DataFrame:
    """Return each row's non-null key, 1-based row number (``order`` ascending, nulls last) and ``keep`` columns.

    Rows are sorted into evenly sized files, so a key or a run of identical rows can span several files. The row number
    is the row's index within its file plus an offset, so the only window processes one row per file and key.
    """
    sort_columns = [asc_nulls_last(column) for column in order]
    sorted_df = df.withColumn("_split", spark_partition_id()).orderBy(
        key, *sort_columns, "_split"
    )
    indexed = materialize(
        sorted_df.select(key, *keep, spark_partition_id().alias("_range")), "sorted"
    ).withColumns(
        {"_file": col("_metadata.file_name"), "_index": col("_metadata.row_index")}
    )
    file_stats = indexed.groupBy(key, "_range", "_file").agg(
        count("*").alias("size"), F.min("_index").alias("start")
    )
    file_window = Window.partitionBy(key).orderBy("_range", length("_file"), "_file")
    offset = F.sum("size").over(file_window) - col("size") - col("start")
    with_offsets = skew_join(
        indexed,
        file_stats.select(key, "_file", offset.alias("_offset")),
        [key, "_file"],
    )
    return with_offsets.select(
        key, (col("_offset") + col("_index") + 1).alias(output_col), *keep
    )
