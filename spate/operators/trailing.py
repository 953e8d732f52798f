"""Rolling aggregates over a trailing time window, computed in linear time regardless of series density."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, lit, when

from spate.functions.stats import Summary
from spate.functions.times import time_bucket_index


def trailing_summaries(
    rows: DataFrame, key: str, time_col: str, span: timedelta, **summaries: Summary
) -> DataFrame:
    """Aggregate each key's rows over ``[t - span, t]`` for every distinct non-null timestamp ``t``.

    Rows with the same timestamp are pre-aggregated before the first shuffle. Time is then split into blocks one span
    long, and each partial aggregate gets a copy shifted one span later (``_echo``). The window for ``t`` consists of
    the originals in its block up to ``t`` plus the shifted copies in that block from ``t`` onward. Both are running
    aggregates, and no window partition holds more than one block of a key.
    """
    partials_df = rows.groupBy(key, time_col).agg(
        *[summary.of_rows().alias(name) for name, summary in summaries.items()]
    )

    is_shifted = col("_echo")
    effective_time = col("_at")
    block_window = Window.partitionBy(key, "_block")
    running_aggs = {}
    for name, summary in summaries.items():
        running_aggs[name] = summary.of_parts(
            when(~is_shifted, col(name)), block_window.orderBy(effective_time)
        )
        running_aggs[f"_echoed_{name}"] = summary.of_parts(
            when(is_shifted, col(name)), block_window.orderBy(effective_time.desc())
        )
    merged_aggs = [
        summary.merge(col(name), col(f"_echoed_{name}")).alias(name)
        for name, summary in summaries.items()
    ]
    return (
        partials_df.withColumn("_echo", explode(lit([False, True])))
        .withColumn(
            "_at", when(is_shifted, col(time_col) + lit(span)).otherwise(col(time_col))
        )
        .withColumn("_block", time_bucket_index(effective_time, span))
        .withColumns(running_aggs)
        .filter(~is_shifted)
        .select(key, time_col, *merged_aggs)
    )
