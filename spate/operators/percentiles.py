"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    expr,
    floor,
    lit,
    log1p,
    signum,
    when,
)

from spate.operators.frames import shared

# Values are binned on a signed log scale. Each bin is under 1% wide, so all doubles fit in at most 182,000 bins.
_BINS_PER_UNIT = 2**7


def reaches_rank(rank: Column, total: Column, percent: int | Column) -> Column:
    """Check whether ``rank >= ceil(percent * total / 100)``, using integer arithmetic to avoid rounding error."""
    return rank.cast("long") * 100 >= total * percent


def percentile_of_small_group(column: str, percent: int) -> Column:
    """Return an aggregate matching `exact_percentiles`, for groups whose distinct values fit in a task's memory."""
    # Reduce the fraction slightly so that floating-point error does not round 70 * 0.1 up to rank 8.
    fraction = percent / 100 * (1 - 1e-13)
    return expr(f"percentile_disc({fraction!r}D) WITHIN GROUP (ORDER BY `{column}`)")


def rank_candidates(
    rows: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int]
) -> DataFrame:
    """Return each group's distinct values near the given percentiles, with their exact ranks.

    ``copies`` is a value's row count, ``last_rank`` is the ascending rank of its last row, and ``total`` is the
    group size. Rows are pre-aggregated to counts before any shuffle. Cumulative sums are computed over a group's bins
    and then over the values in the few bins that contain a target rank, so no task sorts a group's rows.
    Keys must not be null; null values are ignored.
    """
    counts = shared(
        rows.filter(col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(count("*").alias("copies"))
    )
    histogram = counts.withColumn(
        "bin", floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_UNIT)
    )
    group_window = Window.partitionBy(*keys or [lit(0)])
    bins = (
        histogram.groupBy(*keys, "bin")
        .agg(F.sum("copies").alias("size"))
        .withColumn(
            "below", F.sum("size").over(group_window.orderBy("bin")) - col("size")
        )
        .withColumn("total", F.sum("size").over(group_window))
    )
    count_below = col("below")
    total = col("total")
    contains_target_rank = exists(
        lit(list(percents)),
        lambda pct: reaches_rank(count_below + col("size"), total, pct)
        & ~reaches_rank(count_below, total, pct),
    )
    bin_window = Window.partitionBy(*keys, "bin").orderBy(value)
    return histogram.join(bins.filter(contains_target_rank), [*keys, "bin"]).select(
        *keys,
        value,
        "copies",
        (count_below + F.sum("copies").over(bin_window)).alias("last_rank"),
        "total",
    )


def count_at_or_above_percentile(percent: int) -> Column:
    """Return an aggregate over `rank_candidates` that counts a group's rows at or above the percentile."""
    rank, total = col("last_rank"), col("total")
    return F.max(when(reaches_rank(rank, total, percent), total - rank + col("copies")))


def value_at_percentile(value: str, percent: int) -> Column:
    """Return an aggregate over `rank_candidates` that selects a group's value at the percentile."""
    return F.min(
        when(reaches_rank(col("last_rank"), col("total"), percent), col(value))
    )


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, **percents: int
) -> DataFrame:
    """Return the value at ascending rank ``ceil(percent * n / 100)`` for each group and ``name=percent``."""
    candidates = rank_candidates(rows, keys, value, list(percents.values()))
    return candidates.groupBy(*keys).agg(
        *[
            value_at_percentile(value, percent).alias(name)
            for name, percent in percents.items()
        ]
    )
