"""A sort-merge range join that matches keys to their prefixes.

In sort order, the keys with a given prefix form one interval, and any two such intervals are nested or disjoint. A
sweep over the sorted interval endpoints and keys therefore only needs a stack of the open intervals.
"""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    desc,
    explode,
    from_json,
    get,
    inline,
    last,
    lit,
    sequence,
    struct,
    substring,
    unhex,
    when,
)

from spate.llm.columns import uniform
from spate.operators.frames import stack

_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 4
_BOUNDARY_LENGTH = 512


def with_prefix_stack(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each ``key`` and ``row`` with ``stack``: the ``entry`` of every matching ``prefix``, shortest first.

    Keys and prefixes must be distinct and non-null, and both DataFrames must be cheap to reread. Keys are partitioned
    into ranges of similar size that are swept in parallel; each interval is replicated to every range it overlaps.
    """
    boundaries = _compute_range_boundaries(
        keys.select("key").union(prefixes.select("prefix"))
    )
    # UTF-8 never contains the byte FF, so the upper bound sorts after every key with the prefix and before later keys.
    lower = col("prefix")
    upper = concat("prefix", unhex(lit("FF")).cast("string"))
    range_indices = sequence(
        _find_range_index(lower, boundaries), _find_range_index(upper, boundaries)
    )
    endpoints = array(
        *(
            struct(key.alias("key"), lit(step).alias("step"))
            for key, step in ((lower, 1), (upper, -1))
        )
    )
    intervals = prefixes.withColumn("range", explode(range_indices)).select(
        "range", "entry", inline(endpoints)
    )
    probes = keys.select(
        "key",
        "row",
        _find_range_index(col("key"), boundaries).alias("range"),
        lit(0).alias("step"),
    )

    window = (
        Window.partitionBy("range")
        .orderBy("key", desc("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(window).cast("int")
    max_depth = (
        intervals.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1
    )
    stack_entries = [
        last(
            when((col("step") == 1) & (col("depth") == level), col("entry")),
            ignorenulls=True,
        ).over(window)
        for level in range(1, max_depth + 1)
    ]
    events = (
        stack([probes, intervals])
        .withColumn("depth", depth)
        .withColumn("slots", array(*stack_entries))
    )
    return events.filter(col("step") == 0).select(
        "key", "row", F.slice("slots", 1, col("depth")).alias("stack")
    )


def _compute_range_boundaries(keys: DataFrame) -> list[str]:
    """Sample boundaries for evenly sized key ranges. Their number scales with shuffle partitions, not row count."""
    n_ranges = _RANGES_PER_PARTITION * int(
        keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample = keys.filter(uniform("key") * keys.count() < n_ranges * _SAMPLES_PER_RANGE)
    truncated_keys = sample.select(substring("key", 1, _BOUNDARY_LENGTH)).collect()
    return sorted({key for (key,) in truncated_keys})[::_SAMPLES_PER_RANGE]


def _find_range_index(key: Column, boundaries: list[str]) -> Column:
    """Count the boundaries less than or equal to the key, using binary search."""
    boundary_array = from_json(lit(json.dumps(boundaries)), "array<string>")
    strides = lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])
    return aggregate(
        strides,
        lit(0),
        lambda i, stride: when(
            get(boundary_array, i + stride - 1) <= key, i + stride
        ).otherwise(i),
    )
