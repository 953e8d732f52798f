"""Check that Timeline matches standard per-key window functions, whichever hot keys it splits into time slices."""

import math
import statistics
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, explode, lit

from spate.functions.stats import Maximum, Moments, sample_std
from spate.operators.timeline import Timeline
from tests.support.compare import assert_rows

SCHEMA = "key string, time timestamp_ntz, id int, value double"
START = datetime(2024, 3, 9, 22)
HOT_KEYS = pytest.mark.parametrize(
    "hot", [[], ["big"], ["big", "stuck", "single", "absent"]], ids=len
)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(3)

    def generate_timestamp() -> datetime:
        quarter_hour = rng.choice([*range(30), *range(41, 44), 200])
        return START + timedelta(
            minutes=15 * quarter_hour,
            microseconds=rng.choice([0, 0, 1, -1, 420_000_000]),
        )

    keys = ["big"] * 300 + ["small"] * 40 + ["stuck"] * 60 + ["single"]
    records = [
        (
            key,
            generate_timestamp(),
            row_id,
            1e6 + 0.1 if key == "stuck" else rng.random(),
        )
        for row_id, key in enumerate(keys)
    ]
    return sorted(records)


def create_timeline(spark, rows: list[tuple], hot_keys: list[str]) -> Timeline:
    hot_keys_df = spark.range(1).select(
        explode(lit(hot_keys).cast("array<string>")).alias("key")
    )
    return Timeline.of(
        spark.createDataFrame(rows[::-1], SCHEMA),
        "key",
        "time",
        ["id"],
        hot=hot_keys_df,
    )


@HOT_KEYS
def test_lag_row_number_and_running_total(spark, rows, hot):
    result = (
        create_timeline(spark, rows, hot)
        .with_previous("previous", ["id"])
        .with_position("position")
    )
    result = result.with_running_total("total", col("id") % 3).rows
    expected = []
    for row in rows:
        preceding_ids = [
            other[2] for other in rows if other[0] == row[0] and other < row
        ]
        total = sum(row_id % 3 for row_id in [*preceding_ids, row[2]])
        expected.append(
            (
                row[2],
                preceding_ids[-1] if preceding_ids else None,
                len(preceding_ids) + 1,
                total,
            )
        )
    assert_rows(result.select("id", "previous.id", "position", "total"), expected)


@HOT_KEYS
@pytest.mark.parametrize("span", [timedelta(minutes=15), timedelta(hours=3)], ids=str)
def test_trailing_aggregates_include_both_bounds_and_ties(spark, rows, hot, span):
    result = (
        create_timeline(spark, rows, hot)
        .with_trailing(span, values=Moments("value"), ids=Maximum("id"))
        .rows
    )
    expected = []
    for key, time, row_id, _ in rows:
        window = [
            other
            for other in rows
            if other[0] == key and time - span <= other[1] <= time
        ]
        values = [other[3] for other in window]
        stddev = statistics.stdev(values) if len(values) > 1 else None
        expected.append(
            (
                row_id,
                len(values),
                statistics.fmean(values),
                stddev,
                max(other[2] for other in window),
            )
        )
    assert_rows(
        result.select(
            "id", "values.n", "values.mean", sample_std(col("values")), "ids.max"
        ),
        expected,
    )


@HOT_KEYS
def test_percentiles_and_join(spark, rows, hot):
    names = {"big": "Big", "small": None, "single": "Single", "absent": "Absent"}
    lookup_df = spark.createDataFrame(names.items(), "key string, name string")
    result = (
        create_timeline(spark, rows, hot)
        .with_percentiles("value", p7=7, p100=100)
        .joined_to(lookup_df)
        .rows
    )
    expected = []
    for key, _, row_id, _ in rows:
        values = sorted(other[3] for other in rows if other[0] == key)
        if key in names:
            expected.append(
                (
                    row_id,
                    values[math.ceil(7 * len(values) / 100) - 1],
                    values[-1],
                    names[key],
                )
            )
    assert_rows(result.select("id", "p7", "p100", "name"), expected)


@HOT_KEYS
def test_null_timestamps_sort_last(spark, hot):
    rows = [
        ("big", None, 1, 0.0),
        ("big", None, 0, 0.0),
        ("big", START, 3, 0.0),
        ("big", START + timedelta(9), 2, 0.0),
    ]
    result = create_timeline(spark, rows, hot).with_position("position").rows
    assert_rows(result.select("id", "position"), [(3, 1), (2, 2), (0, 3), (1, 4)])


def test_percentile_ranks_are_exact_for_non_hot_keys(spark):
    rows = [
        (str(size), START, row_id, row_id + 1.0)
        for size in (10, 70, 100)
        for row_id in range(size)
    ]
    percentiles = {f"p{percent}": percent for percent in (7, 10, 55, 90)}
    result = (
        create_timeline(spark, rows, [])
        .with_percentiles("value", **percentiles)
        .rows.select("key", *percentiles)
        .distinct()
    )
    assert_rows(
        result,
        [
            ("10", 1.0, 1.0, 6.0, 9.0),
            ("70", 5.0, 7.0, 39.0, 63.0),
            ("100", 7.0, 10.0, 55.0, 90.0),
        ],
    )


def test_window_duration_must_be_multiple_of_slice_duration(spark, rows):
    with pytest.raises(ValueError, match="multiple"):
        create_timeline(spark, rows, []).with_trailing(
            timedelta(minutes=20), values=Moments("value")
        )
