"""Edge case tests for column expressions."""

from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, parse_json

from spate.functions import geo, json_values, stats, text, times
from spate.session import session_options


def evaluate(spark, function, values: list, data_type: str = "string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns", "Asia/Kathmandu"])
def test_parse_iso_time_returns_utc_in_any_session_time_zone(spark, zone):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    valid_inputs = [
        "2024-03-10T02:30:00",
        "2024-03-10T02:30:00Z",
        "2024-03-10T03:30:00+01:00",
        "2024-03-09T23:00:00.0-0330",
    ]
    invalid_inputs = [
        "2024-02-30T00:00:00",
        "2024-03-10T24:00:00",
        "2024",
        "now",
        "2024-03-10T02:30:00\n",
        "",
        None,
    ]
    with session_options(spark, {"spark.sql.session.timeZone": zone}):
        parsed = evaluate(spark, times.parse_iso_time, valid_inputs + invalid_inputs)
    assert parsed == [dst_gap_time] * len(valid_inputs) + [None] * len(invalid_inputs)


def test_time_buckets_align_to_the_hour_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2024, 3, 10, 2),
        datetime(2024, 3, 10, 2, 59, 59, 9),
    ]
    bucket_starts = evaluate(
        spark,
        lambda ts: times.time_bucket_start(
            times.time_bucket_index(ts, times.HOUR), times.HOUR
        ),
        timestamps,
        "timestamp_ntz",
    )
    assert bucket_starts == [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]


def test_seconds_between_preserves_fraction_and_sign(spark):
    midnight = times.time_literal(date(2024, 3, 10))
    timestamps = [
        datetime(2024, 3, 10, 4),
        datetime(2024, 3, 9, 23, 59, 59, 999999),
        None,
    ]
    seconds = evaluate(
        spark,
        lambda ts: times.seconds_between(midnight, ts),
        timestamps,
        "timestamp_ntz",
    )
    assert seconds == [4 * 3600, -1e-6, None]


def test_time_literal_converts_aware_datetime_to_utc(spark):
    noon_utc_plus_2 = datetime(2024, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert evaluate(spark, lambda _: times.time_literal(noon_utc_plus_2), [""]) == [
        datetime(2024, 1, 1, 10)
    ]


def test_title_case_splits_at_spaces_only_and_is_idempotent(spark):
    raw = ["  river-SIDE o'neil ", "\tété  åre\n", "a\u00a0b", "", None]
    cleaned = ["River-side O'neil", "\tété  Åre\n", "A\u00a0b", "", None]
    assert evaluate(spark, text.title_case, raw + cleaned) == cleaned + cleaned


def test_station_of_measure(spark):
    urls = [
        "https://a-b.example/measures/007-level-m",
        "bare",
        "measures/",
        "measures/-level",
        None,
    ]
    assert evaluate(spark, text.station_of_measure, urls) == [
        "007",
        "bare",
        None,
        None,
        None,
    ]


def test_decode_utf8_replaces_invalid_bytes_like_python(spark):
    rng = np.random.default_rng(1)
    edge_bytes = np.array(
        [0x41, 0x80, 0xBF, 0xC0, 0xC2, 0xE0, 0xA0, 0xED, 0xF0, 0x90, 0xF4, 0xFF],
        np.uint8,
    )
    blobs = [rng.choice(edge_bytes, length % 7).tobytes() for length in range(700)]
    assert evaluate(spark, text.decode_utf8, blobs, "binary") == [
        blob.decode(errors="replace") for blob in blobs
    ]


@pytest.mark.parametrize(
    ("reader", "accepted"),
    [
        (
            json_values.decimal_number,
            {"3": 3.0, '"3"': 3.0, "2.0": 2.0, "4294967296": 2.0**32, "1e-2": 0.01},
        ),
        (
            json_values.json_number,
            {"3": 3.0, "2.0": 2.0, "4294967296": 2.0**32, "1e-2": 0.01},
        ),
        (json_values.json_long, {"3": 3, "4294967296": 2**32}),
        (json_values.json_int, {"3": 3}),
        (json_values.json_boolean, {"true": True}),
    ],
)
def test_json_readers_accept_only_matching_types(spark, reader, accepted):
    documents = [
        "3",
        '"3"',
        "2.0",
        "4294967296",
        "1e-2",
        "1e999",
        '"NaN"',
        '"3f"',
        "true",
        '"true"',
        "[3]",
        "null",
    ]
    values = evaluate(spark, lambda document: reader(parse_json(document)), documents)
    assert values == [accepted.get(document) for document in documents]


def test_correlation_with_a_constant_is_null(spark):
    df = spark.range(100).select(
        col("id").cast("double").alias("x"), lit(0.1).alias("flat")
    )
    row = df.agg(
        stats.pearson(col("x"), col("flat")), stats.pearson(col("x"), -col("x"))
    ).first()
    assert row[0] is None and row[1] == pytest.approx(-1)


def test_great_circle_distance_is_accurate_up_to_antipode(spark):
    def distance_from_origin(longitude):
        zero = lit(0.0)
        return geo.chord_to_arc(
            geo.chord_distance(
                geo.to_cartesian(zero, zero), geo.to_cartesian(zero, longitude)
            )
        )

    distances = evaluate(spark, distance_from_origin, [0.0, 1.0, 180.0, None], "double")
    assert distances == [
        0,
        pytest.approx(111.194927),
        pytest.approx(20015.086796),
        None,
    ]
