"""Compare the jobs that parse raw responses with a row-by-row reference built on Python's JSON parser."""

from collections import defaultdict
from datetime import timedelta

import pytest

from spate.functions.times import utc_now
from spate.plans.layers import queries as layers
from spate.plans.layers import serving
from spate.plans.maintenance import queries as maintenance
from spate.plans.quality import queries as quality
from spate.sources import topics
from spate.sources.dated import resolve_dates
from spate.sources.tables import SCHEMAS, read_table, table_path
from spate.streaming import queries as streaming
from tests.support import brute_force
from tests.support.compare import assert_rows, collect_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_one_allowed_row_per_key(
    rows: list[tuple], allowed: dict[str, set[tuple]]
) -> None:
    assert sorted(row[0] for row in rows) == sorted(allowed)
    for row in rows:
        assert row in allowed[row[0]]


@pytest.mark.parametrize("topic", topics.TOPICS)
def test_silver_matches_reference(spark, data_dir, topic):
    query = getattr(layers, "silver_" + topic.replace("-", "_"))
    assert_rows(query(spark, data_dir), brute_force.silver(data_dir, topic))


@pytest.mark.parametrize("topic", topics.TOPICS)
def test_gold_matches_reference(spark, data_dir, topic):
    started_at = utc_now()
    rows = collect_rows(
        getattr(layers, "gold_" + topic.replace("-", "_"))(spark, data_dir)
    )
    assert_rows([row[:-1] for row in rows], brute_force.gold(data_dir, topic))
    (ingested_at,) = {row[-1] for row in rows}
    assert started_at <= ingested_at <= utc_now()


@pytest.mark.parametrize(
    ("query", "topic", "to_row"),
    [
        (layers.serving_stations, topics.STATIONS, brute_force.serving_station),
        (layers.serving_flood_areas, topics.FLOOD_AREAS, brute_force.serving_area),
        (
            layers.serving_flood_warnings,
            topics.FLOOD_WARNINGS,
            brute_force.serving_warning,
        ),
    ],
)
def test_serving_rows_match_complete_records_from_latest_poll(
    spark, data_dir, query, topic, to_row
):
    allowed = brute_force.get_latest_snapshots(data_dir, topic, to_row)
    assert_one_allowed_row_per_key(collect_rows(query(spark, data_dir)), allowed)


def test_serving_readings_are_deduplicated_per_topic(spark, data_dir):
    rows = collect_rows(layers.serving_readings(spark, data_dir))
    for topic in topics.READING_TOPICS:
        allowed = brute_force.get_latest_snapshots(
            data_dir, topic, brute_force.serving_reading
        )
        assert_one_allowed_row_per_key(
            [row[1:] for row in rows if row[0] == topic], allowed
        )


def allowed_loads(data_dir: str, topic: str) -> dict[tuple, set[tuple]]:
    to_row = {
        topics.STATIONS: brute_force.serving_station,
        topics.FLOOD_AREAS: brute_force.serving_area,
        topics.FLOOD_WARNINGS: brute_force.stored_warning,
    }.get(topic, brute_force.stored_reading)
    allowed = defaultdict(set)
    for record, item in brute_force.iter_bronze_items(data_dir, topic):
        row = (*to_row(item), record["kafka_timestamp"], record["date_str"])
        if row[0] is not None:
            allowed[row[0], row[-2]].add(((row[0], row[-2]), *row))
    return allowed


@pytest.mark.parametrize(
    "topic",
    [topics.STATIONS, topics.FLOOD_AREAS, topics.FLOOD_WARNINGS, topics.WATER_LEVELS],
)
def test_report_tables_have_one_row_per_id_and_poll(spark, data_dir, tmp_path, topic):
    table = serving.SERVING_TABLE_SPECS[topic].table
    records = read_table(spark, data_dir, "bronze_records")
    serving.overwrite_load_partitions(
        serving.parse_serving_items(records, topic),
        topic,
        str(tmp_path),
        resolve_dates(records),
    )
    stored_df = spark.read.schema(f"{SCHEMAS[table]}, date_str string").parquet(
        table_path(str(tmp_path), table)
    )
    keyed_rows = [((row[0], row[-2]), *row) for row in collect_rows(stored_df)]
    assert_one_allowed_row_per_key(keyed_rows, allowed_loads(data_dir, topic))


def test_history_upsert(spark, data_dir):
    result = maintenance.historical_readings_upsert(spark, data_dir)
    target = brute_force.get_latest_loads(
        data_dir, "historical_readings", result.columns[:-1]
    )
    source = brute_force.get_latest_snapshots(
        data_dir, topics.HISTORICAL_READINGS, brute_force.stored_reading
    )
    assert_one_allowed_row_per_key(
        collect_rows(result), brute_force.expected_merge_result(target, source)
    )


def test_active_warnings_merge(spark, data_dir):
    result = maintenance.active_warnings_merge(spark, data_dir)
    latest = brute_force.get_latest_loads(
        data_dir, "flood_warnings", result.columns[:-1]
    )
    target = {key: row for key, row in latest.items() if row[2] != 4}
    source = brute_force.get_latest_snapshots(
        data_dir, topics.FLOOD_WARNINGS, brute_force.active_warning
    )
    merged = brute_force.expected_merge_result(target, source)
    active_warnings = {
        key: rows for key, rows in merged.items() if any(row[2] != 4 for row in rows)
    }
    assert_one_allowed_row_per_key(collect_rows(result), active_warnings)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (layers.landed_files_publish, brute_force.landed_files),
        (layers.poll_cycles_to_silver, brute_force.sent_items),
        (layers.stored_objects_to_silver, brute_force.recovered_items),
        (layers.topics_to_gold_run, brute_force.layer_counts),
        (quality.bronze_quarantine, brute_force.quarantine),
        (quality.payload_counts, brute_force.payload_counts),
        (maintenance.readings_checked_append, brute_force.checked_append),
        (streaming.stream_current_levels, brute_force.current_levels),
    ],
)
def test_query_matches_reference(spark, data_dir, query, expected):
    assert_rows(query(spark, data_dir), expected(data_dir))


def as_text(payload: bytes | None) -> str | None:
    return None if payload is None else payload.decode(errors="replace")


def test_bronze_ingests_each_subscribed_message_exactly_once(spark, data_dir):
    started_at = utc_now() - timedelta(milliseconds=1)
    rows = collect_rows(streaming.bronze_ingest_stream(spark, data_dir))
    sent_messages = [
        (row["topic"], as_text(row["payload"]), row["kafka_timestamp"])
        for row in brute_force.table(data_dir, "topic_messages")
        if row["topic"] in topics.TOPICS
    ]
    assert_rows([row[:3] for row in rows], sent_messages)
    assert all(
        started_at <= ingested_at <= utc_now() and date == f"{ingested_at:%F}"
        for *_, ingested_at, date in rows
    )
