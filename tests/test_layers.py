"""Tests for writes, overwrites, validation and reject reporting in the lake layer jobs."""

import json
import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from spate.operators.edits import SchemaMismatch
from spate.plans.layers import gold, landed, recovery, serving
from spate.plans.layers.lake import Lake
from spate.plans.layers.silver import ITEMS, REJECTS, SilverTable
from spate.plans.maintenance.readings import (
    append_valid_responses,
    delete_readings_before,
    merge_polled_history,
    write_partitioned_by_week,
    write_history,
)
from spate.plans.quality.feed import quarantine
from spate.sources import folders, topics
from spate.sources.tables import SCHEMAS, read_table
from spate.sources.versioned import VersionedTable
from tests.support import brute_force
from tests.support.compare import assert_rows

SENT_AT = datetime(2024, 3, 1, 12, 0, 0, 123456)
MONDAY, TUESDAY = "2024-03-04", "2024-03-05"


def response(*values) -> str:
    items = [
        {"@id": f"r{value}", "dateTime": "2024-03-01T00:00:00Z", "value": value}
        for value in values
    ]
    return json.dumps({"items": items})


def records(spark, *dated_payloads: tuple[str, str], topic: str = topics.WATER_LEVELS):
    return spark.createDataFrame(
        [
            (topic, payload, SENT_AT, SENT_AT, date_str)
            for date_str, payload in dated_payloads
        ],
        SCHEMAS["bronze_records"],
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_silver_rerun_overwrites_only_target_date_partitions(
    spark, tmp_path, file_format
):
    silver = SilverTable(
        spark, str(tmp_path / "the lake"), topics.WATER_LEVELS, file_format
    )
    silver.load(
        records(
            spark,
            (MONDAY, response(1)),
            (MONDAY, "busy"),
            (TUESDAY, response(2, "fault")),
        )
    )
    assert_rows(
        silver.rejects().select(
            "date_str", "item_no", "reason", col("offending_text").rlike("busy|fault")
        ),
        [(MONDAY, None, "bad_json", True), (TUESDAY, 2, "bad_value", True)],
    )

    silver.load(
        records(spark, (MONDAY, response(7)), (TUESDAY, response(3))), dates=[TUESDAY]
    )
    stored = silver.read().select("date_str", "kafka_timestamp", "value")
    assert_rows(stored, [(MONDAY, SENT_AT, 1.0), (TUESDAY, SENT_AT, 3.0)])
    assert_rows(silver.rejects().select("date_str"), [(MONDAY,)])

    silver.load(records(spark, (MONDAY, response())))
    assert_rows(silver.read().select("value"), [(3.0,)])
    assert silver.rejects().isEmpty()


def test_silver_rejects_non_object_items(spark, tmp_path):
    silver = SilverTable(spark, str(tmp_path), topics.WATER_LEVELS)
    silver.load(records(spark, (MONDAY, '{"items": [7, {"@id": "r"}, null]}')))
    assert_rows(silver.read().select("id"), [("r",)])
    assert_rows(
        silver.rejects().select("item_no", "reason"),
        [(1, "not_an_object"), (3, "not_an_object")],
    )


def test_merge_polled_history_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path
):
    loaded_at = datetime(2024, 3, 1)
    history = [
        ("old", "A", None, datetime(2023, 6, 1), 0.0, loaded_at),
        ("r1", "A", None, loaded_at, 0.0, loaded_at),
    ]
    table = write_history(
        spark.createDataFrame(history, SCHEMAS["historical_readings"]), str(tmp_path)
    )
    polls = records(spark, (MONDAY, response(1, 2)), topic=topics.HISTORICAL_READINGS)
    assert merge_polled_history(table, polls).metrics == {
        "inserted": 1,
        "updated": 1,
        "deleted": 0,
    }
    (unchanged_file,) = set(table.read(0).inputFiles()) & set(table.read().inputFiles())
    assert "week=2023-05-29" in unchanged_file
    assert not any(merge_polled_history(table, polls).metrics.values())


def test_silver_warnings_keep_the_flood_area_nested(spark, awkward_dir, tmp_path):
    SilverTable(spark, str(tmp_path), topics.FLOOD_WARNINGS).load(
        read_table(spark, awkward_dir, "bronze_records")
    )
    stored = spark.read.parquet(f"{tmp_path}/silver/{topics.FLOOD_WARNINGS}/data")
    assert stored.schema["flood_area"].dataType.names == [
        "county",
        "notation",
        "polygon",
        "river_or_sea",
    ]


@pytest.mark.parametrize(
    ("topic", "evolves"),
    [(topics.WATER_LEVELS, False), (topics.HISTORICAL_READINGS, True)],
)
def test_gold_is_fully_overwritten_and_evolves_schema_only_when_allowed(
    spark, tmp_path, topic, evolves
):
    silver = SilverTable(spark, str(tmp_path), topic)
    silver.load(
        records(spark, (MONDAY, response(1)), (TUESDAY, response(2)), topic=topic)
    )
    gold.promote_to_gold(silver)
    table = gold.promote_to_gold(silver, [TUESDAY])
    assert_rows(table.read().select("value"), [(2.0,)])

    table.overwrite(spark.range(1), evolve=True)
    if evolves:
        assert gold.promote_to_gold(silver).read().count() == 2
    else:
        with pytest.raises(SchemaMismatch):
            gold.promote_to_gold(silver)
        assert_rows(table.read(), [(0,)])


def test_serving_refresh_deduplicates_tied_records_deterministically(spark, tmp_path):
    polls = [
        (MONDAY, json.dumps({"items": [{"@id": "same", "value": value}]}))
        for value in range(20)
    ]
    for ordering in (polls, polls[::-1]):
        table = serving.refresh_table(
            records(spark, *ordering), str(tmp_path), topics.WATER_LEVELS
        )
    assert table.read().count() == 1
    assert_rows(table.read(0), table.read(1))


def test_quarantine_rerun_clears_fixed_records_for_target_dates(spark, tmp_path):
    path = str(tmp_path / "quarantine")
    quarantine(
        records(spark, (MONDAY, "busy"), (TUESDAY, "{}"), topic="odd/topic: 1%"), path
    )
    stored = quarantine(records(spark, (TUESDAY, response(1))), path, [TUESDAY])
    assert_rows(
        stored.select("topic", "date_str", "offending_text"),
        [("odd/topic: 1%", MONDAY, "busy")],
    )


def test_rejected_responses_are_reported_with_reason(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    table.overwrite(
        spark.createDataFrame(
            [], "reading_id string, water_level double, processed_at timestamp_ntz"
        )
    )
    polls = [response(1, None), response(2, "3"), '{"items": [{"value": 4}]}', "busy"]
    append_valid_responses(
        table,
        records(spark, *[(MONDAY, poll) for poll in polls]),
        str(tmp_path / "refused"),
    )
    assert_rows(table.read(), [("r1", 1.0, SENT_AT), ("rNone", None, SENT_AT)])
    reasons = spark.read.parquet(str(tmp_path / "refused")).select("reason")
    assert_rows(reasons, [("wrong_type:water_level",), ("no_id",), ("bad_json",)])


def test_layer_counts_reconcile_after_partial_and_repeated_runs(
    spark, awkward_dir, tmp_path
):
    broker = topics.FolderBroker(str(tmp_path / "topics"))
    lake = Lake(spark, str(tmp_path))
    messages = read_table(spark, awkward_dir, "topic_messages")
    in_first_batch = (col("kafka_offset") < 100) & (col("topic") != topics.STATIONS)
    broker.publish(messages.filter(in_first_batch))
    lake.run(broker)
    assert_rows(
        lake.reconcile().filter(col("topic") == topics.STATIONS),
        [(topics.STATIONS, 0, 0, 0, 0, 0)],
    )

    broker.publish(messages.filter(~in_first_batch))
    lake.run(broker, layers=["bronze"])
    lake.run(broker)
    assert_rows(lake.reconcile(), brute_force.layer_counts(awkward_dir))


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, body in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(body)
    return str(folder)


def test_files_are_published_as_equivalent_single_line_json(
    spark, awkward_dir, tmp_path
):
    bodies = {
        file["file_path"]: file["body"].encode()
        for file in brute_force.table(awkward_dir, "landed_files")
    }
    files = folders.read_files(spark, write_files(tmp_path / "saved", bodies))
    broker = topics.FolderBroker(str(tmp_path / "topics"))
    report = landed.publish(files, broker, str(tmp_path / "report"))

    messages = spark.read.parquet(broker.root).collect()
    assert not any(b"\n" in message.payload for message in messages)
    assert_rows(
        [(message.topic, json.loads(message.payload)) for message in messages],
        [
            (topic, brute_force.parse_leading_object(bodies[path]))
            for path, _, topic, _, published in brute_force.landed_files(awkward_dir)
            if published
        ],
    )
    assert {"irregular_name", "unknown_kind"} <= {
        row.reason for row in report.filter("NOT published").collect()
    }


def test_size_limit_counts_bytes_not_characters(spark):
    name = "20240301_120000_stations.json"
    files = spark.createDataFrame(
        [(f"a/{name}", '{"a":"e"}'), (f"b/{name}", '{"a":"é"}')],
        SCHEMAS["landed_files"],
    )
    assert_rows(
        landed.route_files(files, max_bytes=9).select("published", "reason"),
        [(True, None), (False, "too_large")],
    )


def test_stored_objects_are_recovered_with_all_silver_fields(spark, tmp_path):
    line = json.dumps(
        {"data": response(1.5), "kafka_timestamp": "2024-03-01T12:00:00Z"},
        separators=(",", ":"),
    )
    folder = f"bronze/{topics.WATER_LEVELS}/date_str={MONDAY}"
    # The corrupt header and truncated line are synthetic test data.
    files = {
        f"{folder}/a/part.1": b"\xff\n\x00" + f"{line}\n{line[:-9]}\n".encode(),
        f"{folder}/b/part.1": b"\x00\x01",
    }
    files[f"{folder}/c/part.1"] = b""
    objects = folders.read_stored_objects(spark, write_files(tmp_path / "disk", files))
    recovery.recover_to_silver(objects, str(tmp_path / "out"))
    silver = SilverTable(spark, str(tmp_path / "out"), topics.WATER_LEVELS)
    items = silver.part(ITEMS, [MONDAY])
    assert_rows(
        items.select("line_no", "id", "date_time", "value"),
        [(1, "r1.5", "2024-03-01T00:00:00Z", 1.5)],
    )
    assert_rows(
        silver.part(REJECTS).select("line_no", "reason"),
        [(2, "bad_line"), *[(None, "no_marker")] * 2],
    )


def test_polling_publishes_each_file_once_and_resumes_after_interruption(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"))
    broker = topics.FolderBroker(str(tmp_path / "topics"))
    silver = lake.silver(topics.WATER_LEVELS)
    landing_dir = tmp_path / "saved"

    def write_response(hour: int, body: str) -> str:
        name = f"20240301_{hour:02d}0000_latest_readings.json"
        write_files(landing_dir, {name: body.encode()})
        os.utime(landing_dir / name, (0, 1_000_000 - hour))
        return str(landing_dir)

    def list_output_files() -> set[Path]:
        return {*tmp_path.rglob("part-*"), *tmp_path.glob("lake/silver/*/commits/*")}

    write_response(1, response(1))
    assert_rows(
        lake.poll(write_response(2, ""), broker).select("reason"), [("empty_file",)]
    )
    files_before = list_output_files()
    assert_rows(lake.poll(str(landing_dir), broker).select("reason"), [("empty_file",)])
    assert list_output_files() == files_before

    # Simulate two interruptions: before the lake writes its own publish report, and after ingestion.
    landed.publish_folder(
        spark, write_response(2, response(2)), broker, str(tmp_path / "lost report")
    )
    lake.ingest(broker)
    assert lake.poll(write_response(3, response(1)), broker).isEmpty()
    assert_rows(silver.read().select("value"), [(1.0,), (1.0,), (2.0,)])

    landed.publish_folder(
        spark, write_response(4, response(4)), broker, f"{lake.root}/sent"
    )
    lake.run(broker, layers=["bronze", "silver"])
    lake.poll(str(landing_dir), broker)
    assert_rows(silver.read().select("value"), [(1.0,), (1.0,), (2.0,), (4.0,)])
    assert lake.bronze().count() == 4


def test_broker_without_deduplication_receives_only_new_files(spark, tmp_path):
    class RecordingBroker(list):
        def publish(self, messages) -> None:
            self.append(sorted(row.key for row in messages.collect()))

    broker = RecordingBroker()
    names = [f"{folder}/20240301_120000_stations.json" for folder in "ab"]
    for count in (1, 2, 2):
        files = spark.createDataFrame(
            [(name, response(1)) for name in names[:count]], SCHEMAS["landed_files"]
        )
        assert (
            landed.publish(files, broker, str(tmp_path)).filter("published").count()
            == count
        )
    assert broker == [names[:1], names[1:]]


def test_overwrite_load_partitions_deduplicates_across_dates_and_clears_empty_dates(
    spark, tmp_path
):
    def load_partitions(dates: list[str], *dated_payloads: tuple[str, str]):
        items = serving.parse_serving_items(
            records(spark, *dated_payloads), topics.WATER_LEVELS
        )
        serving.overwrite_load_partitions(
            items, topics.WATER_LEVELS, str(tmp_path), dates
        )
        return read_table(spark, str(tmp_path), "water_levels").select("reading_id")

    overlapping_polls = [(MONDAY, response(1, 2)), (TUESDAY, response(2, 3))]
    assert_rows(
        load_partitions([MONDAY, TUESDAY], *overlapping_polls),
        [("r1",), ("r2",), ("r3",)],
    )
    assert_rows(
        load_partitions([MONDAY], *overlapping_polls), [("r1",), ("r2",), ("r3",)]
    )
    assert_rows(load_partitions([MONDAY], (MONDAY, response())), [("r2",), ("r3",)])


def test_deleting_old_week_partitions_does_not_rewrite_other_files(
    spark, awkward_dir, tmp_path
):
    history = read_table(spark, awkward_dir, "historical_readings")
    table = write_partitioned_by_week(history, str(tmp_path))
    delete_readings_before(table, date(2024, 1, 1))
    files_before = set(table.read(0).inputFiles())
    assert (
        set(table.read().inputFiles())
        == {file for file in files_before if "week=2023" not in file}
        < files_before
    )
    assert_rows(
        table.read().drop("week"),
        history.filter("(year(reading_datetime) < 2024) IS NOT TRUE"),
    )
