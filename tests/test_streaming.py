"""Tests for streaming jobs with out-of-order data, crashes and failures."""

import os
import re
import shutil
from contextlib import nullcontext
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, pmod

from spate.session import session_options
from spate.sources import topics
from spate.sources.file_streams import BATCH_BYTES_OPTION
from spate.sources.tables import read_table, read_tables, stream_table
from spate.streaming import bronze, jobs, levels, sql
from spate.streaming.daily import DailyLevels
from spate.streaming.transitions import WarningTransitions
from spate.streaming.upserts import UpsertTable
from spate.workspace import materialize
from tests.support import awkward, brute_force
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows


def deliver_shuffled_with_replay(job: jobs.StreamJob, df) -> None:
    """Deliver ``df`` in three random batches, deleting the second batch's checkpoint commit to force a replay."""
    first, second, third = df.randomSplit([1.0, 1.0, 1.0], seed=1)
    job.deliver(first)
    job.deliver(second)
    for commit_file in ("1", ".1.crc"):
        Path(job.folder, "checkpoint", "commits", commit_file).unlink(
            missing_ok=commit_file != "1"
        )
    job.deliver(third)


@pytest.mark.parametrize(
    ("job_type", "table", "statement"),
    [
        (levels.DistinctReadings, "water_levels", sql.STREAM_READINGS_DEDUP),
        (levels.RollingLevels, "water_levels", sql.STREAM_ROLLING_LEVELS),
        (DailyLevels, "historical_readings", sql.STREAM_DAILY_LEVELS),
        (WarningTransitions, "flood_warnings", sql.STREAM_WARNING_TRANSITIONS),
    ],
    ids=["distinct", "rolling", "daily", "transitions"],
)
def test_results_do_not_depend_on_order_or_replays(
    spark, awkward_dir, tmp_path, job_type, table, statement
):
    job = job_type(spark, str(tmp_path))
    deliver_shuffled_with_replay(job, read_table(spark, awkward_dir, table))
    assert_matches_sql(job.read(), statement, awkward_dir)


def test_alerts_do_not_depend_on_order_or_replays(spark, awkward_dir, tmp_path):
    thresholds = levels.compute_alert_thresholds(
        *read_tables(spark, awkward_dir, "historical_readings", "stations")
    )
    job = levels.HighLevelAlerts(spark, str(tmp_path), thresholds)
    deliver_shuffled_with_replay(job, read_table(spark, awkward_dir, "water_levels"))
    assert_matches_sql(job.read(), sql.STREAM_HIGH_LEVEL_ALERTS, awkward_dir)


def test_current_levels_do_not_depend_on_order_or_replays(spark, awkward_dir, tmp_path):
    job = levels.CurrentLevels(spark, str(tmp_path))
    messages = read_table(spark, awkward_dir, "topic_messages").filter(
        col("topic") == topics.WATER_LEVELS
    )
    deliver_shuffled_with_replay(job, messages)
    assert_rows(job.read(), brute_force.current_levels(awkward_dir))


def readings(spark, *rows: tuple):
    return spark.createDataFrame(
        rows, f"{levels.OBSERVATION_SCHEMA}, processed_at timestamp_ntz"
    )


def test_daily_levels_reflect_corrected_reassigned_and_retracted_readings(
    spark, tmp_path
):
    job = DailyLevels(spark, str(tmp_path))
    january = datetime(2024, 1, 5)
    june = datetime(2024, 6, 5)
    steps = [
        (("r", "A", january, 9.0, datetime(2025, 1, 2)), [("A", january.date(), 9.0)]),
        (("r", "A", january, 1.0, datetime(2025, 1, 3)), [("A", january.date(), 1.0)]),
        (("r", "B", june, 2.0, datetime(2025, 1, 4)), [("B", june.date(), 2.0)]),
        (("r", "C", january, 3.0, datetime(2025, 1, 1)), [("B", june.date(), 2.0)]),
        (("r", None, None, 4.0, datetime(2025, 1, 5)), []),
    ]
    for row, expected in steps:
        job.deliver(readings(spark, row))
        assert_rows(
            job.read().select("station_id", "reading_date", "daily_max_level"), expected
        )


def test_daily_levels_look_up_earlier_loads_by_date_in_id(spark, awkward_dir, tmp_path):
    """Each ID embeds a date from the dataset or an invalid date, which may not match its rows' reading dates."""
    id_date = lit(["2023-12-31", "2024-01-01", "2024-03-09", "2024-02-30"])[
        pmod(F.hash("reading_id"), lit(4))
    ]
    history = read_table(spark, awkward_dir, "historical_readings")
    history = history.withColumn("reading_id", concat_ws("/", "reading_id", id_date))
    data_dir = awkward.write_tables(
        tmp_path, {"historical_readings": collect_rows(history)}
    )
    job = DailyLevels(spark, str(tmp_path / "job"))
    deliver_shuffled_with_replay(job, history)
    assert_matches_sql(job.read(), sql.STREAM_DAILY_LEVELS, data_dir)


def test_bounded_deduplication_drops_duplicates_within_watermark(spark, tmp_path):
    job = levels.DistinctReadings(spark, str(tmp_path), forget_after="1 day")
    observation = ("r", "A", datetime(2024, 1, 1), 1.0)
    for hour in (1, 2):
        job.deliver(readings(spark, (*observation, datetime(2024, 3, 1, hour))))
    assert_rows(job.read(), [observation])


def test_upsert_auto_compaction_preserves_table_contents(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], min_batches_per_compaction=2)
    for batch_id in (0, 1, 2, 2, 1, 3):
        table.upsert(
            spark.range(batch_id, 4).withColumn("seen", lit(batch_id)), batch_id
        )
    assert_rows(table.read(), [(key, key) for key in range(4)])
    assert table.log.commit().row_count == 5


def test_splitting_into_batches_preserves_row_count(spark, awkward_dir):
    stations = read_table(spark, awkward_dir, "stations")
    for df in (
        stations,
        stations.withColumn("processed_at", expr("TIMESTAMP_NTZ '2024-01-01'")),
        stations.limit(0),
    ):
        assert (
            sum(batch.count() for batch in jobs.deliveries(df, "processed_at", 3))
            == df.count()
        )


def test_topic_failure_propagates_and_stops_other_streams(spark, tmp_path):
    broker = topics.FolderBroker(str(tmp_path / "topics"))
    last_topic_dir = Path(broker.folder(topics.TOPICS[-1]))
    last_topic_dir.mkdir(parents=True)
    # This corrupt file is synthetic test data.
    (last_topic_dir / "messages.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(StreamingQueryException):
        bronze.ingest(
            spark,
            broker,
            str(tmp_path / "bronze"),
            str(tmp_path / "checkpoints"),
            every="1 second",
        )
    assert not spark.streams.active


def test_kafka_records_convert_to_messages_with_utc_timestamps(spark):
    records = spark.sql(
        "SELECT TIMESTAMP '2024-03-10 02:30:00Z' AS timestamp, X'7B7D' AS value, 0 AS offset"
    )
    assert_rows(
        topics.KafkaBroker.to_messages(records), [(datetime(2024, 3, 10, 2, 30), b"{}")]
    )


def test_daily_batch_shuffles_only_matching_ids_and_days(spark, awkward_dir, tmp_path):
    job = DailyLevels(spark, str(tmp_path))
    job.deliver(read_table(spark, awkward_dir, "historical_readings"))
    input_df = spark.sql(
        "SELECT 'no date in this id' AS reading_id, 'A' AS station_id, DATE '2024-01-01' AS reading_date"
    )
    batch = materialize(input_df, "batch")
    for stored_df, join_key in (
        (job.loads.of_ids(batch), "reading_id"),
        (job.loads.of_days(batch), "station_id"),
    ):
        plan = stored_df._jdf.queryExecution().executedPlan().toString()
        between_join_and_scan = re.search(
            rf"BroadcastHashJoin \[{join_key}.*?LeftSemi(.*?)FileScan", plan, re.DOTALL
        )[1]
        assert "Exchange" not in between_join_and_scan


def test_transitions_batch_reads_only_neighboring_week_partitions(spark, tmp_path):
    def create_warnings(*rows: tuple[str, int, int]):
        records = [
            (warning_id, "area", severity, datetime(2024, month, 1))
            for warning_id, month, severity in rows
        ]
        schema = "warning_id string, flood_area_id string, severity_level int, processed_at timestamp_ntz"
        return spark.createDataFrame(records, schema)

    job = WarningTransitions(spark, str(tmp_path))
    job.deliver(
        create_warnings(
            ("w", 1, 1), ("w", 2, 3), ("other", 4, 3), ("w", 6, 2), ("w", 7, 4)
        )
    )
    # Corrupt the other week partitions while the late record is processed, so that reading any of them fails.
    file_backups = {
        path: path.read_bytes()
        for path in tmp_path.glob("table/data/*/week=2024-0[147]-01/*.parquet")
    }
    assert len(file_backups) == 3
    for path in file_backups:
        path.write_bytes(b"not a Parquet file")
    job.deliver(create_warnings(("w", 3, 2)))
    for path, contents in file_backups.items():
        path.write_bytes(contents)
    expected = [
        (1, "first_seen"),
        (2, "eased"),
        (3, "escalated"),
        (4, "first_seen"),
        (7, "ended"),
    ]
    assert_rows(job.read().select(F.month("seen_at"), "transition"), expected)


@pytest.mark.parametrize("options", [{}, {"skip_lost_files": True}])
def test_missing_file_fails_stream_unless_skipping_is_enabled(spark, tmp_path, options):
    data_dir = awkward.write_tables(
        tmp_path, {"water_levels": [("r", "A", None, None, 1.0, datetime(2024, 1, 1))]}
    )

    def delete_source_then_collect(batch, _) -> None:
        Path(data_dir, "water_levels.parquet").unlink()
        batch.collect()

    writer = stream_table(
        spark, data_dir, "water_levels", **options
    ).writeStream.foreachBatch(delete_source_then_collect)
    with nullcontext() if options else pytest.raises(StreamingQueryException):
        jobs.await_all_termination(
            [jobs.start(spark, writer, str(tmp_path / "checkpoint"))]
        )


def test_backlog_is_processed_in_bounded_batches(spark, awkward_dir, tmp_path):
    job = levels.DistinctReadings(spark, str(tmp_path))
    with session_options(spark, {BATCH_BYTES_OPTION: "1"}):
        job.deliver(read_table(spark, awkward_dir, "water_levels").repartition(3))
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]"))) == 3
    assert_matches_sql(job.read(), sql.STREAM_READINGS_DEDUP, awkward_dir)


def batch_sizes(stream, checkpoint: Path) -> list[int]:
    query = jobs.start(
        stream.sparkSession, stream.writeStream.format("noop"), str(checkpoint)
    )
    jobs.await_all_termination([query])
    return [batch.numInputRows for batch in query.recentProgress]


def test_folder_broker_respects_max_files_per_trigger(spark, small_dir, tmp_path):
    broker = topics.FolderBroker(str(tmp_path / "topics"), {"maxFilesPerTrigger": "1"})
    messages = read_table(spark, small_dir, "topic_messages").filter(
        col("topic") == topics.WATER_LEVELS
    )
    broker.publish(messages.repartition(2))
    sizes = batch_sizes(
        broker.read_stream(spark, topics.WATER_LEVELS), tmp_path / "checkpoint"
    )
    assert len(sizes) == 2 and sum(sizes) == messages.count()


def test_stream_reads_new_file_with_old_modification_time(spark, small_dir, tmp_path):
    table_dir = tmp_path / "water_levels.parquet"
    row_count = read_table(spark, small_dir, "water_levels").count()
    table_dir.mkdir()
    for year in (2024, 2020):
        mtime = datetime(year, 1, 1).timestamp()
        os.utime(
            shutil.copyfile(
                Path(small_dir, table_dir.name), table_dir / f"{year}.parquet"
            ),
            (mtime, mtime),
        )
        assert batch_sizes(
            stream_table(spark, str(tmp_path), "water_levels"), tmp_path / "checkpoint"
        ) == [row_count]
