"""Tests for atomic commits, time travel and schema enforcement in versioned tables."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from spate.operators.edits import SchemaMismatch
from spate.plans.maintenance.directory import run_directory_workflow, create_directory
from spate.sources.tables import read_table
from spate.sources.versioned import ConcurrentCommit, VersionedTable
from spate.workspace import cached
from tests.support.compare import assert_rows

SCHEMA = "id int, town string, level double"
ROWS = [(1, "Ford", 0.5), (2, None, -99.0), (3, "Weir End/50%", None)]


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    table = VersionedTable(spark, str(tmp_path / "a table"))
    table.overwrite(spark.createDataFrame(ROWS, SCHEMA))
    return table


@pytest.mark.parametrize(
    ("file_format", "partition_by"), [("parquet", []), ("orc", ["town"])]
)
def test_time_travel_by_version_and_timestamp(
    spark, tmp_path, file_format, partition_by
):
    VersionedTable(spark, str(tmp_path), file_format, partition_by).overwrite(
        spark.createDataFrame(ROWS, SCHEMA)
    )
    table = VersionedTable(spark, str(tmp_path))
    table.update(col("level") == -99, {"level": None, "id": col("id") - col("level")})
    table.delete(col("level") > 0)
    table.add_column("phone", "string")
    table.append(
        spark.createDataFrame([("000", 4, "Ford", 1.0)], f"phone string, {SCHEMA}")
    )

    remaining_rows = [(101, None, None), ROWS[2]]
    evolved_rows = [(*row, None) for row in remaining_rows]
    versions = [
        ROWS,
        [ROWS[0], *remaining_rows],
        remaining_rows,
        evolved_rows,
        [*evolved_rows, (4, "Ford", 1.0, "000")],
    ]
    history = table.history().orderBy("version").collect()
    assert [row.operation for row in history] == [
        "overwrite",
        "update",
        "delete",
        "add_column",
        "append",
    ]
    assert (history[1].metrics["updated"], history[2].metrics["deleted"]) == (1, 1)
    for entry, rows in zip(history, versions, strict=True):
        assert_rows(table.read(entry.version), rows)
        assert table.commit(at=entry.committed_at).version == entry.version
        assert entry.row_count == len(rows)
    assert_rows(
        table.read(at=history[1].committed_at - timedelta(microseconds=1)), ROWS
    )
    assert table.read_all_versions().count() == sum(map(len, versions))
    with pytest.raises(LookupError):
        table.read(at=history[0].committed_at - timedelta(microseconds=1))


@pytest.mark.parametrize(
    "schema",
    ["id int, town string", "id int, town string, level string", f"{SCHEMA}, more int"],
)
def test_schema_mismatch_is_rejected_without_creating_version(spark, table, schema):
    df = spark.createDataFrame([], schema)
    for operation in (
        table.append,
        table.overwrite,
        lambda source: table.merge(source, ["id"], ["town"]),
    ):
        with pytest.raises(SchemaMismatch):
            operation(df)
    assert table.commit().version == 0
    table.overwrite(df, evolve=True)
    assert table.read().dtypes == df.dtypes and table.read().isEmpty()


def test_unknown_and_duplicate_columns_are_rejected(table):
    with pytest.raises(SchemaMismatch):
        table.update(lit(True), {"phone": "000"})
    with pytest.raises(SchemaMismatch):
        table.add_column("Town", "string")


def test_delete_rewrites_only_affected_files_and_is_idempotent(table):
    files_before = set(table.read().inputFiles())
    table.delete(col("id") == 1)
    files_after = set(table.read().inputFiles())
    assert len(files_before - files_after) == 1 and len(files_before & files_after) >= 2
    assert table.delete(col("id") == 1).metrics["deleted"] == 0
    assert set(table.read().inputFiles()) == files_after


def test_replace_where_commits_once_and_preserves_other_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by=["town"])
    table.overwrite(spark.createDataFrame(ROWS, SCHEMA))
    unaffected_files = {
        file for file in table.read().inputFiles() if "town=Ford" not in file
    }
    for level in (1.0, 2.0):
        replacement = [(7, "Ford", level), (8, "Ford", level)]
        commit = table.replace_where(
            col("town") == "Ford", spark.createDataFrame(replacement, SCHEMA)
        )
        assert_rows(table.read(), [*ROWS[1:], *replacement])
    assert (commit.version, commit.row_count, commit.metrics["deleted"]) == (2, 4, 2)
    assert unaffected_files < set(table.read().inputFiles())
    assert_rows(table.read(0), ROWS)


def test_expired_folders_are_not_referenced_by_retained_versions(spark, table):
    table.delete(col("id") == 1)
    assert table.expired_folders(keep_versions=1) == []
    table.overwrite(table.read())
    assert (
        table.expired_folders(keep_versions=2)
        == table.expired_folders(keep_versions=9)
        == []
    )
    expired = [
        folder.rpartition("/")[2] for folder in table.expired_folders(keep_versions=1)
    ]
    assert expired and all(
        any(name in file for name in expired) for file in table.read(0).inputFiles()
    )
    assert not any(
        name in file for name in expired for file in table.read().inputFiles()
    )


def test_merge_inserts_updates_and_deletes_in_one_version(spark, table):
    changes = [
        (1, "older", 0.4),
        (1, "tied", 0.5),
        (2, "newer", 1.0),
        (2, "newest", 2.0),
        (3, "gone", 0.0),
    ]
    source = spark.createDataFrame([*changes, (4, None, 0.0), (5, "gone", 0.0)], SCHEMA)

    def merge():
        return table.merge(source, ["id"], ["level"], delete_when=col("town") == "gone")

    assert merge().metrics == {"inserted": 1, "updated": 1, "deleted": 1}
    expected = [
        (*ROWS[0], "kept"),
        (2, "newest", 2.0, "updated"),
        (4, None, 0.0, "inserted"),
    ]
    assert_rows(table.read_with_actions(version=1), expected)
    assert not any(merge().metrics.values())
    assert_rows(table.read(), table.read(1))


def test_failed_write_leaves_table_unchanged(table):
    level = when(col("id") == 3, raise_error("lost")).otherwise(col("level"))
    failing_df = table.read().withColumn("level", level)
    with pytest.raises(PySparkException, match="lost"):
        table.overwrite(failing_df)
    assert_rows(table.read(), ROWS)
    assert table.append(table.read()).version == 1


def test_second_concurrent_commit_is_rejected(spark, table, monkeypatch):
    stale_commit = table.commit()
    VersionedTable(spark, table.path).delete(col("id") == 1)
    with monkeypatch.context() as patch, pytest.raises(ConcurrentCommit):
        patch.setattr(table, "commit", lambda: stale_commit)
        table.delete(col("id") == 2)
    assert_rows(table.read(), ROWS[1:])


def test_cached_version_does_not_cause_stale_reads(table):
    with cached(table.read()) as original_df:
        assert_rows(original_df, ROWS)
        table.delete(lit(True))
        assert_rows(original_df, ROWS)
        with cached(table.read()) as current_df:
            assert current_df.isEmpty()


def test_insert_new_skips_existing_keys(spark, table):
    df = spark.createDataFrame([(1, "again", 0.0), (9, "new", 0.0)], SCHEMA)
    assert [table.insert_new(df, ["id"]).metrics["inserted"] for _ in range(2)] == [
        1,
        0,
    ]
    assert_rows(table.read(), [*ROWS, (9, "new", 0.0)])


def test_station_directory_retains_stations_of_unknown_type(
    spark, awkward_dir, tmp_path
):
    directory = create_directory(
        read_table(spark, awkward_dir, "stations"), str(tmp_path)
    )
    expected = [
        (station_id, name, station_type, "N/A" if town is None else town, None)
        for station_id, name, station_type, town in directory.read(0).collect()
        if station_type != "Meteorological"
    ]
    assert_rows(directory.read(), expected)


def test_directory_workflow_returns_all_versions(spark, tmp_path, caplog):
    stations = spark.sql(
        "SELECT * FROM VALUES ('A', 'Old', NULL, 'Ford', 1), ('A', 'Weir', NULL, NULL, 2), "
        "('B', 'Mast', 'Meteorological', 'Ford', 1) AS t(station_id, station_name, station_type, town, processed_at)"
    )
    # The phone numbers are synthetic test data.
    incoming_df = spark.sql(
        "SELECT * FROM VALUES ('A', 'Twin', 'Coastal', 'Bay', '1'), ('C', 'Pier', 'Coastal', 'Bay', '2') "
        "AS t(station_id, station_name, station_type, town, phone)"
    )
    versions = run_directory_workflow(
        stations, [incoming_df.drop("phone"), incoming_df], str(tmp_path)
    )
    expected = [
        (version, "A", "Weir", None, "N/A" if version else None, None)
        for version in range(5)
    ]
    expected += [
        (version, "B", "Mast", "Meteorological", "Ford", None) for version in (0, 1)
    ]
    assert_rows(versions, [*expected, (4, "C", "Pier", "Coastal", "Bay", "2")])
    assert "refused" in caplog.text and "phone" in caplog.text
