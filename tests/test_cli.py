"""End-to-end CLI tests, from messages and raw files to reports."""

import json
import os
from pathlib import Path

import pytest

from spate.cli import commands, main
from spate.plans.marts import sql as marts_sql
from spate.sources import topics
from spate.sources.tables import read_table
from spate.sources.versioned import VersionedTable
from spate.streaming import sql as streaming_sql
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_rows

# Typical analyst queries on the derived columns, each paired with its DuckDB reference SQL.
ANALYST_REPORTS = [
    (
        "SELECT hour, month, avg(water_level) AS avg_water_level, count(*) AS reading_count "
        "FROM historical_readings GROUP BY ALL",
        marts_sql.HOUR_MONTH_PATTERN,
    ),
    (
        "SELECT severity, severity_level, count(*) AS warning_count, "
        "avg(warning_duration_hours) AS avg_duration_hours, min(time_raised) AS earliest_warning, "
        "max(time_raised) AS latest_warning, max(processed_at) AS last_processed FROM flood_warnings GROUP BY ALL",
        marts_sql.WARNING_SEVERITY,
    ),
]


@pytest.fixture
def spate(spark, tmp_path_factory):
    """Return a CLI runner using the test session. With ``result=True``, it writes the output and reads it back."""
    timezone_conf = (
        f"spark.sql.session.timeZone={spark.conf.get('spark.sql.session.timeZone')}"
    )

    def run(*args, result: bool = False):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        main(
            [
                "--conf",
                timezone_conf,
                *map(str, args),
                *(["--output", output_path] if result else []),
            ]
        )
        return spark.read.parquet(output_path) if result else None

    return run


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert "daily_levels" in commands.QUERIES and all(
        f"  {name} " in help_text for name in commands.QUERIES
    )


@pytest.mark.parametrize(
    "words",
    [
        "run no_such_query --data x",
        "ingest --lake x",
        "refine --lake x --dates 2024-02-30",
        "--conf a read x",
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(words):
    with pytest.raises(SystemExit, match="2"):
        main(words.split())


def test_run_writes_full_query_result(spate, small_dir):
    result_df = spate("run", "daily_levels", "--data", small_dir, result=True)
    assert_matches_sql(result_df, marts_sql.DAILY_LEVELS, small_dir)


def test_run_applies_and_validates_query_parameters(spate, small_dir):
    args = "run", "stations_by_type", "--data", small_dir, "--param"
    result_df = spate(
        *args, "types=SingleLevel,None", "--param", "limit=1", result=True
    )
    assert_rows(result_df.select("type_filter"), [("all",), ("SingleLevel",)])
    with pytest.raises(ValueError, match="limit"):
        spate(*args, "days=3")


@pytest.mark.parametrize(
    ("statement", "expected"), ANALYST_REPORTS, ids=["seasons", "severities"]
)
def test_sql_command_exposes_derived_columns(spate, awkward_dir, statement, expected):
    assert_matches_sql(
        spate("sql", statement, "--data", awkward_dir, result=True),
        expected,
        awkward_dir,
    )


def test_each_table_edit_commits_new_version(spark, spate, tmp_path, capsys):
    VersionedTable(spark, str(tmp_path)).overwrite(spark.range(3, numPartitions=1))
    spate("add-column", tmp_path, "note", "string")
    spate(
        "update",
        tmp_path,
        "--set",
        "note = IF(id = 2, 'a=b', NULL)",
        "--where",
        "id > 0",
    )
    spate("delete", tmp_path, "--where", "note IS NULL")
    spate("expired", tmp_path, "--keep", 1)
    stdout = capsys.readouterr().out
    assert (
        "Version 3: 0 inserted, 0 updated, 2 deleted." in stdout
        and stdout.count(f"{tmp_path}/data/") == 2
    )
    assert_rows(spate("read", tmp_path, result=True), [(2, "a=b")])


def test_publishes_recovers_and_decodes_raw_files(spark, spate, small_dir, tmp_path):
    for table in ("landed_files", "bronze_objects", "chart_images"):
        for file in brute_force.table(small_dir, table):
            path = Path(tmp_path, table, file["file_path"])
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(
                file["body"].encode() if table == "landed_files" else file["body"]
            )

    spate(
        "send",
        "--folder",
        tmp_path / "landed_files",
        "--topics",
        tmp_path / "topics",
        "--report",
        tmp_path / "sent",
    )
    published_count = sum(file[-1] for file in brute_force.landed_files(small_dir))
    assert spark.read.parquet(str(tmp_path / "topics")).count() == published_count

    spate(
        "recover",
        "--folder",
        tmp_path / "bronze_objects",
        "--into",
        tmp_path / "recovered",
    )
    recovered_df = spate(
        "read", tmp_path / "recovered" / "silver" / topics.WATER_LEVELS, result=True
    )
    expected = [
        item[-1:]
        for item in brute_force.recovered_items(small_dir)
        if item[3] == topics.WATER_LEVELS
    ]
    assert_rows(recovered_df.filter("part = 'items'").select("id"), expected)

    spate(
        "images",
        "--folder",
        tmp_path / "chart_images",
        "--database",
        "cli_plots",
        "--into",
        tmp_path / "plots",
    )
    assert not spark.table("cli_plots.images").filter("width > 0").isEmpty()
    assert spark.table("cli_plots.images").count() == len(
        brute_force.table(small_dir, "chart_images")
    )


def test_renders_charts_from_prepared_datasets(spate, small_dir, tmp_path):
    spate("prepare", "--data", small_dir, "--into", tmp_path / "prepared")
    spate("charts", "--data", tmp_path / "prepared", "--into", tmp_path / "charts")
    (summary_path,) = (tmp_path / "charts" / "dashboard_summary").glob("*.json")
    station_ids = {
        station["station_id"] for station in brute_force.table(small_dir, "stations")
    }
    assert json.loads(summary_path.read_text())["total_stations"] == len(station_ids)


def test_stream_reads_table_and_resumes_after_restart(spate, small_dir, tmp_path):
    for _ in range(2):
        alerts_df = spate(
            "stream", "alerts", "--data", small_dir, "--into", tmp_path, result=True
        )
        assert_matches_sql(alerts_df, streaming_sql.STREAM_HIGH_LEVEL_ALERTS, small_dir)


def test_released_model_scores_live_readings(spate, small_dir, tmp_path):
    registry = tmp_path / "models"
    spate(
        "retrain",
        "--data",
        small_dir,
        "--registry",
        registry,
        "--test-start",
        "2024-02-20",
    )
    forecasts_df = spate(
        "score",
        "--data",
        small_dir,
        "--registry",
        registry,
        "--into",
        tmp_path / "live",
        result=True,
    )
    assert_rows(forecasts_df.select("release").distinct(), [(1,)])
