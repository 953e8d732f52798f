"""Tests for approximate statistics, exports, images and the catalog."""

import hashlib
import json
import math
from bisect import bisect_left, bisect_right
from pathlib import Path

import numpy as np
import pytest

from spate.plans.charts import export, plots
from spate.plans.charts import queries as charts
from spate.plans.charts.sql import LEVEL_HEATMAP_POINTS
from spate.plans.features.prepared import PREPARED_DATASET_SPECS, write_prepared
from spate.plans.maintenance import readings
from spate.plans.marts import extracts
from spate.plans.marts import queries as marts
from spate.sources.tables import read_table, read_tables
from tests.support.compare import as_tuples, assert_rows, collect_rows, run_sql
from tests.support.pictures import encode_png


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_json_lines(folder: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in sorted(folder.glob("part-*"))
        for line in file.read_text().splitlines()
    ]


def test_approximate_thresholds_have_rank_error_within_one_percent(spark, data_dir):
    levels_sql = """
        SELECT station_id, list_sort(list(water_level)) FROM historical_readings
        WHERE station_id IS NOT NULL AND water_level IS NOT NULL GROUP BY ALL
    """
    levels = dict(as_tuples(run_sql(levels_sql, data_dir)))
    rows = collect_rows(marts.station_thresholds_approx(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (station, len(values)) for station, values in levels.items()
    )
    for station, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9), estimates):
            min_rank = bisect_left(levels[station], estimate) + 1
            max_rank = bisect_right(levels[station], estimate)
            assert max(min_rank, math.floor((quantile - 0.01) * count)) <= min(
                max_rank, math.ceil((quantile + 0.01) * count)
            )


def test_risk_map_contains_exactly_points_at_or_above_threshold_and_all_warnings(
    spark, data_dir
):
    layers = charts.flood_risk_map_layers(spark, data_dir)
    high_levels = layers.filter("layer = 'high_level'")
    warnings = layers.filter("layer = 'warning'")
    ((threshold,),) = high_levels.select("threshold").distinct().collect()
    points = as_tuples(
        run_sql(
            f"SELECT reading_id, latitude, water_level FROM ({LEVEL_HEATMAP_POINTS})",
            data_dir,
        )
    )
    levels = [point[-1] for point in points]
    assert threshold in levels and sum(
        level <= threshold for level in levels
    ) >= 0.89 * len(levels)
    expected_points = [point for point in points if point[-1] >= threshold]
    assert_rows(
        high_levels.select("item_id", "latitude", "water_level"), expected_points
    )
    columns = ["county", "severity", "severity_level", "description"]
    expected_warnings = run_sql(
        f"SELECT warning_id, {', '.join(columns)}, NULL FROM flood_warnings", data_dir
    )
    assert_rows(
        warnings.select("item_id", *columns, "threshold"), as_tuples(expected_warnings)
    )


def test_correlation_matrix_is_complete_when_all_levels_are_null(spark, awkward_dir):
    history = read_table(spark, awkward_dir, "historical_readings").filter(
        "water_level IS NULL"
    )
    cells = plots.time_correlation(history, plots.busiest_stations(history)).collect()
    assert len(cells) == 25
    assert all(
        (cell.r is None) == ("value" in (cell.var_x, cell.var_y)) for cell in cells
    )


def test_export_charts_runs_on_prepared_datasets(spark, small_dir, tmp_path):
    tables = {
        name: read_table(spark, small_dir, name) for name in PREPARED_DATASET_SPECS
    }
    prepared = write_prepared(spark, tables, str(tmp_path / "prepared"))
    assert prepared["water_levels"].columns == ["station_id", "value"]
    assert prepared["stations"].columns == [
        "station_id",
        "name",
        "river_name",
        "town",
        "latitude",
        "longitude",
    ]
    counts = dict(
        collect_rows(
            export.export_charts(
                spark, str(tmp_path / "prepared"), str(tmp_path / "charts")
            )
        )
    )
    assert len(counts) == 8 and all(counts.values())


def test_export_charts_skips_charts_with_missing_inputs(spark, small_dir, tmp_path):
    stations = write_prepared(
        spark, {"stations": read_table(spark, small_dir, "stations")}, str(tmp_path)
    )["stations"]
    exported = export.export_charts(spark, str(tmp_path), str(tmp_path / "charts"))
    assert_rows(exported.select("dataset"), [("station_map",), ("dashboard_summary",)])
    assert read_json_lines(tmp_path / "charts" / "dashboard_summary") == [
        {"total_stations": stations.count()}
    ]


def test_export_is_globally_sorted_across_files(spark, awkward_dir, tmp_path):
    recent = extracts.trailing_days(
        read_table(spark, awkward_dir, "historical_readings")
    )
    extracts.export_sorted(recent, str(tmp_path / "export"))
    sort_keys = [
        (row["station_id"], row["reading_datetime"])
        for row in read_json_lines(tmp_path / "export")
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_consolidated_readings_are_partitioned_by_month_and_fully_overwritten(
    spark, awkward_dir, tmp_path
):
    consolidated = readings.consolidate_readings(
        *read_tables(spark, awkward_dir, "water_levels", "historical_readings")
    )
    readings.write_partitioned_by_month(consolidated, str(tmp_path / "table"))
    assert list(tmp_path.glob("table/year=2023/month=12/*.orc"))
    null_timestamp_df = consolidated.filter("reading_datetime IS NULL")
    assert_rows(
        readings.write_partitioned_by_month(null_timestamp_df, str(tmp_path / "table")),
        null_timestamp_df,
    )


@pytest.fixture(scope="module")
def pictures() -> dict[str, tuple[bytes, tuple]]:
    """Return random PNGs covering every channel layout and filter, with their expected dimensions, mode and pixels."""
    rng, images = np.random.default_rng(2), {}
    for channels, mode, channel_order in [
        (1, 0, [0]),
        (3, 16, [2, 1, 0]),
        (4, 24, [2, 1, 0, 3]),
    ]:
        for height, width, filters in [
            (1, 1, [4]),
            (9, 5, [2, 1, 0, 2]),
            (7, 12, [3, 4, 0, 1, 2]),
            (12, 3, [4]),
        ]:
            pixels = rng.choice(
                np.array([0, 1, 2, 128, 254, 255], np.uint8), (height, width, channels)
            )
            expected = (
                height,
                width,
                channels,
                mode,
                pixels[..., channel_order].tobytes(),
            )
            images[f"{channels}-{height}.png"] = encode_png(pixels, filters), expected
    return images
