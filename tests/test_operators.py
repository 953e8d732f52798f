"""Tests comparing generic operators with brute-force results, using thresholds low enough to cover every branch."""

import math
from collections import defaultdict
from datetime import datetime
from itertools import groupby
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql.functions import col, desc, lit

from spate.operators import ranking, skew
from spate.operators.changelog import ChangeLog
from spate.operators.components import connected_components
from spate.operators.numbering import with_row_numbers
from spate.operators.percentiles import exact_percentiles
from spate.operators.proximity import cluster_by_distance, nearest_within
from spate.plans.marts.network import county_overview
from spate.session import session_options
from spate.sources.tables import read_table
from tests.support.compare import assert_rows, collect_rows

PLACES_SCHEMA = "id int, latitude double, longitude double"


def group_by_label(pairs) -> set[frozenset]:
    groups = defaultdict(set)
    for member, label in pairs:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def expected_connected_components(edges) -> set[frozenset]:
    components = set()
    for edge in map(frozenset, edges):
        overlapping = {component for component in components if component & edge}
        components = components - overlapping | {edge.union(*overlapping)}
    return components


def haversine(a: tuple, b: tuple) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[1:], *b[1:]))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    h = math.sin((lat_a - lat_b) / 2) ** 2 + lon_term
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def generate_clustered_places(
    rng: Random, count: int, spread_degrees: float
) -> list[tuple]:
    """Generate clusters of widely varying density around a town, the antimeridian and the North Pole."""
    places = []
    for place_id in range(count):
        lat, lon, lon_scale = rng.choice(
            [(51, 0, 1), (51, 0, 1), (0, 180, 1), (90 - spread_degrees, 0, 900)]
        )
        max_offset = spread_degrees * rng.choice([1, 1, 1, 0.05, 0])
        lon += lon_scale * rng.uniform(-max_offset, max_offset)
        places.append(
            (
                place_id,
                lat + rng.uniform(-max_offset, max_offset),
                (lon + 180) % 360 - 180,
            )
        )
    return places


def test_percentiles_are_exact_for_any_distribution(spark):
    rng = Random(5)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(200)
        ],
        "one bin": [100 + rng.random() * 1e-9 for _ in range(100)],
        "repeats": [rng.choice([0.0, 0.0, 0.2, -99.0]) for _ in range(77)],
        "single": [4.0],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("only nulls", None)]
    df = spark.createDataFrame(rows, "key string, value double")
    percents = (1, 7, 50, 100)
    result = exact_percentiles(
        df, ["key"], "value", **{f"p{percent}": percent for percent in percents}
    )
    assert sorted(collect_rows(result)) == sorted(
        (
            key,
            *[
                sorted(values)[-(-percent * len(values) // 100) - 1]
                for percent in percents
            ],
        )
        for key, values in groups.items()
    )


def test_county_overview_counts_distinct_stations_across_rivers(spark):
    rng = Random(2)
    rivers = [0, 0, 0, 1, 2, 3, 4, 5, 6, None]
    areas = [(rng.randrange(25), rng.choice(rivers)) for _ in range(60)]
    stations = [(rng.randrange(50), rng.choice([*rivers, 99])) for _ in range(120)]
    county_stations = {
        (county, station)
        for county, a in areas
        for station, b in stations
        if a == b and a is not None
    }
    placeholder_columns = dict.fromkeys(
        "area_id flood_area_id warning_id latitude longitude processed_at".split(),
        lit(0),
    )
    overview = county_overview(
        spark.createDataFrame(areas, "county int, river_or_sea int").withColumns(
            placeholder_columns
        ),
        spark.range(1).withColumns(placeholder_columns),
        spark.createDataFrame(stations, "station_id int, river_name int").withColumns(
            placeholder_columns
        ),
    )
    expected = {
        (county, sum(other == county for other, _ in county_stations))
        for county, _ in areas
    }
    assert_rows(overview.select("county", "station_count"), expected)


@pytest.mark.parametrize("edges_per_task", [0, 60, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, edges_per_task):
    rng = Random(4)
    chain = rng.sample(range(80), 80)
    edges = [*zip(chain, chain[1:]), *[(100, leaf) for leaf in range(101, 160)] * 2]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(50)]
    df = spark.createDataFrame([*edges, (999, 999), (5, None)], "a int, b int")
    labels = collect_rows(connected_components(df, edges_per_task))
    assert group_by_label(labels) == expected_connected_components(edges)
    assert len(labels) == len(dict(labels))


@pytest.mark.parametrize(
    ("radius_km", "spots_per_cube"), [(25, 1024), (25, 6), (0, 1024), (30_000, 60)]
)
def test_nearest_site_and_count_are_exact(spark, radius_km, spots_per_cube):
    rng = Random(8)
    places = generate_clustered_places(rng, 80, 0.6)
    sites = generate_clustered_places(rng, 300, 0.4)
    expected = [(-1, None, None, 0)]
    for place in places:
        in_range = sorted(
            (haversine(place, site), site[0])
            for site in sites
            if haversine(place, site) <= radius_km
        )
        expected.append(
            (
                place[0],
                *(in_range[0][::-1] if in_range else (None, None)),
                len(in_range),
            )
        )
    places_df = spark.createDataFrame([*places, (-1, 51.0, None)], PLACES_SCHEMA)
    sites_df = spark.createDataFrame(
        [*sites, (-1, None, 0.0)], PLACES_SCHEMA
    ).withColumnRenamed("id", "site")
    result = nearest_within(places_df, sites_df, "site", radius_km, spots_per_cube)
    assert_rows(result.select("id", "site", "distance_km", "sites_in_range"), expected)


@pytest.mark.parametrize("spots_per_cube", [1024, 2])
def test_cluster_by_distance_links_sites_transitively(spark, spots_per_cube):
    sites = generate_clustered_places(Random(9), 260, 0.06) + [
        (1000 + step, -30.0, 179.5 + step * 0.02) for step in range(60)
    ]
    clustered = cluster_by_distance(
        spark.createDataFrame([*sites, (-1, None, 0.0)], PLACES_SCHEMA),
        2.0,
        spots_per_cube,
    )
    edges = [
        (a[0], b[0])
        for a in sites
        for b in sites
        if a[0] <= b[0] and haversine(a, b) <= 2
    ]
    assert group_by_label(
        collect_rows(clustered.select("id", "cluster"))
    ) == expected_connected_components(edges)


def test_top_per_key_is_correct_above_window_group_limit_threshold(spark):
    df = spark.range(500).withColumn("key", col("id") % 2)
    with session_options(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        top = ranking.top_per_key(df, ["key"], [desc("id")], 3, "position")
        assert_rows(
            top,
            [
                (499 - offset, (499 - offset) % 2, offset // 2 + 1)
                for offset in range(6)
            ],
        )


def test_find_hot_keys_returns_all_non_null_keys_above_threshold(spark):
    row_counts = {None: 90, "a": 60, "b": 50, "c": 40, "d": 10}
    df = spark.createDataFrame(
        [(key,) for key, count in row_counts.items() for _ in range(count)],
        "key string",
    )
    assert skew.find_hot_keys(df, "key").isEmpty()
    with session_options(spark, {skew.HOT_KEY_ROWS_OPTION: "10"}):
        assert_rows(skew.find_hot_keys(df, "key"), [("a",), ("b",), ("c",)])
        assert (
            skew.find_hot_keys(
                spark.range(11 * 20_000).selectExpr("id div 11 AS key"), "key"
            ).count()
            == 20_000
        )


def test_find_hot_keys_detects_single_day_skew(spark):
    rows = [("dense", datetime(2024, 1, 1, hour)) for hour in range(9)] + [
        ("dense", None)
    ]
    rows += [("sparse", datetime(2024, 1, day)) for day in range(1, 30)]
    df = spark.createDataFrame(rows, "key string, time timestamp_ntz")
    with session_options(spark, {skew.DENSE_DAY_ROWS_OPTION: "8"}):
        assert_rows(skew.find_hot_keys(df, "key", "time"), [("dense",)])


def test_deduplicate_locally_keeps_every_distinct_row(spark):
    rows = [
        ("a", datetime(2024, 3, 10, 2, 30), 1.0),
        ("a", None, 1.0),
        (None, None, None),
        ("", None, None),
    ]
    df = spark.createDataFrame(
        rows * 500, "id string, time timestamp_ntz, level double"
    ).coalesce(1)
    assert_rows(skew.deduplicate_locally(df), rows)


@pytest.mark.parametrize("rows_per_file", ["0", "7"])
def test_row_numbers_are_consecutive_across_files_and_duplicate_rows(
    spark, rows_per_file
):
    rng = Random(5)
    rows = [("big", 4)] * 200 + [
        (rng.choice("abc"), rng.choice([*range(9), None])) for _ in range(200)
    ]
    rows += [("big", value) for value in (None, 9, 0)]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "key string, value int")
    multi_file_options = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": rows_per_file,
    }
    with session_options(spark, multi_file_options):
        numbered = with_row_numbers(
            df, "key", ["value"], "number", keep=["value"]
        ).select("key", "value", "number")
    sorted_rows = sorted(rows, key=lambda row: (row[0], row[1] is None, row[1]))
    expected = [
        (*row, number)
        for _, group in groupby(sorted_rows, itemgetter(0))
        for number, row in enumerate(group, 1)
    ]
    assert_rows(numbered, expected)
    assert len(numbered.inputFiles()) > 3


def test_change_log_time_travel_is_consistent_with_history(spark, awkward_dir):
    log = ChangeLog(read_table(spark, awkward_dir, "station_changes"), "station_id")
    assert log.as_of_timestamp(datetime(2000, 1, 1)).isEmpty()
    assert log.diff(4, 4).isEmpty()
    for version in log.history().collect():
        assert log.version_at(version.committed_at) == version.commit_version
        assert log.as_of_version(version.commit_version).count() == version.live_rows
