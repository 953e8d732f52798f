"""Reference DuckDB SQL defining the expected results of the chart queries."""

from spate.plans.features.sql import CURRENT_STATIONS

_MAP_CENTRE_COLUMNS = "avg(latitude) OVER () AS centre_latitude, avg(longitude) OVER () AS centre_longitude"


def distance_km(a: str, b: str) -> str:
    """Return a SQL expression for the haversine distance in km between the rows aliased ``a`` and ``b``."""
    return f"""2 * 6371 * asin(sqrt(least(1,
        sin(radians({a}.latitude - {b}.latitude) / 2) ** 2 + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
        * sin(radians({a}.longitude - {b}.longitude) / 2) ** 2
    )))"""


STATION_MAP_POINTS = f"""
SELECT station_id, station_name, latitude, longitude, coalesce(river_name, 'N/A') AS river,
       coalesce(town, 'N/A') AS town, {_MAP_CENTRE_COLUMNS}
FROM stations WHERE latitude + longitude IS NOT NULL
"""

STATION_MARKER_CLUSTERS = f"""
WITH RECURSIVE placed AS (SELECT * FROM {CURRENT_STATIONS} WHERE latitude + longitude IS NOT NULL),
links AS (SELECT a.station_id, b.station_id AS neighbour FROM placed a JOIN placed b ON {distance_km("a", "b")} <= 2),
reached(station_id, origin) AS (
    SELECT station_id, station_id FROM placed
    UNION SELECT neighbour, origin FROM reached JOIN links USING (station_id) WHERE origin < neighbour
)
SELECT station_id, cluster_id, count(*) OVER members AS cluster_size,
       avg(latitude) OVER members AS centre_latitude, avg(longitude) OVER members AS centre_longitude
FROM placed JOIN (SELECT station_id, min(origin) AS cluster_id FROM reached GROUP BY ALL) USING (station_id)
WINDOW members AS (PARTITION BY cluster_id)
"""

LEVEL_HEATMAP_POINTS = f"""
SELECT reading_id, station_id, latitude, longitude, water_level,
       (water_level - min(water_level) OVER ()) / nullif(max(water_level) OVER () - min(water_level) OVER (), 0)
           AS water_level_norm,
       {_MAP_CENTRE_COLUMNS}
FROM water_levels JOIN stations USING (station_id) WHERE latitude + longitude + water_level IS NOT NULL
"""

_TOP_STATIONS = """(
    SELECT station_id, (row_number() OVER (ORDER BY count(*) DESC, station_id))::INT AS station_rank,
           count(*) AS station_rows
    FROM historical_readings WHERE station_id IS NOT NULL GROUP BY station_id
)"""

TOP_STATION_SERIES = f"""
SELECT station_id,
       row_number() OVER (PARTITION BY station_id ORDER BY reading_datetime, reading_id, processed_at) AS point_no,
       station_rank, station_rows, reading_datetime, water_level
FROM historical_readings JOIN {_TOP_STATIONS} USING (station_id) WHERE station_rank <= 5
"""

WARNING_COUNT_BARS = """
SELECT 'severity' AS chart, severity AS label, count(*) AS warning_count FROM flood_warnings GROUP BY severity
UNION ALL
(SELECT 'area', area_name, count(*) FROM flood_warnings GROUP BY area_name ORDER BY count(*) DESC, area_name LIMIT 10)
"""

TIME_CORRELATION = f"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM historical_readings JOIN {_TOP_STATIONS} USING (station_id)
    WHERE station_rank = 1
),
variables AS (
    SELECT row_no, station_id, unnest(['value', 'hour', 'dayofweek', 'day', 'month']) AS name,
           unnest([water_level, hour(reading_datetime), dayofweek(reading_datetime) + 1, day(reading_datetime),
                   month(reading_datetime)]) AS number
    FROM numbered
)
SELECT x.name AS var_x, y.name AS var_y, station_id, nullif(corr(x.number, y.number), 'NaN') AS r
FROM variables x JOIN variables y USING (row_no, station_id) GROUP BY ALL
"""

DASHBOARD_SUMMARY = """
SELECT 'totals' AS section, 'total_stations' AS name, count(*)::DOUBLE AS value FROM stations
UNION ALL SELECT 'totals', 'total_warnings', count(*) FROM flood_warnings
UNION ALL SELECT 'warnings_by_severity', coalesce(severity, 'null'), count(*) FROM flood_warnings GROUP BY 2
UNION ALL SELECT 'water_level_stats', unnest(['min', 'avg', 'max']),
                 unnest([min(water_level), avg(water_level), max(water_level)]) FROM water_levels
"""

CHART_DATASETS_EXPORT = f"""
WITH points AS ({LEVEL_HEATMAP_POINTS}), bars AS ({WARNING_COUNT_BARS})
SELECT 'station_map' AS dataset, count(*) AS row_count FROM ({STATION_MAP_POINTS})
UNION ALL SELECT 'level_heatmap', count(*) FROM points
UNION ALL SELECT 'high_levels', count(*) FROM points
          WHERE water_level >= (SELECT list_sort(list(water_level))[(9 * count(*) + 9) // 10] FROM points)
UNION ALL SELECT 'time_series', count(*) FROM ({TOP_STATION_SERIES})
UNION ALL SELECT 'severity_counts', count(*) FROM bars WHERE chart = 'severity'
UNION ALL SELECT 'top_areas', count(*) FROM bars WHERE chart = 'area'
UNION ALL SELECT 'correlation', count(*) FROM ({TIME_CORRELATION})
UNION ALL SELECT 'dashboard_summary', 1
"""
