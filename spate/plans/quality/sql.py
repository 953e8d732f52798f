"""DuckDB SQL reference queries that define the expected results of the serving table quality checks."""

from spate.plans.features.sql import LATEST_HISTORY
from spate.sources.tables import SERVING_TABLES

_LOAD_TIME_RANGE = (
    "min(processed_at) AS first_processed, max(processed_at) AS last_processed"
)

FRESHNESS_CHECK = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*) AS record_count, {_LOAD_TIME_RANGE} FROM {table}"
    for table in SERVING_TABLES
)

STATION_SCHEMA_PROFILE = f"""
SELECT count(DISTINCT station_type) AS unique_station_types,
       least(count(latitude), 1) AS stations_with_coords, least(count(river_name), 1) AS stations_with_river,
       count(latitude) AS n_with_coords, count(river_name) AS n_with_river, {_LOAD_TIME_RANGE}
FROM stations
"""

PARTITION_PROFILE = """
SELECT 'historical_readings' AS table_name, station_id, year(reading_datetime)::INT AS year,
       month(reading_datetime)::INT AS month, count(*) AS record_count,
       min(reading_datetime) AS earliest_reading, max(reading_datetime) AS latest_reading
FROM historical_readings
GROUP BY ALL
ORDER BY year DESC NULLS LAST, month DESC NULLS LAST, record_count DESC, station_id NULLS LAST
LIMIT 50
"""

ORPHAN_KEYS = f"""
SELECT table_name, missing_key, count(*) AS row_count, {_LOAD_TIME_RANGE}
FROM (
    SELECT 'water_levels' AS table_name, station_id AS missing_key, processed_at
    FROM water_levels ANTI JOIN stations USING (station_id)
    UNION ALL SELECT 'historical_readings', station_id, processed_at
    FROM historical_readings ANTI JOIN stations USING (station_id)
    UNION ALL SELECT 'flood_warnings', flood_area_id, processed_at
    FROM flood_warnings ANTI JOIN flood_areas ON flood_area_id = area_id
)
GROUP BY ALL
"""

DISTINCT_SENSORS = """
SELECT station_id, measure, coalesce(live, false) AS in_live, coalesce(history, false) AS in_history
FROM (SELECT DISTINCT station_id, measure, true AS live FROM water_levels)
FULL JOIN (SELECT DISTINCT station_id, measure, true AS history FROM historical_readings) USING (station_id, measure)
WHERE station_id IS NOT NULL AND measure IS NOT NULL
"""

READING_GAPS = """
SELECT station_id, lag(reading_datetime) OVER (PARTITION BY station_id ORDER BY reading_datetime) AS gap_start,
       reading_datetime AS gap_end, epoch(gap_end - gap_start) / 60 AS gap_minutes
FROM historical_readings WHERE station_id IS NOT NULL AND reading_datetime IS NOT NULL AND water_level IS NOT NULL
QUALIFY gap_minutes > 60
"""

EXACT_COVERAGE = """
SELECT period, count(*) AS row_count, count(DISTINCT station_id) AS stations, count(DISTINCT reading_id) AS readings
FROM (
    SELECT *, unnest([strftime(reading_datetime, '%Y-%m-%d'), strftime(reading_datetime, '%Y-%m'), 'all']) AS period
    FROM (FROM water_levels UNION ALL FROM historical_readings) WHERE reading_datetime IS NOT NULL
)
GROUP BY period
"""

SENSOR_HEALTH = f"""
WITH steps AS (
    SELECT *, nullif(water_level, -99) AS sound, abs(sound - lag(sound) OVER in_order) AS change,
           epoch(reading_datetime - lag(reading_datetime) OVER in_order) AS seconds,
           count(sound) OVER its_day >= 12 AND min(sound) OVER its_day = max(sound) OVER its_day AS stuck
    FROM {LATEST_HISTORY} WHERE measure IS NOT NULL AND reading_datetime IS NOT NULL
    WINDOW in_order AS (PARTITION BY measure ORDER BY reading_datetime, reading_id),
           its_day AS (PARTITION BY measure, reading_datetime::DATE)
)
SELECT measure, count(*) AS reading_count, count(*) - count(water_level) AS missing_levels,
       count(water_level) - count(sound) AS error_codes, count(*) FILTER (change > 1 AND seconds <= 3600) AS jumps,
       count(DISTINCT reading_datetime::DATE) FILTER (stuck) AS stuck_days
FROM steps GROUP BY measure
"""

SILENT_SENSORS = """
SELECT station_id, measure, max(reading_datetime) AS last_reading_at,
       epoch(max(last_load) - last_reading_at) / 3600 AS silent_hours
FROM (SELECT *, max(processed_at) OVER () AS last_load FROM water_levels)
WHERE measure IS NOT NULL AND water_level IS NOT NULL
GROUP BY station_id, measure
HAVING silent_hours > 6
"""

LOAD_DELAYS = """
WITH loads AS (
    SELECT *, epoch(processed_at - reading_datetime) / 60 AS minutes
    FROM (
        SELECT 'water_levels' AS table_name, * FROM water_levels
        UNION ALL SELECT 'historical_readings', * FROM historical_readings
    )
    WHERE reading_datetime IS NOT NULL
),
delays AS (
    SELECT table_name, 'first' AS which_load, min(minutes) AS minutes FROM loads GROUP BY table_name, reading_id
    UNION ALL SELECT table_name, 'last', max(minutes) FROM loads GROUP BY table_name, reading_id
)
SELECT table_name, which_load, sorted[(n + 1) // 2] AS p50_minutes, sorted[(9 * n + 9) // 10] AS p90_minutes,
       sorted[(99 * n + 99) // 100] AS p99_minutes, sorted[n] AS max_minutes
FROM (SELECT table_name, which_load, list_sort(list(minutes)) AS sorted, count(*) AS n FROM delays GROUP BY ALL)
"""
