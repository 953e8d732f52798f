"""Reference DuckDB SQL defining the expected results of the feature queries, plus shared subqueries."""


def latest(table: str, key: str) -> str:
    """Return a subquery that selects the most recently loaded row for each key."""
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY processed_at DESC) = 1)"


CURRENT_STATIONS = latest("stations", "station_id")
CURRENT_AREAS = latest("flood_areas", "area_id")
LATEST_HISTORY = latest("historical_readings", "reading_id")

CURRENT_READINGS = f"""(
    SELECT * FROM {LATEST_HISTORY}
    WHERE station_id IS NOT NULL AND reading_datetime IS NOT NULL AND water_level IS NOT NULL
)"""

STATION_PERCENTILES = f"""(
    SELECT station_id,
           list_sort(list(water_level))[(count(*) + 9) // 10] AS p10,
           list_sort(list(water_level))[(count(*) + 1) // 2] AS p50,
           list_sort(list(water_level))[(9 * count(*) + 9) // 10] AS p90
    FROM {CURRENT_READINGS} GROUP BY station_id
)"""

READING_FEATURES = f"""(
    SELECT *,
           water_level - lag(water_level) OVER in_order AS level_change,
           count(*) OVER three_hours AS window_count,
           avg(water_level) OVER three_hours AS rolling_avg_3h,
           stddev_samp(water_level) OVER three_hours AS rolling_std_3h,
           CASE WHEN water_level >= p90 THEN 'HIGH' WHEN water_level >= p50 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
    FROM {CURRENT_READINGS} JOIN {STATION_PERCENTILES} USING (station_id)
    WINDOW in_order AS (PARTITION BY station_id ORDER BY reading_datetime, reading_id),
           three_hours AS (PARTITION BY station_id ORDER BY reading_datetime RANGE INTERVAL 3 HOURS PRECEDING)
)"""

LEVEL_CHANGE = f"SELECT reading_id, station_id, reading_datetime, water_level, level_change FROM {READING_FEATURES}"

ROLLING_3H = f"""
SELECT reading_id, station_id, reading_datetime, window_count, rolling_avg_3h, rolling_std_3h FROM {READING_FEATURES}
"""

RISK_LEVELS = f"SELECT reading_id, station_id, water_level, p50, p90, risk_level FROM {READING_FEATURES}"

ML_FEATURES = f"""
SELECT reading_id, station_id, station_name, latitude, longitude, river_name, town, reading_datetime, water_level,
       level_change, rolling_avg_3h, rolling_std_3h, risk_level, reading.processed_at
FROM {READING_FEATURES} reading JOIN {CURRENT_STATIONS} USING (station_id)
"""

PREPARED_DATASETS = f"""
SELECT reading_id, station_id, reading_datetime, water_level AS value,
       hour(reading_datetime)::INT AS hour, (dayofweek(reading_datetime) + 1)::INT AS dayofweek,
       day(reading_datetime)::INT AS day, month(reading_datetime)::INT AS month, year(reading_datetime)::INT AS year
FROM {LATEST_HISTORY}
"""
