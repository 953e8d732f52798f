"""DuckDB SQL reference queries that define the expected results of the reporting marts."""

from spate.plans.features.sql import (
    CURRENT_STATIONS,
    LATEST_HISTORY,
    ML_FEATURES,
    READING_FEATURES,
)

STATION_OVERVIEW = """
SELECT station_type, count(*) AS station_count, avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude,
       max(processed_at) AS last_processed
FROM stations GROUP BY ALL
"""

STATIONS_BY_TYPE = f"""
SELECT type_filter, station_id, (row_number() OVER (PARTITION BY type_filter ORDER BY station_id))::INT AS row_no,
       station_name, station_type
FROM {CURRENT_STATIONS}
JOIN unnest(['all', 'SingleLevel', 'MultiTraceLevel', 'Coastal', 'Groundwater', 'Meteorological']) listing(type_filter)
  ON type_filter IN ('all', station_type)
QUALIFY row_no <= 500
"""

LEVELS_BY_RIVER = """
SELECT river_name, town, count(DISTINCT station_id) AS station_count, avg(water_level) AS avg_water_level,
       max(water_level) AS max_water_level, min(water_level) AS min_water_level,
       max(water_levels.processed_at) AS last_updated
FROM stations LEFT JOIN water_levels USING (station_id)
WHERE river_name IS NOT NULL
GROUP BY ALL ORDER BY avg_water_level DESC, river_name, town LIMIT 20
"""

COUNTY_OVERVIEW = """
SELECT flood_areas.county, count(DISTINCT station_id) AS station_count, count(DISTINCT warning_id) AS warning_count,
       avg(stations.latitude) AS avg_latitude, avg(stations.longitude) AS avg_longitude,
       max(stations.processed_at) AS stations_last_updated, max(flood_warnings.processed_at) AS warnings_last_updated
FROM flood_areas
LEFT JOIN flood_warnings ON flood_area_id = area_id
LEFT JOIN stations ON river_name = river_or_sea
WHERE flood_areas.county IS NOT NULL
GROUP BY ALL
"""

DAILY_STATISTICS = """
avg(water_level) AS daily_avg_level, max(water_level) AS daily_max_level, min(water_level) AS daily_min_level,
stddev_samp(water_level) AS daily_std_level
"""

_LATEST_DAYS_CLAUSES = """
WHERE reading_datetime >= '2024-01-01'
GROUP BY ALL ORDER BY reading_date DESC, daily_avg_level DESC, station_id LIMIT 100
"""

DAILY_LEVELS = f"""
SELECT reading_datetime::DATE AS reading_date, station_id, {DAILY_STATISTICS} FROM historical_readings {_LATEST_DAYS_CLAUSES}
"""

DAILY_LEVELS_ROLLING = f"""
SELECT reading_date, station_id, daily_avg_level, daily_avg_rolling_3h, daily_max_level, daily_min_level,
       daily_std_level, reading_count
FROM (
    SELECT reading_datetime::DATE AS reading_date, station_id, count(*) AS reading_count, {DAILY_STATISTICS},
           avg(rolling_avg_3h) AS daily_avg_rolling_3h
    FROM {READING_FEATURES} {_LATEST_DAYS_CLAUSES}
)
"""

HOUR_MONTH_PATTERN = """
SELECT hour(reading_datetime)::INT AS hour, month(reading_datetime)::INT AS month,
       avg(water_level) AS avg_water_level, count(*) AS reading_count
FROM historical_readings GROUP BY ALL
"""

LATEST_READING_PER_STATION = """
SELECT DISTINCT ON (station_id) station_id, reading_id, measure, reading_datetime, water_level, processed_at
FROM water_levels WHERE station_id IS NOT NULL AND reading_datetime IS NOT NULL
ORDER BY reading_datetime DESC, processed_at DESC, reading_id DESC
"""

LEVEL_PERCENTILES = """
WITH sorted AS (SELECT list_sort(list(water_level)) AS levels FROM historical_readings WHERE water_level IS NOT NULL),
picked AS (
    SELECT pct, levels[(pct * len(levels) + 99) // 100] AS level
    FROM (SELECT unnest([50, 90, 99]) AS pct, * FROM sorted)
)
SELECT pct, level, (SELECT count(*) FROM historical_readings WHERE water_level >= level) AS rows_at_or_above FROM picked
"""

WARNING_SEVERITY = """
SELECT severity, severity_level, count(*) AS warning_count,
       avg(epoch(time_message_changed - time_severity_changed) / 3600) AS avg_duration_hours,
       min(time_raised) AS earliest_warning, max(time_raised) AS latest_warning, max(processed_at) AS last_processed
FROM flood_warnings GROUP BY ALL
"""

HIGH_RISK_STATIONS = f"""
SELECT station_id, station_name, latitude, longitude, river_name, town, risk_level,
       count(*) AS risk_occurrence_count, avg(water_level) AS avg_risk_level, avg(rolling_avg_3h) AS avg_rolling_3h,
       avg(level_change) AS avg_level_change, max(processed_at) AS last_updated
FROM ({ML_FEATURES}) WHERE risk_level = 'HIGH'
GROUP BY ALL ORDER BY risk_occurrence_count DESC, station_id LIMIT 20
"""

FEATURE_SUMMARY = f"""
SELECT station_type, risk_level, count(*) AS record_count, avg(water_level) AS avg_water_level,
       avg(level_change) AS avg_level_change, avg(rolling_avg_3h) AS avg_rolling_3h,
       avg(rolling_std_3h) AS avg_rolling_std_3h, max(reading.processed_at) AS last_updated
FROM {READING_FEATURES} reading JOIN {CURRENT_STATIONS} USING (station_id)
GROUP BY ALL
"""

DASHBOARD_METRICS = f"""
SELECT 'Total Stations' AS metric, count(DISTINCT station_id)::VARCHAR AS value, max(processed_at) AS last_updated
FROM stations
UNION ALL SELECT 'Active Warnings', count(*)::VARCHAR, max(processed_at) FROM flood_warnings
UNION ALL SELECT 'Latest Reading Time', strftime(max(reading_datetime), '%Y-%m-%d %H:%M:%S'), max(processed_at)
FROM water_levels
UNION ALL SELECT 'High Risk Stations', count(DISTINCT station_id)::VARCHAR, max(processed_at)
FROM ({ML_FEATURES}) WHERE risk_level = 'HIGH'
"""

_DAYS_BEFORE_LATEST = "(SELECT max(reading_datetime)::DATE FROM historical_readings) - reading_datetime::DATE"

SAMPLE_STATION_HISTORY = f"""
SELECT reading_id, station_id, reading_datetime, water_level FROM {LATEST_HISTORY}
WHERE {_DAYS_BEFORE_LATEST} <= 30 AND station_id IN (
    SELECT station_id FROM {CURRENT_STATIONS} WHERE station_type = 'SingleLevel' ORDER BY station_id LIMIT 5
)
"""

TRAILING_DAYS_EXPORT = f"""
SELECT reading_id, station_id,
       row_number() OVER (PARTITION BY station_id ORDER BY reading_datetime, reading_id) AS row_no,
       reading_datetime, water_level
FROM {LATEST_HISTORY} WHERE {_DAYS_BEFORE_LATEST} <= 7 AND station_id IS NOT NULL
"""
