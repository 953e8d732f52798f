-- The analysts' daily reports, in Spark SQL on the tables that `spate publish` stores.

-- report: station_overview, control: station_count
SELECT station_type, count(*) AS station_count, avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude,
       max(processed_at) AS last_processed
FROM stations
GROUP BY ALL
ORDER BY station_count DESC;

-- report: levels_by_river, control: avg_water_level
-- Every row of a station pairs with each of its readings. The pairs are weighed, not built.
WITH places AS (
    SELECT station_id, river_name, town, count(*) AS weight FROM stations WHERE river_name IS NOT NULL GROUP BY ALL
),
levels AS (
    SELECT station_id, sum(water_level) AS total, count(water_level) AS n, max(water_level) AS highest,
           min(water_level) AS lowest, max(processed_at) AS loaded
    FROM water_levels GROUP BY ALL
)
SELECT river_name, town, count(*) AS station_count, try_divide(sum(weight * total), sum(weight * n)) AS avg_water_level,
       max(highest) AS max_water_level, min(lowest) AS min_water_level, max(loaded) AS last_updated
FROM places LEFT JOIN levels USING (station_id)
GROUP BY ALL
ORDER BY avg_water_level DESC NULLS LAST, river_name, town NULLS LAST
LIMIT :river_limit;

-- report: warning_severity, control: avg_duration_hours
SELECT severity, severity_level, count(*) AS warning_count, avg(warning_duration_hours) AS avg_duration_hours,
       min(time_raised) AS earliest_warning, max(time_raised) AS latest_warning, max(processed_at) AS last_processed
FROM flood_warnings
GROUP BY ALL
ORDER BY severity_level NULLS LAST;

-- report: daily_levels, control: daily_avg_level
SELECT to_date(reading_datetime) AS reading_date, station_id, avg(water_level) AS daily_avg_level,
       max(water_level) AS daily_max_level, min(water_level) AS daily_min_level,
       stddev_samp(water_level) AS daily_std_level
FROM historical_readings
WHERE reading_datetime >= CAST(:since AS TIMESTAMP_NTZ)
GROUP BY ALL
ORDER BY reading_date DESC, daily_avg_level DESC NULLS LAST, station_id NULLS LAST
LIMIT :day_limit;

-- report: daily_levels_rolling, control: daily_avg_rolling_3h
-- Exactly one row of each current reading has a rolling mean.
SELECT to_date(reading_datetime) AS reading_date, station_id, avg(water_level) AS daily_avg_level,
       avg(rolling_avg_3h) AS daily_avg_rolling_3h, max(water_level) AS daily_max_level,
       min(water_level) AS daily_min_level, stddev_samp(water_level) AS daily_std_level, count(*) AS reading_count
FROM historical_readings
WHERE rolling_avg_3h IS NOT NULL AND reading_datetime >= CAST(:since AS TIMESTAMP_NTZ)
GROUP BY ALL
ORDER BY reading_date DESC, daily_avg_level DESC, station_id
LIMIT :day_limit;

-- report: high_risk_stations, control: avg_rolling_3h
SELECT station_id, station_name, latitude, longitude, river_name, town, risk_level, count(*) AS risk_occurrence_count,
       avg(water_level) AS avg_risk_level, avg(rolling_avg_3h) AS avg_rolling_3h, avg(level_change) AS avg_level_change,
       max(processed_at) AS last_updated
FROM ml_features
WHERE risk_level = 'HIGH'
GROUP BY ALL
ORDER BY risk_occurrence_count DESC, station_id
LIMIT :risk_limit;

-- report: county_overview, control: warning_count
-- A station's position weighs once for every area row and warning row that it meets. Stations that were ever on the
-- same rivers are counted together, so a county is never paired with single stations.
WITH places AS (
    SELECT county, area_id, river_or_sea AS river_name, count(*) AS area_rows
    FROM flood_areas WHERE county IS NOT NULL GROUP BY ALL
),
sighted AS (
    SELECT flood_area_id AS area_id, warning_id, count(*) AS sightings, max(processed_at) AS loaded
    FROM flood_warnings GROUP BY ALL
),
warned AS (SELECT * FROM places LEFT JOIN sighted USING (area_id)),
warnings AS (
    SELECT county, count(DISTINCT warning_id) AS warning_count, max(loaded) AS warnings_last_updated
    FROM warned GROUP BY ALL
),
county_rivers AS (
    SELECT county, river_name, sum(double(area_rows) * coalesce(sightings, 1)) AS weight FROM warned GROUP BY ALL
),
rivers AS (
    SELECT river_name, sum(latitude) AS latitudes, count(latitude) AS n_latitudes, sum(longitude) AS longitudes,
           count(longitude) AS n_longitudes, max(processed_at) AS loaded
    FROM stations GROUP BY ALL
),
positions AS (
    SELECT county, try_divide(sum(weight * latitudes), sum(weight * n_latitudes)) AS avg_latitude,
           try_divide(sum(weight * longitudes), sum(weight * n_longitudes)) AS avg_longitude,
           max(loaded) AS stations_last_updated
    FROM county_rivers JOIN rivers USING (river_name) GROUP BY ALL
),
alike AS (
    SELECT names, count(*) AS n
    FROM (SELECT sort_array(collect_set(river_name)) AS names FROM stations GROUP BY station_id) GROUP BY ALL
),
reached AS (
    SELECT DISTINCT county, names, n
    FROM (SELECT DISTINCT county, river_name FROM places)
    JOIN (SELECT *, explode(names) AS river_name FROM alike) USING (river_name)
)
SELECT county, coalesce(station_count, 0) AS station_count, warning_count, avg_latitude, avg_longitude,
       stations_last_updated, warnings_last_updated
FROM warnings
LEFT JOIN positions USING (county)
LEFT JOIN (SELECT county, sum(n) AS station_count FROM reached GROUP BY ALL) USING (county);

-- report: feature_summary, control: avg_rolling_std_3h
SELECT station_type, risk_level, count(*) AS record_count, avg(water_level) AS avg_water_level,
       avg(level_change) AS avg_level_change, avg(rolling_avg_3h) AS avg_rolling_3h,
       avg(rolling_std_3h) AS avg_rolling_std_3h, max(processed_at) AS last_updated
FROM ml_features
JOIN (SELECT /*+ REBALANCE */ station_id, max_by(station_type, processed_at) AS station_type FROM stations GROUP BY ALL)
USING (station_id)
GROUP BY ALL;

-- report: hour_month_pattern, control: avg_water_level
SELECT hour, month, avg(water_level) AS avg_water_level, count(*) AS reading_count
FROM historical_readings
GROUP BY ALL
ORDER BY month NULLS LAST, hour;

-- report: dashboard_metrics, control: value
SELECT 'Total Stations' AS metric, string(count(DISTINCT station_id)) AS value, max(processed_at) AS last_updated
FROM stations
UNION ALL
SELECT 'Active Warnings', string(count(*)), max(processed_at) FROM flood_warnings
UNION ALL
SELECT 'High Risk Stations', string(count(DISTINCT station_id)), max(processed_at)
FROM ml_features WHERE risk_level = 'HIGH'
UNION ALL
SELECT 'Latest Reading Time', substring_index(string(max(reading_datetime)), '.', 1), max(processed_at)
FROM water_levels;

-- report: freshness_check, control: record_count
SELECT 'stations' AS table_name, count(*) AS record_count, min(processed_at) AS first_processed,
       max(processed_at) AS last_processed
FROM stations
UNION ALL SELECT 'water_levels', count(*), min(processed_at), max(processed_at) FROM water_levels
UNION ALL SELECT 'historical_readings', count(*), min(processed_at), max(processed_at) FROM historical_readings
UNION ALL SELECT 'flood_warnings', count(*), min(processed_at), max(processed_at) FROM flood_warnings
UNION ALL SELECT 'flood_areas', count(*), min(processed_at), max(processed_at) FROM flood_areas;

-- report: station_schema_profile, control: n_with_coords
SELECT count(DISTINCT station_type) AS unique_station_types, least(count(latitude), 1) AS stations_with_coords,
       least(count(river_name), 1) AS stations_with_river, count(latitude) AS n_with_coords,
       count(river_name) AS n_with_river, min(processed_at) AS first_processed, max(processed_at) AS last_processed
FROM stations;

-- report: partition_profile, control: record_count
SELECT 'historical_readings' AS table_name, station_id, year, month, count(*) AS record_count,
       min(reading_datetime) AS earliest_reading, max(reading_datetime) AS latest_reading
FROM historical_readings
GROUP BY station_id, year, month
ORDER BY year DESC NULLS LAST, month DESC NULLS LAST, record_count DESC, station_id NULLS LAST
LIMIT :slice_limit;
