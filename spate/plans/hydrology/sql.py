"""Reference DuckDB SQL for the hydrology analyses, using the naive pairwise joins that the Spark jobs avoid."""

from spate.plans.charts.sql import distance_km
from spate.plans.features.sql import (
    CURRENT_AREAS,
    CURRENT_READINGS,
    CURRENT_STATIONS,
    STATION_PERCENTILES,
)

HOURLY_LEVELS = f"""(
    SELECT station_id, date_trunc('hour', reading_datetime) AS hour_start, count(*) AS reading_count,
           avg(water_level) AS level
    FROM {CURRENT_READINGS} GROUP BY ALL
)"""

_RAISED_WARNINGS = f"""(
    SELECT warning_id, raised_at, river_or_sea AS river_name, county
    FROM (
        SELECT warning_id, min(time_raised) AS raised_at, min(flood_area_id) AS area_id FROM flood_warnings GROUP BY ALL
    )
    LEFT JOIN {CURRENT_AREAS} USING (area_id)
    WHERE raised_at IS NOT NULL AND area_id IS NOT NULL
)"""

_RIVER_READINGS = f"""(
    SELECT reading.*, river_name FROM {CURRENT_READINGS} reading JOIN {CURRENT_STATIONS} USING (station_id)
    WHERE river_name IS NOT NULL
)"""

_GUARDED_CORRELATION = "CASE WHEN least(stddev_samp(x), stddev_samp(y)) >= 1e-9 AND count(*) >= 3 THEN corr(x, y) END"

HIGH_WATER_EPISODES = f"""
WITH flagged AS (
    SELECT *, lag(water_level) OVER in_order >= p90
              AND epoch(reading_datetime - lag(reading_datetime) OVER in_order) <= 3600 AS continues
    FROM {CURRENT_READINGS} JOIN {STATION_PERCENTILES} USING (station_id)
    WINDOW in_order AS (PARTITION BY station_id ORDER BY reading_datetime, reading_id)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
              OVER (PARTITION BY station_id ORDER BY reading_datetime, reading_id) AS episode_no
    FROM flagged WHERE water_level >= p90
)
SELECT station_id, episode_no, min(reading_datetime) AS started_at, max(reading_datetime) AS ended_at,
       count(*) AS reading_count, max(water_level) AS peak_level,
       first(reading_datetime ORDER BY water_level DESC, reading_datetime) AS peak_at
FROM numbered GROUP BY ALL
"""

HOURLY_LEVELS_FILLED = f"""
WITH neighbours AS (
    SELECT *, lead(level) OVER in_order AS next_level,
           datediff('hour', hour_start, lead(hour_start) OVER in_order) AS hours
    FROM {HOURLY_LEVELS} WINDOW in_order AS (PARTITION BY station_id ORDER BY hour_start)
)
SELECT station_id, hour_start, reading_count, level FROM neighbours
UNION ALL
SELECT station_id, hour_start + to_hours(step), 0, level + (next_level - level) * step / hours
FROM (SELECT *, unnest(range(1, hours)) AS step FROM neighbours WHERE hours <= 7)
"""

RIVER_LAG_CORRELATION = f"""
WITH series AS (SELECT hourly.*, river_name FROM {HOURLY_LEVELS} hourly JOIN {CURRENT_STATIONS} USING (station_id)),
bases AS (
    SELECT station_id FROM series GROUP BY river_name, station_id
    QUALIFY row_number() OVER (PARTITION BY river_name ORDER BY count(*) DESC, station_id) = 1
),
pairs AS (
    SELECT other.station_id, lag_hours, base.river_name, base.station_id AS base_station_id,
           base.level AS x, other.level AS y
    FROM (SELECT *, unnest(range(-6, 7))::INT AS lag_hours FROM series SEMI JOIN bases USING (station_id)) base
    JOIN series other ON other.river_name = base.river_name AND other.station_id <> base.station_id
                     AND other.hour_start = base.hour_start + to_hours(lag_hours)
)
SELECT station_id, lag_hours, river_name, base_station_id, count(*) AS pair_count, {_GUARDED_CORRELATION} AS r
FROM pairs GROUP BY ALL HAVING pair_count >= 24
"""

NEAREST_STATION_PER_AREA = f"""
SELECT area_id, first(station_id ORDER BY km, station_id) AS station_id, min(km) AS distance_km,
       count(station_id) AS stations_in_range
FROM {CURRENT_AREAS} LEFT JOIN (
    SELECT area_id, station_id, {distance_km("area", "station")} AS km
    FROM {CURRENT_AREAS} area JOIN {CURRENT_STATIONS} station ON {distance_km("area", "station")} <= 25
    WHERE area.latitude + area.longitude + station.latitude + station.longitude IS NOT NULL
) USING (area_id)
GROUP BY area_id
"""

LEVEL_AT_WARNING = f"""
SELECT warning_id, raised_at, warning.river_name, count(reading_id) AS reading_count, avg(water_level) AS avg_level,
       last(reading_id ORDER BY reading_datetime, reading_id) AS last_reading_id,
       last(water_level ORDER BY reading_datetime, reading_id) AS last_level
FROM {_RAISED_WARNINGS} warning LEFT JOIN {_RIVER_READINGS} reading
  ON reading.river_name = warning.river_name AND reading_datetime BETWEEN raised_at - INTERVAL 3 HOURS AND raised_at
GROUP BY ALL
"""

LEVEL_WARNING_CORRELATION = f"""
WITH levels AS (
    SELECT river_name, reading_datetime::DATE AS day, avg(above_normal) AS x
    FROM (
        SELECT *, water_level - avg(water_level) OVER (PARTITION BY station_id) AS above_normal FROM {_RIVER_READINGS}
    )
    GROUP BY ALL
),
days AS (
    SELECT levels.river_name, day, x, count(warning_id) AS y
    FROM levels LEFT JOIN {_RAISED_WARNINGS} warning ON warning.river_name = levels.river_name AND raised_at::DATE = day
    GROUP BY ALL
)
SELECT river_name, count(*) AS day_count, sum(y)::BIGINT AS warning_count, {_GUARDED_CORRELATION} AS r
FROM days GROUP BY river_name
"""

WARNINGS_IN_FORCE_HOURLY = """
WITH states AS (
    SELECT DISTINCT ON (warning_id, as_of) county, as_of, severity_level
    FROM (SELECT *, date_trunc('hour', processed_at) + to_hours(unnest(range(25))) AS as_of FROM flood_warnings)
    WHERE severity_level IS NOT NULL AND processed_at <= as_of AND as_of < processed_at + INTERVAL 24 HOURS
    ORDER BY processed_at DESC
)
SELECT county, as_of, count(*) AS warning_count, min(severity_level) AS worst_level
FROM states WHERE severity_level IN (1, 2, 3) GROUP BY ALL
"""

FLOOD_EVENT_GROUPS = f"""
WITH RECURSIVE raised AS {_RAISED_WARNINGS},
links AS (
    SELECT a.warning_id, b.warning_id AS neighbour
    FROM raised a JOIN raised b ON b.raised_at BETWEEN a.raised_at - INTERVAL 6 HOURS AND a.raised_at + INTERVAL 6 HOURS
    WHERE a.river_name = b.river_name OR a.county = b.county
),
reached(warning_id, origin) AS (
    SELECT warning_id, warning_id FROM raised
    UNION SELECT neighbour, origin FROM reached JOIN links USING (warning_id) WHERE origin < neighbour
)
SELECT warning_id, event_id, count(*) OVER members AS event_size,
       min(raised_at) OVER members AS event_start, max(raised_at) OVER members AS event_end
FROM raised JOIN (SELECT warning_id, min(origin) AS event_id FROM reached GROUP BY ALL) USING (warning_id)
WINDOW members AS (PARTITION BY event_id)
"""

WARNING_LIFECYCLES = """
SELECT spans.*, min(later.processed_at) AS stood_down_at,
       epoch(min(later.processed_at) - min(first_seen_at)) / 3600 AS hours_in_force
FROM (
    SELECT warning_id, min(processed_at) AS first_seen_at, min(severity_level) AS worst_level,
           first(processed_at ORDER BY severity_level, processed_at) AS worst_seen_at,
           max(processed_at) AS last_in_force_at
    FROM flood_warnings WHERE severity_level BETWEEN 1 AND 3 GROUP BY warning_id
) AS spans
LEFT JOIN flood_warnings AS later
    ON later.warning_id = spans.warning_id AND later.severity_level = 4 AND later.processed_at > last_in_force_at
GROUP BY ALL
"""
