"""Batch equivalents of the streaming jobs in plain DuckDB SQL, giving the expected output once all rows have arrived."""

from spate.plans.features.sql import (
    CURRENT_READINGS,
    CURRENT_STATIONS,
    STATION_PERCENTILES,
)
from spate.plans.marts.sql import DAILY_STATISTICS

STREAM_READINGS_DEDUP = """
SELECT DISTINCT reading_id, station_id, reading_datetime, water_level FROM water_levels
WHERE reading_datetime IS NOT NULL
"""

STREAM_ROLLING_LEVELS = f"""
SELECT station_id, window_start, window_start + INTERVAL 3 HOURS AS window_end, count(*) AS value_count,
       avg(water_level) AS avg_level, max(water_level) AS max_level, stddev_samp(water_level) AS std_level
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, reading_datetime) - to_minutes(unnest(range(0, 180, 15))) AS window_start
    FROM ({STREAM_READINGS_DEDUP}) WHERE station_id IS NOT NULL AND water_level IS NOT NULL
)
GROUP BY ALL
"""

STREAM_HIGH_LEVEL_ALERTS = f"""
SELECT DISTINCT ON (station_id, reading_id)
       station_id, reading_id, station_name, reading_datetime, water_level, p90 AS threshold,
       water_levels.processed_at AS alerted_at
FROM water_levels JOIN {STATION_PERCENTILES} USING (station_id) LEFT JOIN {CURRENT_STATIONS} USING (station_id)
WHERE reading_datetime IS NOT NULL AND water_level >= p90
ORDER BY alerted_at
"""

STREAM_DAILY_LEVELS = f"""
SELECT station_id, reading_datetime::DATE AS reading_date, count(*) AS reading_count, {DAILY_STATISTICS}
FROM {CURRENT_READINGS} GROUP BY ALL
"""

STREAM_WARNING_TRANSITIONS = """
SELECT warning_id, processed_at AS seen_at, flood_area_id,
       lag(severity_level) OVER (PARTITION BY warning_id ORDER BY processed_at) AS previous_level, severity_level,
       CASE WHEN previous_level IS NULL THEN 'first_seen' WHEN severity_level = 4 THEN 'ended'
            WHEN severity_level < previous_level THEN 'escalated' ELSE 'eased' END AS transition
FROM (SELECT DISTINCT * FROM flood_warnings WHERE severity_level BETWEEN 1 AND 4)
QUALIFY previous_level IS DISTINCT FROM severity_level
"""
