"""DuckDB reference queries for the expected results of the maintenance jobs."""

from spate.sources.tables import SERVING_TABLES

READINGS_UPDATE_WHERE = """
SELECT * REPLACE (nullif(water_level, -99) AS water_level), water_level IS NOT DISTINCT FROM -99 AS was_updated
FROM historical_readings
"""

READINGS_DELETE_WHERE = "SELECT * FROM historical_readings WHERE (reading_datetime < '2024-01-01') IS NOT TRUE"

READINGS_CONSOLIDATE_ORC = """
SELECT * EXCLUDE (is_live), count(*) OVER reading AS deliveries,
       count(DISTINCT water_level) OVER reading > 1 AS was_corrected
FROM (SELECT *, true AS is_live FROM water_levels UNION ALL SELECT *, false FROM historical_readings)
WINDOW reading AS (PARTITION BY reading_id)
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY processed_at DESC, is_live) = 1
"""


def _station_snapshot_sql(version: str) -> str:
    return f"""
    SELECT station_id, station_name, river_name, town, status, commit_version
    FROM (
        SELECT DISTINCT ON (station_id) * FROM station_changes WHERE commit_version <= {version}
        ORDER BY commit_version DESC, change_id DESC
    )
    WHERE change_type <> 'delete'
    """


TABLE_AS_OF_VERSION = _station_snapshot_sql("3")

TABLE_AS_OF_TIMESTAMP = _station_snapshot_sql(
    "(SELECT max(commit_version) FROM station_changes WHERE committed_at <= '2024-07-01 13:50:00')"
)

TABLE_HISTORY = """
WITH versions AS (
    SELECT commit_version, max(committed_at) AS committed_at, count(*) FILTER (change_type = 'insert') AS inserts,
           count(*) FILTER (change_type = 'update') AS updates, count(*) FILTER (change_type = 'delete') AS deletes,
           count(DISTINCT station_id) AS stations_changed
    FROM station_changes GROUP BY commit_version
),
states AS (
    SELECT versions.commit_version, last(change_type ORDER BY applied.commit_version, change_id) AS last_change
    FROM versions JOIN station_changes applied ON applied.commit_version <= versions.commit_version
    GROUP BY versions.commit_version, station_id
)
SELECT versions.*, count(*) FILTER (last_change <> 'delete') AS live_rows
FROM versions JOIN states USING (commit_version) GROUP BY ALL
"""

TABLE_VERSION_DIFF = f"""
SELECT station_id,
       CASE WHEN a.commit_version IS NULL THEN 'added' WHEN b.commit_version IS NULL THEN 'removed' ELSE 'changed' END
           AS difference,
       a.station_name AS old_station_name, b.station_name AS new_station_name,
       a.river_name AS old_river_name, b.river_name AS new_river_name,
       a.town AS old_town, b.town AS new_town, a.status AS old_status, b.status AS new_status
FROM ({TABLE_AS_OF_VERSION}) a FULL JOIN ({_station_snapshot_sql("commit_version")}) b USING (station_id)
WHERE difference <> 'changed'
   OR (a.station_name, a.river_name, a.town, a.status) IS DISTINCT FROM (b.station_name, b.river_name, b.town, b.status)
"""

SERVING_CATALOG_PUBLISH = "\nUNION ALL\n".join(f"""
    SELECT '{table}' AS table_name, count(*) AS record_count,
           (SELECT count(*)::INT FROM (DESCRIBE {table})) AS column_count, '{table}' LIKE '%flood%' AS matches_pattern
    FROM {table}
    """ for table in SERVING_TABLES)
