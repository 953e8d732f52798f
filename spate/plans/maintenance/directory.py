"""A versioned directory of the water-level stations, for the people who look after them."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spate.operators.edits import SchemaMismatch
from spate.operators.frames import stack
from spate.operators.ranking import get_latest_loads
from spate.plans.charts.maps import NOT_AVAILABLE
from spate.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

DIRECTORY_COLUMNS = ("station_id", "station_name", "station_type", "town")


def create_directory(stations: DataFrame, path: str) -> VersionedTable:
    """Write the latest station records, fill null towns, delete weather stations and add a ``phone`` column.

    Each step is committed as a separate version to support auditing and time travel.
    """
    directory = VersionedTable(stations.sparkSession, path)
    directory.overwrite(
        get_latest_loads(stations, "station_id").select(*DIRECTORY_COLUMNS), evolve=True
    )
    directory.update(col("town").isNull(), {"town": NOT_AVAILABLE})
    directory.delete(col("station_type") == "Meteorological")
    directory.add_column("phone", "string")
    return directory


def read_all_versions(directory: VersionedTable) -> DataFrame:
    """Return the union of all directory snapshots, each tagged with its ``table_version``.

    Previous snapshots are read by commit timestamp, as they would be in an audit. The current snapshot is
    queried frequently, so it is served from the cache.
    """
    *previous, current = (
        directory.history()
        .select("version", "committed_at")
        .orderBy("version")
        .collect()
    )
    snapshots = {
        commit.version: directory.read(at=commit.committed_at) for commit in previous
    }
    snapshots[current.version] = directory.cache()
    return stack(
        df.select(lit(version).alias("table_version"), "*")
        for version, df in snapshots.items()
    )


def run_directory_workflow(
    stations: DataFrame, batches: Iterable[DataFrame], path: str
) -> DataFrame:
    """Create the directory, insert new stations in one commit per batch, and return all versions.

    A batch that does not match the directory's schema is rejected with a warning and creates no version.
    """
    directory = create_directory(stations, path)
    for batch in batches:
        try:
            directory.insert_new(batch, ["station_id"])
        except SchemaMismatch as error:
            logger.warning("A submission was refused. %s", error)
    return read_all_versions(directory)
