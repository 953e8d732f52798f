"""Maintain a table of active flood warnings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim

from spate.functions.text import last_segment, null_if_empty
from spate.operators.edits import delete_where
from spate.operators.ranking import LOAD_TIME, get_latest_loads
from spate.plans.codes import INACTIVE_LEVEL
from spate.plans.layers.responses import WARNING_FIELDS, parse_topic_items
from spate.sources import topics
from spate.sources.versioned import Commit, VersionedTable


def _is_inactive() -> Column:
    return col("severity_level") == INACTIVE_LEVEL


def get_active_warnings(warnings: DataFrame) -> DataFrame:
    """Return the latest record for each warning, excluding warnings whose latest record is inactive."""
    latest = get_latest_loads(warnings, "warning_id").select(
        "warning_id", "flood_area_id", "severity_level", LOAD_TIME
    )
    return delete_where(latest, _is_inactive())


def merge_polled_warnings(table: VersionedTable, records: DataFrame) -> Commit:
    """Upsert warnings from bronze records and delete inactive ones in a single commit."""
    fields = {
        name: WARNING_FIELDS[name] for name in ("id", "flood_area_id", "severity_level")
    }
    updates = parse_topic_items(records, topics.FLOOD_WARNINGS, fields).select(
        null_if_empty(last_segment(col("id"))).alias("warning_id"),
        trim("flood_area_id").alias("flood_area_id"),
        "severity_level",
        col("kafka_timestamp").alias(LOAD_TIME),
    )
    return table.merge(
        updates.dropna(subset="warning_id"), ["warning_id"], [LOAD_TIME], _is_inactive()
    )
