"""Silver layer: one typed row per item in each bronze record, partitioned by ingestion date.

Each topic's table is also partitioned into ``items`` and ``rejects``. Both are written in a single pass, so each
response is parsed once, nothing is shuffled or cached, and a date's items and rejects are committed atomically.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    posexplode_outer,
    to_json,
    when,
)

from spate.functions.times import microseconds
from spate.plans.layers import responses
from spate.sources.dated import DATE_COLUMN, filter_by_dates, overwrite_date_partitions
from spate.sources.versioned import Commit, VersionedTable

PART, ITEMS, REJECTS = "part", "items", "rejects"
NOT_AN_OBJECT = "not_an_object"

_RECORD_COLUMNS = (DATE_COLUMN, "kafka_timestamp")


def extract_items_and_rejects(
    parsed: DataFrame, fields: Mapping[str, responses.Field], *passthrough_cols: str
) -> DataFrame:
    """Extract typed items and rejects from parsed records, distinguished by the ``part`` column.

    A reject has a ``reason`` and the ``offending_text``. It can be a whole record (null ``item_no``), a non-object
    element, or a reading with a non-numeric value. Such a reading is also emitted as an item with a null value.
    """
    item, reason = col("item"), col("reason")
    rejected_text = when(col("fault").isNotNull(), col("data")).alias("data")
    elements = parsed.select(*passthrough_cols, "fault", rejected_text, "items").select(
        *passthrough_cols,
        "fault",
        "data",
        posexplode_outer("items").alias("position", "item"),
    )
    typed_df = elements.select("*", *responses.item_columns(fields))
    reason_expr = when(col("position").isNull(), col("fault")).when(
        item.isNull(), NOT_AN_OBJECT
    )
    if "value" in fields:
        reason_expr = reason_expr.when(
            col("value").isNull() & fields["value"].is_present(item), "bad_value"
        )

    target_partitions = when(
        item.isNotNull(),
        when(reason.isNull(), lit([ITEMS])).otherwise(lit([ITEMS, REJECTS])),
    )
    target_partitions = target_partitions.when(reason.isNotNull(), lit([REJECTS]))
    return typed_df.withColumn("reason", reason_expr).select(
        explode(target_partitions).alias(PART),
        *passthrough_cols,
        (col("position") + 1).alias("item_no"),
        *fields,
        reason,
        when(reason.isNotNull(), coalesce("data", to_json(item))).alias(
            "offending_text"
        ),
    )


class SilverTable:
    """A topic's silver table under the lake root. For unknown topics, only the item id is parsed."""

    def __init__(
        self, spark: SparkSession, root: str, topic: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.root = root
        self.topic = topic
        self.file_format = file_format
        self.fields = responses.FIELDS_BY_TOPIC.get(topic, {"id": responses.ITEM_ID})
        self.table = VersionedTable(
            spark, f"{root}/silver/{topic}", file_format, [PART, DATE_COLUMN]
        )

    def load(self, records: DataFrame, dates: Sequence[str] | None = None) -> Commit:
        """Parse the topic's bronze records for ``dates`` (default: all) and overwrite those date partitions.

        Malformed data is reported in `rejects` and does not fail the job.
        """
        records = filter_by_dates(records.filter(col("topic") == self.topic), dates)
        return overwrite_date_partitions(
            self.table, self._unwrapped(records), records, dates
        )

    def catch_up(self, records: DataFrame) -> None:
        """Append items from bronze records ingested since the last call; a no-op if there are none.

        The high watermark is committed with the rows. If another write has since changed the table, partitions from
        the watermark date onward are overwritten instead, so that no record is loaded twice.
        """
        head = self.table.head()
        watermark = head.notes.get("landed_until", 0)
        ingest_micros = microseconds(col("ingest_timestamp"))
        watermark_time = datetime.fromtimestamp(watermark // 1_000_000, UTC)
        recent_records = records.filter(
            (col("topic") == self.topic) & (col(DATE_COLUMN) >= f"{watermark_time:%F}")
        )
        new_watermark = recent_records.agg(F.max(ingest_micros)).first()[0] or watermark
        if new_watermark == watermark and self.table.exists():
            return
        new_records = recent_records.filter(
            (ingest_micros > watermark) & (ingest_micros <= new_watermark)
        )
        if head.notes.get("caught_up_in", -1) != head.version:
            head = self.load(recent_records.filter(ingest_micros <= new_watermark))
            new_records = new_records.limit(0)
        write = self.table.append if self.table.exists() else self.table.overwrite
        write(
            self._unwrapped(new_records),
            landed_until=new_watermark,
            caught_up_in=head.version + 1,
        )

    def read(self, dates: Sequence[str] | None = None) -> DataFrame:
        """Read the items for ``dates`` (default: all)."""
        return self.part(ITEMS, dates).select(*_RECORD_COLUMNS, *self.fields)

    def rejects(self, dates: Sequence[str] | None = None) -> DataFrame:
        """Read the rows rejected by `load` for ``dates`` (default: all)."""
        return self.part(REJECTS, dates).select(
            *_RECORD_COLUMNS, "item_no", "reason", "offending_text"
        )

    def part(self, name: str, dates: Sequence[str] | None = None) -> DataFrame:
        """Read the ``items`` or ``rejects`` partition with all stored columns."""
        return filter_by_dates(self.table.read(), dates).filter(col(PART) == name)

    def _unwrapped(self, records: DataFrame) -> DataFrame:
        return extract_items_and_rejects(
            responses.with_items(records, self.fields), self.fields, *_RECORD_COLUMNS
        )


def flatten_flood_area(warnings: DataFrame) -> DataFrame:
    """Flatten the ``flood_area`` struct of silver warnings into columns prefixed with ``area_``."""
    field_names = warnings.schema["flood_area"].dataType.names
    return warnings.withColumns(
        {f"area_{name}": col("flood_area")[name] for name in field_names}
    ).drop("flood_area")
