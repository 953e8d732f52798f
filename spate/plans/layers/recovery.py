"""Recover bronze records from files copied directly from an object store's disks.

Each file contains an arbitrary binary header followed by bronze records in JSON Lines format.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    decode,
    from_json,
    instr,
    lit,
    posexplode_outer,
    split,
    substr,
    transform,
    when,
)

from spate.functions.json_values import STRICT_JSON, is_string
from spate.functions.text import decode_utf8
from spate.functions.times import parse_iso_time
from spate.operators.frames import stack
from spate.plans.layers import responses
from spate.plans.layers.silver import (
    ITEMS,
    NOT_AN_OBJECT,
    PART,
    SilverTable,
    extract_items_and_rejects,
)
from spate.session import run_concurrently
from spate.sources.dated import overwrite_date_partitions
from spate.sources.topics import TOPICS
from spate.workspace import cached

# Prefix of every line in a bronze file.
RECORD_MARKER = '{"data":'

UNKNOWN_TOPICS = "unknown-topics"

_LINEAGE_COLUMNS = ("file_path", "line_no", "topic", "date_str", "kafka_timestamp")


def recover_lines(raw_files: DataFrame) -> DataFrame:
    """Return each non-empty line from the first marker on, with ``line_no`` and ``data`` (or ``line`` if malformed).

    A file without the marker produces one row with a null ``line_no``.
    """
    # Latin-1 maps each byte to one character, so character offsets equal byte offsets.
    start = instr(decode("body", "ISO-8859-1"), RECORD_MARKER)
    text = when(col("start") > 0, decode_utf8(substr("body", "start")))
    lines = raw_files.withColumn("start", start).select(
        "file_path",
        "topic",
        "date_str",
        posexplode_outer(split(text, "\n")).alias("position", "line"),
    )
    record = col("record")
    lines = lines.filter(~col("line").eqNullSafe(""))
    return lines.withColumn("record", _parse_record_strict(col("line"))).select(
        "file_path",
        (col("position") + 1).alias("line_no"),
        "topic",
        "date_str",
        parse_iso_time(record["kafka_timestamp"]).alias("kafka_timestamp"),
        when(is_string(record["data"]), record["data"].try_cast("string")).alias(
            "data"
        ),
        when(~is_string(record["data"]), col("line")).alias("line"),
    )


def _parse_record_strict(line: Column) -> Column:
    """Parse a line wrapped in a JSON array to reject trailing content, which ``from_json`` otherwise ignores."""
    json_array = concat(lit("["), line, lit(",null]"))
    values = from_json(
        json_array, "array<struct<data:variant, kafka_timestamp:string>>", STRICT_JSON
    )
    return transform(
        array(values), lambda parsed: when(array_size(parsed) == 2, parsed[0])
    )[0]


def recover_items(
    raw_files: DataFrame, fields: Mapping[str, responses.Field]
) -> DataFrame:
    """Extract items and rejects from raw files. Files without the marker and malformed lines are also rejected."""
    lines = recover_lines(raw_files)
    reject_reason = when(col("line_no").isNull(), "no_marker").when(
        col("data").isNull(), "bad_line"
    )
    parsed = responses.with_items(lines, fields).withColumns(
        {
            "fault": reject_reason.otherwise(col("fault")),
            "data": coalesce("line", "data"),
        }
    )
    return extract_items_and_rejects(parsed, fields, *_LINEAGE_COLUMNS)


def recover_to_silver(raw_files: DataFrame, root: str) -> DataFrame:
    """Write each topic's recovered items to a silver table under ``root`` and return each element's lineage.

    These tables have extra file and line columns, so ``root`` must not be the root of an active lake. A rerun
    overwrites the date partitions of its input files. Items from unrecognized topics go to ``unknown-topics``.
    """
    table_name = when(col("topic").isin(*TOPICS), col("topic")).otherwise(
        UNKNOWN_TOPICS
    )

    def recover_table(name: str) -> DataFrame:
        silver = SilverTable(raw_files.sparkSession, root, name)
        table_files = raw_files.filter(table_name == name)
        overwrite_date_partitions(
            silver.table,
            recover_items(table_files, silver.fields),
            table_files,
            dates=None,
        )
        elements = silver.table.read().filter(
            (col(PART) == ITEMS) | (col("reason") == NOT_AN_OBJECT)
        )
        return elements.select(
            "file_path",
            "line_no",
            "item_no",
            "topic",
            "date_str",
            "kafka_timestamp",
            "id",
        )

    with cached(raw_files):
        return stack(
            run_concurrently(
                raw_files.sparkSession, recover_table, [*TOPICS, UNKNOWN_TOPICS]
            )
        )
