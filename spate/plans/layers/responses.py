"""Item schemas and parsing for the feed's responses.

A response is a JSON object with an ``items`` array. Trailing text is ignored. Parsing is a single narrow
transformation in the JVM, and a malformed field never affects another field or item.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    posexplode_outer,
    when,
    zip_with,
)

from spate.functions import json_values
from spate.functions.json_values import STRICT_JSON
from spate.sources import topics


@dataclass(frozen=True)
class Field:
    """An item field: its JSON key, the Spark type it is parsed as, and an optional conversion function.

    Any JSON value can be parsed as ``string``; numbers and arrays become compact JSON text.
    """

    key: str
    parsed_as: str = "string"
    convert: Callable[[Column], Column] | None = None

    def raw(self, item: Column) -> Column:
        """Return the parsed value before conversion."""
        return item[self.key]

    def is_present(self, item: Column) -> Column:
        """Check whether a field created by `typed_field` exists and is not JSON null."""
        return json_values.is_present(self.raw(item))

    def of(self, item: Column) -> Column:
        """Extract the field as a typed column."""
        return self.convert(self.raw(item)) if self.convert else self.raw(item)


def typed_field(key: str, convert: Callable[[Column], Column]) -> Field:
    """Define a numeric or boolean field whose invalid values become null."""
    return Field(key, "variant", convert)


def _cast_flood_area(area: Column) -> Column:
    return area.cast(
        "struct<county:string, notation:string, polygon:string, river_or_sea:string>"
    )


ITEM_ID = Field("@id")

# Each topic's silver columns, mapped to their source fields in the feed.
READING_FIELDS = {
    "id": ITEM_ID,
    "date_time": Field("dateTime"),
    "measure": Field("measure"),
    "value": typed_field("value", json_values.decimal_number),
}
WARNING_FIELDS = {
    "id": ITEM_ID,
    "description": Field("description"),
    "ea_area_name": Field("eaAreaName"),
    "ea_region_name": Field("eaRegionName"),
    "flood_area_id": Field("floodAreaID"),
    "is_tidal": typed_field("isTidal", json_values.json_boolean),
    "message": Field("message"),
    "severity": Field("severity"),
    "severity_level": typed_field("severityLevel", json_values.json_int),
    "time_message_changed": Field("timeMessageChanged"),
    "time_raised": Field("timeRaised"),
    "time_severity_changed": Field("timeSeverityChanged"),
    "flood_area": Field(
        "floodArea",
        "struct<county:string, notation:string, polygon:string, riverOrSea:string>",
        _cast_flood_area,
    ),
}
AREA_FIELDS = {
    "id": ITEM_ID,
    "county": Field("county"),
    "description": Field("description"),
    "ea_area_name": Field("eaAreaName"),
    "flood_watch_area": Field("floodWatchArea"),
    "fwd_code": Field("fwdCode"),
    "label": Field("label"),
    "lat": typed_field("lat", json_values.json_number),
    "long": typed_field("long", json_values.json_number),
    "notation": Field("notation"),
    "polygon": Field("polygon"),
    "quick_dial_number": Field("quickDialNumber"),
    "river_or_sea": Field("riverOrSea"),
}
STATION_FIELDS = {
    "id": ITEM_ID,
    "rloi_id": Field("RLOIid"),
    "catchment_name": Field("catchmentName"),
    "date_opened": Field("dateOpened"),
    "easting": typed_field("easting", json_values.json_long),
    "northing": typed_field("northing", json_values.json_long),
    "label": Field("label"),
    "lat": typed_field("lat", json_values.json_number),
    "long": typed_field("long", json_values.json_number),
    "notation": Field("notation"),
    "river_name": Field("riverName"),
    "station_reference": Field("stationReference"),
    "status": Field("status"),
    "town": Field("town"),
    "wiski_id": Field("wiskiID"),
}
FIELDS_BY_TOPIC = {
    topics.FLOOD_WARNINGS: WARNING_FIELDS,
    topics.FLOOD_AREAS: AREA_FIELDS,
    topics.WATER_LEVELS: READING_FIELDS,
    topics.STATIONS: STATION_FIELDS,
    topics.HISTORICAL_READINGS: READING_FIELDS,
}


def with_items(records: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Parse the response in ``data`` into ``items``. On failure, ``items`` is null and ``fault`` holds an error code.

    Non-object elements become nulls, preserving array positions. The error codes are ``no_data``, ``bad_json`` and
    ``no_items``.
    """
    data = col("data")
    item_schema = (
        "struct<"
        + ", ".join(f"`{field.key}`:{field.parsed_as}" for field in fields.values())
        + ">"
    )
    options = {**STRICT_JSON, "columnNameOfCorruptRecord": "_rejected"}
    parsed = records.withColumn(
        "_response",
        from_json(data, f"items array<{item_schema}>, _rejected string", options),
    )

    response = col("_response")
    items = when(response["_rejected"].isNull(), response["items"]).otherwise(
        _parse_items_individually(data, item_schema)
    )
    reject_reason = (
        when(col("items").isNotNull(), None)
        .when(data.isNull() | (data == ""), "no_data")
        .when(json_values.field_count(data).isNull(), "bad_json")
        .otherwise("no_items")
    )
    return (
        parsed.withColumn("items", items)
        .withColumn("fault", reject_reason)
        .drop("_response")
    )


def extract_item_json(data: Column) -> Column:
    """Return a response's items as compact JSON strings. String elements are returned unquoted."""
    return from_json(data, "items array<string>", STRICT_JSON)["items"]


def _parse_items_individually(data: Column, item_schema: str) -> Column:
    """Parse each item separately, as a fallback for the rare response where a schema mismatch fails the full parse."""

    def parse_item(text: Column, value: Column) -> Column:
        is_object = text.startswith("{") & ~json_values.is_string(value)
        return when(is_object, from_json(text, item_schema, STRICT_JSON))

    values = from_json(data, "items array<variant>", STRICT_JSON)["items"]
    return zip_with(
        extract_item_json(data),
        coalesce(values, array().cast("array<variant>")),
        parse_item,
    )


def explode_items(parsed: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Explode ``items`` into one row per element, with ``passthrough_cols``, a 1-based ``item_no`` and ``item``.

    Uses an outer explode because Spark adds a filter before an inner one, which would parse each response again.
    """
    projected = parsed.select(*passthrough_cols, "items")
    elements = projected.select(
        *projected.columns[:-1], posexplode_outer("items").alias("item_no", "item")
    )
    return elements.filter(col("item_no").isNotNull()).withColumn(
        "item_no", col("item_no") + 1
    )


def item_columns(fields: Mapping[str, Field]) -> list[Column]:
    """Return the typed columns of an exploded ``item``."""
    return [field.of(col("item")).alias(name) for name, field in fields.items()]


def flatten_items(
    parsed: DataFrame, fields: Mapping[str, Field], *passthrough_cols: str
) -> DataFrame:
    """Return one typed row per object in the parsed ``items``, without deduplicating."""
    return (
        explode_items(parsed, *passthrough_cols)
        .filter(col("item").isNotNull())
        .select(*passthrough_cols, *item_columns(fields))
    )


def parse_topic_items(
    records: DataFrame, topic: str, fields: Mapping[str, Field] | None = None
) -> DataFrame:
    """Parse a topic's bronze records into items, keeping the date and timestamp of the source poll."""
    fields = fields or FIELDS_BY_TOPIC[topic]
    return flatten_items(
        with_items(records.filter(col("topic") == topic), fields),
        fields,
        "date_str",
        "kafka_timestamp",
    )
