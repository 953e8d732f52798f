"""Row-by-row reference implementations of the raw response jobs, using Python's built-in JSON parser."""

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import pairwise

import pyarrow.parquet as pq

from spate.sources.topics import READING_TOPICS, TOPICS


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def parse_leading_object(data: str | bytes | None) -> dict | None:
    if isinstance(data, bytes):
        data = data.decode(errors="replace")
    try:
        value, _ = json.JSONDecoder(parse_constant=_reject_json_constant).raw_decode(
            (data or "").lstrip(" \t\r\n")
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_items(data: str | bytes | None) -> list | None:
    items = (parse_leading_object(data) or {}).get("items")
    return items if isinstance(items, list) else None


def parse_object_items(data: str | bytes | None) -> list[dict]:
    return [item for item in parse_items(data) or [] if isinstance(item, dict)]


def get(item, key: str):
    return item.get(key) if isinstance(item, dict) else None


def text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def trimmed(value) -> str | None:
    return None if value is None else text(value).strip(" ")


def titled(value) -> str | None:
    return (
        None
        if value is None
        else " ".join(word.capitalize() for word in trimmed(value).split(" "))
    )


def number(value) -> float | None:
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


def decimal(value) -> float | None:
    return (
        float(value)
        if isinstance(value, str) and re.fullmatch(r"-?\d+(\.\d+)?", value)
        else number(value)
    )


def long(value) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def integer(value) -> int | None:
    return value if type(value) is int and -(2**31) <= value < 2**31 else None


def boolean(value) -> bool | None:
    return value if isinstance(value, bool) else None


def utc(value) -> datetime | None:
    try:
        timestamp = (
            datetime.fromisoformat(value)
            if value[10] == "T" and value[13] == ":"
            else None
        )
    except (TypeError, ValueError, IndexError):
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp and timestamp.tzinfo
        else timestamp
    )


def segment(url) -> str | None:
    return None if url is None else text(url).rpartition("/")[2]


def _fields(convert, keys: str) -> list[tuple]:
    return [(key, convert) for key in keys.split()]


def _flood_area_field(key: str) -> tuple:
    return "floodArea", lambda area: text(get(area, key))


_SILVER_READING = [*_fields(text, "@id dateTime measure"), ("value", decimal)]
SILVER = {
    "water-levels": _SILVER_READING,
    "historical-readings": _SILVER_READING,
    "flood-warnings": [
        *_fields(text, "@id description eaAreaName eaRegionName floodAreaID"),
        ("isTidal", boolean),
        *_fields(text, "message severity"),
        ("severityLevel", integer),
        *_fields(text, "timeMessageChanged timeRaised timeSeverityChanged"),
        *map(_flood_area_field, ["county", "notation", "polygon", "riverOrSea"]),
    ],
    "flood-areas": _fields(
        text, "@id county description eaAreaName floodWatchArea fwdCode label"
    )
    + _fields(number, "lat long")
    + _fields(text, "notation polygon quickDialNumber riverOrSea"),
    "stations": _fields(text, "@id RLOIid catchmentName dateOpened")
    + _fields(long, "easting northing")
    + [("label", text), *_fields(number, "lat long")]
    + _fields(text, "notation riverName stationReference status town wiskiID"),
}
GOLD = {
    "water-levels": [
        *_fields(text, "@id dateTime"),
        ("value", decimal),
        ("measure", text),
    ],
    "historical-readings": [*_fields(text, "dateTime measure @id"), ("value", decimal)],
    "flood-warnings": _fields(trimmed, "@id description eaAreaName floodAreaID")
    + [
        ("isTidal", boolean),
        *_fields(trimmed, "message severity"),
        ("severityLevel", integer),
    ]
    + _fields(utc, "timeMessageChanged timeRaised timeSeverityChanged"),
    "flood-areas": [
        ("@id", text),
        ("notation", trimmed),
        *_fields(titled, "label county eaAreaName floodWatchArea"),
    ]
    + [
        ("fwdCode", trimmed),
        *_fields(number, "lat long"),
        *_fields(trimmed, "polygon quickDialNumber"),
    ]
    + [("riverOrSea", titled), ("description", trimmed)],
    "stations": [
        *_fields(trimmed, "@id stationReference"),
        ("label", titled),
        ("notation", trimmed),
    ]
    + [
        *_fields(titled, "town riverName"),
        *_fields(trimmed, "RLOIid catchmentName wiskiID"),
    ]
    + [
        *_fields(long, "easting northing"),
        *_fields(number, "lat long"),
        *_fields(trimmed, "status dateOpened"),
    ],
}


def _extract_values(item: dict, fields: list[tuple]) -> tuple:
    return tuple(convert(item.get(key)) for key, convert in fields)


def iter_bronze_items(data_dir: str, topic: str) -> Iterator[tuple[dict, dict]]:
    """Yield ``(record, item)`` pairs for a topic's bronze records in ascending Kafka timestamp order."""
    for record in sorted(
        table(data_dir, "bronze_records"), key=lambda record: record["kafka_timestamp"]
    ):
        if record["topic"] == topic:
            yield from ((record, item) for item in parse_object_items(record["data"]))


def silver(data_dir: str, topic: str) -> list[tuple]:
    return [
        (
            record["date_str"],
            record["kafka_timestamp"],
            *_extract_values(item, SILVER[topic]),
        )
        for record, item in iter_bronze_items(data_dir, topic)
    ]


def gold(data_dir: str, topic: str) -> list[tuple]:
    return [
        _extract_values(item, GOLD[topic])
        for _, item in iter_bronze_items(data_dir, topic)
    ]


def get_latest_snapshots(data_dir: str, topic: str, to_row) -> dict[str, set[tuple]]:
    """Return the latest candidate rows for each non-null ID, keeping all rows tied on Kafka timestamp."""
    latest_by_id = {}
    for record, item in iter_bronze_items(data_dir, topic):
        row = (*to_row(item), record["kafka_timestamp"])
        if row[0] is not None:
            latest_by_id[row[0]] = {
                row,
                *(
                    other
                    for other in latest_by_id.get(row[0], ())
                    if other[-1] == row[-1]
                ),
            }
    return latest_by_id


def _short_id(url) -> str | None:
    return trimmed(segment(url)) or None


def stored_reading(item: dict) -> tuple:
    measure = text(item.get("measure"))
    station_id = (segment(measure) or "").partition("-")[0] or None
    return (
        text(item.get("@id")),
        station_id,
        measure,
        utc(item.get("dateTime")),
        decimal(item.get("value")),
    )


def serving_reading(item: dict) -> tuple:
    reading_id, station_id, _, event_time, level = stored_reading(item)
    return (
        reading_id,
        station_id,
        event_time,
        level,
        *[getattr(event_time, part, None) for part in ("hour", "month", "year")],
    )


def serving_station(item: dict) -> tuple:
    text_fields = [
        ("@id", _short_id),
        ("label", titled),
        ("type", segment),
        *_fields(titled, "riverName town"),
    ]
    return _extract_values(item, text_fields + _fields(number, "lat long"))


def serving_area(item: dict) -> tuple:
    text_fields = [("@id", _short_id), *_fields(titled, "label county riverOrSea")]
    return _extract_values(item, text_fields + _fields(number, "lat long"))


def serving_warning(item: dict) -> tuple:
    county_field = ("floodArea", lambda area: trimmed(get(area, "county")))
    fields = [
        ("@id", _short_id),
        *_fields(trimmed, "floodAreaID eaAreaName"),
        county_field,
        ("severity", trimmed),
    ]
    start, end = _extract_values(
        item, _fields(utc, "timeSeverityChanged timeMessageChanged")
    )
    duration_hours = (end - start).total_seconds() / 3600 if start and end else None
    return (
        *_extract_values(
            item, [*fields, ("severityLevel", integer), ("timeRaised", utc)]
        ),
        duration_hours,
    )


def stored_warning(item: dict) -> tuple:
    detail_fields = [
        ("description", trimmed),
        ("isTidal", boolean),
        *_fields(trimmed, "message severity"),
    ]
    time_fields = _fields(utc, "timeRaised timeSeverityChanged timeMessageChanged")
    return *serving_warning(item)[:4], *_extract_values(
        item, [*detail_fields, ("severityLevel", integer), *time_fields]
    )


def active_warning(item: dict) -> tuple:
    return (
        segment(item.get("@id")) or None,
        trimmed(item.get("floodAreaID")),
        integer(item.get("severityLevel")),
    )


def get_latest_loads(data_dir: str, name: str, columns: list[str]) -> dict[str, tuple]:
    rows = sorted(table(data_dir, name), key=lambda row: row["processed_at"])
    return {row[columns[0]]: tuple(row[column] for column in columns) for row in rows}


def expected_merge_result(
    target: dict[str, tuple], source: dict[str, set[tuple]]
) -> dict[str, set[tuple]]:
    merged = {key: {(*row, "kept")} for key, row in target.items()}
    for key, rows in source.items():
        if key not in target or next(iter(rows))[-1] > target[key][-1]:
            merged[key] = {
                (*row, "updated" if key in target else "inserted") for row in rows
            }
    return merged


def checked_append(data_dir: str) -> list[tuple]:
    existing_rows = table(data_dir, "water_levels")
    rows = [
        (row["reading_id"], row["water_level"], row["processed_at"], None)
        for row in existing_rows
    ]
    for record in table(data_dir, "bronze_records"):
        items = (
            (parse_items(record["data"]) or [])
            if record["topic"] == "water-levels"
            else []
        )
        values = [get(item, "value") for item in items]
        all_have_ids = all(get(item, "@id") is not None for item in items)
        if all_have_ids and all(
            value is None or number(value) is not None for value in values
        ):
            sent_at = record["kafka_timestamp"]
            rows += [
                (
                    text(item["@id"]),
                    number(item.get("value")),
                    sent_at,
                    text(item.get("quality")),
                )
                for item in items
            ]
    return rows


def _get_item_error(item, topic: str) -> str | None:
    if get(item, "@id") is None:
        return "no_id"
    if topic in READING_TOPICS and (
        utc(item.get("dateTime")) is None or item["dateTime"][16:17] != ":"
    ):
        return "bad_time"
    if (
        topic in READING_TOPICS
        and item.get("value") is not None
        and decimal(item["value"]) is None
    ):
        return "bad_value"
    return None


def quarantine(data_dir: str) -> Iterator[tuple]:
    for record in table(data_dir, "bronze_records"):
        metadata = (record["topic"], record["date_str"], record["kafka_timestamp"])
        data = record["data"]
        if parse_items(data) is None:
            reason = (
                "no_data"
                if not data
                else "bad_json" if parse_leading_object(data) is None else "no_items"
            )
            yield *metadata, None, None, reason
        for position, item in enumerate(parse_items(data) or [], 1):
            if error := _get_item_error(item, record["topic"]):
                yield *metadata, position, text(get(item, "@id")), error


def payload_counts(data_dir: str) -> Iterator[tuple]:
    groups = defaultdict(list)
    for record in table(data_dir, "bronze_records"):
        groups[record["topic"], record["date_str"]].append(record)
    for key, records in groups.items():
        item_counts = [
            len(items)
            for record in records
            if (items := parse_items(record["data"])) is not None
        ]
        sizes = [
            len(record["data"].encode())
            for record in records
            if record["data"] is not None
        ]
        gaps = [
            (b - a).total_seconds()
            for a, b in pairwise(
                sorted(record["kafka_timestamp"] for record in records)
            )
        ]
        counts = (
            len(records),
            len(records) - len(item_counts),
            item_counts.count(0),
            sum(item_counts),
        )
        yield *key, *counts, *[
            max(values, default=None) for values in (item_counts, sizes, gaps)
        ]


def landed_files(data_dir: str) -> Iterator[tuple]:
    topic_by_dataset = {
        "stations": "stations",
        "latest_readings": "water-levels",
        "history": "historical-readings",
    }
    topic_by_dataset |= {
        "active_floods": "flood-warnings",
        "flood_areas": "flood-areas",
    }
    for file in table(data_dir, "landed_files"):
        try:
            timestamp_str, dataset = re.fullmatch(
                r"(\d{8}_\d{6})_(.*)\.json", segment(file["file_path"])
            ).groups()
            landed_at = datetime.strptime(timestamp_str, "%Y%m%d_%H%M%S")
            topic = topic_by_dataset.get(
                re.sub("^historical_.+_30d$", "history", dataset)
            )
        except (AttributeError, ValueError):
            landed_at = topic = None
        items = parse_items(file["body"])
        item_count = None if items is None else len(items)
        yield file["file_path"], landed_at, topic, item_count, bool(
            topic and parse_leading_object(file["body"])
        )


def sent_items(data_dir: str) -> list[tuple]:
    timestamps_by_key = defaultdict(list)
    for file, (_, landed_at, topic, _, is_published) in zip(
        table(data_dir, "landed_files"), landed_files(data_dir)
    ):
        for item in parse_object_items(file["body"]) if is_published else []:
            timestamps_by_key[topic, text(item.get("@id"))].append(landed_at)
    return [
        (*key, len(timestamps), min(timestamps), max(timestamps))
        for key, timestamps in timestamps_by_key.items()
    ]


def recovered_items(data_dir: str) -> Iterator[tuple]:
    for file in table(data_dir, "bronze_objects"):
        _, marker, rest = file["body"].partition(b'{"data":')
        for line_no, line in enumerate(
            (marker + rest).decode(errors="replace").split("\n"), 1
        ):
            try:
                record = json.loads(line)
            except ValueError:
                continue
            data = get(record, "data")
            sent_at = utc(get(record, "kafka_timestamp"))
            for item_no, item in enumerate(
                isinstance(data, str) and parse_items(data) or [], 1
            ):
                yield file["file_path"], line_no, item_no, file["topic"], file[
                    "date_str"
                ], sent_at, text(get(item, "@id"))


def layer_counts(data_dir: str) -> Iterator[tuple]:
    for topic in TOPICS:
        payloads = [
            message["payload"]
            for message in table(data_dir, "topic_messages")
            if message["topic"] == topic
        ]
        items = [item for payload in payloads for item in parse_object_items(payload)]
        ids = {trimmed(item.get("@id")) for item in items} - {None}
        malformed_count = sum(parse_items(payload) is None for payload in payloads)
        yield topic, len(payloads), malformed_count, len(items), len(items), len(ids)


def current_levels(data_dir: str) -> list[tuple]:
    readings = defaultdict(list)
    for message in table(data_dir, "topic_messages"):
        for item in (
            parse_object_items(message["payload"])
            if message["topic"] == "water-levels"
            else []
        ):
            _, _, measure, event_time, level = stored_reading(item)
            if None not in (measure, event_time, level):
                readings[measure].append(
                    (event_time, message["kafka_timestamp"], level)
                )
    return [
        (measure, event_time, level, sent_at)
        for measure in readings
        for event_time, sent_at, level in [max(readings[measure])]
    ]
