"""Generate small synthetic test tables with ties, nulls, duplicates and malformed responses."""

import json
from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from spate.sources import topics
from spate.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

STATION_IDS = ["007", "7", "A1", "a1", "HOT", "STUCK", "Ä9", "", "Z 1"]
RIVERS = ["Ash", "Ash", "Ash", "ash", "Ash ", "Elm, Ash", "", None]
AREA_IDS = [f"area{number}" for number in range(8)]

# Readings span a year boundary and the start of daylight saving time in North America.
_WINDOW_STARTS = [datetime(2023, 12, 31, 4), datetime(2024, 3, 9, 4)]
_MISSING = object()


def write_tables(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables not provided are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(", "))
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_all_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    return _generate_serving_tables(rng) | _generate_raw_tables(rng)


def _random_timestamp(rng: Random, hours: int = 40) -> datetime:
    jitter = rng.choice([0] * 8 + [1e-6, -1e-6, 59.5, 301])
    return rng.choice(_WINDOW_STARTS) + timedelta(
        minutes=15 * rng.randrange(4 * hours), seconds=jitter
    )


def _generate_loads(
    rng: Random, ids: list[str], make_values: Callable[[], tuple], max_loads: int
) -> list[tuple]:
    """Generate up to ``max_loads`` versions of each ID with independent values, duplicating some rows."""
    rows = []
    for key in ids:
        for processed_at in sorted(
            {_random_timestamp(rng) for _ in range(rng.randint(1, max_loads))}
        ):
            rows += [(key, *make_values(), processed_at)] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_serving_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def make_coordinates() -> tuple:
        lat, lon = choice(
            [(51.0, -0.01), (51.0, -0.01), (-16.0, 179.99), (89.97, 20.0)]
        )
        lat = lat + choice([0, rng.random() * 0.03])
        lon = lon + choice([0, rng.random() * 0.04])
        return maybe_null(lat), maybe_null((lon + 180) % 360 - 180)

    def make_station() -> tuple:
        station_type = choice(
            ["SingleLevel"] * 4
            + ["Coastal", "Meteorological", "singlelevel", "all", None]
        )
        return (
            choice(["Weir", "", None]),
            station_type,
            choice(RIVERS),
            choice(["Ford", "ford\t", "", None]),
            *make_coordinates(),
        )

    def make_area() -> tuple:
        return (
            "Meadows",
            choice(["North", "North, South", "South", "", None]),
            choice(RIVERS),
            *make_coordinates(),
        )

    def make_warning() -> tuple:
        location = (
            maybe_null(choice([*AREA_IDS, "nowhere"])),
            maybe_null(f"region{rng.randrange(12)}"),
            choice(["North", "", None]),
        )
        details = "Meadows", maybe_null(True), choice(["Water is rising.", "", None])
        severity = choice(["Alert", "alert ", "null", None]), choice(
            [1, 2, 2, 3, 3, 3, 4, 0, 7, None]
        )
        return (
            *location,
            *details,
            *severity,
            *[maybe_null(_random_timestamp(rng, 120)) for _ in range(3)],
        )

    def make_reading() -> tuple:
        station_id = choice([*STATION_IDS, "UNLISTED"] + ["HOT"] * 6)
        level = (
            97.3
            if station_id == "STUCK"
            else choice([rng.random()] * 6 + [0.0, -0.0, 0.95, 0.95, -99.0])
        )
        return (
            maybe_null(station_id),
            maybe_null(f"measures/{station_id}-{choice('ab')}"),
            maybe_null(_random_timestamp(rng)),
            maybe_null(level),
        )

    def make_change(change_id: int) -> tuple:
        version = choice([0, 1, 3, 4, 9])
        change_type = choice(["insert", "update", "update", "delete"])
        committed_at = datetime(2024, 7, 1, 13, 46) + timedelta(
            minutes=version, seconds=choice([0, 1])
        )
        values = [
            None if change_type == "delete" else choice(["x", "x", "x", None])
            for _ in range(4)
        ]
        return (
            change_id,
            f"s{rng.randrange(30)}",
            version,
            committed_at,
            change_type,
            *values,
        )

    return {
        "stations": _generate_loads(
            rng, STATION_IDS + [f"quiet{i}" for i in range(25)], make_station, 3
        ),
        "flood_areas": _generate_loads(rng, AREA_IDS, make_area, 3),
        "flood_warnings": _generate_loads(
            rng, [str(i) for i in range(5, 65)], make_warning, 6
        ),
        "water_levels": _generate_loads(
            rng, [f"r{i}" for i in range(2300, 2600)], make_reading, 3
        ),
        "historical_readings": _generate_loads(
            rng, [f"r{i}" for i in range(2500)], make_reading, 3
        ),
        "station_changes": [make_change(i) for i in range(120)],
    }


def _generate_item(rng: Random, topic: str, item_id: int) -> dict:
    choice = rng.choice
    strings = [
        "plain",
        "  rIVER  o'neil-side ",
        "\tÉTÉ åre\n",
        "a b ",
        "",
        12,
        2.5,
        ["é", 1],
        {"z": 1, "a": 2},
        True,
    ]
    doubles = [
        51.25,
        -3,
        0.0,
        1e-07,
        "0.53",
        "-2",
        "NaN",
        "Infinity",
        "1d",
        "fault",
        "",
        [1.5, 2.5],
        True,
        {},
    ]
    integers = [1, 2, 3, 4, 4, 2**31, 2**70, 2.0, "3", [1], False]
    iso_timestamps = [
        "2024-03-10T02:30:00",
        "2024-03-10T02:30:00Z",
        "2024-03-01T00:30:00.25+01:00",
        "2024-03-09T23:00:00-03:30",
    ]
    timestamps = [
        *iso_timestamps,
        *iso_timestamps[:2],
        "2024-03-09T10:15Z",
        "2024-03-09T10:15+0100",
    ]
    timestamps += [
        "2024-02-30T10:00:00Z",
        "2024-03-10T24:30:00",
        "2024",
        "pending",
        "",
        5,
    ]
    fields_by_topic = {
        topics.FLOOD_AREAS: dict.fromkeys(
            ["county", "description", "eaAreaName", "floodWatchArea", "fwdCode"],
            strings,
        )
        | dict.fromkeys(
            ["label", "notation", "polygon", "quickDialNumber", "riverOrSea"], strings
        )
        | {"lat": doubles, "long": doubles},
        topics.STATIONS: dict.fromkeys(
            ["RLOIid", "catchmentName", "dateOpened", "label", "notation"], strings
        )
        | dict.fromkeys(
            ["riverName", "stationReference", "status", "town", "wiskiID"], strings
        )
        | {
            "easting": integers,
            "northing": integers,
            "lat": doubles,
            "long": doubles,
            "type": ["types/Coastal", "types/"],
        },
        topics.FLOOD_WARNINGS: dict.fromkeys(
            ["description", "eaAreaName", "eaRegionName", "floodAreaID"], strings
        )
        | dict.fromkeys(
            ["timeMessageChanged", "timeRaised", "timeSeverityChanged"], timestamps
        )
        | {
            "message": strings,
            "severity": strings,
            "severityLevel": integers,
            "isTidal": [True, False, "true", 1],
        }
        | {
            "floodArea": [
                {
                    "county": choice(strings),
                    "riverOrSea": choice(strings),
                    "notation": "n",
                }
            ]
            * 6
            + ["x", [{}], {}]
        },
    }
    reading_fields = {
        "dateTime": timestamps,
        "value": [rng.random()] * 30 + doubles,
        "quality": ["Good", 3],
    }
    reading_fields["measure"] = [f"m/{choice(STATION_IDS)}-level", "m/bare", "m/"]
    ids = [f"https://feed.example/{item_id}"] * 12 + [
        f" x/ {item_id}b ",
        f"{item_id}/",
        item_id + 100,
    ]
    fields = {
        "@id": ids,
        **fields_by_topic.get(topic, reading_fields),
        "further": strings,
    }
    item = {
        key: choice([None, _MISSING]) if rng.random() < 0.08 else choice(values)
        for key, values in fields.items()
    }
    return {key: value for key, value in item.items() if value is not _MISSING}


def _response(rng: Random, topic: str, indent: int | None = None) -> str | None:
    items = [
        _generate_item(rng, topic, item_id)
        for item_id in rng.sample(range(40), rng.randrange(6))
    ]
    if rng.random() < 0.15:
        items.insert(
            rng.randint(0, len(items)),
            rng.choice([None, 1, "text", '{"@id": "quoted"}', [{}]]),
        )
    payload = json.dumps(
        {"meta": {"items": 1}, "items": items},
        indent=indent,
        ensure_ascii=rng.random() < 0.5,
    )
    malformed = [
        payload[:-1],
        payload[: len(payload) // 2],
        f"[{payload}]",
        "{'items': []}",
        '{"items": [{"value": NaN}]}',
    ]
    malformed += [
        None,
        "",
        " ",
        "{}",
        "busy",
        '{"items": null}',
        '{"items": {"@id": "one"}}',
        '{"items": "[]"}',
    ]
    return rng.choice(
        [payload] * 30
        + [f" \n{payload}", f"{payload} junk", payload + payload] * 3
        + malformed
    )


def _generate_raw_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    tables = {
        name: []
        for name in (
            "topic_messages",
            "bronze_records",
            "landed_files",
            "bronze_objects",
        )
    }

    def encode_with_corruption(text: str | None) -> bytes | None:
        return (
            None
            if text is None
            else text.encode().replace(
                b"plain", choice([b"plain", b"pl\xff\xe2\x82ain"])
            )
        )

    def make_json_line(topic: str) -> str:
        timestamp_str = choice(
            ["2024-03-10T02:30:00.125Z", "2024-03-10T03:30:00+01:00", "soon"]
        )
        record = json.dumps(
            {"data": _response(rng, topic), "kafka_timestamp": timestamp_str},
            separators=(",", ":"),
        )
        return choice(
            [record] * 8
            + [
                record + "\r",
                record[:-1],
                record + " junk",
                "",
                '{"data":{"items":[{}]}}',
            ]
        )

    for offset in range(240):
        topic = choice([*topics.TOPICS, *topics.TOPICS, "Stray topic"])
        sent_at = _WINDOW_STARTS[1] + timedelta(
            minutes=choice([0, 1, 200, 1350]), seconds=offset / 8
        )
        landed_at = sent_at + timedelta(hours=choice([0, 0, 24]))
        tables["topic_messages"].append(
            (topic, 0, offset, sent_at, encode_with_corruption(_response(rng, topic)))
        )
        tables["bronze_records"] += [
            (topic, _response(rng, topic), sent_at, landed_at, f"{landed_at:%F}")
        ] * choice([1, 1, 2])
        if offset % 3:
            continue
        timestamp_str = choice(
            ["20240310_023000"] * 6 + ["20240230_120000", "20240310_240000", "copy"]
        )
        dataset = choice(
            [
                "stations",
                "stations_Coastal",
                "latest_readings",
                "active_floods",
                "flood_areas",
                "Flood_areas",
            ]
        )
        dataset = choice(
            [
                dataset,
                dataset,
                f"historical_{choice(['A_1', ''])}_{choice([30, 30, 7])}d",
            ]
        )
        file_path = f"poller{offset}/{timestamp_str}_{dataset}{choice(['.json'] * 9 + ['.json.bak'])}"
        tables["landed_files"].append(
            (file_path, _response(rng, topic, indent=2) or "")
        )
        body = rng.randbytes(choice([0, 30])) + encode_with_corruption(
            "\n".join(make_json_line(topic) for _ in range(rng.randrange(4)))
        )
        tables["bronze_objects"].append(
            (f"block{offset}", topic, f"{landed_at:%F}", body)
        )
    return tables
