"""Read WARC records from ZIP packages without extracting them.

A package stores its WARC files uncompressed alongside a CDXJ index, so each record is a byte range of the package.
`read_index` parses the ZIP directories and indexes into a DataFrame of byte ranges, which callers can filter.
`read_records` then fetches only the remaining ranges, splitting large packages across tasks.
"""

import base64
import gzip
import hashlib
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from spate.llm.archives.zip_directory import DEFLATED, STORED, ZipMember, members
from spate.operators.skew import skew_join, repartition_across_cores
from spate.session import shipped
from spate.sources.task_storage import resolve

_INDEX_ENTRY_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "mime": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)
_INDEX_NAME_PATTERN = r"indexes/.*\.cdxj?(\.gz)?"
_INDEX_CHUNK_BYTES = 1 << 18
_ENTRIES_PER_BATCH = 10_000
# Requested byte ranges separated by at most this gap are coalesced into a single read.
_MAX_COALESCE_GAP_BYTES = 1 << 16
# zlib wbits values that select the raw deflate and gzip formats.
_RAW_DEFLATE, _GZIP = -15, 31


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return ``package``, ``offset``, ``length``, ``url`` and ``mime`` for every indexed record in each ``package``.

    Null and duplicate paths are ignored. If a package is corrupt, or its WARC files are ZIP-compressed or have no
    index, the job fails with the package path in the error message.
    """

    @shipped
    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for path in batch["package"].to_pylist()
            for entry in _read_index_entries(path)
        )
        while entry_batch := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(entry_batch, _INDEX_ENTRY_SCHEMA)

    paths_df = repartition_across_cores(
        packages_df.select("package").dropna(), "package"
    ).distinct()
    return paths_df.mapInArrow(list_entries, from_arrow_schema(_INDEX_ENTRY_SCHEMA))


def read_records(entries_df: DataFrame, stretch_bytes: int = 2 << 20) -> DataFrame:
    """Read the record for each `read_index` entry, in splits of roughly ``stretch_bytes``.

    ``payload`` is the content block without its HTTP headers, and ``payload_digest`` is the base32 SHA-1 computed from
    those bytes. Both are null for revisit records; see `resolve_revisits`.
    """

    @shipped
    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (package, _), split_rows in groupby(rows, itemgetter("package", "stretch")):
            filesystem, path = resolve(package)
            with filesystem.open_input_file(path) as file:
                records = _read_ranges(
                    file,
                    [
                        (row["offset"], row["offset"] + row["length"])
                        for row in split_rows
                    ],
                )
                yield pa.RecordBatch.from_pylist(
                    [_parse_record(record) for record in records], _RECORD_SCHEMA
                )

    ranges_df = entries_df.select(
        "package",
        "offset",
        "length",
        floor(col("offset") / stretch_bytes).alias("stretch"),
    )
    sorted_df = repartition_across_cores(
        ranges_df, "package", "stretch"
    ).sortWithinPartitions("package", "offset")
    return sorted_df.mapInArrow(fetch_records, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records_df: DataFrame, *inherited_cols: str) -> DataFrame:
    """Fill each revisit's ``inherited_cols`` from its original response, whose page id is added as ``refers_to``.

    These columns stay null if the response is not in ``records_df``. The input is read twice, so materialize it first.
    """
    responses_df = records_df.where(col("record_type") == "response").dropDuplicates(
        ["record_id"]
    )
    original_struct = struct("page_id", *inherited_cols).alias("original")
    originals_df = responses_df.select(
        col("record_id").alias("original_id"), original_struct
    )
    keyed_df = records_df.withColumn(
        "original_id", coalesce("refers_to_record", "record_id")
    )
    resolved_cols = {
        name: coalesce(name, col("original")[name]) for name in inherited_cols
    }
    resolved_cols["refers_to"] = when(
        col("record_type") == "revisit", col("original.page_id")
    )
    return (
        skew_join(keyed_df, originals_df, "original_id", "left")
        .withColumns(resolved_cols)
        .drop("original_id", "original")
    )


def _read_index_entries(package: str) -> Iterator[dict]:
    filesystem, path = resolve(package)
    try:
        with filesystem.open_input_file(path) as file:
            members_by_name = {member.name: member for member in members(file)}
            indexes = [
                member
                for name, member in members_by_name.items()
                if re.fullmatch(_INDEX_NAME_PATTERN, name)
            ]
            if not indexes:
                raise ValueError("no index")
            for line in (
                line for index in indexes for line in _read_lines(file, index)
            ):
                if line.strip() and not line.startswith(b"!"):
                    yield {
                        "package": package,
                        **_resolve_entry_offset(
                            json.loads(line.split(b" ", 2)[-1]), members_by_name
                        ),
                    }
    except (ValueError, KeyError, zlib.error) as error:
        raise ValueError(f"Cannot read {package}: {error}") from error


def _resolve_entry_offset(entry: dict, members_by_name: dict[str, ZipMember]) -> dict:
    archive = members_by_name[f"archive/{entry['filename']}"]
    offset = int(entry["offset"])
    length = int(entry["length"])
    if archive.method != STORED:
        raise ValueError(
            f"{archive.name} is compressed by ZIP, so its records cannot be read one by one"
        )
    if offset < 0 or offset + length > archive.size:
        raise ValueError(f"the index points outside {archive.name}")
    return {
        "offset": archive.offset + offset,
        "length": length,
        "url": entry.get("url"),
        "mime": entry.get("mime"),
    }


def _read_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    end = member.offset + member.size
    chunk_offsets = range(member.offset, end, _INDEX_CHUNK_BYTES)
    chunks = (
        file.read_at(min(_INDEX_CHUNK_BYTES, end - start), start)
        for start in chunk_offsets
    )
    if member.method == DEFLATED:
        chunks = _decompress_chunks(chunks, _RAW_DEFLATE)
    if member.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, _GZIP)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _decompress_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)


def _read_ranges(file: pa.NativeFile, ranges: list[tuple[int, int]]) -> Iterator[bytes]:
    boundaries = [
        i
        for i in range(1, len(ranges))
        if ranges[i][0] - ranges[i - 1][1] > _MAX_COALESCE_GAP_BYTES
    ]
    for range_group in (
        ranges[lo:hi] for lo, hi in zip([0, *boundaries], [*boundaries, len(ranges)])
    ):
        base_offset = range_group[0][0]
        data = file.read_at(
            max(end for _, end in range_group) - base_offset, base_offset
        )
        yield from (
            data[start - base_offset : end - base_offset] for start, end in range_group
        )


def _parse_record(raw: bytes) -> dict:
    header_bytes, _, body = (
        raw if raw.startswith(b"WARC/") else gzip.decompress(raw)
    ).partition(b"\r\n\r\n")
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    headers = {name.lower(): value.strip() for name, _, value in fields}
    length = int(headers["content-length"])
    if len(body) < length:
        raise ValueError(f"Record {headers.get('warc-record-id')} is cut off.")
    record = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "refers_to_record": headers.get("warc-refers-to"),
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
    }
    if record["record_type"] != "revisit":
        is_http = headers.get("content-type", "").startswith("application/http")
        payload = body[:length].partition(b"\r\n\r\n")[2] if is_http else body[:length]
        record |= {
            "payload": payload,
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        }
    return record
