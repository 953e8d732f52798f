"""Write pages as WARC 1.1 records to indexed ZIP packages."""

import base64
import gzip
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit, sha1, unhex

from spate.operators.skew import skew_join
from spate.session import shipped
from spate.sources.filesystem import FileSystem
from spate.sources.task_storage import resolve

_ARCHIVE_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_packages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    package_bytes: int = 1 << 30,
    package_records: int = 100_000,
) -> DataFrame:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to a new directory and return ``package`` paths.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls last) and any
    duplicates of that row become response records, and the other pages become revisit records. Null HTML is written
    as an empty payload and a null URL as ``about:blank``. Whitespace and non-ASCII characters in URLs are
    percent-encoded.

    Each task attempt uses unique file names, and Spark commits the package list to ``output_dir/manifest``. Orphaned
    files from a lost executor therefore never appear in the manifest and are never read.
    """
    spark, now = pages.sparkSession, datetime.now(UTC)
    output_dir = FileSystem(spark).absolute(output_dir)
    FileSystem(spark).make_folder(f"{output_dir}/packages")

    rows = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    rows = rows.withColumn("digest", unhex(sha1("payload")))
    by_digest = rows.filter(length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = (
        by_digest.agg(F.min("page_id").alias("original"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )

    @shipped
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in pa.table(batch).to_batches(256)
        )
        records = (
            _build_warc_record(now, **page)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for first_record in records:
            package_path = f"{output_dir}/packages/{uuid.uuid4().hex}.wacz"
            _write_package(
                package_path,
                chain([first_record], records),
                now,
                package_bytes,
                package_records,
            )
            yield pa.record_batch({"package": [package_path]})

    skew_join(rows, originals, "digest", "left").mapInArrow(
        write_partition, "package string"
    ).write.parquet(f"{output_dir}/manifest")
    return spark.read.schema("package string").parquet(f"{output_dir}/manifest")


def _build_warc_record(
    now: datetime,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    original: int | None,
) -> tuple[dict[str, str], bytes]:
    """Return the WARC headers and the record, compressed as a separate gzip member to allow random access."""

    def make_record_id(source_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{source_page_id}:{digest.hex()}').urn}>"

    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original is None or original == page_id:
        headers, block = {"WARC-Type": "response"}, block + payload
    else:
        headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
        }
    headers |= {
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": f"{now:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if page_id is not None:
        headers["Page-ID"] = str(page_id)
    header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return headers, gzip.compress(
        f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n",
        compresslevel=3,
        mtime=0,
    )


def _write_package(
    location: str,
    records: Iterator[tuple[dict[str, str], bytes]],
    now: datetime,
    max_bytes: int,
    max_records: int,
) -> None:
    """Stream records into one package until it reaches the byte or record limit. Only the index is held in memory."""
    index_lines = []

    def iter_records_until_full() -> Iterator[bytes]:
        offset = 0
        for headers, record in records:
            url = headers["WARC-Target-URI"]
            mime = "warc/revisit" if headers["WARC-Type"] == "revisit" else "text/html"
            entry = {
                "url": url,
                "mime": mime,
                "digest": headers["WARC-Payload-Digest"],
                "filename": _ARCHIVE_NAME,
            }
            entry |= {"offset": offset, "length": len(record)}
            index_lines.append(
                f"{_to_surt_key(url)} {now:%Y%m%d%H%M%S} {json.dumps(entry)}\n".encode()
            )
            yield record
            offset += len(record)
            if offset >= max_bytes or len(index_lines) >= max_records:
                return

    fs, path = resolve(location)
    with fs.open_output_stream(path, buffer_size=1 << 20) as stream, zipfile.ZipFile(
        stream, "w"
    ) as package:
        resources = [
            _store(package, f"archive/{_ARCHIVE_NAME}", iter_records_until_full())
        ]
        resources.append(_store(package, "indexes/index.cdxj", sorted(index_lines)))
        package.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )


def _store(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    checksum, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            checksum.update(chunk)
            size += member.write(chunk)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{checksum.hexdigest()}",
        "bytes": size,
    }


def _to_surt_key(url: str) -> str:
    """``org,example)/path`` for ``https://example.org/path``, the order of a CDXJ index."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"
