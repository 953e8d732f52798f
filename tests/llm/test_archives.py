"""Tests for web archive round trips and compatibility with packages written by other tools."""

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from spate.llm import queries
from spate.llm.archives.reader import read_index, read_records, resolve_revisits
from spate.llm.archives.writer import write_packages
from spate.llm.archives.zip_directory import members
from spate.llm.tables import literal_table
from tests.llm import corpus
from tests.support.compare import assert_rows


def test_round_trip_records_match_source_pages(spark, small_dir, tmp_path):
    bodies = [
        None,
        "",
        "é😀\r\n\r\nWARC/1.1\r\n",
        "PK\x05\x06" * 9,
        corpus.generate_text(1, 400_000),
        *["same"] * 40,
    ]
    edge_cases = [
        (5000 - i, [None, "x://a b\r\nWARC-Type: revisit"][i % 2], html)
        for i, html in enumerate(bodies)
    ]
    rows = [
        *corpus.read_input_rows(small_dir, "pages"),
        *edge_cases,
        edge_cases[-1],
        (None, "", "same"),
        (None, "", "alone"),
    ]
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = min(
            (
                row[0]
                for row in rows
                if (row[2] or "") == (html or "") and row[0] is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert_rows(
        queries.archive_round_trip(spark, corpus.folder(spark, tmp_path, pages=rows)),
        expected,
    )


def test_small_packages_are_valid_zips_and_preserve_payloads(spark, tmp_path):
    rows = [
        (
            i,
            f"https://example.org/{i}",
            "tiny" if i % 2 else corpus.generate_text(i % 10, 50),
        )
        for i in range(60)
    ]
    output_dir = tmp_path / "web archive"
    packages_df = write_packages(
        corpus.create_corpus_df(spark, rows, "pages"),
        str(output_dir),
        min_revisit_bytes=5,
        package_records=4,
    )
    for path in output_dir.glob("packages/*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            assert (
                1
                <= gzip.decompress(package.read("archive/data.warc.gz")).count(
                    b"WARC/1.1\r\n"
                )
                <= 4
            )
    (output_dir / "packages" / "left-by-a-lost-task.wacz").write_bytes(b"PK")

    records_df = resolve_revisits(
        read_records(read_index(packages_df), stretch_bytes=700), "payload"
    )
    expected = [
        (i, url, html.encode(), i % 10 if i >= 10 and i % 2 == 0 else None)
        for i, url, html in rows
    ]
    assert_rows(records_df.select("page_id", "url", "payload", "refers_to"), expected)
    assert_rows(
        read_records(read_index(packages_df).filter("url LIKE '%/7'")).select(
            "page_id"
        ),
        [(7,)],
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_members_handles_zip_comments_and_zip64_directories(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 8)
    contents = {"first": b"a" * 100, "é/empty": b"", "last": b"z" * 70_000}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for name, data in contents.items():
            package.writestr(name, data)
        package.comment = b"PK\x05\x06 looks like an end record, but is none"
    data = buffer.getvalue()
    assert (b"PK\x06\x06" in data) == zip64
    assert {
        member.name: data[member.offset : member.offset + member.size]
        for member in members(pa.BufferReader(data))
    } == contents
    # Deliberately corrupted archives: empty, truncated, and with shifted offsets.
    for corrupted in (b"", data[:-60], data[5:]):
        with pytest.raises(ValueError):
            list(members(pa.BufferReader(corrupted)))


def create_external_archive_df(spark, path, compression: int):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: urn:a\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    entry = {"filename": "plain.warc", "length": str(len(record)), "url": "urn:a"}
    lines = [
        "!meta 0 {}\n",
        *(
            f"urn:a 2024 {json.dumps({**entry, 'offset': str(offset)})}\n"
            for offset in (0, 100_000)
        ),
    ]
    with zipfile.ZipFile(path, "w") as package:
        package.writestr(
            "archive/plain.warc", record.ljust(100_000) + record, compression
        )
        package.writestr(
            "indexes/a.cdx.gz",
            b"".join(gzip.compress(line.encode()) for line in lines),
            zipfile.ZIP_DEFLATED,
        )
    return literal_table(spark, [(str(path),), (str(path),), (None,)], "package string")


def test_reads_external_archive_with_compressed_index_and_uncompressed_records(
    spark, tmp_path
):
    records_df = read_records(
        read_index(
            create_external_archive_df(
                spark, tmp_path / "other.wacz", zipfile.ZIP_STORED
            )
        )
    )
    assert_rows(
        records_df.select("record_type", "url", "payload"),
        [("resource", "urn:a", b"hi")] * 2,
    )


def test_zip_deflated_warc_raises_error_with_package_name(spark, tmp_path):
    with pytest.raises(PythonException, match="squeezed.wacz"):
        read_index(
            create_external_archive_df(
                spark, tmp_path / "squeezed.wacz", zipfile.ZIP_DEFLATED
            )
        ).collect()
