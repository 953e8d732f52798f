"""Locate the members of a ZIP file using a few small range reads."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from spate.session import shipped

STORED, DEFLATED = 0, 8

# Signatures and little-endian layouts of ZIP records; ``x`` skips unused fields.
_END_OF_CENTRAL_DIR = b"PK\x05\x06", "<4s6xHIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<4s4xQ4x"
_ZIP64_END_OF_CENTRAL_DIR = b"PK\x06\x06", "<4s28xQQQ"
_CENTRAL_HEADER = b"PK\x01\x02", "<4s4xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<4s22xHH"
_ZIP64_EXTRA = 0x0001
_IN_ZIP64_EXTRA = 0xFFFFFFFF
_LONGEST_COMMENT = 0xFFFF
_UTF8_FLAG = 0x0800


class ZipMember(NamedTuple):
    """A ZIP archive member, with the ``offset`` of its data and its compressed ``size`` in bytes."""

    name: str
    method: int
    offset: int
    size: int


@shipped
def members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members listed in the central directory. Raise `ValueError` for an invalid or truncated ZIP file."""
    n_entries, size, offset = _find_directory(file)
    directory, pos = file.read_at(size, offset), 0
    for _ in range(n_entries):
        flags, method, compressed_size, raw_size, *lengths, header_offset = _unpack(
            _CENTRAL_HEADER, directory, pos
        )
        name_offset = pos + _record_size(_CENTRAL_HEADER)
        extra_offset = name_offset + lengths[0]
        zip64_values = _parse_zip64_extra(
            directory[extra_offset : extra_offset + lengths[1]]
        )
        _, compressed_size, header_offset = (
            next(zip64_values, n) if n == _IN_ZIP64_EXTRA else n
            for n in (raw_size, compressed_size, header_offset)
        )
        local_lengths = _unpack(
            _LOCAL_HEADER, file.read_at(_record_size(_LOCAL_HEADER), header_offset)
        )
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        yield ZipMember(
            name,
            method,
            header_offset + _record_size(_LOCAL_HEADER) + sum(local_lengths),
            compressed_size,
        )
        pos = name_offset + sum(lengths)


def _find_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory.

    To rule out false signature matches, an end record is accepted only if its comment ends exactly at EOF.
    """
    tail_size = min(
        file.size(),
        _record_size(_ZIP64_LOCATOR)
        + _record_size(_END_OF_CENTRAL_DIR)
        + _LONGEST_COMMENT,
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = max(
        tail_size - _record_size(_END_OF_CENTRAL_DIR) + len(_END_OF_CENTRAL_DIR[0]), 0
    )
    while (pos := tail.rfind(_END_OF_CENTRAL_DIR[0], 0, pos)) >= 0:
        *directory_info, comment_length = _unpack(_END_OF_CENTRAL_DIR, tail, pos)
        if pos + _record_size(_END_OF_CENTRAL_DIR) + comment_length == tail_size:
            locator = tail[max(pos - _record_size(_ZIP64_LOCATOR), 0) : pos]
            if locator.startswith(_ZIP64_LOCATOR[0]):
                return _unpack(
                    _ZIP64_END_OF_CENTRAL_DIR,
                    file.read_at(
                        _record_size(_ZIP64_END_OF_CENTRAL_DIR),
                        *_unpack(_ZIP64_LOCATOR, locator),
                    ),
                )
            return tuple(directory_info)
    raise ValueError("no ZIP end record")


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    """Yield the 64-bit sizes and offset that overflowed their 32-bit header fields, in field order."""
    while len(extra) >= 4:
        tag, length = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_EXTRA:
            yield from struct.unpack_from(f"<{length // 8}Q", extra, 4)
        extra = extra[4 + length :]


def _record_size(record_spec: tuple[bytes, str]) -> int:
    return struct.calcsize(record_spec[1])


def _unpack(record_spec: tuple[bytes, str], data: bytes, offset: int = 0) -> tuple:
    signature, layout = record_spec
    if not data.startswith(signature, offset) or len(data) < offset + _record_size(
        record_spec
    ):
        raise ValueError("damaged ZIP directory")
    return struct.unpack_from(layout, data, offset)[1:]
