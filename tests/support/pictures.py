"""A byte-by-byte reference PNG encoder for testing the decoder."""

import struct
import zlib

import numpy as np


def _filter_predictor(filter_type: int, left: int, up: int, upper_left: int) -> int:
    paeth = min(
        (left, up, upper_left), key=lambda value: abs(left + up - upper_left - value)
    )
    return (0, left, up, (left + up) // 2, paeth)[filter_type]


def _chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def encode_png(pixels: np.ndarray, filters: list[int]) -> bytes:
    """Encode greyscale, RGB or RGBA pixels as a PNG, cycling through the given scanline filters."""
    height, width, channels = pixels.shape
    padded = np.pad(pixels, ((1, 0), (1, 0), (0, 0))).tolist()
    scanlines = bytearray()
    for y in range(height):
        filter_type = filters[y % len(filters)]
        scanlines.append(filter_type)
        for x in range(width):
            samples = zip(
                padded[y + 1][x + 1], padded[y + 1][x], padded[y][x + 1], padded[y][x]
            )
            scanlines.extend(
                (current - _filter_predictor(filter_type, *neighbours)) % 256
                for current, *neighbours in samples
            )
    header = struct.pack(
        ">IIBBBBB", width, height, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    compressed = zlib.compress(bytes(scanlines))
    chunks = [
        (b"IHDR", header),
        (b"IDAT", compressed[:5]),
        (b"IDAT", compressed[5:]),
        (b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(_chunk(*chunk) for chunk in chunks)
