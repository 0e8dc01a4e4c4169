"""The standard snappy framing format (checksummed chunks of raw snappy), which neither Spark nor Arrow supports."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Format constants: the stream identifier, the chunk types, and the maximum uncompressed chunk size.
STREAM_HEADER = b"\xff\x06\x00\x00sNaPpY"
_COMPRESSED = 0x00
_UNCOMPRESSED = 0x01
_FIRST_SKIPPABLE = 0x80
_CHUNK_BYTES = 1 << 16

# The reversed CRC-32C polynomial, and the constant added to a rotated checksum to mask it.
_POLYNOMIAL, _MASK_DELTA = 0x82F63B78, 0xA282EAD8


def encode_frames(data: bytes) -> bytes:
    """Compress data into a complete framed stream. Streams can be concatenated directly."""
    chunks = [STREAM_HEADER]
    for start in range(0, len(data), _CHUNK_BYTES):
        chunk_data = data[start : start + _CHUNK_BYTES]
        body = _masked_checksum(chunk_data) + pa.compress(
            chunk_data, "snappy", asbytes=True
        )
        chunks += [(len(body) << 8 | _COMPRESSED).to_bytes(4, "little"), body]
    return b"".join(chunks)


def decode_frames(stream: pa.NativeFile) -> Iterator[bytes]:
    """Yield each chunk's decompressed data. Raise `OSError` if the stream is corrupt or truncated mid-chunk."""
    if stream.read(len(STREAM_HEADER)) not in (STREAM_HEADER, b""):
        raise OSError("not a stream in the snappy framing format")
    while header := stream.read(4):
        chunk_type = header[0]
        size = int.from_bytes(header[1:], "little")
        body = stream.read(size)
        if (
            len(header) + len(body) < 4 + size
            or _UNCOMPRESSED < chunk_type < _FIRST_SKIPPABLE
        ):
            raise OSError("a snappy chunk is cut off or of an unknown type")
        if chunk_type < _FIRST_SKIPPABLE:
            chunk_data = (
                body[4:] if chunk_type == _UNCOMPRESSED else _decompress_chunk(body[4:])
            )
            if _masked_checksum(chunk_data) != body[:4]:
                raise OSError("a snappy chunk has a wrong checksum")
            yield chunk_data


def crc32c(data: bytes) -> int:
    """Compute CRC-32C. CRCs are linear, so those of adjacent words are combined in a vectorized tree reduction."""
    padded = (
        bytes((4 << (len(data) // 4 + 1).bit_length()) - len(data) - 4)
        + _ALL_ONES_PREFIX
        + data
    )
    crcs = _shift_crcs(np.frombuffer(padded, "<u4"), _ADVANCE[0])
    for tables in _ADVANCE[: len(crcs).bit_length() - 1]:
        crcs = _shift_crcs(crcs[::2], tables) ^ crcs[1::2]
    return int(crcs[0]) ^ 0xFFFFFFFF


def _decompress_chunk(compressed: bytes) -> bytes:
    size = 0
    for index, byte in enumerate(compressed[:3]):
        size |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return pa.decompress(compressed, size, "snappy", asbytes=True)
    raise OSError("a snappy chunk has no valid length")


def _masked_checksum(data: bytes) -> bytes:
    crc = crc32c(data)
    return ((crc >> 15 | crc << 17) + _MASK_DELTA & 0xFFFFFFFF).to_bytes(4, "little")


def _shift_crcs(crcs: np.ndarray, tables: np.ndarray) -> np.ndarray:
    return (
        tables[0][crcs & 255]
        ^ tables[1][crcs >> 8 & 255]
        ^ tables[2][crcs >> 16 & 255]
        ^ tables[3][crcs >> 24]
    )


def _build_shift_tables() -> list[np.ndarray]:
    """Build per-byte lookup tables that advance a CRC over 1, 2, 4, ... zero words."""
    tables = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(32):
        tables = tables >> 1 ^ (tables & 1) * np.uint32(_POLYNOMIAL)
    levels = [tables]
    while 4 << len(levels) <= _CHUNK_BYTES:
        levels.append(_shift_crcs(levels[-1], levels[-1]))
    return levels


def _all_ones_prefix() -> bytes:
    """Return the word that advances the CRC register from zero to its initial value of all ones."""
    word = 0xFFFFFFFF
    for _ in range(32):
        word = (word ^ _POLYNOMIAL) << 1 | 1 if word >> 31 else word << 1
    return word.to_bytes(4, "little")


_ADVANCE = _build_shift_tables()
_ALL_ONES_PREFIX = _all_ones_prefix()
