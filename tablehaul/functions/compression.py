"""Codecs for transfer files. Spark cannot write zstd text or standard snappy streams, or decompress column values."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablehaul.errors import InvalidRequest
from tablehaul.functions.snappy_frames import (
    STREAM_HEADER,
    encode_frames,
    decode_frames,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# File extension for each codec.
EXTENSIONS = {
    "bzip2": "bz2",
    "deflate": "deflate",
    "gzip": "gz",
    "snappy": "sz",
    "zstd": "zst",
}

# Empty frames for the codecs this library writes directly. They can follow any frame and decompress to zero bytes.
EMPTY_FRAMES = {"snappy": STREAM_HEADER, "zstd": pa.compress(b"", "zstd", asbytes=True)}

READ_CHUNK_BYTES = 1 << 20

_ARROW_CODEC_NAMES = {"bzip2": "bz2", "deflate": "gzip"}


def require_codec(codec: str | None) -> None:
    if codec not in (None, *EXTENSIONS):
        raise InvalidRequest(f"{codec!r} is not one of {', '.join(EXTENSIONS)}")


def infer_codec(path: str) -> str | None:
    if path.endswith((".lz4", ".snappy")):
        raise OSError(
            f"{path} is in one of Hadoop's block formats, which only Spark's own sources read"
        )
    return next(
        (
            codec
            for codec, extension in EXTENSIONS.items()
            if path.endswith(f".{extension}")
        ),
        None,
    )


def compress_frame(data: bytes, codec: str) -> bytes:
    """Compress data into a frame using one of the codecs in `EMPTY_FRAMES`."""
    return (
        encode_frames(data)
        if codec == "snappy"
        else pa.compress(data, codec, asbytes=True)
    )


def decompress_stream(stream: pa.NativeFile, codec: str | None) -> Iterator[bytes]:
    """Decompress all members of a stream in chunks. A truncated or corrupt stream raises `OSError`."""
    if codec == "snappy":
        return decode_frames(stream)
    decompressed_stream = (
        pa.CompressedInputStream(stream, _ARROW_CODEC_NAMES.get(codec, codec))
        if codec
        else stream
    )
    return iter(partial(decompressed_stream.read, READ_CHUNK_BYTES), b"")


def decompress(content: Column, codec: str) -> Column:
    """Decompress and concatenate all members of a file, returning null if it is truncated or corrupt."""
    require_codec(codec)

    def try_decompress(data: bytes | None) -> bytes | None:
        try:
            return data and b"".join(decompress_stream(pa.BufferReader(data), codec))
        except OSError:
            return None

    def decompress_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield decompressed files as soon as the buffer exceeds 1 MiB, rather than buffering an entire batch."""
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for position, payload in enumerate(batch, 1):
                buffer.append(try_decompress(payload.as_py()))
                buffered_bytes += len(buffer[-1] or b"")
                if buffered_bytes > READ_CHUNK_BYTES or position == len(batch):
                    yield pa.array(buffer, pa.binary())
                    buffer, buffered_bytes = [], 0

    return F.arrow_udf(decompress_batches, "binary")(content)
