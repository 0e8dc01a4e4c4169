"""Text batches stored as a single byte array for vectorized tokenization and word hashing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablehaul.llm.support.arrays import (
    spans_to_mask,
    mix64,
    pair_hashes,
    mask_to_spans,
)

LINE_FEED, SPACE = 10, 32

# Bytes are read eight at a time as a single uint64.
LANE_BYTES = 8

_LONG_WORD_BYTES = 8 * LANE_BYTES
_LANE_MASKS = np.array([256**size - 1 for size in range(LANE_BYTES + 1)], np.uint64)


def lane_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view of overlapping uint64 values, one starting at each byte offset."""
    return np.ndarray(
        max(len(data) - LANE_BYTES + 1, 0), f"{byte_order}u8", data, strides=(1,)
    )


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_chunks(
    texts: pa.Array, max_bytes: int = 1 << 20, rows: int = 4096
) -> Iterator[pa.Array]:
    """Yield slices of at most ``rows`` rows and ``max_bytes`` bytes. An oversized text gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        stop_by_size = np.searchsorted(
            end_offsets, max_bytes + (end_offsets[start - 1] if start else 0), "right"
        )
        stop = int(np.clip(stop_by_size, start + 1, start + rows))
        yield texts[start:stop]
        start = stop


@dataclass(frozen=True)
class Words:
    """Byte spans and hashes of the words in a batch. ``offsets`` delimits the words of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def window_mask(self, window_size: int) -> np.ndarray:
        """Return a mask of the words that start a full window of ``window_size`` words within a single text."""
        return spans_to_mask(
            self.offsets[:-1], self.offsets[1:] - window_size + 1, len(self.hashes)
        )


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts, each followed by a line feed outside its span. Nulls are treated as empty strings."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @staticmethod
    def of(column: pa.Array | pa.ChunkedArray) -> Texts:
        empty = pa.scalar(b"", pa.large_binary())
        line_feed = pa.scalar(b"\n", pa.large_binary())
        terminated = pc.binary_join_element_wise(
            column.cast(pa.large_binary()).fill_null(empty), empty, line_feed
        )
        data, offsets = to_byte_buffer(terminated)
        return Texts(
            np.concatenate([data, np.full(LANE_BYTES, LINE_FEED, np.uint8)]),
            offsets[:-1],
            offsets[1:] - 1,
        )

    def word_mask(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
        return (self.data != SPACE) & (self.data - np.uint8(9) > 4)

    def words(self, word_mask: np.ndarray | None = None) -> Words:
        starts, ends = map(
            np.ascontiguousarray,
            mask_to_spans(self.word_mask() if word_mask is None else word_mask),
        )
        offsets = np.append(np.searchsorted(starts, self.starts), len(starts))
        return Words(starts, ends, self.hashes(starts, ends), offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each byte span. Optimized for inputs in which most spans are short."""
        lanes, sizes = lane_view(self.data), ends - starts
        hashes = pair_hashes(
            lanes[starts] & _LANE_MASKS[np.minimum(sizes, LANE_BYTES)],
            mix64(sizes.view(np.uint64)),
        )
        pending = np.flatnonzero(sizes > LANE_BYTES)
        for offset in range(LANE_BYTES, _LONG_WORD_BYTES, LANE_BYTES):
            remaining_bytes = sizes[pending] - offset
            lane = (
                lanes[starts[pending] + offset]
                & _LANE_MASKS[np.minimum(remaining_bytes, LANE_BYTES)]
            )
            hashes[pending] = pair_hashes(lane, hashes[pending])
            pending = pending[remaining_bytes > LANE_BYTES]
        for span in pending:
            hashes[span] = xxhash.xxh3_64_intdigest(
                self.data[starts[span] : ends[span]]
            )
        return hashes

    def without(self, remove_mask: np.ndarray) -> pa.Array:
        """Return the texts as a binary array with the masked bytes removed."""
        keep_mask = spans_to_mask(self.starts, self.ends, len(self.data)) & ~remove_mask
        starts, ends = mask_to_spans(keep_mask)
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        return to_binary_array(
            self.data[keep_mask],
            np.append(offsets[np.searchsorted(starts, self.starts)], offsets[-1]),
        )
