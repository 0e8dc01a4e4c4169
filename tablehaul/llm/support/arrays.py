"""NumPy helpers for work inside a task. Hashes are unsigned 64-bit numbers, and spans exclude their end."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A permutation of the 64-bit numbers that looks random, and is another one for each seed."""
    mixed = values + np.uint64((seed + 1) * int(_GOLDEN) % 2**64)
    for shift, factor in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hashes of ordered pairs."""
    mixed = first * _FIRST
    mixed ^= mixed >> 32
    mixed += second
    mixed *= _SECOND
    mixed ^= mixed >> 29
    return mixed


def rolling_reduce(
    values: np.ndarray, width: int, join: Callable = pair_hashes
) -> np.ndarray:
    """Reduce every ``width`` consecutive values, by default to a hash. ``join`` unites two windows that may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = join(values[:-step], values[step:])
        covered = covered + step
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each member of consecutive groups, the number of its group."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spans_to_positions(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of these spans, one span after the other."""
    offsets = sizes_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal ones."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans, as ascending spans that do not touch. Spans without a position are left out."""
    starts, ends = np.sort(starts[starts < ends]), np.sort(ends[starts < ends])
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > ends[:-1]
    return starts[apart[:-1]], ends[apart[1:]]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Whether each of ``size`` positions lies in one of the spans."""
    edges = np.concatenate(
        [[0], np.column_stack(merge_spans(starts, ends)).ravel(), [size]]
    )
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def mask_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
