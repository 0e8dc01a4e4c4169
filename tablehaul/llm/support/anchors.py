"""Minimizers: each text window selects a shorter substring as its anchor, based only on the window's content.

Identical windows select identical anchors, so a window whose anchor is selected only once in the corpus has no
duplicate. Adjacent windows usually share an anchor, so counting anchors filters out most text at a fraction of the cost
of counting windows (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tablehaul.llm.support.arrays import run_start_mask, rolling_reduce

# Windows are processed in slices that fit in the CPU cache. The low bits of a rank store its position in the slice.
_SLICE_SIZE = 1 << 15
_POSITION_BITS = 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class AnchorRuns:
    """Spans of consecutive windows that share an anchor, with the position of each span's anchor."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def find_anchor_runs(
    values: np.ndarray, is_window: np.ndarray, num_candidates: int
) -> AnchorRuns:
    """Select each window's anchor from its first ``num_candidates`` positions and group the windows into runs.

    ``values`` holds an integer encoding of the content that starts at each position.
    """
    start_chunks = [np.zeros(0, np.int64)]
    anchor_chunks = [np.zeros(0, np.int64)]
    num_windows = max(len(values) - num_candidates + 1, 0)
    for offset in range(0, num_windows, _SLICE_SIZE):
        ranks = (
            values[offset : offset + _SLICE_SIZE + num_candidates - 1]
            * _HASH_MULTIPLIER
        )
        ranks &= ~np.uint64(2**_POSITION_BITS - 1)
        ranks |= np.arange(len(ranks), dtype=np.uint64)
        minimizers = rolling_reduce(ranks, num_candidates, np.minimum).astype(
            np.int32
        ) & (2**_POSITION_BITS - 1)
        minimizers[~is_window[offset : offset + len(minimizers)]] = -1
        starts = np.flatnonzero(run_start_mask(minimizers))
        start_chunks.append(offset + starts)
        anchor_chunks.append(
            np.where(
                minimizers[starts] < 0, -1, offset + minimizers[starts].astype(np.int64)
            )
        )
    starts = np.concatenate(start_chunks)
    anchors = np.concatenate(anchor_chunks)
    starts = starts[run_start_mask(anchors)]
    anchors = anchors[run_start_mask(anchors)]
    ends = np.append(starts, num_windows)[1:]
    is_valid = anchors >= 0
    return AnchorRuns(starts[is_valid], ends[is_valid], anchors[is_valid])
