"""Corpus-wide aggregation by hashed key (up to one key per word), with the results sent back to each block.

Keys are shuffled as arrays, one per block and bucket. A key consists of its bucket ID plus 32 hash bits, and the
bucket count equals the block count, so the collision rate is about one in ten thousand at any scale. Callers use these
aggregates only where a collision adds a little work without affecting the result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablehaul.llm.support.arrays import run_start_mask, to_list_array
from tablehaul.llm.support.blocks import Block, Blocks

_SCHEMA = "block int, bucket int, keys array<int>, totals array<bigint>"

# Sentinel aggregate for a key with more than one distinct value.
_MULTIPLE = -1


@dataclass(frozen=True)
class KeyAggregator:
    """Aggregates by key. ``merge`` reduces each group like `numpy.ufunc.reduceat`; ``wanted`` filters the results."""

    buckets: int
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray]
    wanted: Callable[[np.ndarray], np.ndarray]

    @staticmethod
    def of_repeats(blocks: Blocks) -> KeyAggregator:
        """Create an aggregator that sums counts per key and reports sums greater than one."""
        return KeyAggregator(
            blocks.count,
            lambda counts, starts: np.add.reduceat(counts, starts),
            lambda sums: sums > 1,
        )

    @staticmethod
    def of_disagreements(blocks: Blocks) -> KeyAggregator:
        """Create an aggregator that reports keys with more than one distinct value."""

        def reduce_to_unique_value(
            values: np.ndarray, starts: np.ndarray
        ) -> np.ndarray:
            min_values = np.minimum.reduceat(values, starts)
            return np.where(
                min_values == np.maximum.reduceat(values, starts), min_values, _MULTIPLE
            )

        return KeyAggregator(
            blocks.count, reduce_to_unique_value, lambda values: values == _MULTIPLE
        )

    def notes(
        self,
        blocks: Blocks,
        extract_entries: Callable[[Block], tuple[np.ndarray, np.ndarray]],
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Aggregate the hashes and values extracted from each block. A later pass looks them up with `totals`."""
        partial_df = blocks.apply(
            lambda block: self._of_block(block.number, *extract_entries(block)),
            _SCHEMA,
            side_input,
        )
        return partial_df.groupBy("bucket").applyInArrow(
            lambda table: self._of_bucket(table), _SCHEMA
        )

    def totals(self, aggregates: pa.Table, hashes: np.ndarray) -> np.ndarray:
        """Look up each hash in a block's aggregates, returning zero for missing keys."""
        keys = _repeat_per_key(aggregates, "bucket").astype(
            np.uint64
        ) << 32 | _flatten_list_column(aggregates, "keys").view(np.uint32)
        order = np.argsort(keys)
        keys = np.append(keys[order], ~np.uint64(0))
        totals = np.append(_flatten_list_column(aggregates, "totals")[order], 0)
        lookup_keys = self._keys(hashes)
        indices = np.searchsorted(keys, lookup_keys)
        return np.where(keys[indices] == lookup_keys, totals[indices], 0)

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return hashes % np.uint64(self.buckets << 32)

    def _of_block(
        self, block_id: int, hashes: np.ndarray, values: np.ndarray
    ) -> pa.Table:
        keys = self._keys(hashes)
        order = np.argsort(keys)
        starts = np.flatnonzero(run_start_mask(keys[order]))
        keys = keys[order[starts]]
        return _rows(
            np.full(len(keys), block_id),
            keys >> 32,
            keys,
            self.merge(values[order], starts),
        )

    def _of_bucket(self, table: pa.Table) -> pa.Table:
        keys = _flatten_list_column(table, "keys")
        values = _flatten_list_column(table, "totals")
        order = np.argsort(keys)
        starts = np.flatnonzero(run_start_mask(keys[order]))
        totals = np.empty_like(values)
        totals[order] = np.repeat(
            self.merge(values[order], starts), np.diff(starts, append=len(keys))
        )
        selected = np.flatnonzero(self.wanted(totals))
        return _rows(
            _repeat_per_key(table, "block")[selected],
            _repeat_per_key(table, "bucket")[selected],
            keys[selected],
            totals[selected],
        )


def _rows(
    block_ids: np.ndarray, bucket_ids: np.ndarray, keys: np.ndarray, totals: np.ndarray
) -> pa.Table:
    starts = np.flatnonzero(run_start_mask(block_ids) | run_start_mask(bucket_ids))
    offsets = np.append(starts, len(keys))
    return pa.table(
        {
            "block": block_ids[starts].astype(np.int32),
            "bucket": bucket_ids[starts].astype(np.int32),
            "keys": to_list_array(offsets, keys.astype(np.int32)),
            "totals": to_list_array(offsets, totals),
        }
    )


def _flatten_list_column(table: pa.Table, col_name: str) -> np.ndarray:
    return pc.list_flatten(table[col_name]).to_numpy()


def _repeat_per_key(table: pa.Table, col_name: str) -> np.ndarray:
    return np.repeat(
        table[col_name].to_numpy(), pc.list_value_length(table["keys"]).to_numpy()
    )
