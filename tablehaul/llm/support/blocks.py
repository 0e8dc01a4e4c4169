"""Hash partitioning of documents into blocks of a few megabytes, for multi-pass text operators.

Each pass pre-aggregates within a block before shuffling, and corpus-wide results are joined back to the block as a side
input (``notes``). Even a hot key that appears in a third of all documents therefore produces at most one row per block.
All passes in a query reuse the same shuffle of the texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tablehaul.functions.columns import column
from tablehaul.llm.support.texts import Texts

BLOCK_BYTES = 4 << 20

# Per-row overhead added to the text size, so that rows with empty text do not all end up in one block.
_ROW_BYTES = 64


@dataclass(frozen=True)
class Block:
    """One block within a task. Row order is deterministic, so positions are stable across passes."""

    number: int
    rows: pa.Table
    texts: Texts
    notes: pa.Table | None

    @staticmethod
    def of(rows: pa.Table, side_input: pa.Table | None) -> Block:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return Block(rows["block"][0].as_py(), rows, Texts.of(rows["text"]), side_input)

    def noted(self, name: str) -> np.ndarray:
        return self.notes[name].to_numpy()

    def texts_without(self, remove_mask: np.ndarray) -> pa.Array:
        """Return the texts with the masked bytes removed, preserving nulls."""
        return pc.if_else(
            pc.is_valid(self.rows["text"]), self.texts.without(remove_mask), None
        )


class Blocks:
    """A DataFrame with ``doc_id`` and ``text``, totalling ``size`` bytes, hash-partitioned into ``count`` blocks.

    Beyond a few terabytes, block size grows with the square root of the corpus size, to about 30 MB at 100 TB. The
    number of blocks therefore never greatly exceeds the words per block, which limits the rows emitted for one key
    across all blocks to roughly the size of a block.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        text = F.col("text").cast("string").cast("binary")
        self.size = (
            docs.agg(F.sum(F.coalesce(F.length(text), F.lit(0)) + _ROW_BYTES)).first()[
                0
            ]
            or 0
        )
        min_blocks = min(
            3 * docs.sparkSession.sparkContext.defaultParallelism,
            16 * self.size // block_bytes,
        )
        self.count = max(
            1, min_blocks, -(-self.size // max(block_bytes, math.isqrt(8 * self.size)))
        )
        self._columns = docs.columns
        other_cols = [
            column(name).alias(f"c{index}")
            for index, name in enumerate(docs.columns)
            if name.lower() != "text"
        ]
        # The block id is never null. Marking it non-nullable avoids a filter that would prevent shuffle reuse.
        block_id = F.coalesce(
            F.pmod(F.xxhash64("doc_id", text), self.count).cast("int"), F.lit(0)
        )
        self._rows = docs.select(
            block_id.alias("block"),
            "doc_id",
            text.alias("text"),
            F.struct(*other_cols).alias("others"),
        )

    def apply(
        self,
        func: Callable[[Block], Mapping],
        schema: StructType | str,
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block, first cogrouping it with ``side_input`` on ``block`` if provided."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        arrow_schema = to_arrow_schema(schema)

        def process_block(rows, side_rows):
            result = func(Block.of(rows, side_rows))
            return pa.table({name: result[name] for name in arrow_schema.names}).cast(
                arrow_schema
            )

        grouped = self._rows.groupBy("block")
        if side_input is None:
            return grouped.applyInArrow(lambda rows: process_block(rows, None), schema)
        return grouped.cogroup(side_input.groupBy("block")).applyInArrow(
            process_block, schema
        )

    def rewrite(
        self, func: Callable[[Block], Mapping], extra_schema: str, side_input: DataFrame
    ) -> DataFrame:
        """Return the documents updated with the binary ``text`` and ``extra_schema`` columns produced by ``func``."""
        extra_schema = StructType.fromDDL(extra_schema)
        schema = StructType(
            [
                self._rows.schema["others"],
                StructField("text", BinaryType()),
                *extra_schema,
            ]
        )
        result = self.apply(
            lambda block: {"others": block.rows["others"], **func(block)},
            schema,
            side_input,
        )
        retained_cols = [
            (
                F.col("text").cast("string")
                if name.lower() == "text"
                else F.col(f"others.c{index}")
            ).alias(name)
            for index, name in enumerate(self._columns)
            if name.lower() not in extra_schema.names
        ]
        return result.select(*retained_cols, *extra_schema.names)
