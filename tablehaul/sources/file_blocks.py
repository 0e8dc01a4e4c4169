"""Read files in parallel as record-aligned chunks, even when quoted fields contain line endings.

Whether a line ending terminates a record depends on all preceding quotes. The first pass therefore scans each block
twice, once assuming it starts outside quotes and once inside. Combining these small summaries in file order resolves
each block's actual quote state, and with it the offset and number of its first record. The second pass reads from one
such boundary to the next. File contents are never shuffled, and single-block files skip the first pass.

Spark's text source drops the byte order mark and does not report whether a file has a trailing line ending. Spark thus
only lists the files, and tasks open them through Arrow: local and mounted directories, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablehaul.functions.charsets import SINGLE_BYTE_CHARSETS
from tablehaul.functions.compression import EXTENSIONS, infer_codec, decompress_stream
from tablehaul.scale.sizing import input_bytes, task_count
from tablehaul.sources.formats import CsvFormat, RecordFormat

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_BLOCK_BYTES = 32 << 20

# Each record is held as a single value, so longer records fail the read. An unclosed quote can cause this by turning
# the rest of a file into one record.
MAX_RECORD_BYTES = 512 << 20

_SCAN_SCHEMA = "struct<records: bigint, first_end: bigint, ends_inside: boolean>"


def read_record_blocks(
    files_df: DataFrame,
    file_format: RecordFormat,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> DataFrame:
    """Return one row per record-aligned chunk, with the input columns plus ``content`` and ``records_before``.

    ``files_df`` must have ``path`` and ``length`` columns.
    """
    patterns = _compile_record_end_patterns(file_format)
    num_tasks = task_count(files_df)
    if input_bytes(files_df) <= block_bytes:
        ranges_df = files_df.selectExpr(
            "*", "0L AS start", "length AS stop", "0L AS records_before"
        )
    else:
        ranges_df = _aligned_ranges(
            files_df, patterns, block_bytes, num_tasks
        ).repartition(num_tasks, "path", "start")
    schema = ranges_df.withColumn("content", F.lit(None).cast("binary")).schema
    return ranges_df.mapInArrow(patterns.read_ranges, schema).drop("start", "stop")


def _aligned_ranges(
    files_df: DataFrame, patterns: _RecordEndPatterns, block_bytes: int, num_tasks: int
) -> DataFrame:
    is_compressed = F.col("path").rlike(rf"\.(?:{'|'.join(EXTENSIONS.values())})\z")
    last_start = F.when(is_compressed, 0).otherwise(
        F.greatest(F.col("length") - 1, F.lit(0))
    )
    blocks_df = files_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(block_bytes)))
    )
    stop = F.least("length", F.when(~is_compressed, F.col("start") + block_bytes))
    probe_udf = F.arrow_udf(
        lambda *block_cols: patterns.probe(*block_cols),
        f"struct<outside: {_SCAN_SCHEMA}, inside: {_SCAN_SCHEMA}>",
    )
    probed_df = blocks_df.repartition(num_tasks, "path", "start").withColumn(
        "cases", probe_udf("path", "length", "start", stop)
    )

    file_window = Window.partitionBy("path").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    scan = F.when(F.col("starts_inside"), F.col("cases.inside")).otherwise(
        F.col("cases.outside")
    )
    scanned_df = _with_quote_state(probed_df, file_window).withColumn("scan", scan)
    is_first_block = F.col("start") == 0
    aligned_df = scanned_df.withColumns(
        {
            "records_before": F.when(is_first_block, 0).otherwise(
                F.sum("scan.records").over(preceding_window) + 1
            ),
            "first_record": F.when(is_first_block, 0).otherwise(
                F.col("scan.first_end")
            ),
        }
    ).filter(F.isnotnull("first_record"))
    stop = F.coalesce(F.lead("first_record").over(file_window), "length").alias("stop")
    ranges_df = aligned_df.select(
        *files_df.columns, "first_record", stop, "records_before"
    )
    return ranges_df.withColumnRenamed("first_record", "start")


def _with_quote_state(blocks_df: DataFrame, file_window: WindowSpec) -> DataFrame:
    """Add ``starts_inside``, which indicates whether each block starts inside quotes.

    A block preserves the quote state, toggles it or, with an escape character, resets it regardless of how it began.
    """
    from_outside = F.col("cases.outside.ends_inside")
    from_inside = F.col("cases.inside.ends_inside")
    parity_df = blocks_df.withColumn(
        "flipped", F.count_if(from_outside & ~from_inside).over(file_window) % 2 == 1
    )

    def last_preceding_value(value: Column) -> Column:
        return F.coalesce(
            F.last(value, True).over(
                file_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(False),
        )

    reset_state = F.when(from_outside == from_inside, from_outside != F.col("flipped"))
    return parity_df.withColumn(
        "starts_inside",
        last_preceding_value(reset_state) != last_preceding_value(F.col("flipped")),
    )


@dataclass(frozen=True)
class _RecordEndPatterns:
    """Byte regexes for finding a format's record boundaries. All but ``rest_of_quotes`` start outside quotes."""

    record: re.Pattern
    rest_of_quotes: re.Pattern
    without_open_quote: re.Pattern
    ordinary_byte: re.Pattern

    def probe(self, *block_cols: pa.Array) -> pa.Array:
        scan_type = pa.struct(
            [
                ("records", pa.int64()),
                ("first_end", pa.int64()),
                ("ends_inside", pa.bool_()),
            ]
        )
        results = map(self._probed, *(values.to_pylist() for values in block_cols))
        return pa.array(
            list(results), pa.struct([("outside", scan_type), ("inside", scan_type)])
        )

    def read_ranges(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = batch.schema.append(pa.field("content", pa.binary()))
            for row in batch.to_pylist():
                with _open(row["path"]) as file:
                    stream = file.get_stream(row["start"], row["stop"] - row["start"])
                    for content, record_count in self._runs(
                        decompress_stream(stream, infer_codec(row["path"])), row["path"]
                    ):
                        yield pa.RecordBatch.from_pylist(
                            [row | {"content": content}], schema
                        )
                        row["records_before"] += record_count

    def _runs(self, chunks: Iterator[bytes], path: str) -> Iterator[tuple[bytes, int]]:
        buffer, scan_threshold = bytearray(), 0
        for chunk in chunks:
            buffer += chunk
            if len(buffer) >= scan_threshold:
                end_offsets = self._ends(buffer, 0)
                if end_offsets:
                    yield bytes(buffer[: end_offsets[-1]]), len(end_offsets)
                    del buffer[: end_offsets[-1]]
                if len(buffer) > MAX_RECORD_BYTES:
                    raise OSError(
                        f"{path} has a record of over {MAX_RECORD_BYTES} bytes; is a quote left open?"
                    )
                # Rescan only once the buffer has doubled, so total scan time stays linear for very long records.
                scan_threshold = min(
                    max(2 * len(buffer), 1 << 19), MAX_RECORD_BYTES + 1
                )
        if buffer:
            yield bytes(buffer), 0

    def _ends(self, data: bytes, offset: int) -> list[int]:
        end_offsets = []
        while record_match := self.record.match(data, offset):
            end_offsets.append(offset := record_match.end())
        return end_offsets

    def _probed(self, path: str, length: int, start: int, stop: int) -> tuple | None:
        if stop - start == length:
            return None
        with _open(path) as file:
            start, stop = start and self._next_edge(file, start), self._next_edge(
                file, stop
            )
            data = file.read_at(stop - start, start)

        def scan(unquoted_offset: int) -> tuple[int, int | None, bool]:
            end_offsets = self._ends(data, unquoted_offset)
            quotes_closed = self.without_open_quote.fullmatch(
                data, end_offsets[-1] if end_offsets else unquoted_offset
            )
            return (
                len(end_offsets),
                start + end_offsets[0] if end_offsets else None,
                not quotes_closed,
            )

        quoted_prefix = self.rest_of_quotes.match(data)
        return scan(0), scan(quoted_prefix.end()) if quoted_prefix else (0, None, True)

    def _next_edge(self, file: pa.NativeFile, offset: int) -> int:
        """Return the offset after the next non-special byte, so blocks never split a line ending or escape sequence."""
        while lookahead := file.read_at(4096, offset):
            if byte_match := self.ordinary_byte.search(lookahead):
                return offset + byte_match.end()
            offset += len(lookahead)
        return offset


def _compile_record_end_patterns(file_format: RecordFormat) -> _RecordEndPatterns:
    charset = SINGLE_BYTE_CHARSETS.get(file_format.charset, "utf-8")
    is_csv = isinstance(file_format, CsvFormat)
    line_end = file_format.line_end.encode(charset)
    quote = file_format.quote.encode(charset) if is_csv else b""
    escape = (
        file_format.escape.encode(charset)
        if is_csv and not file_format.doubles_quotes
        else b""
    )

    quoted_content = _pattern_excluding([quote, escape])
    if escape:
        quoted_content += b"|%s(?:%s|%s)?+" % (
            re.escape(escape),
            re.escape(quote),
            re.escape(escape),
        )
    rest_of_quotes = (
        b"(?:%s)*+%s" % (quoted_content, re.escape(quote)) if quote else b"(?!)"
    )
    record_body = b"(?:%s|%s%s)*+" % (
        _pattern_excluding([quote, line_end]),
        re.escape(quote),
        rest_of_quotes,
    )
    ordinary_byte = b"[^%s]" % re.escape(line_end + quote + escape)
    return _RecordEndPatterns(
        *map(
            re.compile,
            (
                record_body + re.escape(line_end),
                rest_of_quotes,
                record_body,
                ordinary_byte,
            ),
        )
    )


def _pattern_excluding(tokens: Sequence[bytes]) -> bytes:
    """Build a regex alternation that consumes bytes only where none of ``tokens`` begins."""
    tokens = [token for token in tokens if token]
    first_bytes = re.escape(b"".join(token[:1] for token in tokens))
    return b"[^%s]++|(?!%s)[%s]" % (
        first_bytes,
        b"|".join(map(re.escape, tokens)),
        first_bytes,
    )


def _open(path: str) -> pa.NativeFile:
    """Open a file by its path as listed by Spark, which is not URI-encoded."""
    scheme, authority, *_ = urlsplit(path)
    fs, root = FileSystem.from_uri(
        f"{'s3' if scheme.startswith('s3') else scheme}://{authority}/"
    )
    fs_path = path.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
    return fs.open_input_file(root.rstrip("/") + fs_path)
