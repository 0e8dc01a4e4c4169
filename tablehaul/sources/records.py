"""Split files into records and parse records into typed rows.

Input is either a DataFrame with a ``content`` column (`split_files`) or a list of paths (`read_records`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from tablehaul.definitions import ERROR_COLUMN, RAW_COLUMN
from tablehaul.faults import data_columns, fault, flag_errors
from tablehaul.functions import charsets
from tablehaul.functions.columns import column, columns, matches_fully
from tablehaul.functions.compression import decompress
from tablehaul.functions.text import from_text
from tablehaul.scale.sizing import task_count
from tablehaul.sources.file_blocks import DEFAULT_BLOCK_BYTES, read_record_blocks
from tablehaul.sources.formats import LINE_ENDS, RecordFormat

RECORD = "raw_record"
RECORD_NO = "record_no"

# Records from ``content`` larger than this are repartitioned across tasks in chunks of 2**12 records.
LARGE_FILE_BYTES = 4 << 20
_RUN_BITS = 12


@dataclass(frozen=True)
class Field:
    """Parsing rules for one field of a record.

    ``pattern`` further restricts the strings accepted by the field's type, ``reason`` is recorded in the error table
    for an invalid value, and ``force_not_null`` reads a null as an empty string.
    """

    name: str
    type: DataType
    pattern: str | None = None
    reason: str = "bad_value"
    force_not_null: bool = False


def fields_from_schema(
    schema: StructType, force_not_null: Sequence[str] = ()
) -> list[Field]:
    return [
        Field(field.name, field.dataType, force_not_null=field.name in force_not_null)
        for field in schema
    ]


def split_files(
    files: DataFrame,
    file_format: RecordFormat,
    *,
    compression: str | None = None,
    accepted_charsets: Sequence[str] = charsets.CHARSETS,
    keep_empty: bool = False,
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Return one row per record, with a 1-based `RECORD_NO`, `RECORD` and the file's other columns.

    ``files`` holds the raw bytes in ``content``. Optional ``charset`` and ``line_end`` (LF, CR or CRLF) columns
    override the format's settings per file. An unreadable file produces one row with an error and no record. With
    ``keep_empty``, an empty file produces one row with neither.

    By default, records are parsed by the task that holds their file. If a ``length`` column is present, as with the
    binaryFile source, records of large files are repartitioned in chunks for parallel parsing. The rows are the same.
    """
    split = partial(
        _split_whole_files,
        file_format=file_format,
        compression=compression,
        accepted_charsets=accepted_charsets,
    )
    if "length" in files.columns:
        is_large = F.zeroifnull("length") > large_file_bytes
        large_df = split(files.filter(is_large))
        file_cols = columns(
            name for name in data_columns(large_df) if name not in (RECORD, RECORD_NO)
        )
        chunk_id = F.shiftright(RECORD_NO, _RUN_BITS)
        records_df = split(files.filter(~is_large)).union(
            large_df.repartition(task_count(files), *file_cols, chunk_id)
        )
    else:
        records_df = split(files)
    return (
        records_df
        if keep_empty
        else records_df.filter(
            F.col(RECORD_NO).isNotNull() | F.col(ERROR_COLUMN).isNotNull()
        )
    )


def _split_whole_files(
    files: DataFrame,
    file_format: RecordFormat,
    compression: str | None,
    accepted_charsets: Sequence[str],
) -> DataFrame:
    file_cols = columns(
        name for name in files.columns if name not in ("content", "charset", "line_end")
    )
    if compression:
        files = files.withColumn("content", decompress(F.col("content"), compression))
    content, text = F.col("content"), F.col("_text")
    if "charset" in files.columns:
        files = files.withColumn(
            "_text",
            charsets.decode_per_row(content, F.col("charset"), accepted_charsets),
        )
    else:
        files = files.withColumn("_text", charsets.decode(content, file_format.charset))

    error_checks = [
        fault(content.isNull(), "unreadable_file"),
        fault(text.isNull(), "undecodable_file"),
    ]
    if "line_end" in files.columns:
        error_checks.append(
            fault(
                ~F.coalesce(F.col("line_end").isin(*LINE_ENDS), F.lit(False)),
                "unknown_line_end",
            )
        )
        by_line_end = {
            name: replace(file_format, line_end=end).records(text)
            for name, end in LINE_ENDS.items()
        }
        records = F.coalesce(
            *(
                F.when(F.col("line_end") == name, expr)
                for name, expr in by_line_end.items()
            )
        )
    else:
        records = file_format.records(text)

    flagged_df = files.withColumn(ERROR_COLUMN, F.coalesce(*error_checks))
    records_df = flagged_df.select(
        *file_cols, F.posexplode_outer(records).alias(RECORD_NO, RECORD), ERROR_COLUMN
    )
    return records_df.withColumn(RECORD_NO, F.col(RECORD_NO).cast("bigint") + 1)


def parse_records(
    records_df: DataFrame, file_format: RecordFormat, fields: Sequence[Field]
) -> DataFrame:
    """Replace `RECORD` with typed columns. Malformed records are flagged and retained for the error table."""
    source_cols = columns(name for name in data_columns(records_df) if name != RECORD)
    record = F.col(RECORD)
    raw_values = F.col("_texts")
    format_error = F.col("_defect")
    # A higher-order function over the array keeps the generated code small enough for the JVM to compile.
    temp_cols = {
        "_texts": F.transform(file_format.fields(record), file_format.value),
        "_defect": file_format.defect(record),
    }
    error_checks = [
        fault(format_error.isNotNull(), format_error),
        fault(F.array_size(raw_values) < len(fields), "missing_fields"),
        fault(F.array_size(raw_values) > len(fields), "extra_fields"),
    ]
    typed_cols = {}
    for index, field in enumerate(fields):
        text = (
            F.coalesce(F.get(raw_values, index), F.lit(""))
            if field.force_not_null
            else F.get(raw_values, index)
        )
        value = from_text(text, field.type)
        typed_cols[field.name] = (
            F.when(matches_fully(text, field.pattern), value)
            if field.pattern
            else value
        )
        if field.pattern or field.type != StringType():
            error_checks.append(
                fault(
                    text.isNotNull() & column(field.name).isNull(),
                    field.reason,
                    field.name,
                )
            )

    parsed_df = flag_errors(
        records_df.withColumns(temp_cols).withColumns(typed_cols), *error_checks
    )
    raw_row = F.when(F.col(ERROR_COLUMN).isNotNull(), F.struct(*source_cols, record))
    return parsed_df.select(
        *source_cols, *columns(typed_cols), ERROR_COLUMN, raw_row.alias(RAW_COLUMN)
    )


def read_records(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: RecordFormat,
    *,
    folder_columns: Sequence[str] = (),
    numbered: bool = False,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> DataFrame:
    """Read files of any size into a `RECORD` column, using the same record boundaries as `split_files`.

    Files with a codec extension are decompressed; other files are read in parallel blocks. With ``numbered``, each
    record also has its file's ``path`` and its `RECORD_NO` within that file. ``folder_columns`` are read as strings
    from ``name=value`` partition directories. Corrupt compressed files and bytes invalid in the charset fail the read.
    """
    listing_df = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=not folder_columns
    )
    labels = [
        (column(name) if name in listing_df.columns else F.lit(None)).cast("string")
        for name in folder_columns
    ]
    files_df = listing_df.select(
        "path", "length", F.array(*labels).cast("array<string>").alias("labels")
    )
    blocks_df = read_record_blocks(files_df, file_format, block_bytes)

    decode_error = F.raise_error(
        F.concat(F.lit(f"not valid {file_format.charset}: "), "path")
    )
    text = F.coalesce(
        charsets.decode(F.col("content"), file_format.charset), decode_error
    )
    exploded_records = F.posexplode(file_format.records(text)).alias("n", RECORD)
    records_df = blocks_df.select("path", "labels", "records_before", exploded_records)
    position_cols = (
        ["path", (F.col("records_before") + F.col("n") + 1).alias(RECORD_NO)]
        if numbered
        else []
    )
    return records_df.select(
        *position_cols,
        RECORD,
        *(F.col("labels")[i].alias(name) for i, name in enumerate(folder_columns)),
    )
