"""Unload DataFrames to files, and read and write external tables backed by files or other systems."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablehaul.definitions import ERROR_COLUMN, SHARD_COLUMN, External, TableDef
from tablehaul.errors import InvalidRequest
from tablehaul.faults import fault, flag_errors, is_valid_row, require_valid_rows
from tablehaul.functions.charsets import UTF8, encode, find_unencodable_characters
from tablehaul.functions.columns import columns
from tablehaul.functions.compression import (
    EMPTY_FRAMES,
    EXTENSIONS,
    compress_frame,
    require_codec,
)
from tablehaul.functions.digests import row_hash
from tablehaul.functions.text import SIMPLE_TYPES, texts_of
from tablehaul.scale.concurrency import CATALOG_JOBS, run_concurrently
from tablehaul.scale.sizing import repartition_small_input
from tablehaul.sources.filesystem import FileSystem, OwnedFolder
from tablehaul.sources.formats import FORMATS, RecordFormat
from tablehaul.sources.records import fields_from_schema, parse_records, read_records

log = logging.getLogger(__name__)

# Moderately sized files can be loaded in parallel, even by readers that cannot split a file.
RECORDS_PER_FILE = 250_000

_RECORD = "_record"
_FRAMES_PER_FILE = 25


class UnloadResult(NamedTuple):
    rows: int
    misfits: int = 0


def unload(
    rows: DataFrame,
    folder: str,
    file_format: RecordFormat,
    *,
    apart_by: Sequence[str] = (),
    compression: str | None = None,
    error_folder: str | None = None,
) -> UnloadResult:
    """Write rows as headerless files to a new directory.

    ``apart_by`` partitions the output into ``name=value`` directories; the partition columns also stay in the records.
    Rows the format cannot represent are written in full to a Parquet table in ``error_folder``, or fail the unload if
    it is not set. ``compression`` is gzip, zstd, snappy (standard framing format), bzip2 or deflate.
    """
    require_codec(compression)
    return _unload(
        repartition_small_input(rows, *apart_by),
        rows.schema,
        folder,
        file_format,
        apart_by,
        compression,
        error_folder,
    )


def _unload(
    rows: DataFrame,
    schema: StructType,
    folder: str,
    file_format: RecordFormat,
    apart_by: Sequence[str],
    compression: str | None,
    error_folder: str | None = None,
) -> UnloadResult:
    checks = [
        fault(condition, "does_not_fit", name)
        for name, condition in file_format.misfits(schema).items()
    ]
    record = file_format.record(schema)
    charset = file_format.charset
    if charset != UTF8:
        free_text_fields = [
            field for field in schema if not isinstance(field.dataType, SIMPLE_TYPES)
        ]
        for field, text in zip(
            free_text_fields, texts_of(free_text_fields), strict=True
        ):
            checks.append(
                fault(
                    F.array_size(find_unencodable_characters(text, charset)) > 0,
                    "not_in_charset",
                    field.name,
                )
            )
        record = encode(record, charset).cast("string")

    flagged_df = flag_errors(rows, *checks)
    reject_observation = Observation() if checks and error_folder else None
    if reject_observation:
        valid_df = flagged_df.observe(
            reject_observation, F.count(ERROR_COLUMN).alias("rows")
        ).filter(is_valid_row(flagged_df))
    else:
        valid_df = require_valid_rows(flagged_df)
    records_df = valid_df.select(record.alias(_RECORD), *apart_by)
    written_count = _write_records(
        records_df, folder, file_format.line_end, compression
    )

    # The input is scanned a second time only if rows were rejected.
    rejected_count = 0
    if reject_observation:
        rejected_df = flagged_df.filter(~is_valid_row(flagged_df)).select(
            *columns(rows.columns), f"{ERROR_COLUMN}.*"
        )
        rejected_count = _write(
            rejected_df if reject_observation.get["rows"] else rejected_df.limit(0),
            "parquet",
            error_folder,
        )
    log.info(
        "unloaded %d rows to %s and set %d aside", written_count, folder, rejected_count
    )
    return UnloadResult(written_count, rejected_count)


def _write_records(
    records_df: DataFrame, folder: str, line_end: str, codec: str | None
) -> int:
    """Write the first column as text, partitioned by the remaining columns, and return the row count."""
    if codec in EMPTY_FRAMES:
        return _write_frames(records_df, folder, line_end.encode(), codec)
    options = {
        "lineSep": line_end,
        "maxRecordsPerFile": RECORDS_PER_FILE,
        "compression": codec or "none",
    }
    return _write(
        records_df, "text", folder, partitionBy=records_df.columns[1:], **options
    )


def _write_frames(
    records_df: DataFrame, folder: str, line_end: bytes, codec: str
) -> int:
    """Compress each batch into frames and write them as Spark text lines, with an empty frame as the line separator."""
    partition_cols = records_df.columns[1:]
    observation = Observation()

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(["_rows", *partition_cols], use_threads=False)
                .aggregate([(_RECORD, "list")])
            )
            grouped_lines = groups[f"{_RECORD}_list"].to_pylist()
            output_data = {
                _RECORD: [
                    compress_frame(line_end.join([*lines, b""]), codec)
                    for lines in grouped_lines
                ]
            }
            output_data |= {"_rows": list(map(len, grouped_lines))} | {
                name: groups[name] for name in partition_cols
            }
            yield from pa.table(output_data, batch.schema).to_batches()

    binary_df = records_df.withColumns(
        {_RECORD: F.col(_RECORD).cast("binary"), "_rows": F.lit(1)}
    )
    frames_df = binary_df.mapInArrow(compress_batches, binary_df.schema).observe(
        observation, F.zeroifnull(F.sum("_rows")).alias("rows")
    )
    frames_df.select(F.col(_RECORD).cast("string"), *partition_cols).write.save(
        folder,
        "text",
        partitionBy=partition_cols,
        lineSep=EMPTY_FRAMES[codec].decode("latin-1"),
        encoding="ISO-8859-1",
        maxRecordsPerFile=_FRAMES_PER_FILE,
    )
    _add_extension(records_df.sparkSession, folder, EXTENSIONS[codec])
    return observation.get["rows"]


def _add_extension(spark: SparkSession, folder: str, extension: str) -> None:
    fs = FileSystem(spark)
    paths = map(unquote, spark.read.text(folder, recursiveFileLookup=True).inputFiles())
    run_concurrently(
        spark, lambda path: fs.move(path, f"{path}.{extension}"), paths, CATALOG_JOBS
    )


def _write(rows: DataFrame, source: str, folder: str, **options) -> int:
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows")).write.save(
        folder, source, **options
    )
    return observation.get["rows"]


def _record_format(external: External) -> RecordFormat | None:
    return (
        FORMATS[external.format](**external.options)
        if external.format in FORMATS
        else None
    )


def write_external(rows: DataFrame, definition: TableDef) -> int:
    """Distribute rows across a writable external table's locations, which must not exist, and return the row count.

    Rows are assigned by hashing the distribution key, or the whole row if there is none. They are written to staging
    directories that are then renamed to the locations. The input is scanned once per target file system.
    """
    external = definition.external
    if not external or not external.writable or not external.locations:
        raise InvalidRequest(
            "rows can only be written to a writable external table with locations"
        )
    if [field.dataType.simpleString() for field in definition.schema] != [
        data_type for _, data_type in rows.dtypes
    ]:
        raise InvalidRequest("the rows do not have the external table's column types")
    file_format = _record_format(external)
    fs = FileSystem(rows.sparkSession)
    locations_by_fs = defaultdict(dict)
    if file_format:
        require_codec(external.compression)
    for shard, location in enumerate(map(fs.qualified, external.locations)):
        if fs.exists(location):
            raise InvalidRequest(f"{location} exists already")
        locations_by_fs[urlsplit(location)[:2]][shard] = location

    key_fields = [
        definition.schema[name]
        for name in definition.distribution.keys or definition.names
    ]
    sharded_df = repartition_small_input(rows.toDF(*definition.names)).withColumn(
        SHARD_COLUMN, F.pmod(row_hash(key_fields), len(external.locations))
    )
    written_count = 0
    for locations in locations_by_fs.values():
        subset_df = (
            sharded_df.filter(F.col(SHARD_COLUMN).isin(*locations))
            if len(locations_by_fs) > 1
            else sharded_df
        )
        staging = OwnedFolder(
            fs, min(locations.values()).rpartition("/")[0], "unloading-"
        )
        try:
            written_count += _write_apart(subset_df, definition, staging.path)
            for shard, location in locations.items():
                fs.make_folder(f"{staging.path}/{SHARD_COLUMN}={shard}")
                fs.move(f"{staging.path}/{SHARD_COLUMN}={shard}", location)
        finally:
            staging.remove()
    return written_count


def _write_apart(rows: DataFrame, definition: TableDef, folder: str) -> int:
    external = definition.external
    if file_format := _record_format(external):
        return _unload(
            rows,
            definition.schema,
            folder,
            file_format,
            [SHARD_COLUMN],
            external.compression,
        ).rows
    codec_options = (
        {"compression": external.compression} if external.compression else {}
    )
    return _write(
        rows,
        external.format,
        folder,
        partitionBy=[SHARD_COLUMN],
        **external.options,
        **codec_options,
    )


def read_external(
    spark: SparkSession, definition: TableDef, keep_faults: bool = False
) -> DataFrame:
    """Read all locations of an external table into one DataFrame, using the declared schema without inference.

    Formats other than csv, text and fixed use the Spark data source of that name, such as parquet, orc or jdbc.
    A malformed record fails the read. With ``keep_faults`` it is flagged instead, for loads that use an error table.
    """
    external = definition.external
    file_format = _record_format(external)
    if file_format is None:
        reader = spark.read.format(external.format).options(**external.options)
        if not external.locations:
            return (
                reader.load().select(*columns(definition.names)).to(definition.schema)
            )
        return reader.schema(definition.schema).load(list(external.locations))
    records_df = read_records(spark, external.locations, file_format)
    parsed_df = parse_records(
        records_df,
        file_format,
        fields_from_schema(definition.schema, external.force_not_null),
    )
    return parsed_df if keep_faults else require_valid_rows(parsed_df)
