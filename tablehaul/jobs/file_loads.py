"""Jobs that load the raw files in ``unload_files``. Each feed has its own format, and all share one record schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType

from tablehaul.definitions import SHARD_COLUMN, Distribution, RejectLimit, TableDef
from tablehaul.functions.text import exact_decimal_pattern
from tablehaul.jobs.inputs import create_temp_table, read_input
from tablehaul.operators import ingest
from tablehaul.operators.load import load
from tablehaul.scale.concurrency import run_concurrently
from tablehaul.scale.scratch import temporary_steps
from tablehaul.sources.formats import (
    CsvFormat,
    FixedWidthFormat,
    RecordFormat,
    TextFormat,
)
from tablehaul.sources.frames import union_all
from tablehaul.sources.ledger import FAILED, SUCCEEDED
from tablehaul.sources.records import RECORD, Field, parse_records, split_files
from tablehaul.sources.table import Table

_AMOUNT = DecimalType(9, 2)
FIELDS = (
    Field("trans_id", LongType(), pattern=r"-?\d{1,18}", reason="bad_id"),
    Field("trans_date", DateType(), reason="bad_date"),
    Field(
        "amount", _AMOUNT, pattern=exact_decimal_pattern(_AMOUNT), reason="bad_amount"
    ),
    Field("region", StringType()),
    Field("memo", StringType()),
)
FIELD_COLUMNS = ", ".join(
    f"{field.name} {field.type.simpleString()}" for field in FIELDS
)
RECORD_COLUMNS = f"file_id bigint, record_no bigint, {FIELD_COLUMNS}"

LEGACY_CHARSETS = ("LATIN1", "UTF8", "WIN1252")
REJECT_LIMITS = (
    RejectLimit(10, "rows"),
    RejectLimit(10, "percent"),
    RejectLimit(50, "percent"),
)


def _read_feed(spark: SparkSession, sf_dir: str, feed: str, *columns: str) -> DataFrame:
    return (
        read_input(spark, sf_dir, "unload_files")
        .filter(F.col("feed") == feed)
        .select("file_id", *columns, "content")
    )


def _parse_files(
    files: DataFrame,
    file_format: RecordFormat,
    fields: Sequence[Field] = FIELDS,
    **options,
) -> DataFrame:
    return parse_records(
        split_files(files, file_format, **options), file_format, fields
    )


def _load_table(
    parsed: DataFrame, columns: str = RECORD_COLUMNS, **properties
) -> Table:
    table = create_temp_table(
        parsed.sparkSession, "records", TableDef.of(columns, **properties)
    )
    ingest.load_records(table, parsed)
    return table


def validate_transfer_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each transfer's received record count with the count reported by the sender."""
    parsed = _parse_files(
        _read_feed(spark, sf_dir, "wire", "segment_no", "rows_sent"),
        CsvFormat(),
        keep_empty=True,
    )
    file_stats = ingest.summarize_files(
        parsed, ["file_id", "segment_no", "rows_sent"], ingest.transfer_status()
    )
    return file_stats.withColumnsRenamed(
        {"record_count": "rows_received", "rejects": "malformed"}
    )


@temporary_steps()
def load_csv_transfers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each transfer atomically, and record failed transfers in a ``failed_files`` table in the same schema."""
    parsed = _parse_files(
        _read_feed(spark, sf_dir, "wire", "rows_sent"), CsvFormat(), keep_empty=True
    )
    validation = ingest.validate_files(
        parsed,
        ["file_id", "rows_sent"],
        ingest.transfer_status(),
        ingest.FAILED_TRANSFER_STATUSES,
    )
    table = _load_table(validation.records)
    failed_files = validation.files.filter(
        F.col("status").isin(*ingest.FAILED_TRANSFER_STATUSES)
    )
    load(
        table.warehouse.create_table(
            table.name.parent.child("failed_files"), TableDef.of(failed_files.schema)
        ),
        failed_files,
    )
    return table.scan()


def load_csv_dialect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load pipe-delimited, single-quoted CSV with per-file line endings. A missing region becomes an empty string."""
    fields = [replace(field, force_not_null=field.name == "region") for field in FIELDS]
    dialect = CsvFormat(delimiter="|", quote="'")
    return _load_table(
        _parse_files(_read_feed(spark, sf_dir, "piped", "line_end"), dialect, fields)
    ).scan()


def load_text_format(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load tab-separated text with backslash escapes."""
    return _load_table(
        _parse_files(_read_feed(spark, sf_dir, "tabbed"), TextFormat())
    ).scan()


def load_fixed_width(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load fixed-width records with five fields."""
    return _load_table(
        _parse_files(
            _read_feed(spark, sf_dir, "fixed"),
            FixedWidthFormat(widths=(20, 10, 12, 10, 40)),
        )
    ).scan()


def load_custom_records(
    spark: SparkSession, sf_dir: str, delimiter: str = "~|~"
) -> DataFrame:
    """Split files on a multi-character record delimiter and store the records unparsed."""
    records = split_files(
        _read_feed(spark, sf_dir, "custom"), TextFormat(line_end=delimiter)
    )
    renamed = records.withColumnRenamed(RECORD, "record_text")
    return _load_table(
        renamed, "file_id bigint, record_no bigint, record_text string"
    ).scan()


def load_legacy_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load CSV using each file's encoding. An invalid byte sends the entire file to the error table."""
    files = _read_feed(spark, sf_dir, "legacy", "charset")
    return _load_table(
        _parse_files(files, CsvFormat(), accepted_charsets=LEGACY_CHARSETS)
    ).scan()


def merge_compressed_shards(
    spark: SparkSession, sf_dir: str, receivers: int = 6
) -> DataFrame:
    """Decompress the segments' gzip files and merge their records into fewer shards, one per receiver."""
    parsed = _parse_files(
        _read_feed(spark, sf_dir, "packed", "segment_no"),
        CsvFormat(),
        compression="gzip",
    )
    sharded = parsed.withColumn(SHARD_COLUMN, F.pmod("segment_no", F.lit(receivers)))
    table = _load_table(
        sharded, FIELD_COLUMNS, distribution=Distribution(shards=receivers)
    )
    return table.scan(F.col(SHARD_COLUMN).alias("receiver"))


def load_with_error_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the partner's dirty CSV and return its error table, with each raw malformed record and its reject reason."""
    table = _load_table(_parse_files(_read_feed(spark, sf_dir, "partner"), CsvFormat()))
    return table.errors().select("file_id", "record_no", RECORD, "reason")


def load_with_reject_limits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the partner's CSV under three per-segment reject limits, and report the results by limit and segment."""
    files = _read_feed(spark, sf_dir, "partner", "segment_no")
    parsed = _parse_files(files, CsvFormat())
    definition = TableDef.of(f"segment_no int, {RECORD_COLUMNS}")

    def load_with_limit(limit: RejectLimit) -> DataFrame:
        table = create_temp_table(spark, "records", definition)
        result, segment_stats = ingest.load_with_reject_limit(
            table, parsed, limit, per=["segment_no"]
        )
        loaded = table.scan().select("segment_no", F.lit(1).alias("stored"))
        labels = {
            "limit_name": f"{limit.unit}_{limit.amount}",
            "load_status": FAILED if result.failures else SUCCEEDED,
        }
        metrics = union_all([files.select("segment_no"), segment_stats, loaded])
        return metrics.withColumns(
            {name: F.lit(label) for name, label in labels.items()}
        )

    return (
        union_all(run_concurrently(spark, load_with_limit, REJECT_LIMITS))
        .groupBy("limit_name", "segment_no", "load_status")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.sum("rejects").alias("rejects"),
            F.bool_or("exceeded").alias("exceeded"),
            F.count("stored").alias("dest_rows"),
        )
        .fillna({"record_count": 0, "rejects": 0, "exceeded": False})
        .select(
            "limit_name",
            "segment_no",
            "record_count",
            "rejects",
            "exceeded",
            "load_status",
            "dest_rows",
        )
    )
