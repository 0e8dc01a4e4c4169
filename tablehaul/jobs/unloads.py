"""Jobs that unload tables to files that a database can load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehaul.definitions import Distribution, External, TableDef
from tablehaul.jobs.inputs import read_input
from tablehaul.scale.concurrency import run_concurrently
from tablehaul.scale.scratch import scratch_folder
from tablehaul.sources.external import read_external, unload, write_external
from tablehaul.sources.formats import (
    CsvFormat,
    FixedWidthFormat,
    RecordFormat,
    TextFormat,
)
from tablehaul.sources.frames import union_all
from tablehaul.sources.records import RECORD, read_records

FIXED_WIDTHS = {
    "trans_id": 20,
    "trans_date": 10,
    "amount": 14,
    "region": 10,
    "memo": 40,
}


def _unload_records(rows: DataFrame, file_format: RecordFormat, **options) -> DataFrame:
    output_dir = scratch_folder(rows.sparkSession, "unload")
    unload(rows, output_dir, file_format, **options)
    records = read_records(
        rows.sparkSession,
        [output_dir],
        file_format,
        folder_columns=options.get("apart_by", ()),
    )
    return records.withColumnRenamed(RECORD, "record_text")


def unload_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the transactions as CSV partitioned by segment, and return the raw records from the files."""
    records = _unload_records(
        read_input(spark, sf_dir, "src_transactions"),
        CsvFormat(),
        apart_by=["segment_no"],
    )
    return records.select(F.col("segment_no").cast("int"), "record_text")


def unload_text_format(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the transactions as tab-separated text with backslash escapes, and return the raw lines."""
    return _unload_records(read_input(spark, sf_dir, "src_transactions"), TextFormat())


def unload_fixed_width(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write five transaction columns as fixed-width records. Rows that do not fit go to an error table."""
    transactions = read_input(spark, sf_dir, "src_transactions").select(*FIXED_WIDTHS)
    file_format = FixedWidthFormat(widths=tuple(FIXED_WIDTHS.values()))
    return _unload_records(
        transactions, file_format, error_folder=scratch_folder(spark, "misfits")
    )


def unload_legacy_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the transactions as Latin-1 CSV and read them back. Rows that cannot be encoded go to an error table."""
    transactions = read_input(spark, sf_dir, "src_transactions")
    output_dir = scratch_folder(spark, "unload")
    external = External("csv", (output_dir,), {"charset": "LATIN1"})
    unload(
        transactions,
        output_dir,
        CsvFormat(**external.options),
        error_folder=scratch_folder(spark, "misfits"),
    )
    return read_external(spark, TableDef.of(transactions.schema, external=external))


def external_table_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the documents through an external table with three locations, as CSV, text and Parquet."""
    documents = read_input(spark, sf_dir, "documents")
    output_dir = scratch_folder(spark, "external")

    def round_trip(file_format: str) -> DataFrame:
        locations = tuple(
            f"{output_dir}/{file_format}/{subdir}"
            for subdir in ("first", "second", "third")
        )
        external = External(file_format, locations, writable=True)
        definition = TableDef.of(
            documents.schema, external=external, distribution=Distribution(("doc_id",))
        )
        write_external(documents, definition)
        format_col = F.lit(file_format).alias("file_format")
        digest_col = F.md5("text").alias("text_md5")
        return read_external(spark, definition).select(
            format_col, "doc_id", "lang", "source", "n_chars", digest_col
        )

    return union_all(run_concurrently(spark, round_trip, ("csv", "text", "parquet")))
