"""Test file load jobs against character-by-character reference parsers."""

import gzip
import hashlib
import zlib
from collections import defaultdict
from functools import reduce
from typing import NamedTuple

from tablehaul.jobs import file_loads, verification
from tests import plain_parsers as plain
from tests.jobs.results import run_job
from tests.support import assert_same_rows, query


class InputFile(NamedTuple):
    file_id: int
    feed: str
    segment_no: int
    charset: str
    line_end: str
    rows_sent: int | None
    content: bytes


def files(sf_dir, feed=None):
    input_files = map(
        InputFile._make,
        query(sf_dir, f"SELECT {', '.join(InputFile._fields)} FROM unload_files"),
    )
    return [file for file in input_files if feed in (None, file.feed)]


def parse_typed_records(records):
    return [plain.parse_transfer_record(fields) for _, fields in records]


def parse_typed_csv(file):
    return parse_typed_records(plain.parse_csv_records(file.content.decode()))


def rejects(records):
    return sum(isinstance(record, str) for record in records)


def get_valid_rows(file, records):
    return [
        (file.file_id, record_no, *record)
        for record_no, record in enumerate(records, 1)
        if not isinstance(record, str)
    ]


def test_validate_transfer_counts(spark, sf_dir):
    expected = []
    for file in files(sf_dir, "wire"):
        records = parse_typed_csv(file)
        count_status = {None: "unverified", len(records): "ok"}.get(
            file.rows_sent, "count_mismatch"
        )
        status = "broken" if rejects(records) else count_status
        expected.append(
            (
                file.file_id,
                file.segment_no,
                file.rows_sent,
                len(records),
                rejects(records),
                status,
            )
        )
    assert_same_rows(
        run_job(file_loads.validate_transfer_counts, spark, sf_dir), expected
    )


def test_load_csv_transfers(spark, sf_dir):
    expected = []
    for file in files(sf_dir, "wire"):
        records = parse_typed_csv(file)
        if not rejects(records) and file.rows_sent in (None, len(records)):
            expected += get_valid_rows(file, records)
    assert_same_rows(run_job(file_loads.load_csv_transfers, spark, sf_dir), expected)


def test_load_csv_dialect(spark, sf_dir):
    expected = []
    for file in files(sf_dir, "piped"):
        line_end = file.line_end.replace("CR", "\r").replace("LF", "\n")
        records = parse_typed_records(
            plain.parse_csv_records(file.content.decode(), "|", "'", line_end)
        )
        expected += [
            (*head, region or "", memo)
            for *head, region, memo in get_valid_rows(file, records)
        ]
    assert_same_rows(run_job(file_loads.load_csv_dialect, spark, sf_dir), expected)


def test_load_text_format(spark, sf_dir):
    expected = [
        row
        for file in files(sf_dir, "tabbed")
        for row in get_valid_rows(
            file, parse_typed_records(plain.text_records(file.content.decode()))
        )
    ]
    assert_same_rows(run_job(file_loads.load_text_format, spark, sf_dir), expected)


def test_load_fixed_width(spark, sf_dir):
    expected = []
    for file in files(sf_dir, "fixed"):
        expected += get_valid_rows(
            file,
            parse_typed_records(
                plain.parse_fixed_width_records(
                    file.content.decode(), (20, 10, 12, 10, 40)
                )
            ),
        )
    assert_same_rows(run_job(file_loads.load_fixed_width, spark, sf_dir), expected)


def test_load_custom_records(spark, sf_dir):
    expected = [
        (file.file_id, record_no, text)
        for file in files(sf_dir, "custom")
        for record_no, text in enumerate(
            plain.split_records(file.content.decode(), "~|~"), 1
        )
    ]
    assert_same_rows(run_job(file_loads.load_custom_records, spark, sf_dir), expected)


def test_load_legacy_encodings(spark, sf_dir):
    expected = []
    for file in files(sf_dir, "legacy"):
        try:
            text = file.content.decode(
                {"LATIN1": "latin-1", "WIN1252": "cp1252", "UTF8": "utf-8"}[
                    file.charset
                ]
            )
        except (UnicodeDecodeError, KeyError):
            continue
        expected += get_valid_rows(
            file, parse_typed_records(plain.parse_csv_records(text))
        )
    assert_same_rows(run_job(file_loads.load_legacy_encodings, spark, sf_dir), expected)


def test_merge_compressed_shards(spark, sf_dir):
    expected = []
    for file in files(sf_dir, "packed"):
        try:
            decompressed_file = file._replace(content=gzip.decompress(file.content))
        except (OSError, EOFError, zlib.error):
            continue
        expected += [
            (file.segment_no % 6, *row[2:])
            for row in get_valid_rows(file, parse_typed_csv(decompressed_file))
        ]
    assert_same_rows(
        run_job(file_loads.merge_compressed_shards, spark, sf_dir), expected
    )


def test_load_with_error_table(spark, sf_dir):
    expected = [
        (file.file_id, record_no, raw, reason)
        for file in files(sf_dir, "partner")
        for record_no, (raw, fields) in enumerate(
            plain.parse_csv_records(file.content.decode()), 1
        )
        if isinstance(reason := plain.parse_transfer_record(fields), str)
    ]
    assert_same_rows(run_job(file_loads.load_with_error_table, spark, sf_dir), expected)


def test_load_with_reject_limits(spark, sf_dir):
    records_by_segment = defaultdict(list)
    for file in files(sf_dir, "partner"):
        records_by_segment[file.segment_no] += parse_typed_csv(file)
    reject_limits = {
        "rows_10": lambda records: rejects(records) > 10,
        "percent_10": lambda records: rejects(records) * 10 > len(records),
        "percent_50": lambda records: rejects(records) * 2 > len(records),
    }
    expected = []
    for limit_name, exceeds_limit in reject_limits.items():
        failed = any(map(exceeds_limit, records_by_segment.values()))
        for segment, records in records_by_segment.items():
            load_result = (
                ("failed", 0)
                if failed
                else ("succeeded", len(records) - rejects(records))
            )
            expected.append(
                (
                    limit_name,
                    segment,
                    len(records),
                    rejects(records),
                    exceeds_limit(records),
                    *load_result,
                )
            )
    assert_same_rows(
        run_job(file_loads.load_with_reject_limits, spark, sf_dir), expected
    )


def test_checksum_file_lines(spark, sf_dir):
    groups = defaultdict(list)
    for file in files(sf_dir):
        if file.feed != "packed":
            groups[file.feed, file.segment_no].append(file.content)
    expected = []
    for group_key, contents in groups.items():
        lines = [
            line.removesuffix(b"\r")
            for content in contents
            for line in plain.split_records(content, b"\n")
        ]
        checksum = reduce(
            int.__xor__,
            (int.from_bytes(hashlib.md5(line).digest()) for line in lines),
            0,
        )
        expected.append((*group_key, len(contents), len(lines), f"{checksum:032x}"))
    assert_same_rows(run_job(verification.checksum_file_lines, spark, sf_dir), expected)
