"""Tests for delimited file I/O. File contents are synthetic and deliberately corrupted where a test requires it."""

import gzip
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tablehaul import (
    CsvFormat,
    External,
    FixedWidthFormat,
    InvalidRequest,
    LoadFailed,
    RejectLimit,
    TableDef,
    TextFormat,
)
from tablehaul.functions.compression import decompress_stream
from tablehaul.functions.snappy_frames import crc32c, encode_frames, decode_frames
from tablehaul.migration.transfer import copy_through_files
from tablehaul.operators.ingest import (
    load_external,
    load_records,
    load_with_reject_limit,
)
from tablehaul.operators.relations import read_relation
from tablehaul.sources.external import read_external, unload, write_external
from tablehaul.sources.file_blocks import DEFAULT_BLOCK_BYTES
from tablehaul.sources.frames import create_local_df
from tablehaul.sources.records import (
    RECORD,
    fields_from_schema,
    parse_records,
    read_records,
    split_files,
)
from tests import plain_parsers as plain
from tests.support import (
    assert_same_rows,
    collect_sorted_values,
    make_range_df,
    get_executed_plan,
    inclusive_range,
)

EDGE_CASE_VALUES = [
    "\ufeffa",
    None,
    "",
    'a,"b"',
    "'|;",
    "a\nb",
    "a\rb",
    "\r\n",
    " a ",
    "\\",
    "\\N",
    "NULL",
    "\t",
    "é😀",
    None,
]


def files(spark, *contents):
    return create_local_df(spark, enumerate(contents), "file_id int, content binary")


def generate_random_strings(tokens, count=400):
    rng = random.Random(11)
    return ["".join(rng.choices(tokens, k=rng.randint(0, 14))) for _ in range(count)]


def assert_matches_reference_parser(spark, file_format, texts, reference_parser):
    records_df = split_files(files(spark, *map(str.encode, texts)), file_format)
    record = F.col(RECORD)
    fields = F.when(
        file_format.defect(record).isNull(),
        F.transform(file_format.fields(record), file_format.value),
    )
    expected = [
        (file_id, record_no, *parsed)
        for file_id, text in enumerate(texts)
        for record_no, parsed in enumerate(reference_parser(text), 1)
    ]
    assert_same_rows(
        records_df.select("file_id", "record_no", RECORD, fields), expected
    )


@pytest.mark.parametrize(
    ("delimiter", "quote", "line_end"),
    [(",", '"', "\n"), ("|", "'", "\r\n"), ("^", "]", "\r")],
)
def test_csv_parsing_matches_reference_parser(spark, delimiter, quote, line_end):
    texts = [
        *generate_random_strings(
            [delimiter, quote, quote, "\r", "\n", line_end, "a", "\\", "😀"]
        ),
        quote * 100_000,
    ]
    csv_format = CsvFormat(delimiter=delimiter, quote=quote, line_end=line_end)
    assert_matches_reference_parser(
        spark,
        csv_format,
        texts,
        lambda text: plain.parse_csv_records(text, delimiter, quote, line_end),
    )


def test_text_parsing_matches_reference_parser(spark):
    texts = [
        *generate_random_strings(
            ["\t", "\\", "\\", "\n", "\r", "N", "n", "v", '"', "😀"]
        ),
        "\\\t" * 50_000,
    ]
    assert_matches_reference_parser(spark, TextFormat(), texts, plain.text_records)


@pytest.mark.parametrize(
    ("file_format", "compression"),
    [
        (CsvFormat(), None),
        (CsvFormat(), "gzip"),
        (CsvFormat(delimiter=";", escape="\\", null="NULL", line_end="\r\n"), None),
        (CsvFormat(), "zstd"),
        (CsvFormat(), "bzip2"),
        (TextFormat(), "snappy"),
        (TextFormat(), "deflate"),
        (TextFormat(delimiter="|", line_end="\r"), None),
    ],
)
def test_single_column_edge_case_values_round_trip(
    spark, warehouse, tmp_path, file_format, compression
):
    df = create_local_df(spark, zip(EDGE_CASE_VALUES), "v string")
    table = warehouse.create_table("d.s.t", TableDef.of(df.schema))
    copy_through_files(
        df, str(tmp_path / "out"), table, "append", file_format, compression
    )
    assert_same_rows(table.scan(), df)


@pytest.mark.parametrize(
    ("file_format", "expected"),
    [
        (CsvFormat(), b'-1.5,"a,""\xc3\xa9""",""\n,\\N,\n'),
        (
            CsvFormat(delimiter=".", charset="WIN1252"),
            b'"-1.5"."a,""\xe9""".""\n.\\N.\n',
        ),
        (TextFormat(), b'-1.5\ta,"\xc3\xa9"\t\n\\N\t\\\\N\t\\N\n'),
        (FixedWidthFormat(widths=(5, 5, 1)), b'-1.5 a,"\xc3\xa9" \n     \\N    \n'),
    ],
)
def test_unload_writes_expected_bytes(spark, tmp_path, file_format, expected):
    df = create_local_df(
        spark,
        [(-1.5, 'a,"é"', ""), (None, "\\N", None)],
        "n double, a string, b string",
    ).coalesce(1)
    assert unload(df, str(tmp_path / "out"), file_format) == (2, 0)
    assert [path.read_bytes() for path in (tmp_path / "out").glob("part-*")] == [
        expected
    ]


@pytest.mark.parametrize(
    ("file_format", "misfits"),
    [
        (FixedWidthFormat(widths=(2,)), ["abc", "a\n", "\r"]),
        (TextFormat(escape=None), ["a\tb", "a\n", "\\N"]),
        (TextFormat(null="", line_end="~|~"), ["", "a~|~b"]),
        (CsvFormat(charset="LATIN1"), ["€", "😀"]),
    ],
)
def test_unload_rejects_unrepresentable_values_instead_of_truncating(
    spark, tmp_path, file_format, misfits
):
    df = create_local_df(spark, zip(["é", None, *misfits]), "v string")
    with pytest.raises(Exception, match="faulty row"):
        unload(df, str(tmp_path / "strict"), file_format)
    assert unload(
        df, str(tmp_path / "out"), file_format, error_folder=str(tmp_path / "bad")
    ) == (2, len(misfits))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "bad")).select("v"), zip(misfits)
    )


@pytest.mark.parametrize(
    "file_format",
    [
        CsvFormat(),
        CsvFormat(line_end="\r\n"),
        CsvFormat(escape="\\"),
        CsvFormat(quote="«", escape="¬", line_end="\r\n"),
        TextFormat(line_end="~|~"),
    ],
    ids=["plain", "crlf", "escape", "wide signs", "custom"],
)
def test_records_are_independent_of_block_size(spark, tmp_path, file_format):
    quote = getattr(file_format, "quote", "~")
    tokens = [
        quote,
        quote,
        file_format.escape or "|",
        file_format.line_end,
        "\r",
        "\n",
        "|",
        "é",
        "word",
        "\ufeff",
    ]
    texts = [
        *generate_random_strings(tokens, 12),
        "\ufeff" + "".join(generate_random_strings(tokens)),
        f"1,{quote}open" + file_format.line_end * 300,
    ]
    for file_id, text in enumerate(texts):
        (tmp_path / f"{file_id} %41.csv").write_bytes(text.encode())
        (tmp_path / f"{file_id} %41.csv.gz").write_bytes(gzip.compress(text.encode()))
    expected = split_files(files(spark, *map(str.encode, texts)), file_format).select(
        "file_id", "record_no", RECORD
    )
    expected = expected.collect() * 2
    for block_bytes in (3, 200, DEFAULT_BLOCK_BYTES):
        actual_df = read_records(
            spark, [str(tmp_path)], file_format, numbered=True, block_bytes=block_bytes
        )
        assert_same_rows(
            actual_df.withColumn(
                "path", F.regexp_extract("path", r"(\d+) %", 1).cast("int")
            ),
            expected,
        )


def test_large_file_is_read_in_parallel_without_shuffling_content(spark, tmp_path):
    records = [f'{n},"one\ntwo"' for n in range(1, 200_001)]
    records[70_000] = '70001,"' + "long\n" * 400_000 + '"'
    (tmp_path / "large.csv").write_text("\n".join(records))
    actual_df = read_records(
        spark, [str(tmp_path)], CsvFormat(), numbered=True, block_bytes=200_000
    )
    valid_df = actual_df.filter(
        F.col(RECORD).startswith(F.concat("record_no", F.lit(',"')))
        & F.col(RECORD).endswith('"')
    )
    partition_counts = [
        count for _, count in valid_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == len(records) and len(partition_counts) > 1
    assert "content#" not in get_executed_plan(actual_df).partition("Exchange")[2]


@pytest.mark.parametrize(
    ("codec", "magic"), [("snappy", "ff060000"), ("zstd", "28b52ffd")]
)
def test_compressed_files_are_standard_streams_and_fail_if_truncated(
    spark, tmp_path, codec, magic
):
    output_dir = tmp_path / "out"
    df = make_range_df(spark, 1, 30_000).coalesce(1)
    assert unload(df, str(output_dir), CsvFormat(), compression=codec).rows == 30_000
    [path] = output_dir.glob("part-*")
    content = path.read_bytes()
    assert content.hex().startswith(magic)
    assert (
        b"".join(decompress_stream(pa.BufferReader(content), codec))
        == "".join(f"{i}\n" for i in inclusive_range(1, 30_000)).encode()
    )
    path.write_bytes(content[: len(content) // 2])
    with pytest.raises(Exception, match="OSError"):
        read_records(spark, [str(output_dir)], CsvFormat()).count()


def test_snappy_frames_conform_to_spec():
    def reference_crc32c(data):
        crc = 0xFFFFFFFF
        for byte in data:
            crc ^= byte
            for _ in range(8):
                crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
        return crc ^ 0xFFFFFFFF

    assert crc32c(b"123456789") == 0xE3069283
    for size in (*range(20), 65_535, 65_536):
        data = random.Random(size).randbytes(size)
        assert crc32c(data) == reference_crc32c(data)
    assert (
        encode_frames(b"123456789")
        == b"\xff\x06\0\0sNaPpY" + b"\0\x0f\0\0\xe5\xb0\x8a\xc7" + b"\x09\x20123456789"
    )
    with pytest.raises(OSError, match="checksum"):
        list(decode_frames(pa.BufferReader(encode_frames(b"123456789")[:-1] + b"0")))


def test_unknown_codec_is_rejected_before_writing(spark, tmp_path):
    with pytest.raises(InvalidRequest):
        unload(
            make_range_df(spark, 1, 3),
            str(tmp_path / "out"),
            CsvFormat(),
            compression="rar",
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("name", ["csv", "parquet"])
def test_external_write_evaluates_source_once(spark, tmp_path, name):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    locations = tuple(str(tmp_path / str(index)) for index in range(6))
    definition = TableDef.of("i int", external=External(name, locations, writable=True))
    assert (
        write_external(
            make_range_df(spark, 1, 4).mapInArrow(count_rows, "i int"), definition
        )
        == rows_read.value
        == 4
    )
    assert sorted(map(str, tmp_path.iterdir())) == list(locations)
    assert_same_rows(read_external(spark, definition), zip(inclusive_range(1, 4)))


def test_binary_file_source_is_split_into_numbered_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text('1,"a\nb"\n2,c')
    records_df = split_files(
        spark.read.format("binaryFile").load(str(tmp_path)),
        CsvFormat(),
        large_file_bytes=5,
    )
    assert_same_rows(
        records_df.select("record_no", RECORD), [(1, '1,"a\nb"'), (2, "2,c")]
    )


def test_large_file_records_are_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("tablehaul.sources.records.task_count", lambda df: 8)
    large_content = "".join(f"{n}\n" for n in range(1, 200_001)).encode()
    files_df = files(spark, b"1\n2", large_content).withColumn(
        "length", F.length("content")
    )
    records_df = split_files(files_df, CsvFormat(), large_file_bytes=1000)
    assert (
        records_df.filter(F.col(RECORD) == F.col("record_no").cast("string")).count()
        == 200_002
    )
    assert (
        records_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 60_000
    )


@pytest.mark.parametrize(
    ("codec", "pack"),
    [("gzip", gzip.compress), ("zstd", lambda data: pa.compress(data, "zstd", True))],
)
def test_unreadable_files_and_malformed_records_are_quarantined(
    spark, warehouse, codec, pack
):
    compressed = pack(b"1,a\nx,") + pack(b'b\n3\n4,d,e\n5,"f\n')
    records_df = split_files(
        files(spark, compressed, compressed[:-3], pack(b"1,\xff"), b""),
        CsvFormat(),
        compression=codec,
    )
    table = warehouse.create_table("d.s.t", TableDef.of("i int, v string"))
    load_records(
        table,
        parse_records(
            records_df, CsvFormat(), fields_from_schema(table.definition.schema)
        ),
    )
    assert_same_rows(table.scan(), [(1, "a")])
    expected = [
        (0, 2, "x,b", "bad_value", "i"),
        (0, 3, "3", "missing_fields", None),
        (0, 4, "4,d,e", "extra_fields", None),
        (0, 5, '5,"f\n', "open_quote", None),
        (1, None, None, "unreadable_file", None),
        (2, None, None, "undecodable_file", None),
    ]
    assert_same_rows(table.errors(), expected)


@pytest.mark.parametrize(
    ("limit", "passes"),
    [
        (RejectLimit(1), True),
        (RejectLimit(0), False),
        (RejectLimit(25, "percent"), True),
        (RejectLimit(24, "percent"), False),
    ],
)
def test_load_fails_only_when_reject_limit_is_exceeded(
    spark, warehouse, tmp_path, limit, passes
):
    (tmp_path / "feed.txt").write_text("1\n2\nthree\n4\n")
    feed = TableDef.of(
        "i int", external=External("text", (str(tmp_path / "feed.txt"),))
    )
    table = warehouse.create_table("d.s.t", TableDef.of("i int"))
    result, counts_df = load_with_reject_limit(
        table, read_external(spark, feed, keep_faults=True), limit
    )
    assert (not result.failures, collect_sorted_values(table)) == (
        passes,
        [1, 2, 4] if passes else [],
    )
    assert_same_rows(counts_df, [(4, 1, not passes)])
    assert_same_rows(table.errors(), [("three", "bad_value", "i")])


def test_external_load_uses_declared_reject_limit(warehouse, tmp_path):
    (tmp_path / "feed.txt").write_text("1\ntwo\n")
    table = warehouse.create_table("d.s.t", TableDef.of("i int"))

    def create_feed(name, limit):
        external = External("text", (str(tmp_path / "feed.txt"),), reject_limit=limit)
        return warehouse.create_table(
            f"d.s.{name}", TableDef.of("i int", external=external)
        ).definition

    for definition in (
        create_feed("strict", None),
        create_feed("tight", RejectLimit(10, "percent")),
    ):
        with pytest.raises(LoadFailed):
            load_external(table, definition)
    assert load_external(table, create_feed("loose", RejectLimit(1))).rows_rejected == 1
    assert collect_sorted_values(table) == [1]


def test_external_table_applies_csv_options_and_fails_on_malformed_input(
    spark, warehouse, tmp_path
):
    path = tmp_path / "feed.csv"
    options = {"delimiter": "|", "quote": "'", "charset": "WIN1252"}
    external = External("csv", (str(path),), options, force_not_null=("v",))
    table = warehouse.create_table(
        "d.s.feed", TableDef.of("i int, v string", external=external)
    )
    path.write_bytes(b"1|'\x80|''s'\n|\n")
    assert_same_rows(read_relation(table), [(1, "€|'s"), (None, "")])
    for content, message in (
        (b"1|a\nx|b\n", "bad_value i"),
        (b"1|\x81\n", "not valid WIN1252"),
    ):
        path.write_bytes(content)
        with pytest.raises(Exception, match=message):
            read_relation(table).count()


@pytest.mark.parametrize(
    ("name", "options"), [("orc", {}), ("fixed", {"widths": [3, 8]})]
)
def test_external_write_distributes_rows_across_locations(
    spark, tmp_path, name, options
):
    df = create_local_df(spark, [(n, f"row {n}") for n in range(40)], "i int, v string")
    locations = tuple(str(tmp_path / subdir) for subdir in "ab")
    definition = TableDef.of(
        df.schema, external=External(name, locations, options, writable=True)
    )
    assert write_external(df, definition) == 40
    assert_same_rows(read_external(spark, definition), df)
    first_location_def = TableDef.of(
        df.schema, external=External(name, locations[:1], options)
    )
    assert 0 < read_external(spark, first_location_def).count() < 40
    with pytest.raises(InvalidRequest):
        write_external(df.withColumn("i", F.col("i").cast(LongType())), definition)
