"""Test text serialization and parsing. All inputs are synthetic, and many are deliberately malformed."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, StringType

from tablehaul.functions import charsets, nested
from tablehaul.functions.intervals import interval_from_text, interval_to_text
from tablehaul.functions.ranges import range_from_text, range_to_text
from tablehaul.functions.text import from_text, to_text
from tablehaul.functions.types import max_length, spark_type
from tablehaul.sources.frames import create_local_df
from tests import plain_parsers as plain
from tests.support import assert_same_rows

TEXT = st.text(st.sampled_from(' ,"\\{}()\t\r\nNULLé😀')) | st.sampled_from(
    ["NULL", "null", "\\N"]
)


def nullable(values):
    return st.none() | values


COLUMN_STRATEGIES = {
    "a bigint": st.integers(-(2**63), 2**63 - 1),
    "b boolean": st.booleans(),
    "c float": st.floats(width=32),
    "d double": st.floats(),
    "e decimal(38,10)": st.integers(1 - 10**38, 10**38 - 1).map(
        lambda unscaled: Decimal(f"{unscaled}e-10")
    ),
    "f date": st.dates(),
    "g timestamp_ntz": st.datetimes() | st.just(dt.datetime(2024, 3, 10, 2, 30)),
    "h timestamp": st.datetimes(
        dt.datetime(1971, 1, 1), dt.datetime(2200, 1, 1), timezones=st.just(dt.UTC)
    ),
    "i binary": st.binary(),
    "j array<array<string>>": st.lists(
        nullable(st.lists(nullable(TEXT), max_size=3)), max_size=3
    ),
    "k array<struct<n:int,s:string>>": st.lists(
        nullable(st.tuples(nullable(st.integers(-9, 9)), nullable(TEXT))), max_size=3
    ),
    "l struct<tags:array<binary>>": st.tuples(
        nullable(st.lists(nullable(st.binary()), max_size=3))
    ),
    "m map<string,date>": st.dictionaries(TEXT, nullable(st.dates()), max_size=1),
}


@settings(
    max_examples=4,
    derandomize=True,
    deadline=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(*map(nullable, COLUMN_STRATEGIES.values())), min_size=25, max_size=25
    )
)
def test_all_types_round_trip_through_text(spark, values):
    df = create_local_df(spark, values, ", ".join(COLUMN_STRATEGIES))
    text_df = df.select(
        *(to_text(F.col(f.name), f.dataType).alias(f.name) for f in df.schema)
    )
    assert_same_rows(
        text_df.select(*(from_text(F.col(f.name), f.dataType) for f in df.schema)), df
    )


def assert_function_results(spark, function, expected, data_type="string"):
    df = create_local_df(spark, zip(expected), f"value {data_type}")
    assert_same_rows(df.select("value", function(F.col("value"))), expected.items())


@pytest.mark.parametrize(
    ("data_type", "texts"),
    [
        ("int", ["", " 1", "1\n", "+1", "1.0", "٣", "2147483648"]),
        ("double", ["1E3", "1.", ".5", "1e999", "inf", "nan", "1d"]),
        ("decimal(3,1)", ["99.95", "1e1", "NaN"]),
        ("boolean", ["true", "T", "1"]),
        (
            "date",
            [
                "2023-02-29",
                "0000-01-01",
                "2024-1-01",
                "infinity",
                "2024-01-01 00:00:00",
            ],
        ),
        (
            "timestamp_ntz",
            ["2024-01-01 24:00:00", "2024-01-01T00:00:00", "2024-01-01 00:00:00+16"],
        ),
        ("binary", ["\\x0", "\\X00", "00"]),
        ("array<int>", ["{1,x}", "{1,}", "{1} "]),
        ("struct<a:int,b:int>", ["(1)", "(1,x)", '(1,"")']),
        ("map<int,int>", ['{"(1,1)","(1,2)"}', '{"(,1)"}']),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_parsing_returns_null_for_invalid_literals(
    spark, configure, ansi, data_type, texts
):
    configure("spark.sql.ansi.enabled", ansi)
    assert_function_results(
        spark,
        lambda text: from_text(text, DataType.fromDDL(data_type)),
        dict.fromkeys(texts),
    )


def test_small_decimals_avoid_scientific_notation_with_ansi_disabled(spark, configure):
    configure("spark.sql.ansi.enabled", "false")
    expected = {Decimal("0"): "0.0000000000", Decimal("-1e-10"): "-0.0000000001"}
    assert_function_results(
        spark,
        lambda value: to_text(value, DecimalType(38, 10)),
        expected,
        "decimal(38,10)",
    )


def generate_random_literals(tokens, prefix="", suffix="", count=3000):
    rng = random.Random(7)
    return {
        prefix + "".join(rng.choices(tokens, k=rng.randint(0, 7))) + suffix
        for _ in range(count)
    }


def test_array_parsing_matches_reference_parser(spark):
    texts = generate_random_literals(
        [
            "{",
            "}",
            ",",
            ",",
            "a",
            '"b"',
            '"\\""',
            '"}"',
            "{a}",
            "\\",
            '"',
            "nuLL",
            "\n",
        ],
        "{",
        "}",
    )
    texts |= {
        "{" * 5000 + "}" * 5000,
        "{" + ",".join(["{1,2}"] * 5000) + "}",
        '{"' + '\\"' * 30_000 + '"}',
    }
    assert_function_results(
        spark, nested.array_elements, {text: plain.array(text) for text in texts}
    )


def test_composite_parsing_matches_reference_parser(spark):
    parsed = {
        text: plain.parse_composite(text)
        for text in generate_random_literals(
            [",", "a", '""', '"', "\\", ")", '"x,\n"'], "(", ")"
        )
    }
    expected = {
        text: fields if fields and len(fields) == 2 else None
        for text, fields in parsed.items()
    }
    assert_function_results(
        spark, lambda text: nested.parse_composite_fields(text, 2), expected
    )


def test_interval_round_trip_matches_reference_parser(spark):
    texts = generate_random_literals(
        ["1 year", "-2 mons", "+3 day", " ", " ", "-999999:59:59.5", "0:00:00", "s"]
    )
    expected = {text: plain.interval(text) for text in texts}
    assert_function_results(
        spark,
        lambda text: interval_from_text(interval_to_text(interval_from_text(text))),
        expected,
    )


def test_ranges_round_trip_to_canonical_form(spark):
    def make_normalizer(bound_type):
        return lambda text: range_to_text(range_from_text(text, bound_type), bound_type)

    numeric_cases = {
        "[1,2)": "[1.0,2.0)",
        "[,]": "(,)",
        "[1,1.0)": "empty",
        "[2,1]": None,
        "[1.25,2]": None,
        "Empty": None,
    }
    assert_function_results(spark, make_normalizer(DecimalType(3, 1)), numeric_cases)
    assert_function_results(
        spark,
        make_normalizer(StringType()),
        {'["a b","c]")': '["a b","c]")', '("",a]': '("",a]'},
    )
    assert_function_results(
        spark,
        make_normalizer(DateType()),
        {"[2024-01-01,)": "[2024-01-01,)", "[2024-13-01,)": None},
    )


@pytest.mark.parametrize(("charset", "codec"), charsets.SINGLE_BYTE_CHARSETS.items())
def test_single_byte_charsets_match_standard_codec_and_round_trip(
    spark, charset, codec
):
    decoded = {
        bytes([byte]): bytes([byte]).decode(codec, "ignore") or None
        for byte in range(256)
    }
    assert_function_results(
        spark, lambda data: charsets.decode(data, charset), decoded, "binary"
    )
    assert_function_results(
        spark,
        lambda text: charsets.encode(text, charset),
        {text: data for data, text in decoded.items() if text},
    )


def test_utf8_decoding_is_strict(spark):
    invalid = dict.fromkeys(
        [b"\xc0\x80", b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"a\xe2\x82"]
    )
    assert_function_results(
        spark,
        lambda data: charsets.decode(data, "UTF8"),
        {**invalid, "\ufffd😀".encode(): "\ufffd😀"},
        "binary",
    )


def test_database_types_map_to_spark_types_or_fall_back_to_text(spark):
    expected = {
        "integer[]": ("array<int>", None),
        "numeric(9,2)": ("decimal(9,2)", None),
        "numeric(38)": ("decimal(38,0)", None),
        "character varying(50)": ("string", 50),
        "timestamp(3) without time zone": ("timestamp_ntz", None),
        **dict.fromkeys(
            ["numeric", "numeric(50,8)", "numeric(2,5)", "uuid[]", "Integer"],
            (None, None),
        ),
    }
    assert_function_results(
        spark,
        lambda type_name: F.struct(spark_type(type_name), max_length(type_name)),
        expected,
    )
