"""Test value conversions against pure Python reference implementations."""

import re
import struct

from tablehaul.jobs import values
from tests import plain_parsers as plain
from tests.jobs.results import run_job
from tests.support import assert_same_rows, query


def texts(sf_dir, *type_names):
    return query(
        sf_dir,
        f"SELECT value_id, {', '.join(f'{name}_text' for name in type_names)} FROM text_values",
    )


def apply_converters(converters, fields):
    return [
        None if field is None else convert(field)
        for convert, field in zip(converters, fields, strict=True)
    ]


def parse_with_status(text, parser, num_fields):
    value = None if text is None else parser(text)
    return (
        ("ok", *value)
        if value
        else ("absent" if text is None else "invalid", *[None] * num_fields)
    )


def test_values_from_text(spark, sf_dir):
    parsers = {
        "int": plain.integer,
        "numeric": plain.decimal,
        "float": plain.double,
        "bool": {"t": True, "f": False}.get,
        "date": plain.date,
        "timestamp": plain.timestamp,
        "bytes": lambda text: (
            text[2:].lower() if re.fullmatch(r"\\x([0-9a-fA-F]{2})*", text) else None
        ),
        "enum": {"low": 1, "medium": 2, "high": 3, "urgent": 4}.get,
    }
    expected = []
    for value_id, *row in texts(sf_dir, *parsers):
        parsed = apply_converters(parsers.values(), row)
        expected.append((value_id, *parsed, parsed.count(None) - row.count(None)))
    assert_same_rows(run_job(values.values_from_text, spark, sf_dir), expected)


def test_values_to_text(spark, sf_dir):
    def format_interval(interval):
        months, days, micros = (value or 0 for value in interval.values())
        seconds, fraction = divmod(abs(micros), 10**6)
        time_text = f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}.{fraction:06}"
        return f"{months} mons {days} days {'-' * (micros < 0)}{time_text}"

    def parse_float32(text):
        return struct.unpack("f", struct.pack("f", float(text)))[0]

    converters = [
        int,
        "ft".__getitem__,
        "{:.10f}".format,
        str,
        lambda timestamp: timestamp.isoformat(" ", "microseconds"),
        lambda data: "\\x" + data.hex(),
        format_interval,
        float,
        float,
    ]
    columns = (
        "account_id, active, balance, opened_on, changed_at, badge, term, score, ratio"
    )
    expected = [
        apply_converters(converters, row)
        for row in query(sf_dir, f"SELECT {columns} FROM src_accounts")
    ]
    rows = run_job(values.values_to_text, spark, sf_dir).collect()
    actual = [
        (*row[:-2], *apply_converters([parse_float32, float], row[-2:])) for row in rows
    ]
    assert_same_rows(actual, expected)


def test_decode_intervals(spark, sf_dir):
    expected = [
        (value_id, *parse_with_status(text, plain.interval, 3))
        for value_id, text in texts(sf_dir, "interval")
    ]
    assert_same_rows(run_job(values.decode_intervals, spark, sf_dir), expected)


def test_decode_composites(spark, sf_dir):
    def parse_address(text):
        match plain.parse_composite(text):
            case [street, city, None]:
                return street, city, None
            case [street, city, digits] if plain.integer(digits, bits=32) is not None:
                return street, city, int(digits)

    expected = [
        (value_id, *parse_with_status(text, parse_address, 3))
        for value_id, text in texts(sf_dir, "composite")
    ]
    assert_same_rows(run_job(values.decode_composites, spark, sf_dir), expected)


def test_decode_arrays(spark, sf_dir):
    expected = []
    for value_id, text in texts(sf_dir, "array"):
        elements = plain.array(text or "")
        if elements:
            expected += [
                (value_id, position, element, "ok")
                for position, element in enumerate(elements, 1)
            ]
        else:
            expected.append(
                (
                    value_id,
                    0,
                    None,
                    {None: "absent", "{}": "empty"}.get(text, "invalid"),
                )
            )
    assert_same_rows(run_job(values.decode_arrays, spark, sf_dir), expected)
