"""Simple, unoptimized character-by-character reference parsers used to verify the column expressions."""

import datetime as dt
import math
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext


def split_records(text, delimiter):
    records = text.split(delimiter)
    return records if records[-1] else records[:-1]


def parse_csv_records(text, delimiter=",", quote='"', line_terminator="\n"):
    """Yield each record's raw text and fields. The fields are None if the record has an unterminated quote."""
    pos = 0
    while pos < len(text):
        start = pos
        fields = []
        field = None
        in_quotes = False
        while pos < len(text) and (
            in_quotes or not text.startswith(line_terminator, pos)
        ):
            if in_quotes and text.startswith(quote * 2, pos):
                field, pos = field + quote, pos + 1
            elif text[pos] == quote:
                field, in_quotes = field or "", not in_quotes
            elif text[pos] == delimiter and not in_quotes:
                fields, field = [*fields, field], None
            else:
                field = (field or "") + text[pos]
            pos += 1
        yield text[start:pos], None if in_quotes else [*fields, field]
        pos += len(line_terminator)


def text_records(text):
    control_chars = dict(zip("bfnrtv", "\b\f\n\r\t\v"))
    for line in split_records(text, "\n"):
        fields, raw, value, escaped = [], "", "", False
        for character in line + "\t":
            if character == "\t" and not escaped:
                fields = [*fields, None if raw == "\\N" else value]
                raw = ""
                value = ""
                continue
            raw += character
            if escaped:
                value = value + control_chars.get(character, character)
                escaped = False
            elif character == "\\":
                escaped = True
            else:
                value += character
        yield line, None if raw else fields


def parse_fixed_width_records(text, widths):
    for line in split_records(text, "\n"):
        fields = [
            line[sum(widths[:n]) :][:width].rstrip(" ") or None
            for n, width in enumerate(widths)
        ]
        yield line, fields if len(line) == sum(widths) else None


def _matches(pattern, text):
    return re.fullmatch(pattern, text, re.ASCII)


def integer(text, bits=64):
    return (
        int(text)
        if _matches(r"-?\d+", text)
        and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
        else None
    )


def decimal(text, precision=38, scale=10):
    if not _matches(r"-?\d+(\.\d+)?", text):
        return None
    with localcontext(prec=len(text) + scale + 2):
        value = Decimal(text).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
        return value if abs(value) < 10 ** (precision - scale) else None


def double(text):
    if text in ("NaN", "Infinity", "-Infinity"):
        return float(text)
    return (
        float(text)
        if _matches(r"-?\d+(\.\d+)?(e[+-]?\d+)?", text) and math.isfinite(float(text))
        else None
    )


def date(text):
    try:
        return (
            dt.date.fromisoformat(text) if _matches(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None


def timestamp(text):
    match = _matches(
        r"(\d{4}-\d\d-\d\d (\d\d):\d\d:\d\d(?:\.\d{1,6})?)(?:([+-])(\d\d)(?::(\d\d))?)?",
        text,
    )
    if not match:
        return None
    local_time, hour, sign, offset_hours, offset_minutes = match.groups("0")
    if int(hour) > 23 or int(offset_hours) > 15 or int(offset_minutes) > 59:
        return None
    try:
        offset = dt.timedelta(hours=int(offset_hours), minutes=int(offset_minutes))
        return dt.datetime.fromisoformat(local_time) + (
            offset if sign == "-" else -offset
        )
    except ValueError:
        return None


def parse_transfer_record(fields):
    """Return a record's five typed fields, or an error code if it is malformed."""
    if fields is None:
        return "open_quote"
    if len(fields) != 5:
        return "missing_fields" if len(fields) < 5 else "extra_fields"
    trans_id, trans_date, amount, region, memo = fields
    if trans_id is not None and not _matches(r"-?\d{1,18}", trans_id):
        return "bad_id"
    if trans_date is not None and not date(trans_date):
        return "bad_date"
    if amount is not None and not _matches(r"-?\d{1,7}(\.\d\d?)?", amount):
        return "bad_amount"
    return (
        trans_id and int(trans_id),
        trans_date and date(trans_date),
        amount and Decimal(amount),
        region,
        memo,
    )


def interval(text):
    tokens = text.split(" ")
    totals = {"year": 0, "mon": 0, "day": 0}
    for unit in totals:
        if (
            len(tokens) > 1
            and tokens[1] in (unit, unit + "s")
            and _matches(r"[+-]?\d{1,6}", tokens[0])
        ):
            totals[unit], tokens = int(tokens[0]), tokens[2:]
    micros = 0
    if tokens:
        time_match = _matches(
            r"([+-]?)(\d{1,6}):([0-5]\d):([0-5]\d(?:\.\d{1,6})?)", " ".join(tokens)
        )
        if not time_match:
            return None
        seconds = (
            int(time_match[2]) * 3600 + int(time_match[3]) * 60 + Decimal(time_match[4])
        )
        micros = int(seconds * 10**6) * (-1 if time_match[1] == "-" else 1)
    return totals["year"] * 12 + totals["mon"], totals["day"], micros


def _parse_quoted(text, pos, doubling):
    """Return the value and end offset of the quoted string at ``pos``. Raises IndexError if it is unterminated."""
    value, pos = "", pos + 1
    while text[pos] != '"' or doubling and text[pos + 1] == '"':
        pos += text[pos] in '\\"'
        value, pos = value + text[pos], pos + 1
    return value, pos + 1


def _parse_items(text, brackets, parse_item):
    items, pos = [], 0
    try:
        while text[pos] == ("," if items else brackets[0]):
            item, pos = parse_item(text, pos + 1)
            items.append(item)
    except IndexError:
        return None
    return items if items and text[pos:] == brackets[1] else None


def _parse_unquoted(text, start, brackets):
    pos = start
    while text[pos] not in brackets + ',"\\':
        pos += 1
    return text[start:pos], pos


def _parse_array_element(text, start):
    if text[start] == '"':
        return _parse_quoted(text, start, doubling=False)
    if text[start] == "{":
        pos, depth = start + 1, 1
        while depth:
            depth += {"{": 1, "}": -1}.get(text[pos], 0)
            pos = (
                _parse_quoted(text, pos, doubling=False)[1]
                if text[pos] == '"'
                else pos + 1
            )
        return text[start:pos], pos
    value, pos = _parse_unquoted(text, start, "{}")
    if not value:
        raise IndexError(start)
    return None if value.isascii() and value.upper() == "NULL" else value, pos


def array(text):
    return [] if text == "{}" else _parse_items(text, "{}", _parse_array_element)


def _parse_composite_field(text, start):
    if text[start] == '"':
        return _parse_quoted(text, start, doubling=True)
    value, pos = _parse_unquoted(text, start, "()")
    return value or None, pos


def parse_composite(text):
    return _parse_items(text, "()", _parse_composite_field)
