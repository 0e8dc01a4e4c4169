"""Strict decoding of source database character sets, without charset detection or replacement characters."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablehaul.errors import InvalidRequest

UTF8 = "UTF8"

# Maps the database name of each single-byte character set to its standard codec.
SINGLE_BYTE_CHARSETS = {
    "KOI8R": "koi8-r",
    "LATIN1": "iso-8859-1",
    "LATIN2": "iso-8859-2",
    "LATIN9": "iso-8859-15",
    "WIN1250": "cp1250",
    "WIN1251": "cp1251",
    "WIN1252": "cp1252",
}
CHARSETS = (UTF8, *SINGLE_BYTE_CHARSETS)

_BYTE_PRESERVING_CHARSET = "ISO-8859-1"


def decode(content: Column, charset: str) -> Column:
    """Decode bytes to a string, returning null if they are invalid in ``charset``.

    Spark supports few character sets, so single-byte ones are decoded as Latin-1 and then translated.
    """
    if charset == UTF8:
        return F.try_validate_utf8(content.cast("string"))
    text = latin1_text = F.decode(content, _BYTE_PRESERVING_CHARSET)
    if translations := _differences_from_latin1(charset):
        text = F.translate(
            latin1_text, "".join(translations), "".join(translations.values())
        )
    if invalid_bytes := "".join(
        byte for byte, char in _build_decoding_table(charset).items() if not char
    ):
        text = F.when(~latin1_text.rlike(f"[{invalid_bytes}]"), text)
    return text


def encode(text: Column, charset: str) -> Column:
    """Encode a string as bytes, reversing `decode`. The text must be encodable; see `find_unencodable_characters`."""
    if charset == UTF8:
        return text.cast("binary")
    translations = _differences_from_latin1(charset)
    latin1_text = (
        F.translate(text, "".join(translations.values()), "".join(translations))
        if translations
        else text
    )
    return F.encode(latin1_text, _BYTE_PRESERVING_CHARSET)


def decode_per_row(
    content: Column, charset: Column, allowed_charsets: Iterable[str] = CHARSETS
) -> Column:
    """Decode bytes using each row's ``charset``, returning null if it is not in ``allowed_charsets``."""
    return F.coalesce(
        *(F.when(charset == name, decode(content, name)) for name in allowed_charsets)
    )


def find_unencodable_characters(text: Column, charset: str) -> Column:
    """Return all occurrences of characters that the single-byte ``charset`` cannot encode."""
    encodable_ranges = _character_class(
        sorted(ord(char) for char in _build_decoding_table(charset).values() if char)
    )
    return F.regexp_extract_all(text, F.lit(f"[^{encodable_ranges}]"), 0)


@cache
def _build_decoding_table(charset: str) -> dict[str, str]:
    """Map each byte to its decoded character, or to an empty string if the byte is invalid."""
    if charset not in SINGLE_BYTE_CHARSETS:
        raise InvalidRequest(
            f"{charset!r} is not one of {', '.join(SINGLE_BYTE_CHARSETS)}"
        )
    return {
        chr(byte): bytes([byte]).decode(SINGLE_BYTE_CHARSETS[charset], "ignore")
        for byte in range(256)
    }


def _differences_from_latin1(charset: str) -> dict[str, str]:
    return {
        byte: char
        for byte, char in _build_decoding_table(charset).items()
        if char not in ("", byte)
    }


def _character_class(code_points: list[int]) -> str:
    code_point_set = set(code_points)
    starts = [point for point in code_points if point - 1 not in code_point_set]
    ends = [point for point in code_points if point + 1 not in code_point_set]
    return "".join(
        rf"\x{{{start:x}}}-\x{{{end:x}}}"
        for start, end in zip(starts, ends, strict=True)
    )
