"""File formats for transfers and external tables: CSV, escaped text and fixed width.

Spark's CSV source accepts input a database would reject, drops blank lines and cannot report a record's number or raw
text. Each format is therefore built from column expressions, which run in the JVM and work with any record source.
"""

from __future__ import annotations

import itertools
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tablehaul.errors import InvalidRequest
from tablehaul.functions.charsets import UTF8
from tablehaul.functions.columns import (
    any_of,
    evaluate_once,
    matches_fully,
    escape_regex,
    replace_all,
)
from tablehaul.functions.digests import delimited_line
from tablehaul.functions.text import SIMPLE_TYPE_CHARACTERS, SIMPLE_TYPES, texts_of

LINE_ENDS = {"LF": "\n", "CR": "\r", "CRLF": "\r\n"}

# Maps the text format's escape sequence letters to the control characters they represent.
CONTROL_ESCAPES = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v"}

# Readers strip a BOM from the start of a file, so writers quote or escape it at the start of a record.
_BYTE_ORDER_MARK = "\ufeff"


def split_text(text: Column, delimiter: str) -> Column:
    """Split text on a delimiter of any length, dropping the last element if it is empty."""
    return evaluate_once(
        F.split(text, escape_regex(delimiter)),
        lambda parts: F.when(
            F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)
        ).otherwise(parts),
    )


@dataclass(frozen=True, kw_only=True)
class RecordFormat(ABC):
    line_end: str = "\n"
    charset: str = UTF8

    def records(self, text: Column) -> Column:
        """Split a file's text into records, without their line endings."""
        return split_text(text, self.line_end)

    @abstractmethod
    def defect(self, record: Column) -> Column:
        """Return an error code if the record cannot be split into fields, otherwise null."""

    @abstractmethod
    def fields(self, record: Column) -> Column:
        """Split a record into raw fields."""

    @abstractmethod
    def value(self, field: Column) -> Column:
        """Decode a raw field to its string value or null."""

    @abstractmethod
    def record(self, schema: StructType) -> Column:
        """Serialize a row with the given schema to a record, without its line ending."""

    def misfits(self, schema: StructType) -> dict[str, Column]:
        """Map each column that needs checking to a condition matching values the format cannot represent."""
        return {}


def _never_needs_escaping(
    data_type: DataType, special_chars: str, null_marker: str
) -> bool:
    """Return whether values of this type never need quoting or escaping, so the per-value check can be skipped."""
    is_null_unambiguous = not null_marker or not SIMPLE_TYPE_CHARACTERS.issuperset(
        null_marker
    )
    return (
        isinstance(data_type, SIMPLE_TYPES)
        and SIMPLE_TYPE_CHARACTERS.isdisjoint(special_chars)
        and is_null_unambiguous
    )


@dataclass(frozen=True, kw_only=True)
class CsvFormat(RecordFormat):
    """CSV in which a quote at any position opens or closes quoting. Only unquoted fields can match ``null``.

    Inside quotes, a literal quote is doubled, or preceded by ``escape`` if one is set.
    """

    delimiter: str = ","
    quote: str = '"'
    escape: str | None = None
    null: str = ""

    def __post_init__(self) -> None:
        if (
            len(self.delimiter) != 1
            or len(self.quote) != 1
            or self.delimiter == self.quote
        ):
            raise InvalidRequest(
                "the delimiter and the quote must be two different characters"
            )

    @property
    def doubles_quotes(self) -> bool:
        return self.escape in (None, self.quote)

    def _run(self, terminator: str = "", unclosed: bool = False) -> str:
        """Build a regex matching everything before the next unquoted ``terminator``."""
        quote = escape_regex(self.quote)
        escape = escape_regex(self.escape or "")
        quoted_content = (
            f"[^{quote}]*+"
            if self.doubles_quotes
            else f"(?:[^{quote}{escape}]++|{escape}[{quote}{escape}]?+)*+"
        )
        alternatives = [
            f"[^{quote}{escape_regex(terminator[:1])}]++",
            f"{quote}{quoted_content}{quote}{'?+' if unclosed else ''}",
        ]
        if len(terminator) > 1:
            alternatives.append(
                f"{escape_regex(terminator[0])}(?!{escape_regex(terminator[1:])})"
            )
        return f"(?:{'|'.join(alternatives)})*+"

    def records(self, text: Column) -> Column:
        pattern = rf"\G(?!\z)({self._run(self.line_end, unclosed=True)})(?:{escape_regex(self.line_end)}|\z)"
        return F.regexp_extract_all(text, F.lit(pattern), 1)

    def defect(self, record: Column) -> Column:
        return F.when(
            record.contains(self.quote) & ~matches_fully(record, self._run()),
            "open_quote",
        )

    def fields(self, record: Column) -> Column:
        delimiter = escape_regex(self.delimiter)
        pattern = rf"\G({self._run(self.delimiter)}){delimiter}"
        quote_aware_split = F.regexp_extract_all(
            F.concat(record, F.lit(self.delimiter)), F.lit(pattern), 1
        )
        return F.when(record.contains(self.quote), quote_aware_split).otherwise(
            F.split(record, delimiter)
        )

    def value(self, field: Column) -> Column:
        return F.when(field.contains(self.quote), self._unquoted(field)).when(
            field != self.null, field
        )

    def _unquoted(self, field: Column) -> Column:
        quote = escape_regex(self.quote)
        if self.doubles_quotes:
            unquote_part = F.regexp_replace(
                field, f"{quote}((?:[^{quote}]++|{quote}{quote})*+){quote}", "$1"
            )
            return replace_all(unquote_part, {self.quote * 2: self.quote})
        escape_pattern = (
            f"{escape_regex(self.escape)}([{quote}{escape_regex(self.escape)}])"
        )
        parts = F.regexp_extract_all(
            field,
            F.lit(f"{quote}(?:{escape_pattern}|[^{quote}])*+{quote}|[^{quote}]++"),
            0,
        )

        def unquote_part(part: Column) -> Column:
            content = F.regexp_replace(part, f"{escape_pattern}|{quote}", "$1")
            return F.when(part.startswith(self.quote), content).otherwise(part)

        return F.array_join(F.transform(parts, unquote_part), "")

    def record(self, schema: StructType) -> Column:
        special_chars = self.delimiter + self.quote + self.line_end + "\r\n"
        escape = self.escape or self.quote
        escapes = {escape: escape * 2, self.quote: escape + self.quote}

        def serialize_field(position: int, text: Column) -> Column:
            if _never_needs_escaping(
                schema[position].dataType, special_chars, self.null
            ):
                return text
            needs_quotes = (text == self.null) | text.rlike(
                f"[{escape_regex(special_chars)}]"
            )
            if position == 0:
                needs_quotes |= text.startswith(_BYTE_ORDER_MARK)
            quoted = F.concat(
                F.lit(self.quote), replace_all(text, escapes), F.lit(self.quote)
            )
            return F.when(needs_quotes, quoted).otherwise(text)

        return delimited_line(
            itertools.starmap(serialize_field, enumerate(texts_of(schema))),
            self.delimiter,
            self.null,
        )


@dataclass(frozen=True, kw_only=True)
class TextFormat(RecordFormat):
    """Unquoted delimited text with one record per line. Special characters are escaped unless ``escape`` is None."""

    delimiter: str = "\t"
    escape: str | None = "\\"
    null: str = "\\N"

    def __post_init__(self) -> None:
        if (
            len(self.delimiter) != 1
            or self.delimiter.isalnum()
            or self.delimiter == self.escape
        ):
            raise InvalidRequest(
                "the delimiter must be one character other than a letter, a digit or the escape"
            )

    def defect(self, record: Column) -> Column:
        if self.escape is None:
            return F.lit(None).cast("string")
        has_dangling_escape = replace_all(record, {self.escape * 2: ""}).endswith(
            self.escape
        )
        return F.when(record.endswith(self.escape) & has_dangling_escape, "open_escape")

    def fields(self, record: Column) -> Column:
        delimiter = escape_regex(self.delimiter)
        if self.escape is None:
            return F.split(record, delimiter)
        escape = escape_regex(self.escape)
        pattern = rf"(?s)\G((?:[^{delimiter}{escape}]++|{escape}.)*+){delimiter}"
        escape_aware_split = F.regexp_extract_all(
            F.concat(record, F.lit(self.delimiter)), F.lit(pattern), 1
        )
        return F.when(
            record.contains(self.escape + self.delimiter), escape_aware_split
        ).otherwise(F.split(record, delimiter))

    def value(self, field: Column) -> Column:
        if self.escape is None:
            return F.when(field != self.null, field)
        control_chars = {
            self.escape + letter: character
            for letter, character in CONTROL_ESCAPES.items()
        }
        # After splitting on doubled escapes, every remaining escape applies to the character that follows it.
        parts = F.split(field, escape_regex(self.escape * 2))
        unescaped = F.transform(
            parts, lambda part: replace_all(part, {**control_chars, self.escape: ""})
        )
        text = F.when(
            field.contains(self.escape), F.array_join(unescaped, self.escape)
        ).otherwise(field)
        return F.when(field != self.null, text)

    def record(self, schema: StructType) -> Column:
        if self.escape is None:
            return delimited_line(texts_of(schema), self.delimiter, self.null)
        escape_codes = {
            self.escape: self.escape,
            self.delimiter: self.delimiter,
            "\t": "t",
            "\n": "n",
            "\r": "r",
        }

        def serialize_field(position: int, text: Column) -> Column:
            if _never_needs_escaping(
                schema[position].dataType, "".join(escape_codes), self.null
            ):
                return text
            escaped = replace_all(
                text,
                {
                    character: self.escape + code
                    for character, code in escape_codes.items()
                },
            )
            if position == 0:
                return F.concat(
                    F.when(text.startswith(_BYTE_ORDER_MARK), self.escape).otherwise(
                        ""
                    ),
                    escaped,
                )
            return escaped

        return delimited_line(
            itertools.starmap(serialize_field, enumerate(texts_of(schema))),
            self.delimiter,
            self.null,
        )

    def misfits(self, schema: StructType) -> dict[str, Column]:
        """Return per-column conditions for values that contain an unescapable separator or would read back as null.

        Escaping covers the delimiter, CR and LF, and distinguishes text from a null marker that contains the escape.
        """
        unescapable = [] if self.escape else [self.delimiter]
        if not self.escape or self.line_end not in LINE_ENDS.values():
            unescapable.append(self.line_end)
        ambiguous_nulls = (
            [] if self.escape and self.escape in self.null else [self.null]
        )
        if not unescapable and not ambiguous_nulls:
            return {}
        text_cols = zip(schema.names, texts_of(schema), strict=True)
        return {
            name: text.isin(ambiguous_nulls) | any_of(map(text.contains, unescapable))
            for name, text in text_cols
        }


@dataclass(frozen=True, kw_only=True)
class FixedWidthFormat(RecordFormat):
    """Fixed-width fields, measured in code points and right-padded with spaces. A blank field is null."""

    widths: tuple[int, ...]

    def defect(self, record: Column) -> Column:
        return F.when(F.length(record) != sum(self.widths), "wrong_length")

    def fields(self, record: Column) -> Column:
        starts = itertools.accumulate(self.widths[:-1], initial=1)
        return F.array(
            *(
                F.substring(record, start, width)
                for start, width in zip(starts, self.widths, strict=True)
            )
        )

    def value(self, field: Column) -> Column:
        return F.nullif(F.rtrim(field), F.lit(""))

    def record(self, schema: StructType) -> Column:
        pairs = zip(texts_of(schema), self.widths, strict=True)
        return F.concat(
            *(F.rpad(F.coalesce(text, F.lit("")), width, " ") for text, width in pairs)
        )

    def misfits(self, schema: StructType) -> dict[str, Column]:
        def build_reject_condition(
            field: StructField, text: Column, width: int
        ) -> tuple[str, Column]:
            line_breaks = (
                []
                if _never_needs_escaping(field.dataType, self.line_end, "")
                else sorted({"\r", "\n", self.line_end})
            )
            return field.name, any_of(
                [F.length(text) > width, *map(text.contains, line_breaks)]
            )

        return dict(map(build_reject_condition, schema, texts_of(schema), self.widths))


FORMATS = {"csv": CsvFormat, "text": TextFormat, "fixed": FixedWidthFormat}
