"""Parse and format array literals ``{a,"b c",NULL}`` and composite literals ``("a b",,12)``, one level at a time.

These functions convert between a literal and its items as strings. `tablehaul.functions.text` handles type conversion.
All patterns use possessive quantifiers to avoid backtracking and stack overflows on long values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablehaul.functions.columns import evaluate_once, matches_fully

_QUOTED_ELEMENT = r'"(?:[^"\\]++|\\.)*+"'
_BARE_ELEMENT = r'[^{},"\\]++'
_FLAT_ELEMENT = f"(?:{_QUOTED_ELEMENT}|{_BARE_ELEMENT})"
_NULL_ELEMENT = "(?i:NULL)"

_COMPOSITE_FIELD = r'(?:"(?:[^"\\]++|""|\\.)*+"|[^(),"\\]*+)'


def format_array(elements: Column, sub_arrays: bool = False) -> Column:
    """Format strings as an array literal. With ``sub_arrays``, the elements are array literals and are never quoted."""

    def format_element(text: Column) -> Column:
        if not sub_arrays:
            needs_quotes = text.rlike(rf'\A{_NULL_ELEMENT}?\z|[{{}},"\\ \t\r\n]')
            text = F.when(
                needs_quotes,
                _enclose('"', F.regexp_replace(text, r'["\\]', r"\\$0"), '"'),
            ).otherwise(text)
        return F.coalesce(text, F.lit("NULL"))

    return _enclose("{", F.array_join(F.transform(elements, format_element), ","), "}")


def format_composite(fields: Sequence[Column]) -> Column:
    return _enclose("(", F.concat_ws(",", *map(field_text, fields)), ")")


def field_text(text: Column, also_quote: str = "") -> Column:
    """Format a composite field or range bound, quoting it where needed. Null becomes an empty string."""
    needs_quotes = text.rlike(rf'\A\z|[(),"\\ \t\r\n{also_quote}]')
    quoted = _enclose('"', F.regexp_replace(text, r'["\\]', "$0$0"), '"')
    return F.when(needs_quotes, quoted).otherwise(F.coalesce(text, F.lit("")))


def field_value(written: Column) -> Column:
    """Unquote and unescape a composite field or range bound. The inverse of `field_text`."""
    unquoted = F.regexp_replace(_strip_brackets(written), r'(?s)["\\](.)', "$1")
    return F.when(written.startswith('"'), unquoted).when(written != "", written)


def parse_composite_fields(text: Column, field_count: int) -> Column:
    """Parse a composite literal into ``field_count`` strings, or return null if it is invalid."""
    is_valid = matches_fully(text, rf"\({','.join([_COMPOSITE_FIELD] * field_count)}\)")
    raw_fields = F.regexp_extract_all(
        text, F.lit(rf"(?s)\G[(,]({_COMPOSITE_FIELD})"), 1
    )
    return F.when(is_valid, F.transform(raw_fields, field_value))


def array_elements(text: Column) -> Column:
    """Parse an array literal into element strings, or return null if it is invalid. Sub-arrays are left unparsed."""
    is_flat = matches_fully(text, rf"\{{(?:{_FLAT_ELEMENT}(?:,{_FLAT_ELEMENT})*+)?\}}")
    raw_elements = F.when(
        is_flat, F.regexp_extract_all(text, F.lit(f"(?s){_FLAT_ELEMENT}"), 0)
    ).when(
        text.startswith("{") & text.endswith("}"),
        _parse_nested_elements(_strip_brackets(text)),
    )
    return F.transform(raw_elements, _parse_element)


def _parse_element(written: Column) -> Column:
    unquoted = F.regexp_replace(_strip_brackets(written), r"(?s)\\(.)", "$1")
    return F.when(written.startswith('"'), unquoted).when(
        ~matches_fully(written, _NULL_ELEMENT), written
    )


def _parse_nested_elements(inner_text: Column) -> Column:
    """Split the text inside an array's braces into elements. Null unless top-level elements and commas alternate."""

    def is_unexpected_item(item: Column, index: Column) -> Column:
        return F.when(index % 2 == 1, item != ",").otherwise(
            ~matches_fully(item, rf"{_FLAT_ELEMENT}|\{{.*+")
        )

    def extract_elements(items: Column) -> Column:
        is_valid = (F.array_size(items) % 2 == 1) & (
            F.array_size(F.filter(items, is_unexpected_item)) == 0
        )
        return F.when(is_valid, F.filter(items, lambda _, index: index % 2 == 0))

    tokens = F.regexp_extract_all(
        inner_text, F.lit(f"(?s){_QUOTED_ELEMENT}?|{_BARE_ELEMENT}|."), 0
    )
    return evaluate_once(
        evaluate_once(tokens, _group_top_level_items), extract_elements
    )


def _group_top_level_items(tokens: Column) -> Column:
    """Concatenate the tokens of each sub-array into one item, or return null if the braces are unbalanced.

    A regex cannot track nesting depth. However, the depth is zero exactly between closing brace n and opening brace
    n + 1, whenever they occur in that order, so the brace positions are enough to find the item boundaries.
    """

    def find_positions(brace: str) -> Column:
        return F.array_compact(
            F.transform(tokens, lambda token, pos: F.when(token == brace, pos))
        )

    def get_top_level_positions(close_pos: Column, open_pos: Column) -> Column:
        return F.when(
            close_pos < open_pos, F.sequence(close_pos + 1, open_pos)
        ).otherwise(F.array())

    def group_tokens(boundaries: Column) -> Column:
        def build_item(end: Column, index: Column) -> Column:
            return F.array_join(
                F.transform(
                    F.sequence(boundaries[index], end - 1), lambda pos: tokens[pos]
                ),
                "",
            )

        return F.transform(
            F.slice(boundaries, 2, F.array_size(boundaries) - 1), build_item
        )

    open_positions = find_positions("{")
    close_positions = find_positions("}")
    is_balanced = F.forall(
        F.zip_with(
            open_positions,
            close_positions,
            lambda open_pos, close_pos: open_pos < close_pos,
        ),
        lambda is_paired: is_paired,
    )
    boundaries = F.flatten(
        F.zip_with(
            F.array_prepend(close_positions, -1),
            F.array_append(open_positions, F.array_size(tokens)),
            get_top_level_positions,
        )
    )
    return F.when(is_balanced, evaluate_once(boundaries, group_tokens))


def _enclose(opening: str, text: Column, closing: str) -> Column:
    return F.concat(F.lit(opening), text, F.lit(closing))


def _strip_brackets(text: Column) -> Column:
    return F.substring(text, 2, F.length(text) - 2)
