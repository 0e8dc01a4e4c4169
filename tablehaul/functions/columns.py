"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    return [column(name) for name in names]


def sql_string_literal(value: object) -> str:
    """Format a value as an escaped SQL string literal."""
    return (
        "'"
        + str(value).replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def type_to_sql(data_type: DataType) -> str:
    """Format a data type as SQL, quoting nested field names where needed."""
    if isinstance(data_type, ArrayType):
        return f"array<{type_to_sql(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return (
            f"map<{type_to_sql(data_type.keyType)},{type_to_sql(data_type.valueType)}>"
        )
    if isinstance(data_type, StructType):
        fields = (
            f"{f.name if f.name.isascii() and f.name.isidentifier() else quoted(f.name)}:{type_to_sql(f.dataType)}"
            for f in data_type
        )
        return f"struct<{','.join(fields)}>"
    return data_type.simpleString()


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left | right, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left & right, conditions, F.lit(True))


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    entries = ", ".join(
        sql_string_literal(text) for entry in mapping.items() for text in entry
    )
    return F.try_element_at(F.expr(f"map({entries})"), key)


def apply_name_mapping(value: Column, mapping: Mapping[str, str]) -> Column:
    """Apply a name mapping once, leaving unmapped names unchanged."""
    return F.coalesce(map_lookup(value, mapping), value) if mapping else value


def matches_fully(text: Column, pattern: str) -> Column:
    """Test whether the entire string matches. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def groups(text: Column, pattern: str, num_groups: int) -> Column:
    """Return the capture groups of a full regex match, or null if there is no match. Groups must not capture ``|``."""
    joined_groups = F.regexp_replace(
        text, rf"\A(?:{pattern})\z", "|".join(f"${i}" for i in range(1, num_groups + 1))
    )
    return F.when(matches_fully(text, pattern), F.split(joined_groups, r"\|"))


def escape_regex(text: str) -> str:
    """Escape text so it matches literally, inside or outside a regex character class."""
    return "".join("\\" + c if c.isascii() and not c.isalnum() else c for c in text)


def replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal string replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def stack_rows(rows: Iterable[Sequence[Column | str]], *column_names: str) -> Column:
    """Build a ``stack`` generator that expands each input row into ``rows`` with the given column names."""
    rows = list(rows)
    return F.stack(F.lit(len(rows)), *(value for row in rows for value in row)).alias(
        *column_names
    )


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``expr`` once per row, regardless of how often ``func`` references it."""
    return F.transform(F.array(expr), lambda x: func(x))[0]
