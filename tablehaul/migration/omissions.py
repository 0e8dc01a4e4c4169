"""Detect declarations that were omitted when a destination table was created."""

from __future__ import annotations

from tablehaul.definitions import Distribution, TableDef


def find_omitted_declarations(expected: TableDef, actual: TableDef) -> list[str]:
    actual_declarations = set(_describe_declarations(actual))
    return [
        declaration
        for declaration in _describe_declarations(expected)
        if declaration not in actual_declarations
    ]


def _describe_declarations(definition: TableDef) -> list[str]:
    """Describe everything a definition declares beyond its columns and storage. Key constraint names are ignored."""
    declarations = [f"not null on {name}" for name in definition.required]
    for c in definition.columns:
        properties = {
            "default": c.default,
            "generated value": c.generated,
            "length": c.max_length,
        }
        declarations += [
            f"{prop} {value} of {c.name}" for prop, value in properties.items() if value
        ]
        declarations += [
            f"{prop} of {c.name}"
            for prop, value in (("labels", c.labels), ("comment", c.comment))
            if value
        ]
    for key in definition.unique_keys:
        declarations.append(
            f"{'primary' if key.primary else 'unique'} key ({', '.join(key.columns)})"
        )
    declarations += [
        f"foreign key ({', '.join(key.columns)}) to {key.parent}"
        for key in definition.foreign_keys
    ]
    declarations += [f"check {check.name}" for check in definition.checks]
    declarations += [f"policy {policy.name}" for policy in definition.policies]
    declarations += [f"inheritance from {parent}" for parent in definition.inherits]
    table_properties = {
        "partitioning": definition.partitioning,
        "distribution": definition.distribution != Distribution(),
        "comment": definition.comment,
    }
    return declarations + [
        prop for prop, declared in table_properties.items() if declared
    ]
