"""Serialize dataclasses to JSON and deserialize them using their type hints."""

from __future__ import annotations

import dataclasses
import json
import types
import typing
from functools import cache


def to_json(value: object) -> str:
    return json.dumps(dataclasses.asdict(value), ensure_ascii=False)


def from_json[V](kind: type[V], text: str) -> V:
    return _deserialize(kind, json.loads(text))


@cache
def _get_type_hints(kind: type) -> dict[str, object]:
    return typing.get_type_hints(kind)


def _deserialize(kind, data):
    origin = typing.get_origin(kind)
    type_args = typing.get_args(kind)
    if data is None:
        return None
    if origin is types.UnionType:
        return _deserialize(
            next(
                member_type
                for member_type in type_args
                if _matches_type(member_type, data)
            ),
            data,
        )
    if origin is tuple:
        return tuple(_deserialize(type_args[0], item) for item in data)
    if origin is dict:
        return {key: _deserialize(type_args[1], item) for key, item in data.items()}
    if dataclasses.is_dataclass(kind):
        return kind(
            **{
                name: _deserialize(_get_type_hints(kind)[name], item)
                for name, item in data.items()
            }
        )
    return kind(*data) if issubclass(kind, tuple) else data


def _matches_type(kind, data) -> bool:
    return (
        not dataclasses.is_dataclass(kind)
        or data.keys() <= _get_type_hints(kind).keys()
    )
