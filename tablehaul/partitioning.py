"""Partition definitions and the SQL expressions that route rows to leaf partitions."""

from __future__ import annotations

import calendar
import datetime as dt
import itertools
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from tablehaul.errors import InvalidRequest, NotFound
from tablehaul.functions.columns import quoted, sql_string_literal

NULL_LEAF = "null"

# The manifest stores statistics for every leaf, so partition cardinality must be bounded.
MAX_LEAVES = 100_000

# Above this many sibling ranges, routing uses binary search instead of linear search.
_MAX_LINEAR_SEARCH_RANGES = 12


@dataclass(frozen=True)
class Partition:
    """A node of a partition tree.

    It matches either the range from ``start`` (inclusive) to ``end`` (exclusive), where one bound may be open, or the
    listed ``values``. With none of these set it is the default partition, which matches everything its siblings do
    not, including nulls. Bounds and values are strings, cast to the type of the level's partition column. An
    ``external`` leaf stores its rows outside the cluster, so copies skip it.
    """

    name: str
    start: str | None = None
    end: str | None = None
    values: tuple[str, ...] = ()
    children: tuple[Partition, ...] = ()
    external: bool = False

    @property
    def is_range(self) -> bool:
        return self.start is not None or self.end is not None

    @property
    def is_default(self) -> bool:
        return not self.is_range and not self.values

    def walk(self) -> Iterator[Partition]:
        yield self
        for child in self.children:
            yield from child.walk()


@dataclass(frozen=True)
class PartitionTree:
    """Range and list partitions on one column per level. Siblings must not overlap."""

    columns: tuple[str, ...]
    partitions: tuple[Partition, ...]

    def __post_init__(self) -> None:
        names = [node.name for node in self.nodes()]
        if (
            len(set(names)) != len(names)
            or not all(names)
            or any(name.startswith("_") for name in names)
        ):
            raise InvalidRequest(
                "every partition needs a name of its own that does not begin with an underscore"
            )

    @classmethod
    def nested(
        cls, levels: Mapping[str, Sequence[Partition]], separator: str = "/"
    ) -> PartitionTree:
        """Build a tree by repeating each level's partitions under every partition of the level above."""

        def build(
            prefix: str, remaining: list[Sequence[Partition]]
        ) -> tuple[Partition, ...]:
            if not remaining:
                return ()
            return tuple(
                replace(
                    node,
                    name=prefix + node.name,
                    children=build(prefix + node.name + separator, remaining[1:]),
                )
                for node in remaining[0]
            )

        return cls(tuple(levels), build("", list(levels.values())))

    def nodes(self) -> Iterator[Partition]:
        for partition in self.partitions:
            yield from partition.walk()

    @cached_property
    def _by_name(self) -> dict[str, Partition]:
        return {node.name: node for node in self.nodes()}

    def leaves(self, *partition_names: str) -> list[str]:
        """Return the names of all leaves, or only those at or below the named partitions."""
        if unknown := [name for name in partition_names if name not in self._by_name]:
            raise NotFound(f"no such partition: {', '.join(unknown)}")
        roots = (
            [self._by_name[name] for name in partition_names]
            if partition_names
            else self.partitions
        )
        return list(
            dict.fromkeys(
                node.name for root in roots for node in root.walk() if not node.children
            )
        )

    def extents(self) -> dict[str, tuple]:
        """Return each leaf's bounds in a form that is equal across trees only if the leaf matches the same rows."""

        def iter_extents(
            siblings: Sequence[Partition], parent_extent: tuple
        ) -> Iterator[tuple[str, tuple]]:
            bounds = {
                node.name: (node.start, node.end, frozenset(node.values))
                for node in siblings
            }
            sibling_bounds = frozenset(bounds.values())
            for node in siblings:
                extent = (
                    *parent_extent,
                    sibling_bounds if node.is_default else bounds[node.name],
                )
                yield from (
                    iter_extents(node.children, extent)
                    if node.children
                    else [(node.name, extent)]
                )

        return dict(iter_extents(self.partitions, ()))

    def external_leaves(self) -> set[str]:
        return {node.name for node in self.nodes() if node.external}

    def with_external(self, *names: str) -> PartitionTree:
        """Return a copy of the tree with exactly these leaves marked as external."""

        def mark_external(node: Partition) -> Partition:
            return replace(
                node,
                external=node.name in names,
                children=tuple(map(mark_external, node.children)),
            )

        return replace(self, partitions=tuple(map(mark_external, self.partitions)))

    def only(self, leaves: Collection[str]) -> PartitionTree:
        """Return a copy of the tree pruned to the given leaves and their ancestors."""

        def prune(nodes: Sequence[Partition]) -> tuple[Partition, ...]:
            pruned = (replace(node, children=prune(node.children)) for node in nodes)
            return tuple(
                node for node in pruned if node.children or node.name in leaves
            )

        return replace(self, partitions=prune(self.partitions))

    def with_partition(
        self, partition: Partition, parent: str | None = None
    ) -> PartitionTree:
        """Return a copy of the tree with a partition appended to the children of ``parent``, or to the top level."""
        if parent is None:
            return replace(self, partitions=(*self.partitions, partition))
        if self.leaves(parent) == [parent]:
            raise InvalidRequest(f"{parent} is a leaf")

        def extend(node: Partition) -> Partition:
            new_children = (partition,) if node.name == parent else ()
            return replace(node, children=(*map(extend, node.children), *new_children))

        return replace(self, partitions=tuple(map(extend, self.partitions)))

    def leaf_sql(self, types: Mapping[str, str]) -> str:
        """Build a SQL expression for a row's leaf name, which is null if no partition matches."""
        return _build_routing_expr(self.partitions, self._levels(types))

    def bounds_sql(self, leaves: Collection[str], types: Mapping[str, str]) -> str:
        """Build a SQL predicate for the given leaves. It compares plain columns to allow Parquet predicate pushdown."""
        return _predicate_for_leaves(self.partitions, set(leaves), self._levels(types))

    def overlap_sql(
        self, partition: Partition, parent: str | None, types: Mapping[str, str]
    ) -> str:
        """Build a SQL predicate that is true if a new partition would overlap any of its siblings."""
        siblings = self._by_name[parent].children if parent else self.partitions
        depth = sum(
            parent in (node.name for node in subtree.walk()) for subtree in self.nodes()
        )
        _, key_type = self._levels(types)[depth]

        def build_overlap_predicate(left: Partition, right: Partition) -> str:
            if left.is_default or right.is_default:
                return str(left.is_default and right.is_default)
            if left.values or right.values:
                list_partition, other = (left, right) if left.values else (right, left)
                return _balanced_or(
                    [
                        _partition_predicate(
                            other, _typed_literal(value, key_type), key_type
                        )
                        for value in list_partition.values
                    ]
                )
            bound_pairs = (
                pair
                for pair in ((left.start, right.end), (right.start, left.end))
                if None not in pair
            )
            starts_before_ends = (
                f"{_typed_literal(start, key_type)} < {_typed_literal(end, key_type)}"
                for start, end in bound_pairs
            )
            return " AND ".join(["true", *starts_before_ends])

        return _balanced_or(
            [build_overlap_predicate(partition, sibling) for sibling in siblings]
        )

    def _levels(self, types: Mapping[str, str]) -> list[tuple[str, str]]:
        return [(quoted(name), types[name]) for name in self.columns]


@dataclass(frozen=True)
class PartitionByValue:
    """Dynamic partitioning with one leaf per value of a SQL expression, created when its first row is loaded."""

    expression: str

    def leaf_sql(self, types: Mapping[str, str]) -> str:
        """Build a SQL expression for a row's leaf name. Null, "" and the string "null" map to distinct leaves.

        A leading underscore is escaped by doubling it, since names with a single one are reserved for internal use.
        """
        escaped_value = f"regexp_replace(CAST(({self.expression}) AS string), '^(?=_|{NULL_LEAF}\\\\z)', '_')"
        return f"coalesce(regexp_replace({escaped_value}, '^\\\\z', '_empty'), '{NULL_LEAF}')"


@dataclass(frozen=True)
class PartitionByColumns:
    """Partitioning with one leaf per combination of partition column values, as in Spark catalog tables."""

    keys: tuple[str, ...]

    def leaf_sql(self, types: Mapping[str, str]) -> str:
        return f"coalesce(to_json(array({', '.join(f'CAST({quoted(key)} AS string)' for key in self.keys)})), '')"


def _typed_literal(value: str, key_type: str) -> str:
    return f"CAST({sql_string_literal(value)} AS {key_type})"


def _partition_predicate(node: Partition, key: str, key_type: str) -> str:
    if node.values:
        return f"{key} IN ({', '.join(_typed_literal(value, key_type) for value in node.values)})"
    bounds = ((">=", node.start), ("<", node.end))
    return " AND ".join(
        f"{key} {op} {_typed_literal(bound, key_type)}"
        for op, bound in bounds
        if bound is not None
    )


def _predicate_for_leaves(
    siblings: Sequence[Partition],
    leaves: Collection[str],
    levels: list[tuple[str, str]],
) -> str:
    level, *sublevels = levels

    def build_predicate(node: Partition) -> str:
        if node.is_default:
            sibling_predicate = _balanced_or(
                [
                    _partition_predicate(other, *level)
                    for other in siblings
                    if other is not node
                ]
            )
            predicate = f"{level[0]} IS NULL OR NOT ({sibling_predicate})"
        else:
            predicate = _partition_predicate(node, *level)
        return (
            f"({predicate}) AND ({_predicate_for_leaves(node.children, leaves, sublevels)})"
            if node.children
            else predicate
        )

    return _balanced_or(
        [
            build_predicate(node)
            for node in siblings
            if any(descendant.name in leaves for descendant in node.walk())
        ]
    )


def _balanced_or(conditions: Sequence[str]) -> str:
    """Combine conditions into a balanced OR tree to limit expression depth."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else "false"
    return f"({_balanced_or(conditions[: len(conditions) // 2])}) OR ({_balanced_or(conditions[len(conditions) // 2 :])})"


def _build_routing_expr(
    siblings: Sequence[Partition], levels: list[tuple[str, str]]
) -> str:
    (key, key_type), *sublevels = levels

    def build_leaf_expr(node: Partition) -> str:
        return (
            _build_routing_expr(node.children, sublevels)
            if node.children
            else sql_string_literal(node.name)
        )

    default_expr = next(
        (build_leaf_expr(node) for node in siblings if node.is_default),
        "CAST(NULL AS string)",
    )

    def build_case_expr(nodes: Sequence[Partition]) -> str:
        if len(nodes) > _MAX_LINEAR_SEARCH_RANGES and _are_contiguous(nodes):
            lower = nodes[: len(nodes) // 2]
            upper = nodes[len(nodes) // 2 :]
            split_point = _typed_literal(upper[0].start, key_type)
            return f"CASE WHEN {key} < {split_point} THEN {build_case_expr(lower)} ELSE {build_case_expr(upper)} END"
        branches = " ".join(
            f"WHEN {_partition_predicate(node, key, key_type)} THEN {build_leaf_expr(node)}"
            for node in nodes
        )
        return f"CASE {branches} ELSE {default_expr} END" if nodes else default_expr

    return build_case_expr([node for node in siblings if not node.is_default])


def _are_contiguous(nodes: Sequence[Partition]) -> bool:
    return all(
        left.end is not None and left.end == right.start
        for left, right in itertools.pairwise(nodes)
    )


@dataclass(frozen=True)
class Months:
    """An interval of calendar months, used as the step in `stepped`."""

    count: int

    def __mul__(self, times: int) -> Months:
        return Months(self.count * times)

    def __radd__(self, day: dt.date) -> dt.date:
        year, month = divmod(day.year * 12 + day.month - 1 + self.count, 12)
        return day.replace(
            year=year,
            month=month + 1,
            day=min(day.day, calendar.monthrange(year, month + 1)[1]),
        )


def stepped(start, end, step, default: str | None = None) -> list[Partition]:
    """Generate range partitions from ``start`` to ``end``, named by lower bound. The last one is capped at ``end``.

    The bounds are numbers, dates or timestamps; ``step`` is a number, a ``timedelta`` or `Months`.
    """
    if not start < end or not start < start + step:
        raise InvalidRequest(
            "a stepped range needs a start before its end and a positive step"
        )
    lower_bounds = list(
        itertools.takewhile(
            lambda bound: bound < end, (start + step * n for n in itertools.count())
        )
    )
    ranges = [
        Partition(str(low), str(low), str(high))
        for low, high in itertools.pairwise([*lower_bounds, end])
    ]
    return ranges + ([Partition(default)] if default else [])
