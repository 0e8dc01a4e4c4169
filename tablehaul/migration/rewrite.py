"""Rules for rewriting source table definitions for the destination."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from tablehaul.definitions import TableDef
from tablehaul.names import TableName
from tablehaul.storage import STANDARD_STORAGE, StorageRules


@dataclass(frozen=True)
class Rewrite:
    """Definition rewrite rules. ``owners`` and ``locations`` are non-transitive mappings; unmapped names are unchanged.

    ``only_location`` overrides every explicit location, regardless of ``locations``. A table without an explicit
    location always uses the destination's default.
    """

    owners: Mapping[str, str] = field(default_factory=dict)
    locations: Mapping[str, str] = field(default_factory=dict)
    only_location: str | None = None
    storage: StorageRules = STANDARD_STORAGE

    def apply(
        self, definition: TableDef, rename: Callable[[TableName], TableName]
    ) -> TableDef:
        """Return the destination definition, with view inputs, parents and foreign keys using the renamed relations."""
        view = definition.view
        location = definition.location
        return replace(
            definition,
            owner=self._role(definition.owner),
            location=location
            and (self.only_location or self.locations.get(location, location)),
            storage=self.storage.apply(definition.storage),
            inherits=tuple(map(rename, definition.inherits)),
            view=view
            and replace(
                view, inputs={key: rename(name) for key, name in view.inputs.items()}
            ),
            policies=tuple(
                replace(p, roles=tuple(map(self._role, p.roles)))
                for p in definition.policies
            ),
            foreign_keys=tuple(
                replace(key, parent=str(rename(TableName.parse(key.parent))))
                for key in definition.foreign_keys
            ),
        )

    def _role(self, name: str | None) -> str | None:
        return self.owners.get(name, name)
