"""Readers for the table list and mapping files that configure a migration."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tablehaul.errors import InvalidRequest
from tablehaul.migration.scopes import require_distinct
from tablehaul.names import TableName
from tablehaul.sources.filesystem import FileSystem


def read_table_list(spark: SparkSession, path: str) -> list[TableName]:
    """Read a file with one ``database.schema.table`` per line, such as an include list or a run's success list."""
    return [TableName.parse(line) for line in FileSystem(spark).read_lines(path)]


def read_mapping(spark: SparkSession, path: str) -> dict[str, str]:
    """Read a schema, owner or storage location mapping with one ``source,destination`` pair per line."""
    pairs = [
        [name.strip() for name in line.split(",")]
        for line in FileSystem(spark).read_lines(path)
    ]
    for pair in pairs:
        if len(pair) != 2 or not all(pair):
            raise InvalidRequest(
                f"{path}: {','.join(pair)!r} is not of the form source,destination"
            )
    require_distinct((source for source, _ in pairs), f"names in {path}")
    return dict(pairs)
