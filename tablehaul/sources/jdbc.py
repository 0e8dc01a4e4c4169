"""Read from and write to a SQL database over JDBC."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from tablehaul.errors import InvalidRequest
from tablehaul.sources.frames import collect_at_most

MAX_SHARDS = 10_000
MAX_CONNECTIONS = 32
_BATCH_OPTIONS = {"fetchsize": "10000", "batchsize": "10000"}

# Spark reads CHAR and VARCHAR columns as strings and stores the original type under this metadata key.
_CHAR_VARCHAR_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"

# COUNT returns a 32-bit integer in some databases, so sum BIGINTs to avoid overflow.
ROW_COUNT_SQL = "SUM(CAST(1 AS BIGINT))"


def identifier(*parts: str) -> str:
    return ".".join('"' + part.replace('"', '""') + '"' for part in parts)


def shard_predicate(shard_column: str, shard: int | None) -> str:
    if shard is not None and not isinstance(shard, int):
        raise InvalidRequest(f"the shard column {shard_column} must hold integers")
    return f"{identifier(shard_column)} {'IS NULL' if shard is None else f'= {shard}'}"


@dataclass(frozen=True)
class Database:
    """Connection settings. ``properties`` are Spark's JDBC options, such as ``user`` and ``password``.

    ``connections`` limits the number of concurrent connections used to read or write a table.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = MAX_CONNECTIONS

    def read(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        """Read a table or parenthesized subquery with the database's schema. Each predicate defines a JDBC partition."""
        options = {**_BATCH_OPTIONS, "preferTimestampNTZ": "true", **self.properties}
        df = self.spark.read.jdbc(
            self.url, table, properties=options, predicates=predicates
        )
        return (
            df.coalesce(self.connections)
            if len(predicates or ()) > self.connections
            else df
        )

    def read_shards(
        self, table: str, shard_column: str, shards: Sequence[int | None] | None = None
    ) -> DataFrame:
        """Read a table with one JDBC partition per value of an integer column, optionally limited to ``shards``."""
        shards = self.shard_counts(table, shard_column) if shards is None else shards
        return self.read(
            table,
            predicates=[shard_predicate(shard_column, shard) for shard in shards]
            or ["1 = 0"],
        )

    def count(self, table: str) -> int:
        return int(self.ask(f"SELECT {ROW_COUNT_SQL} FROM {table}")[0][0] or 0)

    def shard_counts(self, table: str, shard_column: str) -> dict[int | None, int]:
        shard = identifier(shard_column)
        counts_df = self.read(
            f"(SELECT {shard}, {ROW_COUNT_SQL} AS n FROM {table} GROUP BY {shard}) shards"
        )
        return {
            shard: int(count)
            for shard, count in collect_at_most(counts_df, MAX_SHARDS, "shards")
        }

    def append(self, rows: DataFrame, table: str, **options: str) -> None:
        """Append rows in parallel, creating the table if it does not exist."""
        write_options = {
            **_BATCH_OPTIONS,
            "numPartitions": str(self.connections),
            **self.properties,
            **options,
        }
        rows.write.jdbc(self.url, table, "append", write_options)

    def create_like(self, new_table: str, table: str) -> None:
        """Create an empty table with the columns of ``table`` for Spark to write to.

        Spark binds all strings as one dialect-specific type, and some databases reject nulls of that type in
        length-limited columns. CHAR and VARCHAR columns are therefore cast to Spark's type.
        """
        jvm_sql = self.spark._jvm.org.apache.spark.sql
        jdbc_string_type = jvm_sql.jdbc.JdbcDialects.get(self.url).getJDBCType(
            jvm_sql.types.DataTypes.StringType
        )

        def build_select_expr(column: StructField) -> str:
            quoted_name = identifier(column.name)
            if (
                jdbc_string_type.isDefined()
                and _CHAR_VARCHAR_METADATA_KEY in column.metadata
            ):
                return f"CAST({quoted_name} AS {jdbc_string_type.get().databaseTypeDefinition()}) AS {quoted_name}"
            return quoted_name

        select_list = ", ".join(map(build_select_expr, self.read(table).schema))
        self.execute(
            f"CREATE TABLE {new_table} AS SELECT {select_list} FROM {table} WITH NO DATA"
        )

    @contextmanager
    def _connection(self) -> Iterator:
        java_properties = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            java_properties.setProperty(name, value)
        with closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(
                self.url, java_properties
            )
        ) as connection:
            yield connection

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def ask(self, query: str) -> list[tuple]:
        """Run a query with a small result set, such as a count or catalog lookup, and return rows of strings."""
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            return _fetch_rows(
                result_set, range(1, result_set.getMetaData().getColumnCount() + 1)
            )

    def describe(self, metadata_query: Callable, *fields: str) -> list[tuple]:
        """Call ``metadata_query`` with the JDBC ``DatabaseMetaData`` and return each row's ``fields`` as strings."""
        with self._connection() as connection:
            return _fetch_rows(metadata_query(connection.getMetaData()), fields)


def _fetch_rows(result_set, fields: Sequence[str | int]) -> list[tuple]:
    rows = []
    while result_set.next():
        rows.append(tuple(map(result_set.getString, fields)))
    return rows
