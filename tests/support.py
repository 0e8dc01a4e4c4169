"""Helpers for comparing results as multisets of rows and creating small test tables."""

from collections import Counter
from functools import cache
from pathlib import Path

import duckdb

from tablehaul import Partition, PartitionTree, TableDef, load


@cache
def _connection(sf_dir):
    connection = duckdb.connect()
    for path in Path(sf_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def query(sf_dir, sql):
    """Run a DuckDB query against the Parquet tables in ``sf_dir`` and return its rows."""
    return _connection(sf_dir).execute(sql).fetchall()


def _normalize_value(value, digits):
    if isinstance(value, float):
        return f"{value:.{digits}g}"
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item, digits) for item in value)
    return bytes(value) if isinstance(value, bytearray) else value


def to_multiset(rows, digits=17):
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(_normalize_value(row, digits) for row in rows)


def assert_same_rows(actual, expected, digits=17):
    """Assert that the rows are equal as multisets. Floats are compared as text, so NaNs match and signed zeros differ."""
    actual, expected = to_multiset(actual, digits), to_multiset(expected, digits)
    unexpected, missing = (
        [str(row)[:300] for row in rows][:5]
        for rows in (actual - expected, expected - actual)
    )
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def assert_matches_sql(result_df, sf_dir, sql):
    cursor = _connection(sf_dir).execute(sql)
    assert result_df.columns == [name for name, *_ in cursor.description]
    assert_same_rows(result_df, cursor.fetchall(), digits=8)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def local_path(path):
    return Path(path.removeprefix("file:"))


def list_scratch_tables(spark):
    return set(local_path(spark.conf.get("spark.checkpoint.dir")).glob("step-*"))


def list_data_files(table):
    return sorted(local_path(table.data_folder).rglob("*.parquet"))


def make_range_df(spark, first, last):
    """Return a DataFrame with one int column ``i`` ranging from ``first`` to ``last``, inclusive."""
    return spark.range(first, last + 1, numPartitions=2).selectExpr(
        "CAST(id AS int) AS i"
    )


def create_range_table(warehouse, name, first=1, last=0, **properties):
    table = warehouse.create_table(name, TableDef.of("i int", **properties))
    if first <= last:
        load(table, make_range_df(warehouse.spark, first, last))
    return table


def make_range_partitions(num_partitions, prefix="p"):
    """Build range partitions ``p1``, ``p2``, etc., each covering 50 values of ``i``, with no default partition."""
    leaves = (
        Partition(f"{prefix}{n + 1}", str(50 * n + 1), str(50 * n + 51))
        for n in range(num_partitions)
    )
    return PartitionTree(("i",), tuple(leaves))


def collect_sorted_values(table, **scan_options):
    """Return the sorted values of a table's first column."""
    return sorted(row[0] for row in table.scan(**scan_options).collect())


def inclusive_range(first, last):
    return list(range(first, last + 1))
