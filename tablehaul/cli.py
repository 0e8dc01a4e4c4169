"""Move warehouse tables with Spark, and prove that they arrived intact."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablehaul.errors import HaulError, InvalidRequest, NotFound
from tablehaul.jobs import (
    constraints,
    copies,
    file_loads,
    planning,
    profiling,
    unloads,
    values,
    verification,
)
from tablehaul.migration import scopes
from tablehaul.migration.audit import audit_database
from tablehaul.migration.changes import migrate_changes
from tablehaul.migration.lists import read_mapping, read_table_list
from tablehaul.migration.rewrite import Rewrite
from tablehaul.migration.run import ALL, CONTENTS, MODES, migrate
from tablehaul.migration.transfer import COMPRESSION_TYPES, Transfer
from tablehaul.plans.history import run_outcomes, run_totals
from tablehaul.scale.concurrency import DEFAULT_JOBS
from tablehaul.scale.scratch import set_local_scratch_folder
from tablehaul.session import build_session
from tablehaul.sources.jdbc import MAX_CONNECTIONS, Database
from tablehaul.sources.session_catalog import CatalogWarehouse
from tablehaul.sources.sql_warehouse import READERS, SqlWarehouse
from tablehaul.sources.stores import AnyWarehouse
from tablehaul.sources.warehouse import Warehouse
from tablehaul.stats.placement import compute_table_sizes
from tablehaul.storage import STANDARD_STORAGE, ZSTD_STORAGE

EXIT_OK = 0
EXIT_PROBLEMS_FOUND = 1
EXIT_REFUSED = 2

JOBS = {
    name: job
    for module in (
        copies,
        file_loads,
        unloads,
        verification,
        constraints,
        values,
        profiling,
        planning,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablehaul").setLevel(logging.INFO)
    if options.scratch:
        set_local_scratch_folder(options.scratch)
    try:
        return options.command(options)
    except HaulError as error:
        print(f"tablehaul: {error}", file=sys.stderr)
        return EXIT_REFUSED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablehaul", description=__doc__)
    parser.add_argument(
        "--scratch",
        metavar="FOLDER",
        help="on one machine, in place of spark.checkpoint.dir",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[argparse.Namespace], int],
        shows_rows: bool = True,
        **positional: str,
    ):
        sub = commands.add_parser(
            run.__name__.strip("_"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(command=run)
        for name, meaning in positional.items():
            sub.add_argument(name, help=meaning)
        if shows_rows:
            sub.add_argument(
                "--output",
                metavar="FOLDER",
                help="write the whole result to this new folder as Parquet",
            )
            sub.add_argument(
                "--rows",
                type=int,
                default=100,
                help="otherwise print this many rows (default: 100)",
            )
        return sub

    sides = {
        "source": "the source warehouse's folder",
        "destination": "the destination warehouse's folder",
    }
    one = {"warehouse": "the warehouse's folder"}
    migration = command(_migrate, shows_rows=False, **sides)
    _add_migration_options(migration)
    _add_database_options(migration)
    audit = command(_audit, **sides, database="the database's name in the source")
    audit.add_argument(
        "--as",
        dest="renamed",
        metavar="DATABASE",
        help="its name in the destination, if that differs",
    )
    _add_database_options(audit)
    command(_refresh, **sides)
    command(
        _attach,
        shows_rows=False,
        **one,
        table="database.schema.table",
        path="a Parquet file or folder",
    )
    command(_sizes, **one)
    command(_report, **one)
    command(_unused, shows_rows=False, **one)
    command(_jobs, shows_rows=False)
    command(
        _run,
        job="one of the names that the jobs command lists",
        tables="the folder with the input tables",
    )
    return parser


def _add_migration_options(parser: argparse.ArgumentParser) -> None:
    what = parser.add_argument_group("what to migrate")
    scope = what.add_mutually_exclusive_group(required=True)
    scope.add_argument(
        "--everything", action="store_true", help="all user tables of all databases"
    )
    scope.add_argument("--databases", nargs="+", metavar="DATABASE")
    scope.add_argument("--schemas", nargs="+", metavar="DATABASE.SCHEMA")
    scope.add_argument(
        "--schema-map", metavar="FILE", help="lines like shop.core,dw.facts"
    )
    scope.add_argument(
        "--tables",
        nargs="+",
        metavar="TABLE",
        help="full names of tables, views or partitions",
    )
    scope.add_argument("--table-list", metavar="FILE", help="one full name per line")
    target = what.add_mutually_exclusive_group()
    target.add_argument(
        "--as",
        dest="renamed",
        nargs="+",
        metavar="NAME",
        help="the destination of each, by position",
    )
    target.add_argument(
        "--as-list",
        metavar="FILE",
        help="the existing destination of each table, one per line",
    )
    target.add_argument(
        "--into",
        metavar="DATABASE.SCHEMA",
        help="the one schema that all listed tables go to",
    )
    what.add_argument("--exclude", nargs="+", default=[], metavar="TABLE")
    what.add_argument(
        "--exclude-list",
        nargs="+",
        default=[],
        metavar="FILE",
        help="such as a run's succeeded.txt",
    )
    what.add_argument(
        "--resume",
        metavar="RUN",
        help="also leave out what this run or a later one has copied",
    )
    what.add_argument("--content", choices=CONTENTS, default=ALL)

    how = parser.add_argument_group("how rows travel")
    how.add_argument(
        "--mode", choices=MODES, help="required unless only definitions are migrated"
    )
    how.add_argument(
        "--jobs",
        type=int,
        default=DEFAULT_JOBS,
        help="tables copied at once (default: %(default)s)",
    )
    how.add_argument(
        "--single-stream-rows",
        type=int,
        default=Transfer.single_stream_rows,
        metavar="ROWS",
    )
    how.add_argument(
        "--no-single-stream",
        dest="single_stream",
        action="store_false",
        help="never make just one file",
    )
    how.add_argument(
        "--no-key-checks",
        dest="check_keys",
        action="store_false",
        help="commit rows that break a key",
    )
    how.add_argument(
        "--compress",
        nargs="?",
        const="zstd",
        choices=COMPRESSION_TYPES,
        help="small tables get snappy",
    )
    how.add_argument(
        "--no-validate",
        dest="validate",
        action="store_false",
        help="commit even if counts disagree",
    )

    changes = parser.add_argument_group("changes to definitions")
    changes.add_argument("--owner-map", metavar="FILE", help="lines like etl,loader")
    changes.add_argument("--location-map", metavar="FILE", help="lines like fast,bulk")
    changes.add_argument(
        "--only-location",
        metavar="NAME",
        help="replaces every explicit storage location",
    )
    changes.add_argument(
        "--zstd-storage",
        action="store_true",
        help="turn older compression types into zstd",
    )
    changes.add_argument(
        "--locations",
        metavar="NAME=FOLDER",
        help="the destination's storage locations",
        **_key_value_arg_options(),
    )


def _add_database_options(parser: argparse.ArgumentParser) -> None:
    sql = parser.add_argument_group(
        "other systems in place of a warehouse, whose folder then gets the logs"
    )
    sql.add_argument(
        "--source-catalog",
        action="store_true",
        help="read the tables of the session's catalog",
    )
    sql.add_argument(
        "--destination-catalog",
        action="store_true",
        help="write tables of the session's catalog",
    )
    sql.add_argument(
        "--source-jdbc", metavar="DATABASE=URL", **_key_value_arg_options()
    )
    sql.add_argument(
        "--destination-jdbc", metavar="DATABASE=URL", **_key_value_arg_options()
    )
    sql.add_argument(
        "--shard-column",
        metavar="COLUMN",
        help="the source is read by one connection per value",
    )
    sql.add_argument(
        "--readers",
        type=int,
        default=READERS,
        help="otherwise in so many slices (default: %(default)s)",
    )
    sql.add_argument(
        "--connections",
        type=int,
        default=MAX_CONNECTIONS,
        help="at most, per table (default: %(default)s)",
    )


def _key_value_arg_options() -> dict[str, object]:
    return {"nargs": "+", "default": [], "type": _name_and_value}


def _name_and_value(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not name or not value:
        raise argparse.ArgumentTypeError("expected a name, an equals sign and a value")
    return name, value


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_warehouses(
    options: argparse.Namespace, locations: dict[str, str] | None = None
) -> list[AnyWarehouse]:
    spark = _spark()

    def side(
        root: str,
        is_catalog: bool,
        urls: list[tuple[str, str]],
        shard_column: str | None,
    ) -> AnyWarehouse:
        if urls:
            databases = {
                name: Database(spark, url, connections=options.connections)
                for name, url in urls
            }
            return SqlWarehouse(spark, root, databases, shard_column, options.readers)
        return (
            CatalogWarehouse(spark, root)
            if is_catalog
            else Warehouse(spark, root, locations)
        )

    return [
        side(
            options.source,
            options.source_catalog,
            options.source_jdbc,
            options.shard_column,
        ),
        side(
            options.destination,
            options.destination_catalog,
            options.destination_jdbc,
            None,
        ),
    ]


def _print_rows(rows: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=60)
    return EXIT_OK


def _build_scope(spark: SparkSession, options: argparse.Namespace) -> scopes.Scope:
    if options.tables or options.table_list:
        names = options.tables or read_table_list(spark, options.table_list)
        if options.renamed or options.as_list:
            return scopes.TablePairs(
                names, options.renamed or read_table_list(spark, options.as_list)
            )
        return scopes.Tables(names, options.into)
    if (
        options.into
        or options.as_list
        or options.renamed
        and not (options.databases or options.schemas)
    ):
        raise InvalidRequest("this kind of destination does not go with this scope")
    if options.databases:
        return scopes.Databases(options.databases, options.renamed)
    if options.schemas:
        return scopes.Schemas(
            scopes.pair_names(
                options.schemas, options.renamed or options.schemas, "schemas"
            )
        )
    return (
        scopes.Schemas(read_mapping(spark, options.schema_map))
        if options.schema_map
        else scopes.Everything()
    )


def _migrate(options: argparse.Namespace) -> int:
    """Copy databases, schemas or tables. Exits with 1 if a table failed."""
    spark = _spark()
    source, destination = _open_warehouses(options, dict(options.locations))
    rewrite = Rewrite(
        owners=read_mapping(spark, options.owner_map) if options.owner_map else {},
        locations=(
            read_mapping(spark, options.location_map) if options.location_map else {}
        ),
        only_location=options.only_location,
        storage=ZSTD_STORAGE if options.zstd_storage else STANDARD_STORAGE,
    )
    exclude = [
        *options.exclude,
        *(
            name
            for path in options.exclude_list
            for name in read_table_list(spark, path)
        ),
    ]
    if options.resume:
        exclude += destination.ledger.succeeded_since(options.resume)
    run = migrate(
        source,
        destination,
        _build_scope(spark, options),
        options.mode,
        content=options.content,
        exclude=exclude,
        rewrite=rewrite,
        transfer=Transfer(
            options.single_stream_rows,
            compression_type=options.compress,
            validate=options.validate,
            single_stream=options.single_stream,
            check_keys=options.check_keys,
        ),
        jobs=options.jobs,
    )
    print(json.dumps({**run.summary(), "lists": run.folder}, indent=2))
    return EXIT_OK if run.ok else EXIT_PROBLEMS_FOUND


def _refresh(options: argparse.Namespace) -> int:
    """Copy the tables and leaves that are new or have changed since they were migrated. Exits with 1 if one failed."""
    plan, run = migrate_changes(
        Warehouse(_spark(), options.source), Warehouse(_spark(), options.destination)
    )
    _print_rows(plan.filter("change_kind != 'unchanged'"), options)
    return EXIT_OK if run.ok else EXIT_PROBLEMS_FOUND


def _audit(options: argparse.Namespace) -> int:
    """Compare a migrated database with its source, table by table. Exits with 1 unless all match."""
    findings = audit_database(
        *_open_warehouses(options), options.database, options.renamed
    )
    _print_rows(findings, options)
    return (
        EXIT_OK
        if findings.filter("status != 'match'").isEmpty()
        else EXIT_PROBLEMS_FOUND
    )


def _attach(options: argparse.Namespace) -> int:
    """Make existing Parquet files a table, without copying them."""
    Warehouse(_spark(), options.warehouse).attach(options.table, options.path)
    return EXIT_OK


def _sizes(options: argparse.Namespace) -> int:
    """Show the rows, files and bytes of every stored table and leaf."""
    return _print_rows(
        compute_table_sizes(Warehouse(_spark(), options.warehouse)).orderBy(
            "relation", "table_name"
        ),
        options,
    )


def _report(options: argparse.Namespace) -> int:
    """Count the succeeded, skipped and failed tables of each run that loaded a warehouse."""
    entries = Warehouse(_spark(), options.warehouse).ledger.entries()
    return _print_rows(
        run_totals(run_outcomes(entries)).orderBy("run_stamp", "db_name"), options
    )


def _unused(options: argparse.Namespace) -> int:
    """List the folders of rows that no table uses any more."""
    for folder in Warehouse(_spark(), options.warehouse).unused_folders():
        print(folder)
    return EXIT_OK


def _jobs(options: argparse.Namespace) -> int:
    """List the ready-made jobs."""
    for name, job in JOBS.items():
        print(f"{name}\n    {job.__doc__}")
    return EXIT_OK


def _run(options: argparse.Namespace) -> int:
    """Run a ready-made job."""
    if options.job not in JOBS:
        raise NotFound(f"there is no job {options.job}")
    return _print_rows(JOBS[options.job](_spark(), options.tables), options)
