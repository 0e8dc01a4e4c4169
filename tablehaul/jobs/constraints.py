"""Jobs that apply database semantics to rows: column types, defaults, constraints, policies and sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehaul.definitions import (
    Check,
    ColumnDef,
    ForeignKey,
    Policy,
    SequenceState,
    TableDef,
    UniqueKey,
)
from tablehaul.jobs.inputs import create_temp_table, create_temp_warehouse, read_input
from tablehaul.operators.conform import fill_missing_columns
from tablehaul.operators.keys import (
    find_key_violations,
    load_constrained,
    find_orphan_keys,
)
from tablehaul.operators.load import load
from tablehaul.operators.policies import export_as
from tablehaul.operators.rules import find_rule_violations
from tablehaul.operators.sequences import load_numbered
from tablehaul.scale.concurrency import run_concurrently
from tablehaul.sources.frames import union_all

NARROW_TRANSACTIONS = TableDef(
    (
        ColumnDef("id", "bigint"),
        ColumnDef("account", "string"),
        ColumnDef("booked", "timestamp_ntz"),
        ColumnDef("area", "string", max_length=5),
        ColumnDef("total", "decimal(8,1)"),
        ColumnDef("units", "smallint"),
        ColumnDef("state", "string"),
        ColumnDef("done", "string"),
        ColumnDef("note", "string", max_length=200),
        ColumnDef("loaded", "timestamp_ntz"),
        ColumnDef("shard", "smallint"),
    )
)

TOTALS = TableDef(
    (
        ColumnDef("trans_id", "bigint"),
        ColumnDef("amount", "decimal(12,2)"),
        ColumnDef("quantity", "int", default="5"),
        ColumnDef("status", "string", default="'new'"),
        ColumnDef(
            "total",
            "decimal(23,2)",
            generated="amount * CAST(quantity AS decimal(10,0))",
        ),
    )
)

STATUSES = ("new", "held", "posted", "void")
TRANSACTION_CHECKS = (
    Check("account_not_null", "account_id IS NOT NULL"),
    Check("quantity_positive", "quantity > 0"),
    Check("region_domain", r"region RLIKE r'\A[a-z]{1,8}\z'"),
    Check("not_early", "trans_date <= CAST(loaded_at AS date)", enforced=False),
    Check("settled_posted", "NOT settled OR status = 'posted'", enforced=False),
)

UNIQUE_KEYS = {
    "src_transactions": (
        UniqueKey("trans_pk", ("trans_id", "account_id"), primary=True),
        UniqueKey("trans_unique", ("trans_id",)).widened(("trans_date", "region")),
    ),
    "src_accounts": (UniqueKey("login_unique", ("login",)),),
    "lineitem": (UniqueKey("line_pk", ("l_orderkey", "l_linenumber"), primary=True),),
}

FOREIGN_KEYS = {
    "src_transactions": ForeignKey(
        "trans_account", ("account_id",), "src_accounts", ("account_id",)
    ),
    "src_accounts": ForeignKey(
        "account_parent", ("parent_id",), "src_accounts", ("account_id",)
    ),
    "lineitem": ForeignKey("line_order", ("l_orderkey",), "orders", ("o_orderkey",)),
    "orders": ForeignKey("order_customer", ("o_custkey",), "customer", ("c_custkey",)),
}

ROLES = ("teller", "auditor", "broker")
READ_POLICIES = (
    Policy("own_rows", "select", "owner_role = {role}"),
    Policy("high_tiers", "select", "tier >= 4", roles=("teller",)),
    Policy("audit_all", "select", "true", roles=("auditor",)),
    Policy(
        "active_only", "select", "active", roles=("teller", "broker"), restrictive=True
    ),
)
INSERT_POLICIES = (
    Policy("not_overdrawn", "insert", check="balance >= 0", roles=("teller", "broker")),
)

SEQUENCES = {
    "new_id": SequenceState(last_value=105, is_called=True, increment=5),
    "ticket": SequenceState(
        last_value=100, increment=5, min_value=20, max_value=1000, cycle=True
    ),
}


def conform_to_destination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the transactions by position into narrower columns, quarantining rows that do not fit in the error table."""
    table = create_temp_table(spark, "transactions", NARROW_TRANSACTIONS)
    load(table, read_input(spark, sf_dir, "src_transactions"), quarantine=True)
    return table.scan()


def fill_default_and_generated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append two feeds that each lack a column, filling in the table's defaults and its generated total."""
    table = create_temp_table(spark, "totals", TOTALS)
    for name, supplied_column in (
        ("src_transactions", "quantity"),
        ("dst_transactions", "status"),
    ):
        load(
            table,
            fill_missing_columns(
                read_input(spark, sf_dir, name).select(
                    "trans_id", "amount", supplied_column
                ),
                TOTALS,
            ),
        )
    return table.scan()


def check_row_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all violations of the transactions' not-null, enum, domain and check constraints."""
    transactions = read_input(spark, sf_dir, "src_transactions")
    definition = TableDef.of(
        transactions.schema, checks=TRANSACTION_CHECKS
    ).with_column("status", labels=STATUSES)
    return find_rule_violations(transactions, definition).select(
        "trans_id", "loaded_at", "rule_name", "enforced"
    )


def check_unique_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all keys that would violate a primary key or unique constraint on the destination."""
    tables = {name: read_input(spark, sf_dir, name) for name in UNIQUE_KEYS}
    return union_all(
        find_key_violations(tables[name], key)
        for name, keys in UNIQUE_KEYS.items()
        for key in keys
    )


def check_foreign_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each orphaned foreign key value with its child row count."""
    table_names = {*FOREIGN_KEYS, *(key.parent for key in FOREIGN_KEYS.values())}
    tables = {name: read_input(spark, sf_dir, name) for name in table_names}
    return union_all(
        find_orphan_keys(tables[child], tables[key.parent], key).select(
            F.lit(key.name).alias("constraint_name"),
            F.col(*key.columns).alias("missing_key"),
            "child_rows",
        )
        for child, key in FOREIGN_KEYS.items()
    )


def apply_row_policies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the accounts each role can read under row-level security, and flag those that pass the insert policies."""
    accounts = read_input(spark, sf_dir, "src_accounts")
    warehouse = create_temp_warehouse(spark)
    source_definition = TableDef.of(accounts.schema, policies=READ_POLICIES)
    dest_definition = TableDef.of(accounts.schema, policies=INSERT_POLICIES)

    def export_for_role(role: str) -> DataFrame:
        table = warehouse.create_table(f"dw.{role}.accounts", dest_definition)
        export_as(role, accounts, source_definition, table)
        return union_all(
            df.select(
                F.lit(role).alias("role_name"),
                "account_id",
                F.lit(accepted).alias("accepted"),
            )
            for accepted, df in ((True, table.scan()), (False, table.errors()))
        )

    return union_all(run_concurrently(spark, export_for_role, ROLES))


def assign_sequence_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign values from a non-cycling and a cycling sequence to the transactions in load order."""
    transactions = read_input(spark, sf_dir, "src_transactions")
    sequence_columns = tuple(ColumnDef(name, "bigint") for name in SEQUENCES)
    definition = TableDef(sequence_columns + TableDef.of(transactions.schema).columns)
    table = create_temp_warehouse(spark).create_table(
        "dw.public.transactions", definition, SEQUENCES
    )
    load_numbered(table, transactions, order=["loaded_at", "trans_id"])
    return table.scan().select(*SEQUENCES, "trans_id", "loaded_at")


def load_constrained_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the transactions, enforcing not-null, check, foreign key and primary key constraints.

    Returns each row's outcome: ``loaded`` or its rejection reason.
    """
    transactions = read_input(spark, sf_dir, "src_transactions")
    base_definition = TableDef.of(
        transactions.schema,
        checks=(Check("quantity_positive", "quantity > 0"),),
        foreign_keys=(FOREIGN_KEYS["src_transactions"],),
        unique_keys=(UniqueKey("trans_pk", ("trans_id",), primary=True),),
    )
    definition = base_definition.with_column("account_id", not_null=True).with_column(
        "amount", not_null=True
    )
    table = create_temp_table(spark, "transactions", definition)
    load_constrained(
        table,
        transactions,
        {"src_accounts": read_input(spark, sf_dir, "src_accounts")},
        prefer=["loaded_at"],
    )
    loaded_df = table.scan().select(
        "trans_id", "loaded_at", F.lit("loaded").alias("outcome")
    )
    return loaded_df.union(table.errors().select("trans_id", "loaded_at", "reason"))


def load_with_cascading_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the accounts whose ancestors all exist, and return the rejected accounts with the missing ancestor's id."""
    accounts = read_input(spark, sf_dir, "src_accounts")
    key = ForeignKey(
        "account_parent", ("parent_id",), "dw.public.accounts", ("account_id",)
    )
    table = create_temp_warehouse(spark).create_table(
        key.parent, TableDef.of(accounts.schema, foreign_keys=(key,))
    )
    load_constrained(table, accounts)
    return table.errors().select("account_id", "missing_id", "hops")
