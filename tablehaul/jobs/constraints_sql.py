"""DuckDB SQL queries for the expected results of `tablehaul.jobs.constraints`."""

CONFORM_TO_DESTINATION = """
SELECT trans_id AS id, account_id::VARCHAR AS account, trans_date::TIMESTAMP AS booked, region AS area,
       round(amount, 1)::DECIMAL(8,1) AS total, quantity::SMALLINT AS units, status AS state,
       left(settled::VARCHAR, 1) AS done, memo AS note, loaded_at AS loaded, segment_no::SMALLINT AS shard
FROM src_transactions
WHERE (length(region) > 5 OR length(memo) > 200 OR abs(amount) >= 9999999.95
       OR quantity NOT BETWEEN -32768 AND 32767 OR segment_no NOT BETWEEN -32768 AND 32767) IS NOT TRUE
"""

FILL_DEFAULT_AND_GENERATED = """
SELECT *, (amount::DECIMAL(23,2) * quantity)::DECIMAL(23,2) AS total FROM (
    SELECT trans_id, amount, quantity, 'new' AS status FROM src_transactions
    UNION ALL SELECT trans_id, amount, 5, status FROM dst_transactions
)
"""

CHECK_ROW_RULES = " UNION ALL ".join(
    f"SELECT trans_id, loaded_at, '{name}' AS rule_name, {enforced} AS enforced FROM src_transactions WHERE {violation_predicate}\n"
    for name, enforced, violation_predicate in (
        ("account_not_null", True, "account_id IS NULL"),
        ("quantity_positive", True, "quantity <= 0"),
        ("status_enum", True, "status NOT IN ('new', 'held', 'posted', 'void')"),
        ("region_domain", True, "NOT regexp_full_match(region, '[a-z]{1,8}')"),
        ("not_early", False, "trans_date > loaded_at::DATE"),
        ("settled_posted", False, "settled AND status <> 'posted'"),
    )
)

CHECK_UNIQUE_KEYS = r"""
WITH keys AS (
    SELECT 'trans_pk' AS constraint_name, true AS is_primary, [trans_id::VARCHAR, account_id::VARCHAR] AS parts
    FROM src_transactions
    UNION ALL SELECT 'trans_unique', false, [trans_id::VARCHAR, trans_date::VARCHAR, region] FROM src_transactions
    UNION ALL SELECT 'login_unique', false, [login] FROM src_accounts
    UNION ALL SELECT 'line_pk', true, [l_orderkey::VARCHAR, l_linenumber::VARCHAR] FROM lineitem
), counted AS (
    SELECT *, list_count(parts) < len(parts) AS has_null, count(*) AS row_count FROM keys GROUP BY ALL
)
SELECT constraint_name, array_to_string([coalesce(part, '\N') FOR part IN parts], '|') AS key_text,
       if(has_null, 'null_key', 'duplicate') AS problem, row_count
FROM counted WHERE if(has_null, is_primary, row_count > 1)
"""

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS constraint_name, c.{key} AS missing_key, count(*) AS child_rows
    FROM {child} c ANTI JOIN {parent} p ON c.{key} = p.{parent_key} WHERE c.{key} IS NOT NULL GROUP BY c.{key}
    """
    for name, child, key, parent, parent_key in (
        (
            "trans_account",
            "src_transactions",
            "account_id",
            "src_accounts",
            "account_id",
        ),
        ("account_parent", "src_accounts", "parent_id", "src_accounts", "account_id"),
        ("line_order", "lineitem", "l_orderkey", "orders", "o_orderkey"),
        ("order_customer", "orders", "o_custkey", "customer", "c_custkey"),
    )
)

APPLY_ROW_POLICIES = """
SELECT 'teller' AS role_name, account_id, (balance >= 0) IS TRUE AS accepted
FROM src_accounts WHERE (owner_role = 'teller' OR tier >= 4) AND active
UNION ALL SELECT 'auditor', account_id, false FROM src_accounts
UNION ALL SELECT 'broker', account_id, (balance >= 0) IS TRUE FROM src_accounts WHERE owner_role = 'broker' AND active
"""

ASSIGN_SEQUENCE_VALUES = """
SELECT 105 + 5 * n AS new_id, 20 + 5 * ((15 + n) % 197) AS ticket, trans_id, loaded_at
FROM (SELECT *, row_number() OVER (ORDER BY loaded_at, trans_id) AS n FROM src_transactions)
"""

LOAD_CONSTRAINED_TABLE = """
WITH screened AS (
    SELECT trans_id, loaded_at, CASE
        WHEN account_id IS NULL OR amount IS NULL THEN 'not_null' WHEN quantity <= 0 THEN 'check'
        WHEN account_id NOT IN (SELECT account_id FROM src_accounts) THEN 'foreign_key' END AS fault
    FROM src_transactions
)
SELECT trans_id, loaded_at, coalesce(fault,
       if(row_number() OVER (PARTITION BY trans_id, fault ORDER BY loaded_at) = 1, 'loaded', 'duplicate')) AS outcome
FROM screened
"""

LOAD_WITH_CASCADING_REJECTS = """
WITH RECURSIVE rejected AS (
    SELECT account_id, parent_id AS missing_id, 1 AS hops
    FROM src_accounts WHERE parent_id NOT IN (SELECT account_id FROM src_accounts)
    UNION ALL
    SELECT a.account_id, r.missing_id, r.hops + 1 FROM src_accounts a JOIN rejected r ON a.parent_id = r.account_id
)
SELECT * FROM rejected
"""
