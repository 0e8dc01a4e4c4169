"""DuckDB SQL queries for the expected results of `tablehaul.jobs.copies`."""

from tablehaul.jobs.inputs_sql import exact_sum, xor_of_digests

COPY_VERIFIED_BY_YEAR = f"""
WITH lines AS (
    SELECT year(o_orderdate)::INT AS order_year,
           concat(o_orderkey, ',', o_custkey, ',', o_orderstatus, ',',
                  try_cast(o_totalprice::VARCHAR AS DECIMAL(18,2)), ',',
                  strftime(o_orderdate, '%Y-%m-%d %H:%M:%S.%f'), ',', o_orderpriority) AS line
    FROM orders
)
SELECT order_year, count(*) AS src_rows, count(*) AS dst_rows, {xor_of_digests("line")} AS checksum, 'match' AS status
FROM lines GROUP BY order_year
"""

COPY_ALL_TYPES_THROUGH_CSV = "SELECT * FROM src_accounts"

COPY_THROUGH_COMPRESSED_FILES = """
SELECT segment_no, count(*) AS src_rows, count(*) AS dst_rows, 'match' AS status FROM src_transactions GROUP BY 1
"""

COPY_REPLICATED_ONCE = """
SELECT rate_id, valid_on, factor, caption FROM replica_rates
WHERE segment_no = (SELECT min(segment_no) FROM replica_rates)
"""

COPY_SHARD_TO_SHARD = "SELECT segment_no AS dest_shard, * FROM src_transactions"

ROUTE_STEPPED_RANGES = f"""
WITH halves AS (
    SELECT low, least(low + INTERVAL 6 MONTH, TIMESTAMP '2001-03-01') AS high
    FROM range(TIMESTAMP '1996-01-01', TIMESTAMP '2001-03-01', INTERVAL 6 MONTH) starts(low)
), labels AS (
    SELECT strftime(low, '%Y-%m-%d/') || unnest(['1', '21', 'default']) AS leaf_label FROM halves
    UNION ALL SELECT 'rejected'
), routed AS (
    SELECT l_orderkey, coalesce(strftime(low, '%Y-%m-%d/') || CASE
        WHEN l_quantity >= 1 AND l_quantity < 21 THEN '1'
        WHEN l_quantity >= 21 AND l_quantity < 41 THEN '21' ELSE 'default' END, 'rejected') AS leaf_label
    FROM lineitem LEFT JOIN halves ON l_shipdate >= low AND l_shipdate < high
)
SELECT leaf_label, count(l_orderkey) AS dest_rows, {exact_sum("l_orderkey")} AS id_sum
FROM labels LEFT JOIN routed USING (leaf_label) GROUP BY leaf_label
"""

TRANSFER_IN_DEFAULT_CODECS = """
SELECT 'snappy' AS codec, 'ff060000' AS magic, * FROM src_transactions
UNION ALL SELECT 'zstd', '28b52ffd', * FROM src_transactions
"""

JOIN_COLOCATED_TABLES = """
SELECT account_id, trans_id, trans_date, amount, holder, tier FROM src_transactions JOIN src_accounts USING (account_id)
"""
