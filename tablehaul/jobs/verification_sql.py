"""DuckDB SQL equivalents of the jobs in `tablehaul.jobs.verification`."""

from tablehaul.jobs.inputs_sql import (
    TRANSACTION_TEXTS,
    digest_to_uint32s,
    exact_sum,
    with_leaf_partition,
    xor_of_digests,
)

_SRC_DST_UNION = "(SELECT 'src' AS side, * FROM src_transactions UNION ALL SELECT 'dst', * FROM dst_transactions)"
_LENGTH_PREFIXED_ROW = " || ".join(
    f"coalesce(strlen({expr}) || ':' || {expr}, 'N')"
    for expr in TRANSACTION_TEXTS.values()
)

FINGERPRINT_SHARDS = f"""
SELECT side, segment_no, count(*) AS row_count, {xor_of_digests("line")} AS xor_digest,
       {", ".join(f"{exact_sum(digest_part)} AS sum_{n}" for n, digest_part in enumerate(digest_to_uint32s("line"), 1))}
FROM (SELECT side, segment_no, {_LENGTH_PREFIXED_ROW} AS line FROM {_SRC_DST_UNION}) GROUP BY side, segment_no
"""

DIFF_ROWS = f"""
SELECT * EXCLUDE (side), count(*) FILTER (side = 'src') AS src_copies, count(*) FILTER (side = 'dst') AS dst_copies
FROM {_SRC_DST_UNION} GROUP BY ALL HAVING src_copies <> dst_copies
"""

RECONCILE_LEAVES = f"""
WITH copies AS (
    SELECT * EXCLUDE (side), count(*) FILTER (side = 'src') AS s, count(*) FILTER (side = 'dst') AS d
    FROM {with_leaf_partition(_SRC_DST_UNION)} GROUP BY ALL
)
SELECT leaf_name, sum(s)::BIGINT AS src_rows, sum(d)::BIGINT AS dst_rows,
       CASE WHEN sum(d) = 0 THEN 'missing' WHEN sum(s) = 0 THEN 'extra'
            WHEN bool_and(s = d) THEN 'match' ELSE 'differs' END AS status
FROM copies GROUP BY leaf_name
"""

DIFF_COLUMNS = """
WITH s AS (FROM (SELECT DISTINCT * FROM src_transactions) QUALIFY count(*) OVER (PARTITION BY trans_id) = 1),
     d AS (FROM (SELECT DISTINCT * FROM dst_transactions) QUALIFY count(*) OVER (PARTITION BY trans_id) = 1)
""" + " UNION ALL ".join(
    f"""
    SELECT '{col_name}' AS col_name, count(*) AS pairs, count(*) FILTER (s.{col_name} IS DISTINCT FROM d.{col_name}) AS differing,
           count(s.{col_name}) FILTER (d.{col_name} IS NULL) AS null_in_dst,
           count(d.{col_name}) FILTER (s.{col_name} IS NULL) AS null_in_src
    FROM s JOIN d USING (trans_id)
    """ for col_name in TRANSACTION_TEXTS if col_name != "trans_id"
)

CHECK_REPLICA_COPIES = """
WITH copies AS (
    SELECT segment_no, count(*) AS row_count,
           list_sort(list([rate_id::VARCHAR, valid_on::VARCHAR, factor::VARCHAR, caption])) AS held
    FROM replica_rates GROUP BY segment_no
)
SELECT segment_no, row_count, held IS NOT DISTINCT FROM (SELECT arg_min(held, segment_no) FROM copies) AS matches
FROM copies
"""
