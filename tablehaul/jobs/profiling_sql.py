"""DuckDB reference queries for the exact statistics in `tablehaul.jobs.profiling`."""

from itertools import permutations

from tablehaul.jobs.inputs_sql import TRANSACTION_TEXTS

_COLUMNS = {
    "src_transactions": TRANSACTION_TEXTS,
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
}
_WIDTHS = {
    "settled": 1,
    **dict.fromkeys(("trans_date", "quantity", "segment_no"), 4),
    **dict.fromkeys(
        ("trans_id", "account_id", "amount", "loaded_at", "doc_id", "n_chars"), 8
    ),
}

COLUMN_STATS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{name}' AS col_name, coalesce(avg(({name} IS NULL)::INT), 0) AS null_frac,
           avg({_WIDTHS.get(name, f"strlen({name})")}) FILTER ({name} IS NOT NULL) AS avg_width,
           count(DISTINCT {name}) AS distinct_count,
           if(distinct_count * 10 <= count(*), distinct_count, -distinct_count / count(*)) AS n_distinct
    FROM {table}
    """ for table, names in _COLUMNS.items() for name in names)

MOST_COMMON_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS col_name, (row_number() OVER (ORDER BY row_count DESC, value_text))::INT AS value_rank, *,
           row_count / (SELECT count(*) FROM src_transactions) AS frequency
    FROM (SELECT {TRANSACTION_TEXTS[name]} AS value_text, count({name}) AS row_count FROM src_transactions GROUP BY 1)
    WHERE row_count > 1 QUALIFY value_rank <= 100
    """
    for name in (
        "account_id",
        "trans_date",
        "region",
        "amount",
        "status",
        "settled",
        "memo",
    )
)

HISTOGRAM_BOUNDS = " UNION ALL ".join(f"""
    SELECT '{name}' AS col_name, bound_no::INT AS bound_no, bound_text
    FROM (SELECT {name}::VARCHAR AS bound_text, row_number() OVER (ORDER BY {name}) - 1 AS place
          FROM src_transactions WHERE {name} IS NOT NULL)
    JOIN (SELECT bound_no, bound_no * (SELECT count({name}) - 1 FROM src_transactions) // 100 AS place
          FROM range(101) numbers(bound_no)) USING (place)
    """ for name in ("account_id", "trans_date", "amount", "memo"))

STORAGE_ORDER_CORRELATION = " UNION ALL ".join(f"""
    SELECT '{name}' AS col_name, count(*) AS value_count, if(count(*) > 1, corr(by_time, by_value), NULL) AS correlation
    FROM (SELECT by_time, row_number() OVER (ORDER BY {name}, by_time) AS by_value
          FROM (SELECT {name}, row_number() OVER (ORDER BY loaded_at, trans_id, {name}) AS by_time
                FROM src_transactions WHERE {name} IS NOT NULL))
    """ for name in ("trans_id", "account_id", "trans_date", "amount"))

EXTENDED_STATS = " UNION ALL ".join(f"""
    SELECT '{a}' AS col_a, '{b}' AS col_b, coalesce(sum(partners), 0)::BIGINT AS joint_distinct,
           sum(if(partners = 1, n, 0)) / sum(n) AS degree
    FROM (SELECT count(DISTINCT [{b}]) AS partners, count(*) AS n FROM src_transactions GROUP BY {a})
    """ for a, b in permutations(("account_id", "region", "status", "segment_no"), 2))

SHARD_SKEW_REPORT = """
SELECT segment_no, sum(n)::BIGINT AS row_count, count(account_id) AS accounts,
       sum(if(account_id IS NULL, n, 0))::BIGINT AS null_key_rows,
       sum(n) / (SELECT count(*) / 16 FROM src_transactions) AS skew,
       first(account_id ORDER BY n DESC, account_id) FILTER (account_id IS NOT NULL) AS top_account,
       max(if(account_id IS NULL, 0, n)) AS top_rows
FROM (SELECT segment_no, account_id, count(*) AS n FROM src_transactions GROUP BY ALL) GROUP BY segment_no
"""

ENCODING_PREFLIGHT = " UNION ALL ".join(
    rf"""
    SELECT '{name}' AS col_name, unicode(c) AS code_point, count(DISTINCT n) AS row_count, count(*) AS occurrences
    FROM (SELECT n, unnest(regexp_extract_all(value, '[^\x00-\xFF]')) AS c
          FROM (SELECT row_number() OVER () AS n, {name} AS value FROM {name.partition(".")[0]}))
    GROUP BY c
    """
    for name in (
        "src_transactions.memo",
        "src_transactions.region",
        "src_accounts.holder",
        "documents.text",
    )
)

COMPARE_DISTRIBUTION_KEYS = " UNION ALL ".join(f"""
    SELECT '{key}' AS key_columns, count(*) AS distinct_keys, max(n) AS top_key_rows,
           greatest(max(n) / (sum(n) / 24), 1) AS least_skew
    FROM (SELECT count(*) AS n FROM src_transactions GROUP BY {key}) HAVING count(*) > 0
    """ for key in ("account_id", "account_id, trans_date", "region", "trans_id"))
