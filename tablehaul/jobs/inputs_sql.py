"""DuckDB SQL fragments shared by the jobs' reference queries."""

TRANSACTION_COLUMNS = "trans_id, account_id, trans_date, region, amount, quantity, status, settled, memo, loaded_at, segment_no"

TRANSACTION_TEXTS = {
    name: f"{name}::VARCHAR" for name in TRANSACTION_COLUMNS.split(", ")
} | {
    "settled": "left(settled::VARCHAR, 1)",
    "loaded_at": "strftime(loaded_at, '%Y-%m-%d %H:%M:%S.%f')",
}


def with_leaf_partition(table: str) -> str:
    """Return a subquery that adds each row's ``leaf_name`` and ``range_name`` to a transaction table."""
    return f"""(
        SELECT coalesce(listed.leaf_name, rest.leaf_name) AS leaf_name, rest.range_name, t.*
        FROM {table} t
        LEFT JOIN (SELECT DISTINCT range_name, date_bounds[1] AS low, date_bounds[2] AS high FROM partition_rules) r
          ON t.trans_date >= r.low AND t.trans_date < r.high
        JOIN (FROM partition_rules WHERE regions = []) rest ON rest.range_name =
          coalesce(r.range_name, (SELECT min(range_name) FROM partition_rules WHERE date_bounds = []))
        LEFT JOIN (SELECT leaf_name, range_name, unnest(regions) AS region FROM partition_rules) listed
          ON listed.range_name = rest.range_name AND listed.region = t.region
    )"""


def exact_sum(expr: str, scale: int = 0) -> str:
    return f"coalesce(sum({expr}), 0)::DECIMAL(38,{scale})"


def digest_to_uint32s(expr: str) -> list[str]:
    return [
        f"('0x' || substr(md5({expr}), {start}, 8))::BIGINT" for start in (1, 9, 17, 25)
    ]


def xor_of_digests(expr: str) -> str:
    return " || ".join(
        f"printf('%08x', bit_xor({word}))" for word in digest_to_uint32s(expr)
    )
