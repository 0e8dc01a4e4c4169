"""Test that data layout jobs preserve rows and meet their partitioning guarantees, without assuming exact row placement."""

import datetime as dt
import math
from collections import Counter

from tablehaul.jobs import copies
from tests.jobs.results import run_job
from tests.support import assert_same_rows, query


def assert_placed_by_key(assignments, num_shards):
    shard_by_key = dict(assignments)
    assert set(shard_by_key.items()) == set(assignments)
    assert set(shard_by_key.values()) <= set(range(num_shards))
    if len(shard_by_key) >= 900:
        key_counts = Counter(shard_by_key.values())
        mean = len(shard_by_key) / num_shards
        assert all(
            mean / 2 <= key_counts[shard] <= mean * 2 for shard in range(num_shards)
        )


def test_csv_round_trip_is_lossless(spark, sf_dir):
    assert_same_rows(
        run_job(copies.copy_all_types_through_csv, spark, sf_dir),
        query(sf_dir, "FROM src_accounts"),
    )


def test_reshard_grow(spark, sf_dir):
    rows = run_job(copies.reshard_grow, spark, sf_dir).collect()
    assert_same_rows([row[1:] for row in rows], query(sf_dir, "FROM src_transactions"))
    assert_placed_by_key([(row.account_id, row.dest_shard) for row in rows], 24)


def test_reshard_shrink(spark, sf_dir):
    rows = run_job(copies.reshard_shrink, spark, sf_dir).collect()
    assert_same_rows([row[2:] for row in rows], query(sf_dir, "FROM src_transactions"))
    assert_placed_by_key(
        [((row.trans_id, row.trans_date), row.dest_shard) for row in rows], 6
    )
    assert all(row.receiver == row.segment_no % 6 for row in rows)


def test_distribute_colocated(spark, sf_dir):
    rows = run_job(copies.distribute_colocated, spark, sf_dir).collect()
    expected_sql = """
        SELECT account_id, sum(is_account), sum(1 - is_account), 1, (SELECT count(*) FROM nation)
        FROM (SELECT account_id, 1 AS is_account FROM src_accounts UNION ALL SELECT account_id, 0 FROM src_transactions)
        GROUP BY account_id
    """
    assert_same_rows(
        [(*row[:4], row.replicated_rows) for row in rows], query(sf_dir, expected_sql)
    )
    assert_placed_by_key([(row.account_id, row.dest_shard) for row in rows], 12)


def test_distribute_randomly(spark, sf_dir):
    rows = run_job(copies.distribute_randomly, spark, sf_dir).collect()
    [(row_count, id_sum)] = query(
        sf_dir, "SELECT count(*), coalesce(sum(trans_id), 0) FROM src_transactions"
    )
    assert_same_rows(
        [(row.dest_shard, *row[2:]) for row in rows],
        [(shard, row_count, id_sum) for shard in range(12)],
    )
    assert sum(row.shard_rows for row in rows) == row_count
    mean = row_count / 12
    assert all(
        abs(row.shard_rows - mean) <= mean / 20 + 5 * math.sqrt(mean) for row in rows
    )


def test_cluster_by_key(spark, sf_dir, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = sorted(
        run_job(copies.cluster_by_key, spark, sf_dir).collect(), key=lambda row: row[:2]
    )
    assert_same_rows([row[2:] for row in rows], query(sf_dir, "FROM src_transactions"))
    sort_keys = [
        (
            r.account_id is None,
            r.account_id or 0,
            r.trans_date is None,
            r.trans_date or dt.date.min,
        )
        for r in rows
    ]
    assert sort_keys == sorted(sort_keys)
    row_counts = Counter(row.file_no for row in rows)
    assert [row[:2] for row in rows] == [
        (file_no, position)
        for file_no in range(len(row_counts))
        for position in range(row_counts[file_no])
    ]
