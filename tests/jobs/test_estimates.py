"""Check that estimates and predictions stay within their stated error bounds."""

import bisect
import math
import statistics

from tablehaul.jobs import planning, profiling
from tablehaul.jobs.inputs_sql import with_leaf_partition
from tests.jobs.results import run_job
from tests.support import assert_same_rows, query


def nodes(*levels):
    return f"(SELECT unnest([{', '.join(levels)}, 'root']) AS node, * FROM {with_leaf_partition('src_transactions')})"


def test_distinct_counts_are_within_five_percent(spark, sf_dir):
    exact_counts = {
        (node, name): counts
        for name in ("trans_id", "account_id", "memo")
        for node, *counts in query(
            sf_dir,
            f"SELECT node, count({name}), count(DISTINCT {name}) FROM {nodes('leaf_name', 'range_name')} GROUP BY node",
        )
    }
    rows = run_job(profiling.distinct_counts_approx, spark, sf_dir).collect()
    assert_same_rows([row[:2] for row in rows], exact_counts)
    for row in rows:
        non_null, distinct = exact_counts[row[:2]]
        assert row.non_null == non_null
        assert abs(row.distinct_estimate - distinct) <= distinct * 0.05


def test_decile_rank_error_is_within_one_percent(spark, sf_dir):
    sql = f"SELECT node, list(amount ORDER BY amount) FROM {nodes('leaf_name')} WHERE amount IS NOT NULL GROUP BY node"
    amounts = dict(query(sf_dir, sql))
    rows = run_job(profiling.histogram_bounds_approx, spark, sf_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(node, n, len(amounts[node])) for node in amounts for n in range(1, 10)],
    )
    for node, bound_no, count, bound in rows:
        min_rank = bisect.bisect_left(amounts[node], bound) + 1
        max_rank = bisect.bisect_right(amounts[node], bound)
        tolerance = count / 100 + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= bound_no * count / 10 <= max_rank + tolerance
        )


def test_copy_time_predictions_beat_median_baseline_on_holdout_run(spark, sf_dir):
    entries_sql = """
        SELECT DISTINCT entry_id, route, rows_sent, if(elapsed_s > 0 AND isfinite(elapsed_s), ln(elapsed_s), NULL)
        FROM copy_log WHERE status = 'succeeded' AND run_stamp {} (SELECT max(run_stamp) FROM copy_log)
    """
    train_labels = [
        entry[3]
        for entry in query(sf_dir, entries_sql.format("<"))
        if entry[3] is not None
    ]
    holdout = query(sf_dir, entries_sql.format("="))

    rows = run_job(planning.predict_copy_seconds, spark, sf_dir).collect()
    assert_same_rows([row[:3] for row in rows], [entry[:3] for entry in holdout])
    assert all(0 < row.predicted_s < math.inf for row in rows)
    if len(train_labels) >= 200:
        log_predictions = {row.entry_id: math.log(row.predicted_s) for row in rows}
        complete_entries = [entry for entry in holdout if None not in entry]
        median = statistics.median(train_labels)
        model_error = sum(
            abs(log_predictions[entry[0]] - entry[3]) for entry in complete_entries
        )
        assert model_error <= 0.4 * sum(
            abs(median - entry[3]) for entry in complete_entries
        )
