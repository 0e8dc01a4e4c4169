"""Test job side outputs and execution plan guarantees."""

from collections import Counter

from tablehaul import Warehouse
from tablehaul.jobs import copies, file_loads, planning, unloads
from tests.jobs.results import get_latest_work_folder
from tests.jobs.test_file_loads import files, rejects, parse_typed_csv
from tests.support import assert_same_rows, get_executed_plan, query


def test_csv_load_writes_failed_files_error_records_and_ledger_entries(spark, sf_dir):
    loaded_count = file_loads.load_csv_transfers(spark, sf_dir).count()
    warehouse = Warehouse(spark, str(get_latest_work_folder(spark, "warehouse")))
    records_by_file = {file: parse_typed_csv(file) for file in files(sf_dir, "wire")}
    failed_ids = [
        f.file_id
        for f, records in records_by_file.items()
        if rejects(records) or f.rows_sent not in (None, len(records))
    ]
    assert_same_rows(
        warehouse.table("dw.public.failed_files").scan().select("file_id"),
        zip(failed_ids),
    )
    assert warehouse.table("dw.public.records").errors().count() == sum(
        map(rejects, records_by_file.values())
    )
    ledger_df = warehouse.ledger.entries().select("rel_name", "rows_loaded")
    assert_same_rows(
        ledger_df, [("records", loaded_count), ("failed_files", len(failed_ids))]
    )


def test_writes_result_lists_per_run(spark, sf_dir):
    expected = Counter()
    for row in planning.run_report(spark, sf_dir).collect():
        expected.update(
            {
                (row.run_stamp, status): row[status]
                for status in ("succeeded", "skipped", "failed")
            }
        )
    result_lists_df = spark.read.text(
        str(get_latest_work_folder(spark, "result-lists"))
    ).selectExpr("string(run_stamp)", "status")
    assert_same_rows(result_lists_df, expected.elements())


def test_writes_skip_list_per_run(spark, sf_dir):
    skipped_df = planning.compact_skip_list(spark, sf_dir)
    folder = get_latest_work_folder(spark, "skip-lists")
    skip_lists_df = spark.read.text(str(folder / "lists")).selectExpr(
        "string(run_stamp)", r"split(value, '\t')[0]"
    )
    assert_same_rows(skip_lists_df, skipped_df.select("run_stamp", "reason"))
    summary_df = spark.read.json(str(folder / "summary")).select(
        "run_stamp", "reason", "count"
    )
    assert_same_rows(summary_df, skipped_df.groupBy("run_stamp", "reason").count())


def test_writes_fixed_width_overflow_rows_to_error_table(spark, sf_dir):
    written_count = unloads.unload_fixed_width(spark, sf_dir).count()
    rejected_count = spark.read.parquet(
        str(get_latest_work_folder(spark, "misfits"))
    ).count()
    assert [(written_count + rejected_count,)] == query(
        sf_dir, "SELECT count(*) FROM src_transactions"
    )


def test_colocated_join_avoids_shuffle(spark, sf_dir):
    assert "Exchange" not in get_executed_plan(
        copies.join_colocated_tables(spark, sf_dir)
    )


def test_map_column_types(spark, sf_dir):
    counts_sql = """
        SELECT type_name, count(*), count(DISTINCT rel_id) FROM catalog_columns JOIN catalog_relations USING (rel_id)
        WHERE side = 'src' AND kind IN ('table', 'leaf') AND NOT is_dropped AND db_name !~ 'template[01]'
          AND schema_name !~ 'information_schema|gp_toolkit|gpexpand|pg_(bitmapindex|ext_aux|temp_.*)'
        GROUP BY type_name"""
    mapping_df = planning.map_column_types(spark, sf_dir)
    assert_same_rows(
        mapping_df.select("type_name", "column_count", "table_count"),
        query(sf_dir, counts_sql),
    )
    type_mapping = {
        row.type_name: (row.spark_type, row.kept_as_text)
        for row in mapping_df.collect()
    }
    assert (type_mapping["integer"], type_mapping["text"]) == (
        ("int", False),
        ("string", False),
    )
    assert all(
        spark_type == "string"
        for spark_type, kept_as_text in type_mapping.values()
        if kept_as_text
    )
