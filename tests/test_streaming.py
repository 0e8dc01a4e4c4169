import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tablehaul import Check, CsvFormat, RejectLimit, TableDef
from tablehaul.operators.compaction import select_folders_to_merge
from tablehaul.operators.verify import checksums
from tablehaul.plans.history import STATUS_SCHEMA
from tablehaul.sources.frames import create_local_df
from tablehaul.sources.records import fields_from_schema
from tablehaul.streaming.batches import (
    MOST_PARTS,
    MicroBatch,
    read_parquet_stream,
    start,
)
from tablehaul.streaming.sinks import (
    AppendSink,
    LatestStatusSink,
    FileLoadSink,
    RunningChecksumSink,
)
from tests.support import (
    assert_same_rows,
    make_range_partitions,
    collect_sorted_values,
    create_range_table,
    make_range_df,
    inclusive_range,
)


def run_with_crash(folder, batches, sink):
    """Run a stream that crashes after the sink writes the second batch but before Spark commits it, then restart."""
    batch_ids = []

    def crash_once(batch):
        sink(batch)
        batch_ids.append(batch.number)
        if batch_ids == [0, 1]:
            raise OSError("power cut")

    def run_query():
        stream = read_parquet_stream(
            batches[0].sparkSession,
            str(folder / "inbox"),
            batches[0].schema,
            files_per_batch=1,
        )
        start(stream, str(folder / "checkpoint"), crash_once).awaitTermination()

    for batch_id, batch_df in enumerate(batches):
        batch_df.coalesce(1).write.parquet(str(folder / "inbox" / str(batch_id)))
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_query()
    run_query()
    assert batch_ids == [0, 1, 1, 2]


def test_append_sink_is_idempotent_on_batch_replay(spark, warehouse, tmp_path):
    table = create_range_table(
        warehouse, "d.s.t", partitioning=make_range_partitions(2)
    )
    run_with_crash(
        tmp_path,
        [
            make_range_df(spark, 1, 60),
            make_range_df(spark, 61, 100),
            make_range_df(spark, 1, 1),
        ],
        AppendSink(table),
    )
    assert collect_sorted_values(table) == [1, *inclusive_range(1, 100)]
    assert warehouse.ledger.entries().agg(F.sum("rows_loaded")).first()[0] == 101


def test_running_checksums_match_full_recomputation(spark, warehouse, tmp_path):
    totals = warehouse.create_table(
        "d.s.t", TableDef.of("g int, row_count bigint, total bigint, checksum string")
    )
    group_key = F.nullif(F.col("i") % 3, F.lit(0))
    row_text = F.col("i").cast("string")
    batches = [
        make_range_df(spark, 1, 10),
        make_range_df(spark, 5, 30),
        make_range_df(spark, 1, 1),
    ]
    run_with_crash(
        tmp_path,
        batches,
        RunningChecksumSink(totals, {"g": group_key}, row_text, {"total": F.sum("i")}),
    )
    combined_df = batches[0].union(batches[1]).union(batches[2])
    assert_same_rows(
        totals.scan(), checksums(combined_df, row_text, [group_key], F.sum("i"))
    )


def test_late_entry_does_not_overwrite_newer_status(spark, warehouse, tmp_path):
    schema = STATUS_SCHEMA.replace("last_", "").removesuffix(", first_success string")
    entries = [
        (3, "run 3", "failed", None),
        (2, "run 2", "succeeded", 8),
        (1, "run 1", "succeeded", 7),
    ]
    statuses = warehouse.create_table("d.s.t", TableDef.of(STATUS_SCHEMA))
    batches = [
        create_local_df(spark, [("d", "s", "t", *entry)] * 2, schema)
        for entry in entries
    ]
    run_with_crash(tmp_path, batches, LatestStatusSink(statuses))
    assert_same_rows(
        statuses.scan(), [("d", "s", "t", 3, "run 3", "failed", None, "run 1")]
    )


def test_files_load_exactly_once_and_fail_independently(spark, warehouse, tmp_path):
    # Synthetic files, where x is a malformed record.
    contents = [(1, b""), (2, b"1\nx\n2\n3"), (3, b"4\nx")]
    table = create_range_table(warehouse, "d.s.t")
    log = warehouse.create_table(
        "d.s.log",
        TableDef.of("file_id int, record_count bigint, rejects bigint, status string"),
    )
    sink = FileLoadSink(
        table,
        log,
        CsvFormat(),
        fields_from_schema(table.definition.schema),
        RejectLimit(25, "percent"),
    )
    run_with_crash(
        tmp_path,
        [
            create_local_df(spark, [file], "file_id int, content binary")
            for file in contents
        ],
        sink,
    )
    assert collect_sorted_values(table) == [1, 2, 3]
    assert_same_rows(
        log.scan(), [(1, 0, 0, "skipped"), (2, 4, 1, "succeeded"), (3, 2, 1, "failed")]
    )
    assert_same_rows(
        table.errors().select("file_id", "raw_record"), [(2, "x"), (3, "x")]
    )


def test_status_sink_rewrites_only_affected_partitions(spark, warehouse):
    schema = STATUS_SCHEMA.replace("last_", "").removesuffix(", first_success string")
    sink = LatestStatusSink(
        warehouse.create_table("d.s.t", LatestStatusSink.definition(parts=4))
    )
    sink(
        MicroBatch(
            "log",
            0,
            create_local_df(
                spark,
                [("d", "s", f"t{n}", n, "run 1", "failed", 0) for n in range(40)],
                schema,
            ),
        )
    )
    parts_before = set(sink.statuses.manifest().parts)
    sink(
        MicroBatch(
            "log",
            1,
            create_local_df(
                spark, [("d", "s", "t7", 99, "run 2", "succeeded", 5)], schema
            ),
        )
    )
    assert (
        len(parts_before),
        len(parts_before - set(sink.statuses.manifest().parts)),
    ) == (4, 1)
    assert_same_rows(
        sink.statuses.scan().groupBy("status").count(),
        [("failed", 39), ("succeeded", 1)],
    )


def test_compaction_bounds_folder_count_across_batches(spark, warehouse, monkeypatch):
    monkeypatch.setattr("tablehaul.streaming.batches.MOST_PARTS", 3)
    table = create_range_table(warehouse, "d.s.t", checks=(Check("even", "i % 2 = 0"),))
    for batch_id in range(10):
        batch_df = make_range_df(spark, 2 * batch_id, 2 * batch_id + 1)
        MicroBatch("feed", batch_id, batch_df).append(table, batch_df, quarantine=True)
        assert (
            max(
                map(
                    len,
                    (table.manifest().parts, *table.manifest().error_folders.values()),
                )
            )
            <= 3
        )
    assert collect_sorted_values(table) == inclusive_range(0, 19)[::2]
    assert_same_rows(table.errors().select("i"), zip(inclusive_range(0, 19)[1::2]))


def test_compaction_bounds_write_amplification():
    folder_sizes, rows_rewritten = {}, 0
    for batch_id in range(10_000):
        folder_sizes[batch_id] = 1
        if to_merge := select_folders_to_merge(folder_sizes, MOST_PARTS):
            folder_sizes[-batch_id] = sum(map(folder_sizes.pop, to_merge))
            rows_rewritten += folder_sizes[-batch_id]
        assert len(folder_sizes) <= MOST_PARTS
    assert rows_rewritten < 10 * sum(folder_sizes.values())
