import pytest
from pyspark.sql import functions as F

from tablehaul.operators import verify
from tablehaul.sources.frames import create_local_df
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("lines", "digest"),
    [
        ([], "0" * 32),
        (["a", "a"], "0" * 32),
        (["a"], "0cc175b9c0f1b6a831c399e269772661"),
        (["b", "a"], "9e2a2a47265f99440b1485951c4671ee"),
        ([str(n) for n in range(100, 0, -1)], "80fe13f9b1c93df72da868f64128cdff"),
    ],
)
def test_known_checksums(spark, lines, digest):
    assert_same_rows(
        verify.checksums(create_local_df(spark, zip(lines), "s string"), F.col("s")),
        [(len(lines), digest)],
    )
    file_df = create_local_df(spark, [("\r\n".join(lines).encode(),)], "content binary")
    assert_same_rows(verify.file_checksums(file_df, []), [(1, len(lines), digest)])


# Pairs of different tables that collide on row count, sum, XOR or Spark's built-in hash.
CHECKSUM_COLLISION_CASES = [
    ([("a", None, None)], [(None, "a", None)]),
    ([("ab", "", None)], [("a", "b", None)]),
    ([("", None, None)], [("N", None, None)]),
    ([(None, None, ["a", None])], [(None, None, [None, "a"])]),
    ([(None, None, [])], [(None, None, None)]),
    ([("a", "x", None), ("b", "y", None)], [("a", "y", None), ("b", "x", None)]),
    (
        [("a", "", None)] * 3 + [("b", "", None)],
        [("a", "", None)] + [("b", "", None)] * 3,
    ),
]


def test_fingerprints_distinguish_tables_with_checksum_collisions(spark):
    schema = "pair int, a string, b string, c array<string>"
    left, right = (
        create_local_df(
            spark, [(n, *row) for n, rows in enumerate(side) for row in rows], schema
        )
        for side in zip(*CHECKSUM_COLLISION_CASES)
    )
    assert [
        row.status for row in verify.reconcile(left, right, ["pair"]).collect()
    ] == ["differs"] * len(CHECKSUM_COLLISION_CASES)
    assert {
        row.status
        for row in verify.reconcile(left, left.repartition(3), ["pair"]).collect()
    } == {"match"}
    left_fingerprints, right_fingerprints = (
        set(verify.portable_fingerprints(df, ["pair"]).collect())
        for df in (left, right)
    )
    assert not left_fingerprints & right_fingerprints


def test_row_differences_count_duplicates_and_treat_nan_as_equal(spark):
    nan = float("nan")
    left, right = (
        create_local_df(spark, zip(values), "x double")
        for values in ([nan, None, 1, 1], [nan, None, None, 2])
    )
    assert_same_rows(
        verify.row_differences(left, right), [(None, 1, 2), (1.0, 2, 0), (2.0, 0, 1)]
    )


def test_column_differences_detect_signed_zero_mismatch(spark):
    nan = float("nan")
    schema = "id int, x double, xs array<float>"
    left = create_local_df(
        spark, [(1, -0.0, [-0.0]), (2, nan, [nan]), (3, 1.0, None)], schema
    )
    right = create_local_df(
        spark, [(1, 0.0, [0.0]), (2, nan, [nan]), (3, None, None)], schema
    )
    assert_same_rows(
        verify.column_differences(left, right, ["id"]),
        [("x", 3, 2, 1, 0), ("xs", 3, 1, 0, 0)],
    )


def test_detects_replica_drift(spark):
    df = create_local_df(
        spark,
        [("a", 3), ("b", 3), ("b", 4), ("a", 4), ("a", 5), ("a", 5)],
        "v string, shard int",
    )
    assert_same_rows(
        verify.replica_drift(df, "shard"), [(3, 2, True), (4, 2, True), (5, 2, False)]
    )
