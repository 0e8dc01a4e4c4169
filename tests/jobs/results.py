"""Helpers to run a job, validate its result schema and locate its intermediate output."""

from pathlib import Path

from pyspark.sql.types import StructType


def read_result_columns(folder):
    return dict(
        line.split(": ", 1)
        for line in (folder / "result_columns.txt").read_text().splitlines()
    )


RESULT_COLUMNS = read_result_columns(Path(__file__).parent)


def run_job(job, spark, sf_dir, expected_schemas=RESULT_COLUMNS):
    result_df = job(spark, sf_dir)
    if job.__name__ in expected_schemas:
        expected = StructType.fromDDL(expected_schemas[job.__name__])
        assert result_df.dtypes == [
            (field.name, field.dataType.simpleString()) for field in expected
        ]
    return result_df


def get_latest_work_folder(spark, prefix):
    """Return the most recently modified job working directory with the given prefix."""
    folders = Path(spark.conf.get("spark.checkpoint.dir")).glob(f"{prefix}-*")
    return max(folders, key=lambda folder: folder.stat().st_mtime_ns)
