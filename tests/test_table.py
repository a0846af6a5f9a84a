"""Tests for table storage: full overwrites, monthly partition overwrites and append-only logs."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import collect_sorted_tuples
from wattshed.functions.months import NULL_MONTH
from wattshed.storage.table import Table

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1) for month in (1, 2, 3))
BASE_ROWS = [(1, JANUARY, "a"), (2, FEBRUARY, "b"), (3, FEBRUARY, "c"), (4, None, "d")]
SCHEMA = "id long, timestamp_utc timestamp_ntz, text string"


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "table")


@pytest.fixture(params=["written", "adopted"])
def table(request, spark, path, tmp_path) -> Table:
    monthly_table = reopen(spark, path)
    df = spark.createDataFrame(BASE_ROWS, SCHEMA)
    if request.param == "written":
        monthly_table.replace(df)
    else:
        df.write.parquet(str(tmp_path / "the input"))
        monthly_table.adopt(str(tmp_path / "the input"), df.schema)
    return monthly_table


def reopen(spark, path) -> Table:
    return Table(spark, path, by_month=True)


def test_overwrites_adds_and_clears_partitions_without_modifying_existing_files(
    spark, table, path
):
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in Path(path).parent.rglob("*.parquet")
    }
    table.replace_months(
        spark.createDataFrame([(2, FEBRUARY, "b2"), (5, MARCH, "e")], SCHEMA),
        [202402, 202403],
    )
    table.replace_months(
        spark.createDataFrame([(4, None, "d2")], SCHEMA),
        [NULL_MONTH, 202403],
        {"load": 2},
    )

    expected = [(1, JANUARY, "a"), (2, FEBRUARY, "b2"), (4, None, "d2")]
    reopened = reopen(spark, path)
    assert (collect_sorted_tuples(reopened.read()), reopened.notes) == (
        expected,
        {"load": 2},
    )
    assert collect_sorted_tuples(reopened.read([202402, 202403])) == expected[1:2]
    assert collect_sorted_tuples(reopened.read([202401, NULL_MONTH])) == [
        expected[0],
        expected[2],
    ]
    assert collect_sorted_tuples(reopened.read([])) == []
    assert all(
        file.stat().st_mtime_ns == mtime for file, mtime in original_mtimes.items()
    )
    assert any(folder.endswith("202403") for folder in reopened.unused_folders())


def test_failed_write_leaves_table_unchanged(spark, table, path):
    failing_df = table.read().withColumn(
        "text", F.when(F.col("id") == 3, F.raise_error("lost")).otherwise("")
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.replace(failing_df)
    assert collect_sorted_tuples(reopen(spark, path).read()) == BASE_ROWS


def test_reader_keeps_snapshot_and_conflicting_write_is_rejected(spark, path):
    first = reopen(spark, path)
    first.replace(spark.createDataFrame(BASE_ROWS, SCHEMA))
    second = reopen(spark, path)
    first.replace(first.read().filter("id = 1"))

    assert collect_sorted_tuples(second.read()) == BASE_ROWS
    assert first.origin != second.origin
    with pytest.raises(FileExistsError):
        second.replace_months(second.read([202402]), [202402])


def test_log_supports_multiple_writers_and_is_readable_after_copy(
    spark, path, tmp_path
):
    first = Table(spark, path)
    second = Table(spark, path)
    first.append(spark.range(0, 1), {"first": 1})
    second.append(spark.range(1, 2), {"second": 1})

    copied_table = Table(spark, shutil.copytree(path, str(tmp_path / "copy")))
    assert collect_sorted_tuples(copied_table.read()) == [(0,), (1,)]
    assert copied_table.notes == {"first": 1, "second": 1}
    assert all("/copy/" in folder for folder in copied_table.folders)


def test_invalid_operations_raise_errors(spark, path):
    monthly_table = reopen(spark, path)
    df = spark.createDataFrame(BASE_ROWS, SCHEMA)
    with pytest.raises(FileNotFoundError):
        monthly_table.read()
    with pytest.raises(ValueError, match="not appended rows"):
        monthly_table.append(df)
    with pytest.raises(ValueError, match="months to replace"):
        monthly_table.replace_months(df, [202401])
