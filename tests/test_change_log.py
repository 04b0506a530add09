"""Tests for the append-only change log with replayed, interrupted and missing change sets."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from liftledger.sources.changes import ChangeLog
from tests.support import collect_sorted_rows


@pytest.fixture
def log(spark, tmp_path) -> ChangeLog:
    return ChangeLog(spark, str(tmp_path / "a log"))


def test_append_is_idempotent_and_does_not_affect_existing_readers(spark, log):
    log.append(0, spark.range(2))
    snapshot = log.read()
    for _ in range(2):
        log.append(1, spark.range(5, 6))
    assert collect_sorted_rows(log.read()) == [(0,), (1,), (5,)]
    assert (
        collect_sorted_rows(snapshot)
        == collect_sorted_rows(log.read(1))
        == collect_sorted_rows(log.read_set(0))
        == [(0,), (1,)]
    )
    assert collect_sorted_rows(log.read_set(-1)) == [(5,)]


def test_failed_and_uncommitted_writes_are_ignored(spark, log):
    log.append(0, spark.range(1))
    with pytest.raises(PySparkException, match="stopped halfway"):
        log.append(
            1,
            spark.range(8).where(
                F.assert_true(F.col("id") < 7, "stopped halfway").isNull()
            ),
        )
    writer_without_marker = spark.range(50, 60).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet((log.root / "change=1/attempt=stopped").path)
    assert collect_sorted_rows(log.read()) == [(0,)]
    log.append(1, spark.range(1, 3))
    assert collect_sorted_rows(log.read()) == [(0,), (1,), (2,)]


def test_change_sets_preserve_order_and_initial_schema(spark, log):
    for number in range(11):
        log.append(
            number,
            spark.sql(f"SELECT CAST({number} AS DECIMAL({5 + 3 * number}, 2)) AS n"),
        )
    assert log.read().dtypes == [("n", "decimal(5,2)")]
    assert collect_sorted_rows(log.read(3)) == [
        (0,),
        (1,),
        (2,),
    ] and collect_sorted_rows(log.read_set(-1)) == [(10,)]


def test_missing_change_set_raises(spark, log):
    with pytest.raises(FileNotFoundError, match="number 0"):
        log.read()
    log.append(0, spark.range(1))
    with pytest.raises(FileNotFoundError, match="number 1"):
        log.append(2, spark.range(1))
    spark.range(1).write.parquet((log.root / "change=2/attempt=stray").path)
    with pytest.raises(FileNotFoundError, match="number 1"):
        log.read()
