"""Tests for warehouses, exports, versioned tables, the checkpoint directory and JDBC sources."""

import csv
from contextlib import closing
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.csv
import pyarrow.dataset
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from liftledger import (
    Database,
    DataCheckError,
    Period,
    SchemaError,
    SizeLimitError,
    Warehouse,
)
from liftledger.queries.uplift import predictions_csv_export, predictions_parquet_export
from liftledger.sources.database import build_partition_predicates
from liftledger.sources.exports import CSV, PARQUET, write_export, read_export
from liftledger.sources.schemas import ORDERS
from liftledger.sources.small import collect_bounded
from liftledger.sources.versioned import BucketSpec, VersionedTable
from liftledger.sources.workspace import (
    make_unique_path,
    materialize,
    get_checkpoint_dir,
)
from tests.support import assert_same_rows, table, collect_sorted_rows


def test_schema_errors_describe_each_problem(spark, odd_warehouse):
    invalid_df = odd_warehouse.orders.drop("store_rk").withColumn(
        "discount_amt", F.lit("none")
    )
    with pytest.raises(
        SchemaError,
        match=r"discount_amt is string, not decimal\(18,2\); store_rk is missing",
    ):
        Warehouse.of(spark, store_orders=invalid_df).orders.count()
    with pytest.raises(SchemaError, match="cities does not exist"):
        Warehouse.of(spark).cities.count()


def test_accepts_compatible_types(spark, odd_warehouse):
    retyped_columns = {
        "customer_rk": F.col("order_id"),
        "discount_amt": F.lit(1.5),
        "created_dttm": F.current_date(),
    }
    orders_df = Warehouse.of(
        spark, store_orders=odd_warehouse.orders.withColumns(retyped_columns)
    ).orders
    assert dict(orders_df.dtypes)["created_dttm"] == "timestamp_ntz"


def test_reads_tables_from_catalog(spark, odd_warehouse):
    odd_warehouse.cities.createOrReplaceGlobalTempView("cities")
    warehouse = Warehouse.in_catalog(spark, "global_temp")
    assert_same_rows(warehouse.cities, odd_warehouse.cities)
    assert not warehouse.has("customer_bridge")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "things", 3)) == 3
    with pytest.raises(SizeLimitError, match="at most 3 things"):
        collect_bounded(spark.range(4), "things", 3)
    assert not issubclass(SizeLimitError, DataCheckError)


def test_intermediate_results_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).rglob("rdd-*"))
    df = materialize(spark.range(5))
    assert (
        set(Path(checkpoint_dir).rglob("rdd-*")) - existing_checkpoints
        and df.count() == 5
    )
    assert make_unique_path(spark, "x").startswith(checkpoint_dir) and make_unique_path(
        spark, "x"
    ) != make_unique_path(spark, "x")


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


@pytest.mark.parametrize("file_format", [CSV, PARQUET])
def test_export_round_trips_and_replaces_previous_export(spark, tmp_path, file_format):
    texts = [
        "",
        None,
        " padded ",
        "007",
        'a,"b"',
        '""',
        '"',
        "one\ntwo",
        "one\r\ntwo",
        "end\r",
        "\n",
        "\t",
        "Ёлка 🙂",
    ]
    texts += [
        "back\\slash\\",
        '\\"',
        "#comment",
        "null",
        "\\N",
        chr(0xFEFF) + "mark",
        "x" * 50_000,
    ]
    numbers = [0.1 + 0.2, -1e-300, 1.7976931348623157e308, None]
    rows = [
        (text, numbers[i % 4], "2026-02-26" if i % 2 else None, text)
        for i, text in enumerate(texts)
    ]
    df = table(spark, "first string, number double, day date, last string", rows)
    export_dir = str(tmp_path / "not" / "yet there")
    write_export(df.limit(3), export_dir, file_format)
    write_export(df, export_dir, file_format)
    assert collect_sorted_rows(
        read_export(spark, export_dir, file_format)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize(
    ("query", "kind"),
    [(predictions_csv_export, "csv"), (predictions_parquet_export, "parquet")],
)
def test_export_rerun_leaves_no_duplicates_for_external_readers(
    spark, tiny_dir, tmp_path, query, kind
):
    first_ids, second_ids = (
        sorted(
            row.customer_rk for row in query(spark, tiny_dir, str(tmp_path)).collect()
        )
        for _ in "12"
    )
    spark_result = spark.read.load(
        str(tmp_path), kind, header=True, multiLine=True, escape='"'
    ).toArrow()
    convert_options = pyarrow.csv.ConvertOptions(
        column_types={"customer_rk": pyarrow.string()}
    )
    file_format = (
        pyarrow.dataset.CsvFileFormat(convert_options=convert_options)
        if kind == "csv"
        else kind
    )
    arrow_result = pyarrow.dataset.dataset(tmp_path, format=file_format).to_table(
        ["customer_rk"]
    )
    assert first_ids == second_ids == sorted(set(first_ids))
    assert all(
        sorted(result["customer_rk"].to_pylist()) == first_ids
        for result in (spark_result, arrow_result)
    )


def test_export_creates_version_only_on_change_and_ignores_failed_writes(
    spark, tmp_path
):
    df = table(spark, "a string, b string", [("x", None), ("x", None), ("", "y")])
    export_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_export(spark, export_dir)
    with pytest.raises(PySparkException):
        write_export(
            spark.range(3).select(
                F.raise_error(F.lit("Made up for the test")).cast("string").alias("a")
            ),
            export_dir,
        )
    first_path = write_export(df, export_dir)
    assert (
        write_export(df.repartition(2), export_dir) == first_path
        and spark.read.parquet(export_dir).count() == 3
    )
    changed_dfs = [df.distinct(), df.toDF("b", "a").select("a", "b"), df.toDF("a", "c")]
    assert (
        len(
            {
                first_path,
                *(write_export(changed_df, export_dir) for changed_df in changed_dfs),
                write_export(changed_dfs[-1], export_dir, CSV),
            }
        )
        == 5
    )
    assert collect_sorted_rows(spark.read.parquet(first_path)) == collect_sorted_rows(
        df
    )


def test_csv_export_is_readable_by_standard_parser(spark, tmp_path):
    rows = [("Ясень", 1.5), ('a,"b"\r\nc', 2.5), ("end\r", 3.5)]
    export_path = write_export(
        table(spark, "city string, y double", rows), str(tmp_path), CSV
    )
    actual = []
    for part_file in Path(export_path).glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            actual += [
                (row["city"], float(row["y"])) for row in csv.DictReader(csv_file)
            ]
    assert sorted(actual) == sorted(rows)


def test_replace_overwrites_only_affected_partitions(spark, tmp_path):
    def open_table() -> VersionedTable:
        return VersionedTable(spark, str(tmp_path), F.col("key"))

    open_table().replace(
        table(spark, "key int, n int", [(1, 1), (2, 1), (3, 1)]), note="first"
    )
    unchanged_paths = open_table().paths([1])
    snapshot_df = open_table().read([2, 3])
    open_table().replace(table(spark, "key int, n int", [(2, 2)]), partitions=[3])
    assert (
        collect_sorted_rows(open_table().read()) == [(1, 1), (2, 2)]
        and open_table().paths([1]) == unchanged_paths
    )
    assert collect_sorted_rows(snapshot_df) == [(2, 1), (3, 1)]
    assert (
        open_table().version.notes == {"note": "first"}
        and open_table().superseded() == []
    )
    with pytest.raises(SchemaError, match="has the columns"):
        open_table().replace(table(spark, "key int, other int", [(2, 2)]))
    open_table().replace(table(spark, "key int, n int", []), partitions=[1, 2])
    assert open_table().read().columns == ["key", "n"] and open_table().read().isEmpty()
    assert str(Path(unchanged_paths[0]).parent) in open_table().superseded()


def test_failed_or_conflicting_write_leaves_table_unchanged(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versioned_table.read()
    concurrent_writer = VersionedTable(spark, str(tmp_path))
    versioned_table.replace(spark.range(3))
    with pytest.raises(PySparkException, match="stopped halfway"):
        versioned_table.replace(
            spark.range(8).where(
                F.assert_true(F.col("id") < 7, "stopped halfway").isNull()
            )
        )
    with pytest.raises(FileExistsError):
        concurrent_writer.replace(spark.range(5))
    assert VersionedTable(spark, str(tmp_path)).read().count() == 3


def test_table_keeps_original_bucket_count(spark, tmp_path):
    for num_buckets in (2, 7):
        VersionedTable(spark, str(tmp_path), BucketSpec(["id"], num_buckets)).replace(
            spark.range(50)
        )
    versioned_table = VersionedTable(spark, str(tmp_path))
    assert len(versioned_table.paths()) == 2 and collect_sorted_rows(
        versioned_table.read()
    ) == [(key,) for key in range(50)]


def test_reads_orders_over_jdbc_in_partitions(spark, tmp_path):
    timestamps = [
        "2026-01-19 23:59:59.999999",
        "2026-01-20 00:00:00",
        "2026-01-21 00:00:00",
        "2026-01-22 10:11:12.000013",
    ]
    timestamps += ["2026-01-24 00:00:00", "2026-01-24 00:00:00.000001"]
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    database = Database(f"jdbc:derby:memory:{tmp_path.name}", fetch_rows=2)
    cities_df = table(
        spark, "city_dk bigint, city string", [(1, "Arden"), (2, "Ясень")]
    )
    cities_df.toDF("CITY_DK", "CITY").write.jdbc(f"{database.url};create=true", "towns")
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url)
    ) as connection:
        execute = connection.createStatement().execute
        execute(
            """CREATE TABLE store_orders (order_id BIGINT, customer_rk VARCHAR(9), created_dttm TIMESTAMP,
                   paid_wo_bonuses_amt DECIMAL(18,2), discount_amt DECIMAL(18,2), promo_code VARCHAR(9),
                   store_rk BIGINT)"""
        )
        for ts in [*map(repr, timestamps * 2), "NULL"]:
            execute(
                f"INSERT INTO store_orders VALUES (NULL, ' 7я ', {ts}, 0.07, NULL, '', 3)"
            )

    expected_df = table(
        spark,
        ORDERS,
        [(None, " 7я ", ts, "0.07", None, "", 3) for ts in timestamps[1:5] * 2],
    )
    period = Period("2026-01-20", "2026-01-24")
    for num_partitions in (1, 4, 7):
        assert_same_rows(
            replace(database, order_slices=num_partitions).orders(spark, period),
            expected_df,
        )
    assert (
        database.orders(spark, Period.half_open("2026-01-20", "2026-01-24")).count()
        == 6
    )
    assert database.orders(spark, Period("2026-01-21", "2026-01-21")).count() == 2

    table_names = {"store_orders": "store_orders", "cities": "towns"}
    predicates = {"cities": ["city_dk < 2", "city_dk >= 2"]}
    warehouse = Warehouse.in_database(spark, database, period, table_names, predicates)
    assert_same_rows(warehouse.orders, expected_df)
    assert_same_rows(warehouse.cities, cities_df)
    assert not warehouse.has("customer_bridge")


def test_validates_database_settings(spark):
    # The host and credentials are dummy test values.
    database = Database.postgres(
        "db.invalid", 5432, "sales", "analyst", "made-up-password"
    )
    assert (
        "made-up-password" not in repr(database)
        and database.properties()["fetchsize"] == "200000"
    )
    with pytest.raises(ValueError, match="all required"):
        Database.postgres("db.invalid", 5432, "sales", "analyst", "")
    with pytest.raises(ValueError, match="fetch_rows"):
        Database(database.url, fetch_rows=200_001)
    with pytest.raises(ValueError, match="Not a table name"):
        database.table(spark, "orders; DROP TABLE orders")
    with pytest.raises(ValueError, match="a start, an end"):
        build_partition_predicates(Period("2026-01-01", None), 4)
