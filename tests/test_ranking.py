import numpy as np
from pyspark.sql import functions as F

from liftledger.operators.ranking import (
    deduplicate_by_key,
    rank_top_n,
    with_preceding_total,
)
from tests.support import (
    get_physical_plan,
    settings,
    table,
    to_pandas,
    collect_sorted_rows,
)


def test_deduplicate_keeps_latest_row_and_breaks_ties_by_smallest_values(spark):
    df = table(
        spark,
        "key int, name string, size int, day date",
        [
            (1, "a", 1, "2026-01-01"),
            (1, None, None, "2026-02-01"),
            (2, None, 1, "2026-01-01"),
            (2, "b", None, "2026-01-01"),
            (2, "b", 9, "2026-01-01"),
            (2, "b", 9, "2026-01-01"),
            (2, "a", 0, None),
        ],
    )
    assert collect_sorted_rows(
        deduplicate_by_key(df, ["key"], newest="day").drop("day")
    ) == [(1, None, None), (2, "b", 9)]
    assert collect_sorted_rows(deduplicate_by_key(df.select("key"), ["key"])) == [
        (1,),
        (2,),
    ]


def test_hot_key_is_reduced_before_shuffle(spark):
    df = spark.range(1_000).select((F.col("id") % 2).alias("key"), "id")
    pre_shuffle_plan = get_physical_plan(deduplicate_by_key(df, ["key"])).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_running_totals_continue_across_partitions(spark):
    df = spark.range(5_000).select(
        F.hash("id").alias("order"), (F.col("id") % 4).alias("size")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df, total = with_preceding_total(
            df, [F.col("order")], F.col("size"), "before"
        )
    actual = to_pandas(result_df, "order")
    assert total == actual["size"].sum()
    assert np.array_equal(actual.before, actual["size"].cumsum() - actual["size"])


def test_running_totals_handle_empty_input(spark):
    result_df, total = with_preceding_total(
        spark.range(0), [F.col("id")], F.lit(1), "position"
    )
    assert (result_df.count(), total) == (0, 0)


def test_top_n_ranks_start_at_one(spark):
    df = table(
        spark, "name string, score int", [("c", 5), ("a", 1), ("b", 5), ("d", 9)]
    )
    order_by = [-F.col("score"), F.col("name")]
    assert collect_sorted_rows(rank_top_n(df, order_by, 3, "place")) == [
        (1, "d", 9),
        (2, "b", 5),
        (3, "c", 5),
    ]
    assert rank_top_n(df, order_by, 10, "place").count() == 4
