import pytest
from pyspark.sql import functions as F

from liftledger.operators import joins
from liftledger.operators.joins import (
    join_date_ranges,
    join_skewed,
    join_small,
    join_deduplicated,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    settings,
    table,
    collect_sorted_rows,
)

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have hot key 7 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 3 == 1, F.col("id") % 5_000
    )
    return spark.range(0, 150_000, numPartitions=6).select(key.alias("key"), "id")


@pytest.fixture
def lookup(spark):
    keys = spark.range(4_000).union(spark.range(7, 9))
    return keys.select(
        F.col("id").cast("int").alias("key"), (F.col("id") * 2).alias("value")
    )


def fingerprint(df) -> tuple:
    return tuple(df.agg(F.count("*"), F.sum(F.hash(*df.columns))).first())


def get_max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, lookup, how):
    salted = join_skewed(skewed, lookup, ["key"], how)
    plain = skewed.join(lookup, "key", how)
    assert "_piece" in get_physical_plan(salted)
    assert salted.columns == plain.columns
    assert fingerprint(salted) == fingerprint(plain)


def test_salted_join_distributes_hot_key_with_identical_rows(spark, lookup):
    hot_key_df = spark.range(0, 900_000, numPartitions=32).select(
        F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id"))
    )
    with settings(spark, SHUFFLE_JOIN_CONF):
        assert (
            get_max_partition_share(hot_key_df.toDF("key").join(lookup, "key", "left"))
            > 0.5
        )
        assert (
            get_max_partition_share(
                join_skewed(hot_key_df.toDF("key"), lookup, ["key"], "left")
            )
            < 0.25
        )


def test_salted_join_preserves_unhashable_columns(skewed, lookup):
    tags = F.create_map(F.lit("n"), "id")
    df = skewed.withColumns(
        {"nested": F.struct(F.array(tags)), "loose": F.col("id").cast("variant")}
    )
    salted = join_skewed(df, lookup, ["key"], "left_semi")
    assert (
        salted.dtypes == df.dtypes
        and salted.count() == skewed.join(lookup, "key", "left_semi").count()
    )


def test_join_without_hot_keys_is_not_salted(spark, lookup):
    assert "_piece" not in get_physical_plan(
        join_skewed(spark.range(50_000).toDF("key"), lookup, ["key"])
    )


def test_salted_join_rejects_unsupported_join_type(skewed, lookup):
    with pytest.raises(ValueError, match="salted join"):
        join_skewed(skewed, lookup, ["key"], "full")


@pytest.mark.parametrize("limit", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_lookup_is_broadcast_only_within_size_limits(
    spark, skewed, lookup, monkeypatch, limit
):
    with settings(spark, SHUFFLE_JOIN_CONF):
        broadcast = join_small(skewed, lookup, ["key"])
        assert "BroadcastHashJoin" in get_physical_plan(broadcast)
        monkeypatch.setattr(joins, limit, 100)
        shuffled = join_small(skewed, lookup, ["key"])
        assert "Broadcast" not in get_physical_plan(shuffled)
        assert fingerprint(shuffled) == fingerprint(broadcast)


def test_deduplicated_join_preserves_left_rows_without_fan_out(spark):
    left = table(spark, "key string, n int", [("a", 1), ("a", 1), ("b", 2), (None, 3)])
    right = table(
        spark,
        "key string, name string",
        [("a", "z"), ("a", None), ("a", "y"), (None, "x")],
    )
    assert collect_sorted_rows(join_deduplicated(left, right, ["key"])) == [
        ("a", 1, "y"),
        ("a", 1, "y"),
        ("b", 2, None),
        (None, 3, None),
    ]
    assert_same_rows(
        join_deduplicated(left, right.limit(0), ["key"]).drop("name"), left
    )
    assert join_deduplicated(left, None, ["key"]) is left


def test_date_range_join_matches_plain_range_join(spark):
    days = spark.range(120).select(
        F.expr("date_add(DATE '2025-12-15', int(id))").alias("date")
    )
    bounds = [
        ("2025-12-31", "2026-03-01"),
        ("2026-01-31", "2026-01-31"),
        ("2026-02-02", "2026-01-01"),
    ]
    ranges = table(spark, "first date, last date", [*bounds, (None, "2026-02-01")])
    matched = join_date_ranges(days, ranges, F.col("first"), F.col("last"))
    assert "NestedLoop" not in get_physical_plan(matched)
    assert_same_rows(
        matched, days.join(ranges, F.col("date").between(F.col("first"), F.col("last")))
    )


@pytest.mark.parametrize(
    ("rows", "width", "is_small"),
    [(50, 10, True), (50, 1_000, True), (50, 100_000, False)],
)
def test_lookup_byte_size_is_checked_before_collecting(
    spark, monkeypatch, rows, width, is_small
):
    lookup_df = spark.range(rows).withColumn("name", F.repeat(F.lit("x"), width))
    collected = []
    original_to_arrow = type(lookup_df).toArrow
    monkeypatch.setattr(
        type(lookup_df),
        "toArrow",
        lambda df: collected.append(original_to_arrow(df)) or collected[-1],
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 2**20)
    with settings(spark, SHUFFLE_JOIN_CONF):
        joined = join_small(spark.range(100), lookup_df, ["id"])
        assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_small
        assert joined.agg(F.sum(F.length("name"))).first()[0] == rows * width
    assert sum(arrow_table.nbytes for arrow_table in collected) <= 2**20
