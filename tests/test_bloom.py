"""Tests for the semi-join that applies a Bloom filter before the shuffle."""

import pytest
from pyspark.sql import functions as F

from liftledger.operators import bloom
from tests.support import assert_same_rows, get_physical_plan, settings, table


@pytest.fixture
def bridge(spark):
    return spark.range(200_000).select(
        F.when(F.col("id") % 50 > 0, F.hex(F.col("id") % 150_000)).alias("key"), "id"
    )


@pytest.fixture
def audience(spark):
    return spark.range(1, 150_000, 500).select(F.hex("id").alias("key"))


def test_small_audience_prunes_most_bridge_rows_before_shuffle(spark, bridge, audience):
    expected = bridge.join(audience, "key", "left_semi")
    assert (
        expected.count()
        <= bloom.apply_bloom_filter(bridge.dropna(), audience, ["key"]).count()
        < 0.01 * bridge.count()
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        keys_df = audience.union(audience).union(
            table(spark, "key string", [(None,), ("absent",)])
        )
        joined = bloom.bloom_semi_join(bridge, keys_df, ["key"])
        plan = get_physical_plan(joined)
        assert (
            plan.index("SortMergeJoin")
            < plan.index("Exchange hashpartitioning")
            < plan.index("BroadcastHashJoin")
        )
        assert_same_rows(joined, expected)


@pytest.mark.parametrize("max_words", [1, 16], ids=["too full to send", "crowded"])
def test_filter_at_size_limit_has_no_false_negatives(
    bridge, audience, monkeypatch, max_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    joined = bloom.bloom_semi_join(bridge, audience, ["key"])
    assert ("_bits" in get_physical_plan(joined)) == (max_words > 1)
    assert_same_rows(joined, bridge.join(audience, "key", "left_semi"))


def test_empty_keys_match_nothing_and_mismatched_key_types_raise(bridge, audience):
    assert bloom.bloom_semi_join(bridge, audience.limit(0), ["key"]).isEmpty()
    with pytest.raises(ValueError, match="different types"):
        bloom.bloom_semi_join(bridge, audience.select(F.lit(1).alias("id")), ["id"])
