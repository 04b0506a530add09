"""Tests for quantiles, histograms and distinct-count sketches."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from liftledger.operators.features import winsorise
from liftledger.operators.histogram import histogram
from liftledger.operators.quantiles import exact_quantiles
from liftledger.operators.reach import build_daily_sketches, reach_by_period
from liftledger.queries.customers import approx_clip_bounds
from liftledger.queries.orders import approx_distinct_customers
from liftledger.queries.shared_sql import ANALYSIS_TABLE, filter_known_customers
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    from_pandas,
    table,
    to_pandas,
    collect_sorted_rows,
)

PROBABILITIES = [0, 0.01, 0.3333, 0.5, 0.99, 1]


def test_exact_quantiles_match_numpy_across_distributions(spark):
    rng, size = np.random.default_rng(3), 30_000
    pdf = pd.DataFrame(
        {
            "money": np.round(rng.lognormal(7, 1, size), 2),
            "both_signs": rng.normal(size=size) * 10.0 ** rng.integers(-30, 30, size),
            "mostly_zero": np.where(rng.random(size) < 0.7, 0, rng.random(size)),
            "narrow": 1e9 + rng.random(size) ** 20,
            "constant": 4.0,
        }
    )
    actual = exact_quantiles(from_pandas(spark, pdf), list(pdf), PROBABILITIES)
    for column in pdf:
        assert actual[column] == pytest.approx(
            np.quantile(pdf[column], PROBABILITIES), rel=1e-13, abs=0
        )


def test_quantiles_skip_missing_values(spark):
    df = table(
        spark,
        "some double, none double",
        [(1.0, None), (None, None), (float("nan"), None), (3.0, None)],
    )
    assert exact_quantiles(df, ["some", "none"], [0.25, 1]) == {
        "some": [1.5, 3.0],
        "none": [None, None],
    }
    assert exact_quantiles(df.limit(0), ["some"], [0.5]) == {"some": [None]}
    with pytest.raises(ValueError, match="from 0 to 1"):
        exact_quantiles(df, ["some"], [99])


def test_winsorise_preserves_nulls_and_skips_missing_columns(spark):
    df = table(spark, "x int", [(1,), (2,), (3,), (4,), (100,), (None,)])
    assert [
        x for (x,) in collect_sorted_rows(winsorise(df, ["x", "absent"]))
    ] == pytest.approx([1.04, 2, 3, 4, 96.16, None])


@pytest.mark.parametrize(
    "values",
    [np.random.default_rng(0).normal(size=500), np.arange(31) / 10, np.full(3, 7.0)],
)
def test_histograms_match_numpy(spark, values):
    df = table(spark, "x double", [(x,) for x in [*values.tolist(), None]])
    actual = to_pandas(histogram(df, "x", 30), "bin")
    counts, edges = np.histogram(values, 30)
    assert actual["count"].tolist() == counts.tolist()
    assert [*actual.bin_lower, actual.bin_upper.iloc[-1]] == edges.tolist()
    assert actual.density.tolist() == pytest.approx(
        np.histogram(values, 30, density=True)[0]
    )


def test_histogram_computes_bin_edges_per_group(spark):
    df = table(spark, "arm int, x double", [(0, 0.0), (0, 1.0), (0, 4.0), (1, 10.0)])
    assert collect_sorted_rows(histogram(df, "x", 2, by=["arm"])) == [
        (0, 1, 0.0, 2.0, 2, 1 / 3),
        (0, 2, 2.0, 4.0, 1, 1 / 6),
        (1, 1, 9.5, 10.0, 0, 0.0),
        (1, 2, 10.0, 10.5, 1, 2.0),
    ]


def test_approx_clip_bounds_are_within_rank_error_tolerance(spark, data_dir):
    connection = connect_duckdb(data_dir)
    rows = approx_clip_bounds(spark, data_dir).collect()
    assert len(rows) == 4
    for column, count, *quantiles in rows:
        source = (
            "store_orders" if column == "paid_wo_bonuses_amt" else f"({ANALYSIS_TABLE})"
        )
        values = np.sort(
            connection.sql(
                f"SELECT {column}::DOUBLE AS x FROM {source} WHERE x NOTNULL"
            )
            .df()
            .x
        )
        assert count == len(values)
        for probability, value in zip((0.01, 0.5, 0.99), quantiles, strict=True):
            assert (
                np.abs(np.flatnonzero(values == value) - probability * count).min()
                <= 0.001 * count + 1
            )


def test_distinct_counts_are_exact_for_small_audiences(spark, odd_dir):
    expected = connect_duckdb(odd_dir).sql(f"""
        SELECT period_label, count(*) AS order_rows, count(DISTINCT customer_rk) AS customers,
            count(DISTINCT customer_rk) FILTER (promo_code <> '') AS code_users
        FROM ({filter_known_customers('store_orders')} AND created_dttm NOTNULL),
            unnest([strftime(created_dttm, '%Y-%m-%d'), strftime(created_dttm, '%Y-%m'), 'all']) labels (period_label)
        GROUP BY 1""")
    assert_same_rows(
        approx_distinct_customers(spark, odd_dir), expected.to_arrow_table()
    )


def test_large_audience_estimates_are_accurate_and_ignore_duplicates(spark):
    orders = spark.range(300_000).selectExpr(
        "string(id % 100000) AS customer_rk",
        "TIMESTAMP_NTZ '2026-01-01' + make_dt_interval(int(id % 3)) AS created_dttm",
        "string(NULL) AS promo_code",
    )
    sketches = build_daily_sketches(orders)
    assert sketches.agg(F.max(F.length("customers"))).first()[0] < 140_000
    reach = to_pandas(reach_by_period(sketches), "period_label")
    reach_with_duplicates = to_pandas(
        reach_by_period(build_daily_sketches(orders.union(orders).repartition(5))),
        "period_label",
    )
    assert reach.customers.tolist() == pytest.approx([100_000] * 5, rel=0.03)
    assert reach.customers.equals(reach_with_duplicates.customers)
    assert not reach.code_users.any()
