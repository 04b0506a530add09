"""Tests for ranking candidate control cities, checked against pandas pairwise correlations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from liftledger import GeoCampaign, campaign_table
from liftledger.estimators import similar_cities as module
from liftledger.estimators.similar_cities import find_similar_cities
from tests.support import from_pandas, collect_sorted_rows


def make_geo_campaigns(spark, *treated_city_lists):
    dates = "2026-01-01", "2026-01-30", "2026-02-01", "2026-02-07"
    return campaign_table(
        spark,
        {
            i: GeoCampaign(cities, ["x"], *dates)
            for i, cities in enumerate(treated_city_lists, 1)
        },
    )


@pytest.mark.parametrize("block", [3, 1_024])
def test_ranking_matches_all_pairs_for_any_block_size(spark, monkeypatch, block):
    monkeypatch.setattr(module, "CITIES_PER_BLOCK", block)
    rng = np.random.default_rng(0)
    cities = [f"c{i:02}" for i in range(24)]
    revenue = pd.DataFrame(
        1e6 + rng.normal(0, 50, (30, 24)),
        pd.date_range("2026-01-01", periods=30).date,
        cities,
    )
    revenue = revenue.mask(rng.random(revenue.shape) < 0.25).assign(
        flat=5.0, Twin=lambda pdf: pdf.c00, twin=lambda pdf: 2 * pdf.c00
    )
    panel_pdf = (
        revenue.rename_axis("date")
        .reset_index()
        .melt("date", var_name="city", value_name="revenue")
        .dropna()
    )
    treated_cities = [*cities[:7], "flat"]
    campaigns_df = make_geo_campaigns(
        spark, [*treated_cities, "c00", "unknown"], list(revenue), ["unknown"]
    )
    actual = sorted(
        collect_sorted_rows(
            find_similar_cities(from_pandas(spark, panel_pdf), campaigns_df)
        )
    )

    correlations = revenue.corr(min_periods=14)
    expected = []
    for city in treated_cities:
        ranked = sorted(
            correlations[city].drop(treated_cities).dropna().items(),
            key=lambda pair: (-round(pair[1], 9), pair[0]),
        )
        for rank, (candidate, correlation) in enumerate(ranked[:5], 1):
            expected.append(
                (
                    1,
                    city,
                    rank,
                    candidate,
                    len(revenue[[city, candidate]].dropna()),
                    pytest.approx(correlation),
                )
            )
    assert actual == expected and [row[3] for row in actual[:2]] == ["Twin", "twin"]


def test_scales_beyond_full_correlation_matrix(spark):
    city = (F.col("id") / 20).cast("int")
    day = (F.col("id") % 20).cast("int")
    panel_df = spark.range(20 * 16_000).select(
        F.date_add(F.lit("2026-01-01").cast("date"), day).alias("date"),
        city.cast("string").alias("city"),
        (city + F.xxhash64(city % 8_000, day) % 100).alias("revenue"),
    )
    campaigns_df = make_geo_campaigns(spark, [str(i) for i in range(1_500)])
    result_df = find_similar_cities(panel_df, campaigns_df, top=1).select(
        "treated_city", "candidate_city"
    )
    assert set(collect_sorted_rows(result_df)) == {
        (str(i), str(i + 8_000)) for i in range(1_500)
    }
    assert find_similar_cities(panel_df.limit(0), campaigns_df).isEmpty()
