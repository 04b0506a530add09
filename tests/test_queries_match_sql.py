"""Tests that each query with reference SQL returns the same rows as that SQL run in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from liftledger.cli import discover_queries
from tests.support import assert_same_rows, connect_duckdb, get_physical_plan


def _get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if _get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_cases(spark, odd_dir, name):
    result_df = QUERIES[name](spark, odd_dir)
    expected = (
        connect_duckdb(odd_dir).sql(_get_reference_sql(QUERIES[name])).to_arrow_table()
    )
    assert expected.num_rows > 0
    assert_same_rows(result_df, expected)
    plan = get_physical_plan(result_df)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize(
    "name", ["promo_dataset", "clean_order_extracts", "baseline_forecast", "did_design"]
)
def test_matches_sql_on_sample_warehouse(spark, data_dir, name):
    expected = (
        connect_duckdb(data_dir).sql(_get_reference_sql(QUERIES[name])).to_arrow_table()
    )
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize(
    "name", ["daily_revenue", "city_daily_revenue", "global_dataset"]
)
def test_time_series_are_sorted_by_date(spark, odd_dir, name):
    sort_keys = [
        (row.date, row.asDict().get("city") or "")
        for row in QUERIES[name](spark, odd_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys)
