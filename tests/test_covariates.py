"""Warehouses with further snapshot columns, other column names, or thousands of category values."""

import pytest

from liftledger import ColumnNames
from liftledger.plans.inputs import load_analysis_table
from liftledger.queries import customers, propensity
from liftledger.queries.defaults import CAMPAIGN, STUDY_PERIOD
from tests.support import assert_same_rows, to_pandas


def test_custom_column_names_produce_same_analysis_table(odd_warehouse):
    column_map = {"paid_wo_bonuses_amt": "total", "created_dttm": "placed at"}
    column_map |= {"customer_rk": "customer_id", "customer_id": "crm"}
    tables = {
        "store_orders": odd_warehouse.orders,
        "customer_bridge": odd_warehouse.bridge,
    }
    tables["segment_snapshots"] = odd_warehouse.snapshots
    renamed = {
        name: df.toDF(*[column_map.get(column, column) for column in df.columns])
        for name, df in tables.items()
    }
    warehouse = odd_warehouse.with_tables(**renamed).with_names(
        ColumnNames(*column_map.values())
    )
    assert_same_rows(
        *(
            load_analysis_table(source, CAMPAIGN, STUDY_PERIOD)
            for source in (warehouse, odd_warehouse)
        )
    )
